"""Detect licence notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. The words with the highest
inverse document frequency (IDF) become a template's anchors and are indexed with their offsets.
In the second pass, each anchor found in a text votes for a template start position. The template is
aligned with the text and its key phrases verified only where two votes agree. No text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epilake.llm.batches import map_texts
from epilake.llm.corpus import select_keyed_texts
from epilake.llm.license_templates import TEMPLATES, LicenseTemplate
from epilake.llm.words import expand_run_ids, rebatch_by_size, split_words

_UNKNOWN_WORD_CODE = -1


class LicenseMatch(NamedTuple):
    start: int
    end: int
    label: str
    score: float
    base: bool


_MATCH_FIELD_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.bool_()]
_MATCH_LIST_TYPE = pa.list_(
    pa.struct(zip(LicenseMatch._fields, _MATCH_FIELD_TYPES, strict=True))
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": _MATCH_LIST_TYPE}
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and licence ``matches``, ordered by position, for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. A
    match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``, ``base``
    and ``score``: the IDF-weighted fraction of the template's words matched in order. A template
    that consists of a single key phrase must match word for word. A match contained in a longer one
    is dropped unless it comes from a base template. Null and empty texts have no words or matches.
    """
    texts = select_keyed_texts(documents).drop("row_key")
    template_texts = pa.array([template.text for template in templates], pa.string())
    vocabulary = split_words(pc.ascii_lower(template_texts)).vocabulary
    index = _AnchorIndex(templates, vocabulary, _rarities(texts, vocabulary), min_score)
    return map_texts(texts, partial(_scan, index), from_arrow_schema(_RESULT_SCHEMA))


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary index of every word, and the offsets that delimit each text."""
    words = split_words(pc.ascii_lower(texts))
    vocab_indices = (
        pc.index_in(words.vocabulary, vocabulary)
        .fill_null(_UNKNOWN_WORD_CODE)
        .to_numpy()
    )
    return vocab_indices[words.codes], words.bounds


def _rarities(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each vocabulary word's inverse document frequency over the whole corpus."""
    vocab_size = len(vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in rebatch_by_size(batches):
            codes, offsets = _encode_words(batch["text"], vocabulary)
            has_word = np.zeros((batch.num_rows, vocab_size + 1), bool)
            has_word[expand_run_ids(np.diff(offsets)), codes] = True
            has_word[:, vocab_size] = True
            doc_freqs += has_word.sum(axis=0)
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "holders": doc_freqs})

    partial_counts = map_texts(
        texts.select("text"), count_doc_freqs, "word long, holders long"
    )
    totals = np.zeros(vocab_size + 1)
    for word, total in partial_counts.groupBy("word").agg(F.sum("holders")).collect():
        totals[word] = total
    return 1 + np.log((1 + totals[vocab_size]) / (1 + totals[:vocab_size]))


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template encoded as word codes. Matched words may shift by up to ``slack`` positions."""

    template: LicenseTemplate
    words: list[int]
    key_phrases: list[list[int]]

    @property
    def slack(self) -> int:
        return 0 if self.key_phrases == [self.words] else 2 + len(self.words) // 5


class _AnchorIndex:
    """Inverted index from each anchor word to its (template index, offset) postings."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ) -> None:
        self.vocabulary = vocabulary
        self._rarities = idf
        self._min_score = min_score
        self._notices = [self._notice(template) for template in templates]
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for notice_id, notice in enumerate(self._notices):
            offsets_by_idf = np.argsort(-idf[notice.words], kind="stable")
            # A match can miss only so many of the rarest words; index two more so two always remain.
            max_missing = (
                math.floor((1 - min_score) * len(notice.words) + 1e-9)
                if notice.slack
                else 0
            )
            for offset in offsets_by_idf[: max_missing + 2].tolist():
                self._postings[notice.words[offset]].append((notice_id, offset))
        self._is_anchor = np.isin(np.arange(len(vocabulary) + 1), list(self._postings))

    def matches(self, words: np.ndarray) -> list[LicenseMatch]:
        verified = {
            self._verified(notice, words, start)
            for notice, start in self._candidates(words)
        }
        results, max_end = [], 0
        for match in sorted(
            verified - {None}, key=lambda m: (m.start, -m.end, not m.base, m.label)
        ):
            if match.base or match.end > max_end:
                results.append(match)
            max_end = max(max_end, match.end)
        return results

    def _notice(self, template: LicenseTemplate) -> _EncodedTemplate:
        parts = pa.array(
            [template.text, *re.findall(r"\{(.*?)\}", template.text, re.DOTALL)]
        )
        codes, offsets = _encode_words(parts, self.vocabulary)
        words, *key_phrases = (part.tolist() for part in np.split(codes, offsets[1:-1]))
        return _EncodedTemplate(template, words, key_phrases)

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[_EncodedTemplate, int]]:
        """Yield each template and start position on which two anchors agree, within its slack."""
        votes = defaultdict(list)
        for position in np.flatnonzero(self._is_anchor[words]).tolist():
            for notice_id, offset in self._postings[words[position]]:
                votes[notice_id].append(position - offset)
        for notice_id, starts in votes.items():
            notice = self._notices[notice_id]
            starts.sort()
            vote_pairs = zip(starts, starts[len(notice.words) > 1 :], strict=False)
            for start in {
                first for first, second in vote_pairs if second - first <= notice.slack
            }:
                yield notice, start

    def _verified(
        self, notice: _EncodedTemplate, words: np.ndarray, start: int
    ) -> LicenseMatch | None:
        region_start = max(start - notice.slack, 0)
        region = words[region_start : start + len(notice.words) + notice.slack].tolist()
        if not all(_contains_phrase(region, phrase) for phrase in notice.key_phrases):
            return None
        blocks = SequenceMatcher(
            None, notice.words, region, False
        ).get_matching_blocks()[:-1]
        weights = self._rarities[notice.words]
        matched_weight = sum(
            weights[block.a : block.a + block.size].sum() for block in blocks
        )
        score = min(float(matched_weight / weights.sum()), 1.0)
        if score < self._min_score:
            return None
        label, _, base = notice.template
        return LicenseMatch(
            region_start + blocks[0].b,
            region_start + blocks[-1].b + blocks[-1].size,
            label,
            score,
            base,
        )


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words)))


def _scan(
    index: _AnchorIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        codes, offsets = _encode_words(batch["text"], index.vocabulary)
        matches = [index.matches(words) for words in np.split(codes, offsets[1:-1])]
        columns = [
            batch["doc_id"],
            np.diff(offsets),
            pa.array(matches, _MATCH_LIST_TYPE),
        ]
        yield pa.record_batch(columns, schema=_RESULT_SCHEMA)
