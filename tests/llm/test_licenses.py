"""Tests for license notice detection."""

import random
import re

from pyspark.sql import functions as F

from epilake.llm.license_templates import TEMPLATES, LicenseTemplate
from epilake.llm.licenses import scan_licenses
from epilake.llm.queries import license_notices
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    write_documents,
)
from tests.support import assert_rows

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_summary(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        start: label
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    }
    first_pos = min(matches, default=None)
    last_pos = max(matches, default=None)
    return (
        len(words),
        len(matches),
        first_pos,
        last_pos,
        ",".join(sorted(set(matches.values()))),
    )


def get_license_labels(spark, texts, **options):
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(texts)), **options
    ).orderBy("doc_id")
    return [
        row[0] for row in result_df.select(F.array_distinct("matches.label")).collect()
    ]


def test_base_phrase_positions_match_brute_force(spark, small_archive, tmp_path):
    rng = random.Random(0)
    fragments = "CC BY-|NC |cc_by\nnc |under the |MIT |License, |Apache License |version 2|.0 |é|\u212a"
    fuzz_rows = [
        (30_000 + n, "".join(rng.choices(fragments.split("|"), k=40)))
        for n in range(300)
    ]
    split_phrase_rows = [
        (40_000 + n, text) for n, text in enumerate(["cc by"] * 3 + ["nc"] * 3)
    ]
    rows = read_stored_rows(small_archive, "documents", "doc_id", "text")
    rows += [
        *fuzz_rows,
        *split_phrase_rows,
        (50_000, f"{generate_text(1, 50_000)} CC BY-NC"),
        *EDGE_CASE_ROWS,
    ]
    result_df = license_notices(spark, write_documents(tmp_path, rows))
    assert_rows(
        result_df.drop("labels", "score"),
        [(doc_id, *reference_summary(text)) for doc_id, text in rows],
    )
    assert result_df.filter(
        "score < 0 or score > 1 or (score > 0) != (labels != '')"
    ).isEmpty()


def test_each_template_matches_only_its_own_label(spark):
    texts = [
        f"{generate_text(1, 9)}\n{template.text}\n{generate_text(2, 9)}"
        for template in TEMPLATES
    ]
    assert get_license_labels(spark, texts) == [
        [template.label] for template in TEMPLATES
    ]


def test_tolerates_edits_except_in_key_phrases(spark):
    mit_text = next(
        template.text for template in TEMPLATES if "free of charge" in template.text
    )
    reworded = mit_text.replace("any person", "every single reader").replace(
        "merge, ", ""
    )
    texts = [
        reworded,
        mit_text.replace("without restriction", "with restriction"),
        mit_text[:80],
    ]
    assert get_license_labels(spark, texts) == [["mit"], [], []]


def test_widely_separated_words_do_not_match(spark):
    templates = [
        LicenseTemplate("own", "alpha beta {gamma} delta epsilon zeta"),
        LicenseTemplate("word", "{omega}"),
    ]
    scattered = f" {generate_text(1, 12)} ".join(
        "alpha beta gamma delta epsilon zeta".split()
    )
    texts = ["Alpha beta gamma and delta epsilon zeta", scattered, "omega"]
    assert get_license_labels(spark, texts, templates=templates) == [
        ["own"],
        [],
        ["word"],
    ]


def test_empty_table(spark, tmp_path):
    assert license_notices(spark, write_documents(tmp_path, [])).collect() == []
