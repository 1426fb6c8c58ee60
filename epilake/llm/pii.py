"""Finding and redacting personal data by gradient boosting over candidate spans.

Generators propose overlapping spans. Boosted trees judge each by its format and context, and a
calibrated threshold per kind decides. Well-formed e-mail addresses, IPv4 addresses, card numbers
and international phone numbers, the base spans, are redacted whatever the trees say. The corpus is
handled by built-in functions only; the trees are part of the query.
"""

from __future__ import annotations

import codecs
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.boosting import BoostedTrees, fit_trees, logistic, fit_platt_scaling
from epilake.llm.corpus import select_keyed_texts
from epilake.llm.expressions import bind
from epilake.llm.pii_candidates import PII_KINDS, generate_candidates


@dataclass(frozen=True)
class SpanModel:
    """The trees, the line that calibrates them, and the probability that each kind needs."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]


def train_span_model(
    examples: DataFrame, precision: float = 0.97, sample_candidates: int = 50_000
) -> SpanModel:
    """Fit a model to texts whose ``spans`` list the ``kind``, ``start`` and ``end`` of all data.

    At most ``sample_candidates`` candidates are used. Those of a third of the texts are held out
    from the trees, to calibrate them and to find for each kind the lowest threshold, from 0.5 up,
    that reaches the ``precision``. Without examples, the model adds nothing to the base spans.
    """
    texts = select_keyed_texts(examples, F.col("spans"))
    is_annotated = F.coalesce(F.exists("spans", _matches_annotated_span), F.lit(False))
    sample = (
        generate_candidates(texts)
        .join(texts.select("row_key", "spans"), "row_key")
        .orderBy(F.xxhash64("row_key", "start", "features"))
        .select("features", "kind", is_annotated, F.xxhash64("row_key") % 3 == 0)
        .limit(sample_candidates)
        .collect()
    )
    if not sample:
        return SpanModel(BoostedTrees((0.0,)), 0.0, 0.0, dict.fromkeys(PII_KINDS, 1.0))
    features, kinds, labels, held = map(np.array, zip(*sample, strict=True))
    trees = fit_trees(features[~held], labels[~held])
    kinds, labels, margins = kinds[held], labels[held], trees.margins(features[held])
    slope, intercept = fit_platt_scaling(margins, labels)
    chances = logistic(slope * margins + intercept)
    thresholds = {
        kind: _find_precision_threshold(
            chances[kinds == kind], labels[kinds == kind], precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, slope, intercept, thresholds)


def find_pii(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Per row: ``doc_id``, ``spans`` and the text with them ``redacted``, such as ``[EMAIL]``.

    A span has ``kind``, ``start``, ``end`` (in code points, the end exclusive), whether it is a
    ``base`` span, and the model's ``probability``. Spans are ordered by start, then by kind. Base
    spans may overlap; any other is left out if it lies within a longer or a base span. Null and
    empty texts have no spans and are redacted to the empty text.
    """
    texts = select_keyed_texts(documents)
    rank = F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    found = (
        _select_spans(generate_candidates(texts), model)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", rank, span)))["span"].alias(
                "spans"
            ),
            F.sort_array(F.collect_list("cut")).alias("cuts"),
        )
    )
    return texts.join(found, "row_key", "left").select(
        "doc_id",
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.col("cuts").isNull(), F.col("text"))
        .otherwise(_redact_text())
        .alias("redacted"),
    )


def _matches_annotated_span(span: Column) -> Column:
    """Whether an annotated span and the candidate share their kind and most of their extent."""
    shared = F.least(span["end"], "end") - F.greatest(span["start"], "start")
    joint = F.greatest(span["end"], "end") - F.least(span["start"], "start")
    return (span["kind"] == F.col("kind")) & (shared >= 0.8 * joint)


def _find_precision_threshold(
    chances: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for percent in range(50, 100):
        selected = labels[chances > percent / 100]
        if len(selected) and selected.mean() >= precision:
            return percent / 100
    return 1.0


def _select_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """The spans to redact. Those that reach beyond all earlier ones also have a ``cut``."""
    log_odds = model.trees.margin("features") * model.slope + model.intercept
    needed = F.map_from_arrays(
        F.lit(list(PII_KINDS)), F.lit([model.thresholds[k] for k in PII_KINDS])
    )
    earlier = (
        Window.partitionBy("row_key")
        .orderBy("start", F.desc("end"), F.desc("base"), F.desc("probability"), "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = F.col("end") > F.col("covered")
    return (
        candidates.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        .filter(F.col("base") | (F.col("probability") > needed[F.col("kind")]))
        .withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .filter(F.col("base") | is_new)
        .withColumn("cut", F.when(is_new, F.struct("covered", "start", "end", "kind")))
    )


def _redact_text() -> Column:
    """Four bytes per character make each cut cost its own length, and not its position's."""
    cuts = F.col("cuts")

    def pieces(wide: Column) -> Column:
        def between(start: Column, stop: Column) -> Column:
            size = F.greatest(stop - start, F.lit(0))
            part = F.substr(wide, (start * 4 + 1).cast("int"), (size * 4).cast("int"))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        def up_to(cut: Column) -> Column:
            mark = F.concat(F.lit("["), F.upper(cut["kind"]), F.lit("]"))
            return F.concat(between(cut["covered"], cut["start"]), mark)

        rest = between(F.element_at(cuts, -1)["end"], F.length("text"))
        return F.concat(F.array_join(F.transform(cuts, up_to), ""), rest)

    return bind(F.encode("text", "UTF-32"), pieces)
