"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from epilake.llm.boosting import fit_trees, logistic, fit_platt_scaling
from epilake.llm.pii import find_pii, train_span_model
from epilake.llm.pii_examples import generate_synthetic_examples
from epilake.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_in_plan,
    create_documents_df,
    read_stored_rows,
    write_documents,
)
from tests.support import assert_rows, create_df


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_summary(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (sum(span[2] == kind for span in spans) for kind in RULES)
    return *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def test_base_spans_match_reference_regexes(spark, small_archive, tmp_path):
    rng = random.Random(0)
    fragments = "a@b.c|_|.|@|-| |\n|😀|é|+|1|007|256|1.2|.3.4|(555) 010|4111111111111111|+49 30 1234567"
    fuzz_rows = [
        (30_000 + n, "".join(rng.choices(fragments.split("|"), k=25)))
        for n in range(400)
    ]
    rows = (
        read_stored_rows(small_archive, "documents", "doc_id", "text")
        + fuzz_rows
        + EDGE_CASE_ROWS
    )
    result_df = personal_data(spark, write_documents(tmp_path, rows + fuzz_rows[:3]))
    expected = [
        (doc_id, *reference_summary(text)) for doc_id, text in rows + fuzz_rows[:3]
    ]
    assert_rows(result_df.drop("spans"), expected)


def test_redacts_spans_based_on_format_and_context(spark, model):
    redactions = {
        "😀 write ada [at] example [dot] org é": "😀 write [EMAIL] é",
        "My phone is 2025550143.": "My phone is [PHONE].",
        "We met, (202) 555-0143, in May": "We met, [PHONE], in May",
        "her SSN is 219-09-9999": "her SSN is [NATIONAL_ID]",
        "pay to DE89 3704 0044 0532 0130 00 today": "pay to [IBAN] today",
        "He was born 1984-03-12 in Ulm": "He was born [BIRTH_DATE] in Ulm",
        "set password=hunter2222 there": "set password=[SECRET] there",
        "seen from 2001:db8:85a3::7334 twice": "seen from [IP] twice",
        "room 12 4111111111111111 ok": "room 12 [CARD] ok",
        "a@b.example\ufeff10.0.0.1@c.example!": "[EMAIL]\ufeff[EMAIL]!",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "The report appeared 1984-03-12 at 12:30:45",
        "We counted 4111111111111112 stars and 219099999 moons",
        "Licensed under Version 2.0, see more at example.com",
        "password: required",
    ]
    cases = [*redactions.items(), *((text, text) for text in non_pii_texts), (None, "")]
    result_df = find_pii(
        create_documents_df(spark, enumerate(text for text, _ in cases)), model
    )
    assert_rows(
        result_df.select("doc_id", "redacted"), enumerate(text for _, text in cases)
    )
    assert_no_python_in_plan(result_df)


def test_accuracy_on_held_out_examples(spark, model):
    held_out_df = generate_synthetic_examples(spark, 10).join(
        generate_synthetic_examples(spark), "doc_id", "left_anti"
    )
    predictions_df = find_pii(held_out_df, model).select(
        "doc_id", F.col("spans.kind").alias("found")
    )
    is_correct = (F.array_distinct("found") == F.col("spans.kind")).cast("int")
    assert (
        held_out_df.join(predictions_df, "doc_id").agg(F.avg(is_correct)).first()[0]
        > 0.95
    )


def test_long_repetitive_inputs_take_linear_time(spark, model):
    prefixes = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a." * 150_000,
        "+1" + "(" * 300_000,
    ]
    rows = [(n, f"{prefix}\nx@y.example") for n, prefix in enumerate(prefixes)]
    result_df = find_pii(create_documents_df(spark, rows), model)
    assert_rows(
        result_df.select(F.array_join("spans.kind", ",")), [("email",)] * len(prefixes)
    )


def test_empty_tables(spark):
    untrained_model = train_span_model(generate_synthetic_examples(spark, 0))
    result_df = find_pii(
        create_documents_df(spark, [(1, "call 202-555-0143, a@b.c")]), untrained_model
    )
    assert result_df.first().redacted == "call 202-555-0143, [EMAIL]"
    assert find_pii(create_documents_df(spark, []), untrained_model).collect() == []


def test_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(0).integers(0, 6, (600, 3))
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = fit_trees(features[:400], labels[:400])
    assert ((trees.margins(features[400:]) > 0) == labels[400:]).all()
    features_df = create_df(
        spark, "x array<int>", [(row,) for row in features.tolist()]
    )
    sql_margins = [row[0] for row in features_df.select(trees.margin("x")).collect()]
    assert sql_margins == pytest.approx(trees.margins(features))


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < logistic(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)
