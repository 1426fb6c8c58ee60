"""Tests that numeric parsing is exact and has low per-value overhead."""

import math
import sys

from epilake.functions.values import finite, integer
from tests.support import assert_rows, create_df


def test_finite_preserves_finite_doubles_exactly(spark):
    finite_values = [
        0.0,
        -0.0,
        0.1,
        -7.5,
        5e-324,
        sys.float_info.max,
        -sys.float_info.max,
    ]
    inputs = [*finite_values, math.inf, -math.inf, math.nan, None]
    df = create_df(
        spark, "number double, text string", [(value, str(value)) for value in inputs]
    )
    for column in df.columns:
        actual = [
            repr(value) for (value,) in df.coalesce(1).select(finite(column)).collect()
        ]
        assert actual == [*map(repr, finite_values), *["None"] * 4]


def test_finite_parses_input_once(spark, capsys):
    spark.range(1).selectExpr("string(id) AS text").select(finite("text")).explain(
        "codegen"
    )
    assert capsys.readouterr().out.count("Double.valueOf(") == 1


def test_integer_strips_one_trailing_decimal_zero_without_regex(spark, capsys):
    # Synthetic inputs, most of them intentionally malformed.
    expected = {"12": 12, "-12.0": -12} | dict.fromkeys(
        ["12.00", "1.0.0", ".0", "1.0\n", "", None]
    )
    df = create_df(spark, "text string", [(text,) for text in expected]).coalesce(1)
    parsed_df = df.select("text", integer("text"))
    assert_rows(parsed_df, list(expected.items()))
    parsed_df.explain()
    assert "regexp" not in capsys.readouterr().out
