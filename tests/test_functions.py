from datetime import date

import pytest
from pyspark.sql import functions as F

from epilake.functions import days, locations, values
from tests.support import assert_rows, create_df

# The malformed inputs below are synthetic.
PARSING_CASES = [
    (values.counter, {"12": 12, "12.0": 12, "-0": 0, "007": 7, "9" * 12: 10**12 - 1}),
    (
        values.counter,
        dict.fromkeys(["", " 1", "1\n", "+1", "1e3", "1.5", "1.00", "٣", "9" * 13]),
    ),
    (values.decimal, {"-1.25": -1.25, "3": 3.0, ".5": None, "5.": None, "NaN": None}),
    (
        values.integer,
        {"12.0": 12, str(2**63 - 1): 2**63 - 1, str(2**63): None, "1.5": None},
    ),
    (
        values.finite,
        {"1.0E10": 1e10, "NaN": None, "Infinity": None, "-inf": None, "x": None},
    ),
    (
        values.calendar_day,
        {"2020-02-29": date(2020, 2, 29), "2021-02-29": None, "2021-2-3": None},
    ),
    (locations.country, {"A_B_C": "A", "NA": "NA", "_B": ""}),
    (locations.depth, {"A": 0, "É_ü": 1, "A__B": 2}),
    (
        locations.parent,
        {"A_B_C": "A_B", "A__B": "A_", "A_": "A", "_B": None, "A": None},
    ),
    (
        locations.lineage,
        {"A_B_C": ["A_B_C", "A_B", "A"], "__A": ["__A", "_"], "A": ["A"]},
    ),
    (locations.plain_form, {" ab-c ": "AB_C", "\tß-é": "\tß_é"}),
]


@pytest.mark.parametrize(("function", "expected"), PARSING_CASES)
def test_string_parsing_functions(spark, function, expected):
    df = create_df(spark, "text string", [(text,) for text in [*expected, None]])
    assert dict(df.select("text", function("text")).collect()) == expected | {
        None: None
    }


def test_clip_preserves_nulls(spark):
    df = create_df(spark, "n int", [(-3,), (1,), (9,), (None,)])
    assert_rows(df.select(values.clip(F.col("n"), 0, 5)), [(0,), (1,), (5,), (None,)])


def test_day_offset_returns_null_for_missing_day(spark):
    rows = [("A", date(2021, 1, day), day) for day in (1, 2, 4)]
    df = create_df(spark, "location_key string, date date, n int", rows)
    assert_rows(
        df.select("n", days.value_at_day_offset("n", -1)),
        [(1, None), (2, 1), (4, None)],
    )


def test_day_bitmask_round_trips_distinct_dates(spark):
    dates = [date(2021, 1, 1), date(2021, 1, 31), date(2021, 1, 31), date(2020, 2, 29)]
    bitmasks_df = (
        create_df(spark, "date date", [(day,) for day in dates])
        .groupBy(days.month_start().alias("month"))
        .agg(F.bit_or(days.day_bit()).alias("bits"))
    )
    assert_rows(
        days.unpack_days(bitmasks_df, "month", "bits").select("date"),
        {(d,) for d in dates},
    )
