"""Compare reports that have exact results with their reference SQL."""

import pytest

from epilake.feeds import MOBILITY
from epilake.reports import REPORTS
from epilake.specs import load_sql
from tests.support import assert_same_table, run_sql

# Estimates, fitted models and file counts are checked against bounds in separate tests.
NON_EXACT_REPORTS = {
    "admissions_forecast",
    "approx_incidence_quantiles",
    "approx_reporting_locations",
    "case_surge_classifier",
    "cumulative_total_repair",
    "life_expectancy_imputation",
    "location_clusters",
    "table_compaction",
    "transmission_model_fit",
}

# Reports that output a fixed list of names, or inspect the data before building their query plan.
EMPTY_INPUT_SENSITIVE_REPORTS = [
    "delivery_rollback",
    "feed_column_profile",
    "merge_ambiguous_matches",
    "merge_computed_assignments",
    "merge_touched_partitions",
    "revision_nowcast",
    "silver_incremental_refresh",
    "silver_snapshot_diff",
]


def check(spark, data_dir, name):
    report_fn = REPORTS[name]
    reference_sql = load_sql(report_fn.__module__.rpartition(".")[0], name)
    expected = run_sql(data_dir, reference_sql)
    assert_same_table(report_fn(spark, data_dir), expected)
    return expected


@pytest.mark.parametrize("name", EMPTY_INPUT_SENSITIVE_REPORTS)
def test_report_matches_sql_on_empty_feeds(spark, empty_archive, name):
    check(spark, empty_archive, name)


def test_compaction_preserves_rows_and_writes_one_file_per_date(spark, awkward_archive):
    finite_count_expr = " + ".join(
        f"count(*) FILTER (isfinite({name}))" for name in MOBILITY.measures
    )
    reference_sql = f"""
        SELECT date, count(*) AS row_count, count(DISTINCT line_id) AS distinct_lines,
               {finite_count_expr} AS filled_cells, count(DISTINCT delivery) AS files_before,
               1::BIGINT AS files_after
        FROM mobility GROUP BY date"""
    result_df = REPORTS["table_compaction"](spark, awkward_archive).drop("bytes_before")
    assert_same_table(result_df, run_sql(awkward_archive, reference_sql))


@pytest.mark.parametrize("name", sorted(NON_EXACT_REPORTS))
def test_non_exact_report_returns_no_rows_on_empty_feeds(spark, empty_archive, name):
    assert REPORTS[name](spark, empty_archive).collect() == []
