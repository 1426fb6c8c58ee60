"""Boundary tests for reports, using small inputs and hand-computed expected rows."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from epilake.reports import REPORTS
from tests.archives import write_archive
from tests.support import assert_rows

MONDAY = date(2021, 1, 4)


def day(day_offset):
    return MONDAY + timedelta(day_offset)


def make_line(feed, key, day_offset=0, delivery=0, **measures):
    """Build a (feed, row) pair for a line that lands one day after its reporting date."""
    landed_at = datetime(2021, 1, 5) + timedelta(day_offset)
    base_row = {
        "location_key": key,
        "date": day(day_offset),
        "delivery": delivery,
        "landed_at": landed_at,
    }
    return feed, base_row | measures


def make_cases_line(key, day_offset, count, delivery=0, measure="new_confirmed"):
    return make_line("epidemiology", key, day_offset, delivery, **{measure: str(count)})


def make_population_line(key, population):
    return make_line("demographics", key, population=population)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, *lines):
        tables = defaultdict(list)
        for line_id, (feed, row) in enumerate(lines):
            tables[feed].append({"line_id": line_id, **row})
        return REPORTS[name](spark, write_archive(tmp_path, tables))

    return run_report


def test_forward_fill_stops_after_fourteen_days_or_at_last_date(report):
    lines = [
        make_cases_line("A", n, total, measure="cumulative_confirmed")
        for n, total in [(0, 5), (16, 4)]
    ]
    filled_rows = [("A", day(n), day(0), 5, n > 0) for n in range(15)]
    assert_rows(
        report("daily_panel_gap_fill", *lines),
        [*filled_rows, ("A", day(16), day(16), 4, False)],
    )


def test_outbreak_episode_starts_at_incidence_150_and_ends_at_missing_day(report):
    lines = [
        make_cases_line("A", 0, 149),
        make_cases_line("A", 1, 1),
        make_cases_line("A", 2, 0),
        make_cases_line("A", 6, 2),
    ]
    result_df = report(
        "outbreak_episodes",
        make_population_line("A", 100_000),
        *lines,
        make_cases_line("A", 7, 146),
    )
    expected = [
        ("A", day(1), day(2), 2, 150, day(1)),
        ("A", day(6), day(6), 1, 152, day(6)),
    ]
    assert_rows(result_df, expected)


def test_hotspots_break_ties_by_code_point_and_keep_top_ten(report):
    keys = [f"N_{letter}" for letter in "BCDEFGHIJab"]
    lines = [
        row
        for key in ["N", *keys]
        for row in (make_population_line(key, 1_000), make_cases_line(key, 6, 2))
    ]
    expected = [
        ("N", MONDAY, rank, key, 2, 200.0) for rank, key in enumerate(keys[:10], 1)
    ]
    assert_rows(report("weekly_hotspots", *lines), expected)


def test_spike_requires_seven_prior_days_twenty_cases_and_over_five_times_median(
    report,
):
    series = {
        "even": [4, 4, 4, 4, 5, 5, 5, 5, 23],
        "at five times": [4] * 7 + [20],
        "just enough": [3] * 7 + [20],
        "too small": [0] * 7 + [19],
        "too short": [1] * 6 + [99],
        "negative": [-1],
    }
    lines = [
        make_cases_line(key, n, count)
        for key in series
        for n, count in enumerate(series[key])
    ]
    expected = [
        ("even", day(8), "spike", 23, 4.5),
        ("just enough", day(7), "spike", 20, 3.0),
    ]
    result_df = report("reporting_spikes", *lines)
    assert_rows(result_df, [*expected, ("negative", day(0), "correction", -1, None)])


def test_nowcast_trains_only_on_keys_at_least_two_deliveries_old(report):
    mature_lines = [
        make_cases_line("N_A", 0, 10, delivery=3),
        make_cases_line("N_A", 0, 15, delivery=5),
    ]
    recent_lines = [
        make_cases_line("N_A", 1, 10, delivery=4),
        make_cases_line("N_A", 1, 90, delivery=5),
    ]
    new_lines = [
        make_cases_line("N_B", 2, 8, delivery=5),
        make_cases_line("Q", 2, 8, delivery=5),
    ]
    result_df = report("revision_nowcast", *mature_lines, *recent_lines, *new_lines)
    assert_rows(
        result_df, [("N_B", day(2), 1, 8, 1.5, 12.0), ("Q", day(2), 1, 8, 1.0, 8.0)]
    )


def test_weekday_pattern_requires_four_full_weeks(report):
    counts = [0, 4, 2, 2, 2, 2, 2]
    num_days_by_key = {"A": 30, "B": 27}
    lines = [
        make_cases_line(key, n, counts[n % 7])
        for key in num_days_by_key
        for n in range(num_days_by_key[key])
    ]
    expected = [("A", weekday, 4, count / 2) for weekday, count in enumerate(counts, 1)]
    assert_rows(report("case_weekday_pattern", *lines), expected)


def test_key_repair_keeps_latest_record_across_repaired_and_valid_keys(report):
    lines = [
        make_cases_line("N_A", 0, 1),
        make_cases_line(" n-a", 0, 2),
        make_cases_line("n_a", 1, 3),
        make_cases_line("N_A", 1, 4),
    ]
    result_df = report(
        "epidemiology_key_repair",
        make_population_line("N_A", 9),
        *lines,
        make_cases_line("q_x", 0, 5),
    )
    expected = [("N_A", 2, " n-a"), ("N_A", 4, None), ("q_x", 5, None)]
    assert_rows(result_df.select("location_key", "new_confirmed", "sent_as"), expected)


def test_consistency_check_flags_only_parts_exceeding_their_whole(report):
    part_col = "current_intensive_care_patients"
    whole_col = "current_hospitalized_patients"
    pairs = enumerate([(5, 5), (6, 5), (6, None)])
    lines = [
        make_line("hospitalizations", "A", n, **{part_col: a, whole_col: b})
        for n, (a, b) in pairs
    ]
    result_df = report("part_whole_consistency_check", *lines)
    assert_rows(
        result_df, [("hospitalizations", "A", day(1), part_col, 6, whole_col, 5)]
    )


def test_location_profile_join_uses_latest_record_and_adds_no_rows(report):
    lines = [
        make_population_line("A", 10),
        make_population_line("A", 20),
        make_population_line("C", 30),
        make_cases_line("A", 0, 1),
        make_cases_line("B", 0, 2),
    ]
    result_df = report(
        "silver_with_location_profile",
        *lines,
        make_line("health", "B", life_expectancy=70),
    )
    selected_df = result_df.select(
        "location_key", "new_confirmed", "population", "life_expectancy"
    )
    assert_rows(selected_df, [("A", 1, 20, None), ("B", 2, None, 70)])


def test_decreasing_cumulative_total_is_pooled_with_preceding_days(report):
    totals = enumerate([1, 6, 7, 2, 9])
    lines = [
        make_cases_line("A", n, total, measure="cumulative_tested")
        for n, total in totals
    ]
    result_df = report("cumulative_total_repair", *lines).select(
        "reported", "repaired", "increase"
    )
    assert_rows(result_df, [(1, 1, None), (6, 5, 4), (7, 5, 0), (2, 5, 0), (9, 9, 4)])


def test_merge_ignores_incoming_nulls_and_counts_only_changes_as_revisions(report):
    series = {"A": [3, None, 3], "B": [None, 0, -1]}
    lines = [
        make_line("hospitalizations", key, 0, delivery, new_hospitalized_patients=value)
        for key, values in series.items()
        for delivery, value in enumerate(values)
    ]
    result_df = report("merge_computed_assignments", *lines)
    columns = [
        "new_hospitalized_patients",
        "first_delivery",
        "last_delivery",
        "revisions",
    ]
    assert_rows(result_df.select(columns), [(3, 0, 2, 0), (-1, 0, 2, 2)])
