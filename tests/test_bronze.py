"""Tests for the bronze jobs on small CSV deliveries. The invalid values are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from epilake.feeds import DEMOGRAPHICS, FEEDS, HEALTH, MOBILITY, VACCINATIONS
from epilake.operators.cleaning import clean_lines
from epilake.plans.bronze import (
    LOAD_RULES,
    bronze_table,
    collapse_deliveries,
    load_feed,
    refresh_feeds,
)
from epilake.sources.archive import read_lines
from epilake.sources.deliveries import HISTORY, UPDATES, Deliveries, Landing
from epilake.storage.run_log import RunLog
from epilake.storage.table import MissingTableError
from tests.archives import write_delivery_file
from tests.support import assert_rows

DAY = date(2021, 1, 5)


@pytest.fixture
def landing(tmp_path):
    return Landing(str(tmp_path))


def make_daily_row(key, **measures):
    return {"location_key": key, "date": DAY, **measures}


def test_reloading_deliveries_is_idempotent(lake, landing, tmp_path):
    for delivery, population in enumerate([100, None, 120, None, 100]):
        record = {
            "location_key": "A",
            "population": population,
            "population_male": delivery,
        }
        write_delivery_file(tmp_path, DEMOGRAPHICS, delivery, record)
    for deliveries in (HISTORY, UPDATES, UPDATES, HISTORY):
        load_feed(lake, landing, DEMOGRAPHICS, RunLog(lake), deliveries)
    bronze_df = (
        bronze_table(lake, DEMOGRAPHICS).read().select("population", "population_male")
    )
    assert_rows(bronze_df, [(None, 1), (120, 2), (None, 3), (100, 4)])


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_collapsed_batch_matches_sequential_merges(spark, awkward_archive, feed):
    cleaned_df = clean_lines(read_lines(spark, awkward_archive, feed), feed)
    rule = LOAD_RULES[feed]
    records = [
        row.asDict() for row in cleaned_df.orderBy("delivery", "line_id").collect()
    ]
    deduplicated = {
        (record["delivery"], *(record[key] for key in feed.keys)): record
        for record in records
    }
    rows_by_key = {}
    for record in deduplicated.values():
        key = tuple(record[name] for name in rule.keys)
        row = rows_by_key.setdefault(object() if None in key else key, record)
        row.update({name: record[name] for name in rule.update or feed.measures})
    expected = [
        tuple(row[name] for name in feed.column_types) for row in rows_by_key.values()
    ]
    assert_rows(
        collapse_deliveries(cleaned_df, feed, rule).select(*feed.column_types), expected
    )


def test_failed_load_logs_notifies_and_raises(lake, landing):
    notifications = []
    log = RunLog(lake, notify=lambda job, error: notifications.append(job))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_feed(lake, landing, MOBILITY, log)
    assert notifications == ["load_mobility"]
    assert_rows(log.reports().select("job", "status"), [("load_mobility", "failed")])
    assert "PATH_NOT_FOUND" in log.alerts().first().message


def test_refresh_skips_manufacturer_columns_and_requires_all_tables(
    lake, landing, tmp_path
):
    def make_dose_row(key, n):
        return make_daily_row(
            key, new_persons_vaccinated=n, new_persons_vaccinated_pfizer=n
        )

    write_delivery_file(
        tmp_path, VACCINATIONS, 0, make_dose_row("A", 1), make_dose_row("B", 1)
    )
    write_delivery_file(
        tmp_path, VACCINATIONS, 1, make_dose_row("A", 2), make_dose_row("C", 2)
    )
    load_feed(lake, landing, VACCINATIONS, RunLog(lake), HISTORY)
    table = bronze_table(lake, VACCINATIONS)

    with pytest.raises(MissingTableError):
        paths = {VACCINATIONS: table.path, HEALTH: f"{lake.root}/absent"}
        refresh_feeds(lake, landing, paths, RunLog(lake))
    metrics_df = refresh_feeds(
        lake, landing, {VACCINATIONS: table.path}, RunLog(lake), UPDATES
    )
    assert_rows(metrics_df, [("vaccinations", 2, 1, 1, 3, 5)])
    columns = [
        "location_key",
        "new_persons_vaccinated",
        "new_persons_vaccinated_pfizer",
    ]
    assert_rows(
        table.read().select(columns), [("A", 2, 1), ("B", 1, 1), ("C", 2, None)]
    )


@pytest.mark.parametrize("feed", [DEMOGRAPHICS, HEALTH], ids=lambda feed: feed.name)
def test_refresh_rejects_table_with_multiple_versions_per_key(
    lake, landing, tmp_path, feed
):
    measure = feed.measures[0]
    for delivery, value in enumerate([70, 80, 90]):
        write_delivery_file(
            tmp_path, feed, delivery, {"location_key": "A", measure: value}
        )
    load_feed(lake, landing, feed, RunLog(lake), Deliveries(last=1))
    table = bronze_table(lake, feed)
    with pytest.raises(ValueError, match="several versions of 'A'"):
        refresh_feeds(
            lake, landing, {feed: table.path}, RunLog(lake), Deliveries(first=2)
        )
    assert_rows(table.read().select(measure), [(70,), (80,)])


@pytest.mark.parametrize("load", [load_feed])
def test_latest_file_takes_precedence_and_replay_rewrites_no_files(
    lake, landing, tmp_path, load
):
    for delivery, parks in [(1, 0), *((2, number) for number in range(1, 7))]:
        write_delivery_file(
            tmp_path, MOBILITY, delivery, make_daily_row("A", mobility_parks=parks)
        )
    load(lake, landing, MOBILITY, RunLog(lake))
    table = bronze_table(lake, MOBILITY)
    original_files = table.read().inputFiles()
    for replayed_delivery in (1, 2):
        load(
            lake,
            landing,
            MOBILITY,
            RunLog(lake),
            Deliveries(replayed_delivery, replayed_delivery),
        )
    assert_rows(table.read().select("mobility_parks"), [(6,)])
    assert table.read().inputFiles() == original_files
