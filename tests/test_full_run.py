"""The whole chain from CSV deliveries to the export, through the command line and the API."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from epilake.cli import main
from epilake.feeds import DATED_FEEDS, EPIDEMIOLOGY, FEEDS, MOBILITY
from epilake.plans.bronze import bronze_table
from epilake.storage.run_log import RunLog
from epilake.storage.table import Table
from tests.archives import write_delivery_file
from tests.support import assert_rows

DAY = date(2021, 1, 5)
SELECTED_COLUMNS = ["location_key", EPIDEMIOLOGY.measures[0], MOBILITY.measures[0]]

NOTIFICATIONS = []


def take_notice(job, error):
    NOTIFICATIONS.append(job)


def land_delivery(folder, feed, delivery, key, amount):
    line = {"location_key": key, feed.measures[0]: amount} | (
        {"date": DAY} if feed.dated else {}
    )
    return write_delivery_file(folder, feed, delivery, line)


def test_build_and_export_complete_stopped_merges(spark, lake, tmp_path, monkeypatch):
    publish = Table.take_partitions
    days = [DAY, date(2021, 2, 5)]

    def stopped(name, *command):
        def stop_after_one_date(table, staged, values):
            if not table.path.endswith(name):
                return publish(table, staged, values)
            assert len(values) == len(days)
            publish(table, staged, values[:1])
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Table, "take_partitions", stop_after_one_date)
            main([*command, *tables])

    tables = ["--database", lake.database, "--root", lake.root]
    loading = ["load", "epidemiology", "--landing", str(tmp_path)]
    for feed in DATED_FEEDS:
        bronze_table(lake, feed).create()
    for delivery in (0, 1):
        sent = (
            {"location_key": "A", "date": day, "new_confirmed": delivery}
            for day in days
        )
        write_delivery_file(tmp_path, EPIDEMIOLOGY, delivery, *sent)
    main([*loading, "--last-delivery", "0", *tables])
    main(["build", *tables])
    stopped("bronze_epidemiology", *loading)
    stopped("silver_daily", "build")
    main(["export", "--option", f"path={tmp_path / 'export'}", *tables])
    assert_rows(
        spark.read.parquet(str(tmp_path / "export")).select("new_confirmed"), [(1,)] * 2
    )


def test_withdrawals_add_up_and_can_be_repeated(spark, lake, tmp_path):
    for feed in FEEDS:
        land_delivery(tmp_path, feed, 0, "A", 1)
    land_delivery(tmp_path, MOBILITY, 1, "A", 2)
    land_delivery(tmp_path, EPIDEMIOLOGY, 1, "B", 2)
    land_delivery(tmp_path, MOBILITY, 2, "A", 3)
    export = str(tmp_path / "export")
    common = [
        "--database",
        lake.database,
        "--root",
        lake.root,
        "--landing",
        str(tmp_path),
    ]
    common += ["--option", f"path={export}"]
    main(["run", *common])
    for run_id, delivery, outings in [("a", "1", 3), ("b", "2", 1), ("c", "1", 1)]:
        main(["withdraw", delivery, "--run-id", run_id, *common])
        assert_rows(
            spark.read.parquet(export).select(SELECTED_COLUMNS), [("A", 1, outings)]
        )
    reports = RunLog(lake).reports().filter("job = 'withdraw_silver'")
    expected = [("a", 0, 1), ("b", 1, 0), ("c", 0, 0)]
    assert_rows(reports.select("run_id", "updated", "deleted"), expected)
    main(["load", "mobility", *common[:-2]])
    assert_rows(
        bronze_table(lake, MOBILITY).read().select(MOBILITY.measures[0]), [(1,)]
    )


def test_a_failing_command_calls_its_notifier(lake, tmp_path):
    tables = ["--database", lake.database, "--root", lake.root]
    notify = ["--notify", f"{__name__}:take_notice"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(["reload", "health", str(tmp_path / "absent.csv"), *tables, *notify])
    assert NOTIFICATIONS == ["reload_health"]


def test_files_with_drifting_headers_load_by_header(spark, lake, tmp_path):
    land_delivery(tmp_path, MOBILITY, 0, "A", 1)
    drifted = (
        f"note,{MOBILITY.measures[0]},location_key,date\r\nx,2,B,{DAY}\r\nx,3,cut off"
    )
    write_delivery_file(tmp_path, MOBILITY, 1).write_text(drifted)
    tables = ["--database", lake.database, "--root", lake.root]
    main(["load", "mobility", "--by-header", "--landing", str(tmp_path), *tables])
    stored = spark.table(f"{lake.database}.bronze_mobility")
    assert_rows(
        stored.select("location_key", MOBILITY.measures[0]), [("A", 1), ("B", 2)]
    )
    refused = spark.table(f"{lake.database}.quarantine_files")
    assert_rows(refused.select("line_no", "reason"), [(3, "field_count")])


def test_report_command_writes_to_any_sink(spark, small_archive, tmp_path):
    sink = ["--format", "json", "--option", f"path={tmp_path / 'late'}"]
    main(["report", "late_arrival_report", "--archive", small_archive, *sink])
    assert (
        spark.read.json(str(tmp_path / "late")).select("feed").distinct().count() == 4
    )
