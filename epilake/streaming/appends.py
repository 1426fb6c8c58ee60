"""Exactly-once streaming appends of file lines, distinct reports and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epilake.feeds import HOSPITALIZATIONS, Feed
from epilake.operators.cleaning import clean_lines
from epilake.operators.skew import lookup_join
from epilake.plans.file_loads import quarantine_defects
from epilake.session import cached
from epilake.sources.landed_files import parse_and_validate_lines, cast_valid_lines
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import append_new
from epilake.storage.partitioning import BY_BATCH, BY_MONTH, by_column
from epilake.storage.table import Table
from epilake.streaming.runner import start

_PATIENTS = "current_hospitalized_patients"


def file_lines_table(lake: Lakehouse, feed: Feed) -> Table:
    """Return the table of valid lines from a feed's landed files, typed but not merged."""
    columns = {
        "file_id": "bigint",
        "line_no": "int",
        **feed.column_types,
        "batch": "string",
    }
    return lake.table(f"{feed.name}_file_lines", columns, BY_BATCH)


def ingest_files(
    lake: Lakehouse, feed: Feed, files_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines from a feed's files as they land, and quarantine invalid data.

    A ledger tracks which batch loaded each file, so redelivered files are skipped. A batch reads
    only the ledger partitions for its own deliveries. A retried batch ignores its own ledger
    entries and overwrites its previous output.
    """
    ledger_columns = {"file_id": "bigint", "batch": "string", "delivery": "int"}
    ledger = lake.table(
        f"{feed.name}_files", ledger_columns, by_column("delivery", "int")
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        loaded_df = (
            ledger.create()
            .read_partitions_of(batch_df)
            .filter(F.col("batch") != batch_label)
        )
        new_files_df = batch_df.dropDuplicates(["file_id"]).join(
            loaded_df, "file_id", "left_anti"
        )
        with cached(parse_and_validate_lines(new_files_df)) as parsed_df:
            valid_df = cast_valid_lines(parsed_df, feed).withColumn(
                "batch", F.lit(batch_label)
            )
            file_lines_table(lake, feed).create().replace_partitions(valid_df)
            quarantine_defects(lake, parsed_df, batch_label)
            entries_df = parsed_df.select("file_id", "delivery").distinct()
            ledger.append(entries_df.withColumn("batch", F.lit(batch_label)))

    feed_files_df = files_df.filter(F.col("feed") == feed.name)
    return start(lake, f"{feed.name}_files", feed_files_df, process_batch, interval)


def distinct_reports_table(lake: Lakehouse, feed: Feed) -> Table:
    """Return the table of a dated feed's distinct reports for each location and date."""
    return lake.table(f"{feed.name}_reports", feed.column_types, BY_MONTH)


def deduplicate_reports(
    lake: Lakehouse, feed: Feed, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct report once, no matter how late its duplicates arrive."""
    table = distinct_reports_table(lake, feed)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_new(table, batch_df, identity=list(table.columns))

    return start(
        lake,
        f"{feed.name}_reports",
        clean_lines(lines_df, feed, keep=()),
        process_batch,
        interval,
    )


def bed_alerts_table(lake: Lakehouse) -> Table:
    """Return the table of hospital reports that triggered an alert, with their bed occupancy."""
    columns = {"line_id": "bigint", **HOSPITALIZATIONS.key_types, _PATIENTS: "bigint"}
    return lake.table("bed_alerts", columns | {"occupancy": "double"}, BY_MONTH)


def raise_bed_alerts(
    lake: Lakehouse,
    lines_df: DataFrame,
    demographics_df: DataFrame,
    health_df: DataFrame,
    interval: str | None = None,
    threshold_pct: float = 10,
) -> StreamingQuery:
    """Alert once for each hospital report whose bed occupancy is at least ``threshold_pct``.

    ``demographics_df`` and ``health_df`` are static DataFrames with one row per location.
    """
    capacity_df = (
        demographics_df.filter("population > 0")
        .join(health_df.filter("hospital_beds_per_1000 > 0"), "location_key")
        .selectExpr(
            "location_key", "population * hospital_beds_per_1000 AS beds_times_1000"
        )
    )
    patients = F.col(_PATIENTS).cast("double")
    beds_times_1000 = F.col("beds_times_1000")

    def process_batch(batch_df: DataFrame, _: str) -> None:
        counts_df = batch_df.groupBy("location_key").count()
        alerts_df = (
            lookup_join(
                batch_df.distinct(),
                capacity_df,
                ["location_key"],
                ["line_id"],
                "inner",
                counts_df,
            )
            .filter(patients * (100_000 / threshold_pct) >= beds_times_1000)
            .withColumn("occupancy", patients * 1000 / beds_times_1000)
        )
        with cached(alerts_df):
            append_new(bed_alerts_table(lake), alerts_df, identity=["line_id"])

    reports_df = clean_lines(lines_df, HOSPITALIZATIONS, [_PATIENTS], keep=["line_id"])
    return start(
        lake, "bed_alerts", reports_df.filter(patients > 0), process_batch, interval
    )
