import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Catalog, DataFrameWriter
from pyspark.sql import functions as F

from epilake.feeds import HOSPITALIZATIONS
from epilake.operators.merge import MergeRule
from epilake.plans.declared_tables import append_valid_lines, declared_table
from epilake.storage.compaction import compact, get_partition_file_stats
from epilake.storage.files import Folder
from epilake.storage.lakehouse import Lakehouse
from epilake.storage.merging import (
    AmbiguousMatchError,
    append_new,
    load_or_merge,
    merge_into,
)
from epilake.storage.partitioning import (
    BY_DATE,
    BY_LOCATION,
    BY_LOCATION_BUCKET,
    BY_MONTH,
    Partitioning,
)
from epilake.storage.table import MissingTableError, Table
from tests.support import assert_rows, create_df, settings

COLUMNS = {"location_key": "string", "date": "date", "n": "int"}
RULE = MergeRule(("location_key", "date"))
JAN = date(2021, 1, 5)
FEB = date(2021, 2, 5)
MAR = date(2021, 3, 5)
STORED_ROWS = [("A", JAN, 1), ("A", FEB, 2), ("B", FEB, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(
        spark, "location_key string, date date, n int", values
    )


@pytest.fixture
def table(lake, rows):
    panel_table = lake.table("panel", COLUMNS, BY_DATE)
    assert load_or_merge(panel_table, rows(*STORED_ROWS), RULE).mode == "full"
    return panel_table


def list_data_files(table, pattern="*=*"):
    return set(Path(table.path).glob(f"{pattern}/*.parquet"))


def test_merge_rewrites_only_changed_partitions(spark, table, rows):
    jan_files = list_data_files(table, f"date={JAN}")
    feb_files = list_data_files(table, f"date={FEB}")
    result = load_or_merge(
        table, rows(("A", JAN, 1), ("A", FEB, 9), ("A", MAR, 4)), RULE
    )
    assert (result.mode, result.inserted, result.changed, result.same) == (
        "merge",
        1,
        1,
        1,
    )
    assert jan_files <= list_data_files(table) and not feb_files & list_data_files(
        table
    )
    expected = [("A", JAN, 1), ("A", FEB, 9), ("B", FEB, 3), ("A", MAR, 4)]
    assert_rows(spark.table(table.name).select(*COLUMNS), expected)
    assert not any(Path(table.path, ".merges").iterdir())


def test_merge_prunes_partitions_not_in_batch(table, rows):
    for path in list_data_files(table, f"date={JAN}"):
        path.write_text("made-up damage that any read would trip over")
    assert merge_into(table, rows(("A", FEB, 9)), RULE).changed == 1


def test_explicit_keys_select_partitions_and_must_cover_batch(table, rows):
    batch_df = rows(("A", FEB, 9))
    jan_files = list_data_files(table, f"date={JAN}")
    with pytest.raises(ValueError, match="changed between two reads"):
        merge_into(table, batch_df, RULE, keys=rows(STORED_ROWS[0]))
    assert_rows(table.read(), STORED_ROWS)
    assert load_or_merge(table, batch_df, RULE, keys=rows(*STORED_ROWS)).changed == 1
    assert jan_files <= list_data_files(table)
    assert_rows(table.read(), [("A", JAN, 1), ("A", FEB, 9), ("B", FEB, 3)])


def test_merging_empty_batch_is_noop(table, rows):
    files_before = list_data_files(table)
    result = merge_into(table, rows(), RULE)
    assert (result.inserted, result.updated, list_data_files(table)) == (
        0,
        0,
        files_before,
    )


def test_ambiguous_merge_reports_key_and_leaves_table_unchanged(table, rows):
    files_before = list_data_files(table)
    with pytest.raises(AmbiguousMatchError, match='"location_key":"B"'):
        merge_into(table, rows(("A", MAR, 0), ("B", FEB, 7), ("B", FEB, 8)), RULE)
    assert list_data_files(table) == files_before
    assert_rows(table.read(), STORED_ROWS)


def test_null_partition_rewrite_preserves_existing_rows(table, rows):
    for n in (5, 6):
        merge_into(table, rows(("A", None, n)), RULE)
    assert_rows(table.read(), [*STORED_ROWS, ("A", None, 5), ("A", None, 6)])


@pytest.mark.parametrize("keep_replaced", [True, False])
def test_merge_recovers_partitions_lost_in_interrupted_commit(
    table, rows, monkeypatch, keep_replaced
):
    table = replace(table, keep_replaced=keep_replaced)

    def interrupt_between_delete_and_rename(self, *_):
        for day in (JAN, FEB):
            shutil.rmtree(Path(self.path, f"date={day}"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "take_partitions", interrupt_between_delete_and_rename)
        merge_into(table, rows(("A", JAN, 8), ("A", FEB, 9)), RULE)
    assert table.is_empty()

    load_or_merge(table, rows(("A", FEB, 10)), RULE)
    load_or_merge(table, rows(("C", MAR, 0)), RULE)
    assert_rows(
        table.read(), [("A", JAN, 8), ("A", FEB, 10), ("B", FEB, 3), ("C", MAR, 0)]
    )


@pytest.mark.parametrize("moves", range(3))
def test_merge_recovers_from_interruption_between_partition_moves(
    spark, table, rows, monkeypatch, moves
):
    original_move = Folder.hand_over
    completed_moves = []

    def move_or_interrupt(*args):
        if len(completed_moves) == moves:
            raise KeyboardInterrupt
        completed_moves.append(original_move(*args))

    assert spark.table(table.name).count() == len(STORED_ROWS)
    batch_df = rows(("A", JAN, None), ("A", FEB, 9), ("A", MAR, 4))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "hand_over", move_or_interrupt)
        merge_into(table, batch_df, replace(RULE, delete_when="incoming.n IS NULL"))
    load_or_merge(table, rows(), RULE)
    for stored_df in (table.read(), spark.table(table.name).select(*COLUMNS)):
        assert_rows(stored_df, [("A", FEB, 9), ("B", FEB, 3), ("A", MAR, 4)])


def test_merge_writes_once_and_retains_replaced_partitions(
    spark, table, rows, monkeypatch
):
    original_save, writes = DataFrameWriter.save, []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda *args: writes.append(original_save(*args))
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_: pytest.fail("a second write")
    )
    merge_into(table, rows(("A", JAN, 1), ("A", FEB, 9)), RULE)
    assert len(writes) == 1
    (backup_path,) = Path(table.path).glob(".replaced/*/*")
    assert_rows(spark.read.parquet(str(backup_path)).select(*COLUMNS), STORED_ROWS[1:])


def test_merge_with_keep_actions_stages_only_changed_partitions(
    table, rows, monkeypatch
):
    original_append = Table.append
    staged_row_counts = []
    monkeypatch.setattr(
        Table, "append", lambda *args: staged_row_counts.append(original_append(*args))
    )
    for expected in ((1, 1), (0, 2)):
        result = merge_into(
            table, rows(("A", JAN, 1), ("A", FEB, 9)), RULE, keep_actions=True
        )
        assert (result.changed, result.same) == expected
        assert result.actions.count() == len(STORED_ROWS)
    assert staged_row_counts == [2]
    assert_rows(table.read(), [("A", JAN, 1), ("A", FEB, 9), ("B", FEB, 3)])


def test_replaced_partitions_are_deleted_when_keep_replaced_is_false(spark, lake, rows):
    table = replace(lake, keep_replaced=False).table("panel", COLUMNS, BY_DATE)
    for batch in (STORED_ROWS, [("A", FEB, 9), ("A", None, 4)]):
        load_or_merge(table, rows(*batch), RULE)
    expected = [("A", JAN, 1), ("A", FEB, 9), ("B", FEB, 3), ("A", None, 4)]
    assert_rows(spark.table(table.name).select(*COLUMNS), expected)
    assert set(Path(table.path).rglob("*.parquet")) == list_data_files(table)


def test_append_does_not_commit_temporary_files_from_killed_write(table, rows):
    stale_task_dir = Path(
        table.path, "_temporary", "0", "task_202101050000_0000_m_000000", f"date={JAN}"
    )
    shutil.copytree(Path(table.path, f"date={JAN}"), stale_task_dir)
    table.append(rows(("A", MAR, 4)))
    assert_rows(table.read(), [*STORED_ROWS, ("A", MAR, 4)])


def test_merge_rejects_nondeterministic_batch_without_data_loss(
    table, rows, monkeypatch
):
    initial_partition_values = BY_DATE.values_in(rows(("C", JAN, 0)))
    monkeypatch.setattr(Partitioning, "values_in", lambda *_: initial_partition_values)
    with pytest.raises(ValueError, match="changed between two reads"):
        merge_into(table, rows(("C", FEB, 0)), RULE)
    assert_rows(table.read(), STORED_ROWS)


@pytest.mark.parametrize("layout", [BY_MONTH, BY_LOCATION, BY_LOCATION_BUCKET])
def test_edge_case_keys_round_trip_in_each_partition_layout(spark, lake, rows, layout):
    keys = [
        "NA",
        "007",
        " A",
        "a/b=c%",
        "É_ü",
        "null",
        "it's \\${x}",
        "[a]*{b,c}?",
        "😀\n#",
    ]
    table = lake.table("panel", COLUMNS, layout)
    load_or_merge(table, rows(*[(key, JAN, 1) for key in keys]), RULE)
    load_or_merge(table, rows(*[(key, JAN, 2) for key in keys[1:]]), RULE)
    expected = [(key, JAN, 1 if key == "NA" else 2) for key in keys]
    assert_rows(table.read(), expected)
    assert_rows(spark.table(table.name).select(*COLUMNS), expected)


def test_merge_skips_unaffected_partitions_when_batch_spans_many_partitions(
    spark, table, rows
):
    files_before = list_data_files(table, f"date={JAN}")
    for path in files_before:
        path.write_text("made-up damage that any read would trip over")
    later_dates_df = (
        spark.range(12_000)
        .select(F.date_add(F.lit(FEB), F.col("id").cast("int")))
        .toDF("date")
    )
    batch_df = later_dates_df.withColumns({"location_key": F.lit("A"), "n": F.lit(0)})
    assert merge_into(table, batch_df, replace(RULE, delete_when="true")).deleted == 1
    assert list_data_files(table, f"date={JAN}") == files_before


def test_merge_lists_only_affected_partitions(spark, table, rows, monkeypatch):
    # Partition discovery would fail on this deliberately malformed directory.
    invalid_partition_dir = Path(table.path, "date=2020-01-01", "depth=2")
    shutil.copytree(Path(table.path, f"date={JAN}"), invalid_partition_dir)
    monkeypatch.setattr(
        Catalog, "recoverPartitions", lambda *_: pytest.fail("listed the table")
    )
    load_or_merge(table, rows(("A", FEB, 9), ("A", MAR, 4), ("A", None, 5)), RULE)
    expected = [
        ("A", JAN, 1),
        ("A", FEB, 9),
        ("B", FEB, 3),
        ("A", MAR, 4),
        ("A", None, 5),
    ]
    assert_rows(spark.table(table.name).select(*COLUMNS), expected)


def test_deleting_last_row_empties_partition(spark, table, rows):
    batch_df = rows(("A", JAN, None), ("B", FEB, None), ("A", FEB, 7), ("Z", MAR, None))
    result = merge_into(
        table, batch_df, replace(RULE, delete_when="incoming.n IS NULL")
    )
    assert (result.inserted, result.changed, result.deleted) == (0, 1, 2)
    for stored_df in (table.read(), spark.table(table.name).select(*COLUMNS)):
        assert_rows(stored_df, [("A", FEB, 7)])


def test_compaction_rewrites_only_fragmented_partitions(lake, table, rows):
    appended_rows = [("A", FEB, 2), (None, None, None)]
    for _ in range(3):
        table.append(rows(*appended_rows))
    jan_files = list_data_files(table, f"date={JAN}")
    assert compact(lake.stored_table("panel")) == 8
    assert_rows(
        get_partition_file_stats(table).drop("bytes"), [(JAN, 1), (FEB, 1), (None, 1)]
    )
    assert_rows(table.read(), STORED_ROWS + appended_rows * 3)
    assert jan_files <= list_data_files(table) and not any(
        Path(table.path, ".merges").iterdir()
    )
    assert compact(table) == 0


def test_interrupted_compaction_recovers_without_data_loss_or_duplication(
    table, rows, monkeypatch
):
    def interrupt_between_delete_and_rename(self, _):
        shutil.rmtree(Path(self.path, f"date={FEB}"))
        raise KeyboardInterrupt

    table.append(rows(*STORED_ROWS))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace_partitions", interrupt_between_delete_and_rename)
        compact(table)
    compact(table)
    assert_rows(table.read(), STORED_ROWS * 2)
    assert len(list_data_files(table)) == 2


def test_table_supports_orc_format(lake, rows):
    table = replace(lake, file_format="orc").table("panel", COLUMNS, BY_DATE)
    for n in (1, 2):
        load_or_merge(table, rows(("A", JAN, n)), RULE)
    assert_rows(lake.spark.read.orc(table.path), [("A", 2, JAN)])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(spark, table, rows, mode):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        table.replace_partitions(rows(("C", FEB, 0)))
        assert_rows(table.read(), [("A", JAN, 1), ("C", FEB, 0)])
        assert table.overwrite(rows(("D", MAR, 1)).withColumn("added", F.lit("x"))) == 1
    for stored_df in (spark.table(table.name), spark.read.parquet(table.path)):
        assert_rows(stored_df, [("D", 1, "x", MAR)])


def test_empty_catalog_is_rebuilt_from_data_files(spark, lake, table):
    new_lake = Lakehouse(spark, f"{lake.database}_again", lake.root)
    reopened_table = new_lake.table("panel", COLUMNS, BY_DATE).open()
    assert_rows(spark.table(reopened_table.name).select(*COLUMNS), STORED_ROWS)


def test_invalid_partition_layouts_are_rejected(lake, table, rows):
    with pytest.raises(ValueError, match="lacks its partition columns"):
        lake.table("undated", {"location_key": "string"}, BY_DATE)
    with pytest.raises(ValueError, match="is partitioned by date"):
        merge_into(lake.table("panel", COLUMNS, BY_MONTH), rows(), RULE)
    with pytest.raises(ValueError, match="not partitioned by its keys"):
        merge_into(table, rows(), MergeRule(("location_key",)))


def test_merging_into_a_missing_table_fails(lake, rows):
    with pytest.raises(MissingTableError):
        merge_into(lake.table("panel", COLUMNS, BY_DATE), rows(), RULE)


def test_append_new_deduplicates_and_is_idempotent(table, rows):
    batch_df = rows(("A", JAN, 1), ("A", JAN, None), ("A", JAN, None))
    assert [append_new(table, batch_df, list(COLUMNS)) for _ in range(2)] == [1, 0]
    assert_rows(table.read(), [*STORED_ROWS, ("A", JAN, None)])


def test_declared_table_preserves_existing_rows_and_appends_only_valid_lines(
    spark, lake
):
    records = [(1, "A", JAN), (2, "", None), (3, "ten chars  ", JAN)]
    lines_df = create_df(
        spark, "line_id bigint, location_key string, date date", records
    ).withColumns(dict.fromkeys(HOSPITALIZATIONS.measures, F.lit(0)))
    for _ in range(2):
        rejected_df = append_valid_lines(
            declared_table(lake, HOSPITALIZATIONS), lines_df
        )
    assert_rows(rejected_df.select("location_key"), [("ten chars  ",)])
    stored_df = spark.table(declared_table(lake, HOSPITALIZATIONS).name)
    expected = [("A", JAN, "accepted"), ("NA", date(1900, 9, 9), "defaulted")]
    assert_rows(stored_df.select("location_key", "date", "outcome"), expected * 2)
