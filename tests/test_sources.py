"""Tests for reading CSV deliveries and raw landed files. The malformed files are synthetic."""

from datetime import date

import pytest

from epilake.feeds import EPIDEMIOLOGY, MOBILITY
from epilake.operators.versions import get_current_snapshot
from epilake.sources.archive import read_landed_files
from epilake.sources.deliveries import Deliveries, Landing
from epilake.sources.landed_files import parse_data_lines
from tests.archives import write_delivery_file
from tests.support import assert_rows, assert_same_table, settings

DAY = date(2021, 1, 5)


@pytest.mark.parametrize("multi_line", [False, True])
def test_keys_are_read_verbatim(spark, tmp_path, multi_line):
    keys = [
        "NA",
        "null",
        " A ",
        'a,"b"',
        "a\\",
        "É_ü",
        *(["a\nb"] if multi_line else []),
    ]
    write_delivery_file(
        tmp_path,
        MOBILITY,
        3,
        *({"date": DAY, "location_key": key} for key in [*keys, ""]),
    )
    lines_df = Landing(str(tmp_path), multi_line=multi_line).read(spark, MOBILITY)
    expected = [(3, DAY, key) for key in [*keys, None]]
    assert_rows(lines_df.select("delivery", "date", "location_key"), expected)


def test_line_with_wrong_field_count_has_null_key(spark, tmp_path):
    path = write_delivery_file(
        tmp_path, MOBILITY, 0, {"date": DAY, "location_key": "whole"}
    )
    with path.open("a") as file:
        file.write("2021-01-05,long,1,2,3,4,5,6,7\n2021-01-05,cut,1")
    lines_df = Landing(str(tmp_path)).read(spark, MOBILITY)
    assert_rows(lines_df.select("location_key"), [("whole",), (None,), (None,)])


def test_scan_fails_on_reordered_header(spark, tmp_path):
    path = write_delivery_file(
        tmp_path, MOBILITY, 0, {"date": DAY, "location_key": "A"}
    )
    path.write_text(path.read_text().replace("date,location_key", "location_key,date"))
    with pytest.raises(Exception, match="CSV header does not conform"):
        Landing(str(tmp_path)).read(spark, MOBILITY).collect()


def test_deliveries_outside_range_are_not_read(spark, tmp_path):
    write_delivery_file(tmp_path, MOBILITY, 0).write_text("not,a,header\n1,2,3\n")
    write_delivery_file(tmp_path, MOBILITY, 1, {"date": DAY, "location_key": "A"})
    assert (
        len(Landing(str(tmp_path)).read(spark, MOBILITY, Deliveries(first=1)).collect())
        == 1
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    records = [
        {"date": DAY, "location_key": "A", "new_confirmed": n} for n in range(2_000)
    ]
    write_delivery_file(tmp_path, EPIDEMIOLOGY, 0, *records)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, small_split_conf):
        lines_df = Landing(str(tmp_path)).read(spark, EPIDEMIOLOGY)
        assert spark.read.text(lines_df.inputFiles()).rdd.getNumPartitions() > 10
        split_line_ids = lines_df.select("new_confirmed", "line_id").toArrow()
        ordered_values = [
            int(row.new_confirmed) for row in lines_df.orderBy("line_id").collect()
        ]
        assert ordered_values == list(range(2_000))
        assert_rows(
            get_current_snapshot(lines_df, EPIDEMIOLOGY, ["new_confirmed"]),
            [("A", DAY, 1_999)],
        )
    write_delivery_file(tmp_path, EPIDEMIOLOGY, 1, *records)
    reread_df = Landing(str(tmp_path)).read(spark, EPIDEMIOLOGY).filter("delivery = 0")
    assert_same_table(reread_df.select("new_confirmed", "line_id"), split_line_ids)


def test_since_filters_earlier_dates_and_keeps_null_dates(spark, tmp_path):
    days = ["2021-01-04", DAY, "soon"]
    write_delivery_file(
        tmp_path, MOBILITY, 0, *({"date": day, "location_key": "A"} for day in days)
    )
    landing_zone = Landing(str(tmp_path), since=DAY)
    for lines_df in (
        landing_zone.read(spark, MOBILITY),
        landing_zone.read_by_header(spark, MOBILITY),
    ):
        assert_rows(lines_df.select("date"), [(DAY,), (None,)])


def test_parsed_lines_are_independent_of_block_size(spark, awkward_archive):
    files_df = read_landed_files(spark, awkward_archive)
    large_blocks_df, small_blocks_df = (
        parse_data_lines(files_df, lines_per_block=size) for size in (99, 2)
    )
    assert_same_table(
        small_blocks_df.drop("header", "fields"),
        large_blocks_df.drop("header", "fields"),
    )
