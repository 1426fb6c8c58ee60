"""Tests for WARC reading and writing. The pages and the file corruption are synthetic."""

import base64
import gzip
import hashlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from epilake.llm.queries import web_archive_records
from epilake.llm.warc import read_warc, write_warc
from epilake.llm.warc_format import CorruptArchiveError
from epilake.llm.warc_source import WarcReader, WarcWriter
from tests.llm.support import generate_text, read_stored_rows, write_table
from tests.support import assert_rows, create_df

PAGES_SCHEMA = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
SCHEMA = StructType().add("record_id", StringType()).add("payload", BinaryType())
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)

RECORDS = [
    {
        "record_type": "request",
        "record_id": "a",
        "payload": generate_text(1, 30_000).encode(),
    },
    {"record_type": "response", "record_id": "b", "payload": b"kept"},
    {"record_type": None, "record_id": "c", "payload": FAKE_WARC_HEADER.encode()},
]


def write(output_dir, compress=True, commit=True):
    writer = WarcWriter(str(output_dir), 1 << 30, compress)
    commit_message = writer.write(iter([pa.RecordBatch.from_pylist(RECORDS)]))
    if commit:
        writer.commit([commit_message])
    return output_dir / commit_message.paths[0]


def read(path, *filters, verify=False, split_bytes=1 << 30):
    reader = WarcReader(str(path), SCHEMA, split_bytes, verify)
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_query_round_trips_pages(spark, small_archive, tmp_path):
    rows = read_stored_rows(small_archive, "pages", *PAGES_SCHEMA)
    rows += [(5_000 + i, f"http://a.example/{i}", "<p>é</p>") for i in range(120)]
    rows += [
        (6_000, None, None),
        (6_001, "x\r\nWARC-Type: revisit", ""),
        (None, "u", "<p>é</p>"),
    ]
    rows += [(6_002, "u", FAKE_WARC_HEADER)] * 2 + [
        (6, "u", FAKE_WARC_HEADER),
        (6_003, "u", generate_text(1, 200_000)),
    ]
    response_ids = {
        html or "": key for key, _, html in sorted(rows, key=lambda row: row[0] or 0)
    }
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_id = response_ids[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_rows(
        web_archive_records(spark, write_table(tmp_path, "pages", PAGES_SCHEMA, rows)),
        expected,
    )


def test_empty_table(spark, tmp_path):
    assert (
        web_archive_records(
            spark, write_table(tmp_path, "pages", PAGES_SCHEMA, [])
        ).collect()
        == []
    )


def test_pushed_filters_do_not_leak_between_queries(spark, tmp_path):
    rows = [("resource", f"id{n}", bytes([n]) * n) for n in range(100)]
    schema = "record_type string, record_id string, payload binary"
    write_warc(
        create_df(spark, schema, rows).coalesce(1), str(tmp_path), file_bytes=9_000
    )
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2
    records_df = read_warc(spark, str(tmp_path), split_bytes=4_000)
    assert records_df.filter(F.col("record_id") == "id7").count() == 1
    assert_rows(records_df.select("record_type", "record_id", "payload"), rows)
    assert records_df.rdd.getNumPartitions() > 2


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("split_bytes", [997, 1 << 30])
def test_reads_each_record_once_regardless_of_split_size(
    tmp_path, compress, split_bytes
):
    write(tmp_path, compress)
    write(tmp_path, compress, commit=False)
    expected = [(record["record_id"], record["payload"]) for record in RECORDS]
    assert read(tmp_path, verify=True, split_bytes=split_bytes) == expected


def test_filtered_out_payloads_are_not_decoded(tmp_path):
    file = write(tmp_path)
    data = file.read_bytes()
    file.write_bytes(data[:40_000] + b"\xff" * 5_000 + data[45_000:])
    assert read(tmp_path, api.EqualTo(("record_type",), "response")) == [("b", b"kept")]
    with pytest.raises(Exception, match="digest|decompressing|within a record"):
        read(tmp_path, verify=True)


@pytest.mark.parametrize(
    ("test", "expected"),
    [
        (api.Not(api.EqualTo(("record_type",), "request")), "b"),
        (api.IsNull(("record_type",)), "c"),
        (api.In(("record_id",), ("a", "c")), "ac"),
        (api.StringStartsWith(("record_type",), "re"), "ab"),
        (api.LessThanOrEqual(("content_length",), 4), "b"),
    ],
)
def test_pushed_filters_follow_sql_semantics(tmp_path, test, expected):
    write(tmp_path)
    assert "".join(record_id for record_id, _ in read(tmp_path, test)) == expected


def test_unsupported_filters_are_not_pushed_down(tmp_path):
    filters = [api.IsNull(("payload",)), api.Not(api.In(("record_id",), ("a", None)))]
    assert WarcReader(str(tmp_path), SCHEMA, 1, False).pushFilters(filters) == filters


def test_reads_third_party_archives_without_index(tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-record-id: folded\r\n\tid\r\nContent-Type: application/http\r\n"
        b"Content-Length: 23\r\n\r\nHTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record * 2)
    (tmp_path / "members.warc.gz").write_bytes(gzip.compress(record) * 2)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    assert read(tmp_path, split_bytes=10) == [("folded id", b"body")] * 6
    (tmp_path / "plain.warc").write_bytes(record[:-9])
    with pytest.raises(CorruptArchiveError):
        read(tmp_path / "plain.warc")


def test_query_runs_from_worker_thread(spark, small_archive):
    def count_records():
        return web_archive_records(spark, small_archive).count()

    with ThreadPoolExecutor(1) as pool:
        record_count = pool.submit(count_records).result()
    assert record_count == len(read_stored_rows(small_archive, "pages", "page_id"))
