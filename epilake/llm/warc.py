"""Read and write web archives (WARC), and archive pages with payload deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.corpus import text_or_empty, temp_column_name
from epilake.llm.warc_source import COLUMN_TYPES, WarcDataSource
from epilake.operators.skew import lookup_join
from epilake.session import materialize
from epilake.storage.files import Folder

PAGE_ID_FIELD = "WARC-Page-ID"

_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    predicate: Column | str = "true",
    split_bytes: int = 32 << 20,
    verify: bool = False,
) -> DataFrame:
    """Read the records matching ``predicate`` from an archive or all archives under a folder.

    Filters on header columns are evaluated before a payload is read, and payloads are read only if
    requested in ``columns``. ``verify`` checks the payloads that are read against their SHA-1
    digests. A corrupt archive fails the job. Paths are opened by Arrow: local, HDFS, S3 or GCS.
    """
    _register_data_source(spark)
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    reader = spark.read.format("warc").schema(schema)
    records = reader.load(
        Folder(spark, path).absolute(), split_bytes=split_bytes, verify=verify
    )
    # Spark keeps one set of pushed filters per load, so filters from one downstream query would
    # leak into the next. observe() acts as a barrier to predicate pushdown.
    return records.filter(predicate).observe(
        temp_column_name(), F.count("*").alias("records")
    )


def write_warc(
    records: DataFrame, path: str, compress: bool = True, file_bytes: int = 1 << 30
) -> None:
    """Append WARC files to a folder, from records with the :func:`read_warc` schema.

    Null fields are omitted, a null payload is written as empty, and a missing digest is computed.
    """
    spark = records.sparkSession
    _register_data_source(spark)
    projected = records.select(
        *(name for name in COLUMN_TYPES if name in records.columns)
    )
    writer = projected.write.format("warc").mode("append")
    writer.save(
        Folder(spark, path).absolute(), compress=compress, file_bytes=file_bytes
    )


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime | None = None
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    Among pages with identical payloads, the one with the largest id becomes a response record and
    the others become revisit records that refer to it. Null html becomes an empty payload, a null
    url becomes ``about:blank``, and a null id sorts lowest. Rows with the same id and payload are
    written as duplicates of one record. Empty input produces an empty folder.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("about:blank")).alias("target_uri"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    payload_groups = rows.groupBy("content").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("count")
    )
    duplicates = materialize(
        payload_groups.filter(F.col("count") > 1), "repeated-payloads"
    )
    rows = lookup_join(
        rows, duplicates, ["content"], ["page_id"], key_counts=duplicates
    )
    write_warc(
        _build_page_records(rows, captured_at or datetime.now(timezone.utc)), path
    )


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`archive_pages`, verifying every stored payload.

    Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` for
    each record. For a revisit, ``payload_bytes`` and ``refers_to`` are the payload size and page id
    of the referenced response.
    """
    record_type = F.col("record_type")
    page_id = F.col("headers")[PAGE_ID_FIELD.lower()].cast("long").alias("page_id")
    common_cols = ["record_type", "payload_digest"]
    columns = [*common_cols, "headers", "record_id", "payload"]
    responses = read_warc(
        spark, path, columns, record_type == "response", verify=True
    ).select(
        page_id,
        *common_cols,
        "record_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
    )
    responses = materialize(responses, "responses")
    revisits = read_warc(
        spark, path, [*common_cols, "headers", "refers_to"], record_type == "revisit"
    )
    revisits = revisits.select(
        page_id, *common_cols, F.col("refers_to").alias("record_id")
    )
    originals = responses.select(
        "record_id", "payload_bytes", F.col("page_id").alias("refers_to")
    )
    resolved = lookup_join(
        materialize(revisits, "revisits"),
        originals.distinct(),
        ["record_id"],
        ["page_id"],
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _register_data_source(spark: SparkSession) -> None:
    # Spark resolves Python data sources in the thread's active session, and a new thread has none.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _build_page_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    page_id = F.col("page_id")
    response_id = F.col("response_id")
    is_revisit = response_id.isNotNull() & ~response_id.eqNullSafe(page_id)
    header_names = F.lit([PAGE_ID_FIELD, "WARC-Profile"])
    header_values = F.array(
        page_id.cast("string"), F.when(is_revisit, _REVISIT_PROFILE)
    )
    return pages.withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "record_id": _record_id(page_id),
            "refers_to": F.when(is_revisit, _record_id(response_id)),
            "date": F.lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
            "content_type": F.lit("application/http; msgtype=response"),
            "headers": F.map_from_arrays(header_names, header_values),
            "http_head": F.concat(
                F.lit(_HTTP_HEAD), F.octet_length("payload").cast("string")
            ),
        }
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from page id and payload, so a revisit can reference its response."""
    digest = F.md5(F.concat_ws(":", page_id.cast("string"), "content"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", r"<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
