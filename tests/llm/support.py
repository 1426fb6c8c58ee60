"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row_key home count score words label node length offset kept spans a.b".split()
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


# Nulls, empty, blank and very long texts, duplicate rows, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (9004, "?!"),
    (None, None),
    (None, generate_text(9005, 30)),
    (9006, generate_text(9006, 30)),
    (9006, generate_text(9006, 30)),
    (9007, generate_text(9007, 30)),
    (9007, generate_text(9008, 30)),
    (9009, "Größe ÉTÉ İ 中文 😀 \x00 end"),
    (9010, generate_text(9010, 40_000)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def write_table(
    folder: Path, name: str, schema: dict[str, pa.DataType], rows: list[tuple]
) -> str:
    """Write rows to three Parquet files, adding ``CONFLICTING_COLUMNS``. Return the folder path."""
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(rows), pa.string())
        )
    (folder / f"{name}.parquet").mkdir(parents=True)
    for part in range(3):
        row_indices = pa.array(range(part, len(rows), 3), pa.int64())
        pq.write_table(
            table.take(row_indices), folder / f"{name}.parquet" / f"{part}.parquet"
        )
    return str(folder)


def write_documents(folder: Path, rows: list[tuple]) -> str:
    return write_table(
        folder, "documents", {"doc_id": pa.int64(), "text": pa.string()}, rows
    )


def read_stored_rows(folder: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder, f"{name}.parquet")).select(columns)
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql_on_documents(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        table = pq.read_table(Path(folder, "documents.parquet")).select(
            ["doc_id", "text"]
        )
        connection.register("documents", table)
        return connection.sql(query).to_arrow_table()


def assert_no_python_in_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
