"""Shared helpers for identifying, annotating and filtering documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.session import materialize


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def row_key() -> Column:
    """Hash id and text into a composite key that, unlike the id, is never null or ambiguous."""
    id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    return F.struct(
        id_hash.alias("of_id"), F.xxhash64(text_or_empty()).alias("of_text")
    )


def select_keyed_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``row_key``, a non-null ``text`` and any extra columns."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        row_key().alias("row_key"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def exclude_by_row_key(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join documents against ``rejected_df`` on ``row_key``, preserving all their columns."""
    key_col = temp_column_name()
    keys_df = materialize(
        rejected_df.select(F.col("row_key").alias(key_col)), "rejected"
    )
    return docs_df.join(keys_df, row_key() == F.col(key_col), "left_anti")
