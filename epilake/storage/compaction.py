"""Compact the small files that repeated appends leave in a partitioned table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.values import quoted
from epilake.session import materialize
from epilake.storage.merging import recover_interrupted_merge, new_staging, publishing
from epilake.storage.table import Table
from epilake.tuning import table_settings

TARGET_FILE_BYTES = 128 << 20

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


def get_partition_file_stats(table: Table) -> DataFrame:
    """Count the data ``files`` and total ``bytes`` per partition, without opening any file."""
    partitioning = table.partitioning
    schema = f"{_FILE_COLUMNS}, {quoted(partitioning.column)} {partitioning.sql_type}"
    # The binaryFile source rejects the partition column if the table has no partitions.
    source_format = table.file_format if table.is_empty() else "binaryFile"
    with table_settings(table.spark):
        files_df = table.spark.read.load(table.path, source_format, schema)
    aggregations = [F.count("*").alias("files"), F.sum("length").alias("bytes")]
    return files_df.groupBy(partitioning.column).agg(*aggregations)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partitions with too many files for their size and return the row count written.

    Rows are staged first, so an interruption cannot lose or duplicate data. The staged rows then
    overwrite the small files, which are not retained.
    """
    recover_interrupted_merge(table.open())
    partitioning = table.partitioning
    stats_df = get_partition_file_stats(table).withColumn(
        "_files", F.ceil(F.col("bytes") / target_bytes)
    )
    fragmented_df = stats_df.filter("files > _files").select(
        F.col(partitioning.column).alias("_value"), "_files"
    )
    fragmented_df = materialize(fragmented_df, "crowded-partitions")
    partition_values = [
        row[0] for row in fragmented_df.select(F.col("_value").cast("string")).collect()
    ]
    if not partition_values:
        return 0

    df = partitioning.add_to(table.read_partitions(partition_values))
    with new_staging(table) as staging:
        df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(
            staging.path
        )
    repartitioned_df = (
        table.spark.read.parquet(staging.path)
        .join(fragmented_df, F.col(partitioning.column).eqNullSafe(F.col("_value")))
        .repartition(F.col(partitioning.column), F.pmod(F.xxhash64("_row"), "_files"))
    )
    # Disable the table's clustering, which would repartition again with a different target size.
    unclustered_table = replace(table, partitioning=partitioning.unclustered())
    with publishing(staging):
        rows_written = unclustered_table.replace_partitions(repartitioned_df)
    staging.remove()
    return rows_written
