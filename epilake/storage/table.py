"""A table backed by columnar files at a path, optionally registered in the catalog."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from epilake.functions.values import quoted
from epilake.operators.constraints import NotNullConstraint
from epilake.storage.files import Folder
from epilake.storage.partitioning import Partitioning, PartitionValue
from epilake.tuning import table_settings

_SCHEMA_FILE = "_columns.json"
_REPLACED_DIR = ".replaced"


class MissingTableError(FileNotFoundError):
    """Raised when a job requires a table that has not been created yet."""


@dataclass
class Table:
    """A file-backed table that supports one writer at a time. ``columns`` maps names to SQL types.

    The files are the source of truth. The catalog entry exists for readers and is recreated from
    the files when it is missing from a session's catalog.

    With ``keep_replaced``, a merge writes its rows once and archives the replaced partitions under
    ``.replaced/<day>``. Without it, nothing is archived, at the cost of a second write.
    """

    spark: SparkSession
    path: str
    columns: Mapping[str, str]
    partitioning: Partitioning | None = None
    name: str | None = None
    constraints: tuple[NotNullConstraint, ...] = ()
    file_format: str = "parquet"
    keep_replaced: bool = True

    def __post_init__(self) -> None:
        self._check_partitioning(self.columns)

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def is_empty(self) -> bool:
        """Return whether the table is missing or has no rows."""
        if self.partitioning:
            return Folder(self.spark, self.path).partition_column() is None
        return not self.exists() or self.read().isEmpty()

    def create(self) -> Table:
        """Create the table if it does not exist, preserving any existing rows."""
        folder = Folder(self.spark, self.path)
        folder.make()
        stored_partition_column = folder.partition_column()
        if stored_partition_column not in (
            None,
            self.partitioning and self.partitioning.column,
        ):
            raise ValueError(
                f"the table at {self.path} is partitioned by {stored_partition_column}"
            )
        if self.name and not self.spark.catalog.tableExists(self.name):
            self.spark.sql(self._create_statement(), {"path": folder.absolute()})
            self._refresh_catalog()
        return self

    def open(self) -> Table:
        """Open an existing table, or raise ``MissingTableError``."""
        if not self.exists():
            raise MissingTableError(f"there is no table at {self.path}")
        return self.create()

    def current_name(self) -> str:
        """Refresh the catalog to pick up external path-based writes and return the table name."""
        self.open()._refresh_catalog()
        return self.name

    def added_columns(self) -> dict[str, str]:
        """Return the columns persisted by an ``overwrite`` that are not in ``self.columns``."""
        stored_types = json.loads(
            Folder(self.spark, self.path).note(_SCHEMA_FILE) or "{}"
        )
        return {
            name: dtype
            for name, dtype in stored_types.items()
            if name not in self.columns
        }

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._scan([self.path])

    def read_partitions(self, values: Sequence[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing any other directory."""
        root = Folder(self.spark, self.path)
        names = set(map(self.partitioning.folder_name, values))
        return self._scan(
            [f"{self.path}/{name}" for name in sorted(names) if root.holds(name)]
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions that ``df`` would be written to."""
        return self.read_partitions(self.partitioning.values_in(df))

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table's rows, schema and partitions. Return the number of rows written."""
        self._check_partitioning(dict(df.dtypes))
        self.columns = dict(df.dtypes)
        observation = Observation()
        with self._writer(df, observation) as writer:
            writer.mode("overwrite").option("partitionOverwriteMode", "static")
            if self.name:
                writer.saveAsTable(
                    self.name, path=Folder(self.spark, self.path).absolute()
                )
            else:
                writer.save(self.path)
        Folder(self.spark, self.path).mark(_SCHEMA_FILE, json.dumps(self.columns))
        return observation.get["rows"]

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite only the partitions present in ``df``. Return the number of rows written."""
        if self.partitioning is None:
            raise ValueError(f"the table at {self.path} has no partitions")
        return self._write(df, "overwrite")

    def take_partitions(
        self, staging_table: Table, values: Sequence[PartitionValue]
    ) -> None:
        """Idempotently replace the given partitions from a staging table with the same layout."""
        if not self.keep_replaced:
            self.replace_partitions(staging_table.read_partitions(values))
        else:
            self._swap_folders(Folder(self.spark, staging_table.path), values)
        if self.name:
            self._add_to_catalog(values)

    def clear_partition(self, value: PartitionValue) -> None:
        """Truncate a partition, which ``replace_partitions`` cannot do."""
        empty_df = self.read_partitions([]).drop(self.partitioning.column)
        partition_path = f"{self.path}/{self.partitioning.folder_name(value)}"
        empty_df.write.save(partition_path, self.file_format, "overwrite")
        if self.name:
            self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> int:
        """Append rows without checking for duplicates. Return the number of rows written."""
        return self._write(df, "append")

    def _swap_folders(self, staging: Folder, values: Sequence[PartitionValue]) -> None:
        target = Folder(self.spark, self.path)
        backup = Folder(
            self.spark,
            f"{self.path}/{_REPLACED_DIR}/{date.today()}/{secrets.token_hex(16)}",
        )
        backup.make()
        # A partition that is no longer in staging has already been moved to the target.
        for name in filter(staging.holds, map(self.partitioning.folder_name, values)):
            if target.holds(name):
                target.hand_over(name, backup)
            staging.hand_over(name, target)

    def _write(self, df: DataFrame, mode: str) -> int:
        conformed_df = df.selectExpr(
            *(
                f"CAST({quoted(c)} AS {dtype}) AS {quoted(c)}"
                for c, dtype in self.columns.items()
            )
        )
        observation = Observation()
        with self._writer(conformed_df, observation) as writer:
            writer.mode(mode).option("partitionOverwriteMode", "dynamic").save(
                self.path
            )
        if self.name and self.partitioning:
            self._add_to_catalog(json.loads(observation.get["partitions"]))
        else:
            self._refresh_catalog()
        return observation.get["rows"]

    @contextmanager
    def _writer(
        self, df: DataFrame, observation: Observation
    ) -> Iterator[DataFrameWriter]:
        """Yield a writer for the table's layout, observing the row count and partition values."""
        partition_by = []
        metrics = [F.count("*").alias("rows")]
        if self.partitioning:
            df = self.partitioning.arrange(df)
            partition_by = [self.partitioning.column]
            metrics.append(
                self.partitioning.values_where(F.lit(True)).alias("partitions")
            )
        observed_df = df.observe(observation, *metrics)
        writer = observed_df.write.format(self.file_format).partitionBy(*partition_by)
        # With the default attempt ID, a commit would also pick up task output from a killed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        with table_settings(df.sparkSession):
            yield writer

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self._stored_types().items()
        )
        with table_settings(self.spark):
            df = self.spark.read.load(
                paths, self.file_format, schema, basePath=self.path
            )
        return df.select(*map(quoted, self.columns))

    def _stored_types(self) -> dict[str, str]:
        spec = self.partitioning
        return dict(self.columns) | ({spec.column: spec.sql_type} if spec else {})

    def _create_statement(self) -> str:
        column_defs = self._stored_types() | self.added_columns()
        for constraint in self.constraints:
            column_defs[constraint.column] = constraint.declaration(
                column_defs[constraint.column]
            )
        columns = ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in column_defs.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({quoted(self.partitioning.column)})"
            if self.partitioning
            else ""
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) "
            f"USING {self.file_format} {partition_clause} LOCATION :path"
        )

    def _add_to_catalog(self, values: Sequence[PartitionValue]) -> None:
        """Register only the given partitions, so a write never lists the whole table."""
        if values:
            partitions = " ".join(map(self.partitioning.specification, values))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partitions}")

    def _refresh_catalog(self) -> None:
        if self.name and self.partitioning:
            self.spark.catalog.recoverPartitions(self.name)
        elif self.name:
            self.spark.catalog.refreshTable(self.name)

    def _check_partitioning(self, columns: Mapping[str, str]) -> None:
        required = self.partitioning.inputs if self.partitioning else ()
        if missing := [name for name in required if name not in columns]:
            raise ValueError(
                f"the table at {self.path} lacks its partition columns {missing}"
            )
