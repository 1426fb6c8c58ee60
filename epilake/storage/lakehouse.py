"""A database whose tables are stored under a common root directory."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from epilake.functions.values import quoted
from epilake.operators.constraints import NotNullConstraint
from epilake.session import new_scratch_path
from epilake.storage.files import Folder
from epilake.storage.partitioning import Partitioning, by_column
from epilake.storage.table import MissingTableError, Table


@dataclass(frozen=True)
class Lakehouse:
    """The database that stores the jobs' tables. It is created if it does not exist.

    ``file_format`` and ``keep_replaced`` are passed to every :class:`Table`.
    """

    spark: SparkSession
    database: str
    root: str
    file_format: str = "parquet"
    keep_replaced: bool = True

    def __post_init__(self) -> None:
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION :root"
        )
        self.spark.sql(statement, {"root": Folder(self.spark, self.root).absolute()})

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the shared checkpoint directory."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "lakehouse")
        )

    def table(
        self,
        name: str,
        columns: Mapping[str, str],
        partitioning: Partitioning | None = None,
        path: str | None = None,
        constraints: tuple[NotNullConstraint, ...] = (),
    ) -> Table:
        """Return a handle to a table that may not exist yet. ``path`` overrides its location."""
        return Table(
            spark=self.spark,
            path=path or f"{self.root}/{name}",
            columns=columns,
            partitioning=partitioning,
            name=f"{quoted(self.database)}.{quoted(name)}",
            constraints=constraints,
            file_format=self.file_format,
            keep_replaced=self.keep_replaced,
        )

    def stored_table(self, name: str) -> Table:
        """Load a partitioned table for maintenance, inferring its schema from its files.

        Partition values are kept as strings.
        """
        path = f"{self.root}/{name}"
        partition_column = Folder(self.spark, path).partition_column()
        if partition_column is None:
            raise MissingTableError(f"there is no partitioned table at {path}")
        df = self.spark.read.load(path, self.file_format, mergeSchema=True)
        columns = dict(df.dtypes) | {partition_column: "string"}
        partitioning = by_column(partition_column, "string")
        return Table(
            self.spark, path, columns, partitioning, file_format=self.file_format
        )
