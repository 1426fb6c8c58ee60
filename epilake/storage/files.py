"""File operations for table storage, on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path.

        The catalog would resolve a relative path against its warehouse directory.
        """
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make(self) -> None:
        self._system.mkdirs(self._path)

    def subfolders(self) -> list[Folder]:
        entries = self._system.listStatus(self._path) if self.exists() else []
        paths = [entry.getPath().toString() for entry in entries if entry.isDirectory()]
        return [Folder(self._spark, path) for path in sorted(paths)]

    def partition_column(self) -> str | None:
        """Infer the partition column from ``column=value`` subdirectories, if there are any."""
        entries = self._system.listStatusIterator(self._path) if self.exists() else None
        while entries is not None and entries.hasNext():
            column, separator, _ = entries.next().getPath().getName().partition("=")
            if separator:
                return column
        return None

    def beside(self, suffix: str) -> Folder:
        """Return the hidden sibling directory ``.<name>.<suffix>``."""
        parent, _, name = self.absolute().rpartition("/")
        return Folder(self._spark, f"{parent}/.{name}.{suffix}")

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def hand_over(self, name: str, target: Folder) -> None:
        """Move a subdirectory into ``target``, keeping its name."""
        src_path = self._path.suffix(f"/{name}")
        dst_path = target._path.suffix(f"/{name}")
        if self._system.exists(dst_path) or not self._system.rename(src_path, dst_path):
            raise OSError(f"cannot move {name} from {self.path} to {target.path}")

    def mark(self, marker: str, content: str = "") -> None:
        """Write a marker file with optional ``content`` to the directory."""
        with closing(self._system.create(self._path.suffix(f"/{marker}"))) as file:
            file.write(content.encode())

    def note(self, marker: str) -> str | None:
        """Return the content of a marker file, or None if it does not exist."""
        if not self.holds(marker):
            return None
        with closing(self._system.open(self._path.suffix(f"/{marker}"))) as file:
            return file.readAllBytes().decode()

    def holds(self, name: str) -> bool:
        """Check whether a marker, file or subdirectory with this name exists."""
        return self._system.exists(self._path.suffix(f"/{name}"))


class TempFolder(Folder):
    """A uniquely named directory that its creator can delete. Other folders cannot be deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def unmark(self, marker: str) -> None:
        self._system.delete(self._path.suffix(f"/{marker}"), False)

    def remove(self) -> None:
        self._system.delete(self._path, True)
