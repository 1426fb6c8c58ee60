"""Spark settings for wide, finely partitioned tables, applied only during reads and writes."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class _SettingsScope:
    """A session's count of active ``table_settings`` contexts and the config keys they set."""

    blocks: int = 0
    keys: list[str] = field(default_factory=list)


_lock = threading.Lock()
_scopes: dict[SparkSession, _SettingsScope] = {}


def _get_default_settings(spark: SparkSession) -> dict[str, str]:
    parallelism = str(spark.sparkContext.defaultParallelism)
    return {
        # Opening a small file costs more than writing it, so use all cores even for small inputs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        # Use one file listing task per core instead of one per partition directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
        # The JVM does not JIT-compile larger methods, and thirty columns can exceed this limit.
        "spark.sql.codegen.hugeMethodLimit": "8000",
        # Without this, AQE cannot coalesce the shuffle partitions of a small cached batch.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }


def create_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the current config, tuned for streaming many small files.

    A stream lists and plans its files between batches, outside any ``table_settings`` context. By
    default, Spark uses one listing task per file and one read task per 32 files.
    """
    return create_session_with_defaults(
        spark, {"spark.sql.files.openCostInBytes": "64k"}
    )


def create_session_with_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session where user config overrides ``settings``, which override table defaults."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (
        _get_default_settings(spark) | settings | spark.conf.getAll
    ).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


@contextmanager
def table_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the tuning settings the user has not set. They never affect results.

    Contexts may overlap across threads; the last one to exit restores the session config.
    """
    with _lock:
        scope = _scopes.setdefault(spark, _SettingsScope())
        scope.blocks += 1
        for key, value in _get_default_settings(spark).items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                scope.keys.append(key)
    try:
        yield
    finally:
        with _lock:
            scope.blocks -= 1
            if not scope.blocks:
                for key in _scopes.pop(spark).keys:
                    spark.conf.unset(key)
