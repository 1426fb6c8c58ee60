"""Crash-safe table merges that rewrite only the changed partitions.

A merge reads the partitions touched by its batch and writes the merged rows, with the table's
partitioning, to a hidden staging directory inside the table. Only then are the changed partitions
swapped in. An interruption before staging completes leaves the table unchanged. After a later
interruption, every new partition is either staged or published, and the next merge publishes the
remaining ones before doing anything else.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from epilake.functions.values import quoted
from epilake.operators.merge import (
    ACTION,
    AMBIGUOUS_MATCH,
    CHANGED,
    DELETED,
    INSERTED,
    UNCHANGED,
    MergeRule,
    DuplicatePolicy,
    merge,
)
from epilake.session import materialize
from epilake.storage.files import Folder, TempFolder
from epilake.storage.partitioning import PartitionValue
from epilake.storage.table import Table
from epilake.tuning import table_settings

_STAGING_DIR = ".merges"
_PLAN = "_PLAN"
_PENDING = "_PENDING"
_RECOVERED = "_RECOVERED"

_CHANGE_ACTIONS = (INSERTED, CHANGED, DELETED)


class AmbiguousMatchError(ValueError):
    """Raised when multiple source rows match one target row. The table is left unchanged."""


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. ``mode`` is full or merge; ``actions`` is set only on request."""

    mode: str
    inserted: int
    changed: int = 0
    same: int = 0
    deleted: int = 0
    actions: DataFrame | None = None

    @property
    def updated(self) -> int:
        """The number of matched rows, whether or not they changed."""
        return self.changed + self.same

    def figures(self) -> dict[str, str | int]:
        """Return the load metrics, keyed by run log column."""
        return {
            "load_mode": self.mode,
            "inserted": self.inserted,
            "updated": self.updated,
        }


def load_or_merge(
    table: Table,
    batch_df: DataFrame,
    rule: MergeRule,
    duplicate_policy: DuplicatePolicy = DuplicatePolicy.FAIL,
    keep_actions: bool = False,
    keys: DataFrame | None = None,
) -> LoadResult:
    """Run a full load if the table is missing or empty; otherwise merge the batch."""
    recover_interrupted_merge(table)
    if table.is_empty():
        if rule.has_expressions:
            batch_df = merge(
                table.create().read().limit(0), batch_df, rule, DuplicatePolicy.ABSENT
            )
        return LoadResult("full", inserted=table.create().append(batch_df))
    return merge_into(table, batch_df, rule, duplicate_policy, keep_actions, keys)


def merge_into(
    table: Table,
    batch_df: DataFrame,
    rule: MergeRule,
    duplicate_policy: DuplicatePolicy = DuplicatePolicy.FAIL,
    keep_actions: bool = False,
    keys: DataFrame | None = None,
) -> LoadResult:
    """Merge a batch into an existing table. Columns added by a reload keep their values.

    ``keep_actions`` also materializes and returns all rows of the touched partitions, each with
    its ``row_action``. If given, ``keys`` must include every key in the batch. It is used to find
    the touched partitions, so that an expensive batch is computed only once.
    """
    if not table.partitioning or not set(table.partitioning.inputs) <= set(rule.keys):
        raise ValueError(
            f"the table at {table.path} is not partitioned by its keys {rule.keys}"
        )
    recover_interrupted_merge(table.open())
    rule, table = rule.limited_to(tuple(table.columns)), _with_added_columns(table)

    touched_partitions = table.partitioning.values_in(
        batch_df if keys is None else keys
    )
    merged = table.partitioning.add_to(
        merge(
            table.read_partitions(touched_partitions), batch_df, rule, duplicate_policy
        )
    )
    with new_staging(
        table
    ) as staging, _translate_ambiguous_match_error(), table_settings(table.spark):
        if keep_actions:
            merged = materialize(merged, "row-actions")
        stage_fn = _stage_changed_partitions if keep_actions else _stage_partitions
        counts, changed_partitions = stage_fn(
            table, merged, touched_partitions, staging
        )

    if changed_partitions:
        has_rows = {
            v: staging.holds(table.partitioning.folder_name(v))
            for v in sorted(changed_partitions)
        }
        staging.mark(_PLAN, json.dumps(has_rows))
        with publishing(staging):
            _publish_staged(table, staging)
    staging.remove()
    return LoadResult("merge", **counts, actions=merged if keep_actions else None)


@contextmanager
def new_staging(table: Table) -> Iterator[TempFolder]:
    """Yield a staging directory for replacement partitions, removing it if the block fails."""
    staging = TempFolder(table.spark, f"{table.path}/{_STAGING_DIR}")
    try:
        yield staging
    except Exception:
        staging.remove()
        raise


@contextmanager
def publishing(staging: TempFolder) -> Iterator[None]:
    """Mark ``staging`` as pending until the block completes.

    If the block is interrupted, :func:`recover_interrupted_merge` finishes publishing.
    """
    staging.mark(_PENDING)
    yield
    staging.unmark(_PENDING)


def append_new(table: Table, df: DataFrame, identity: Sequence[str]) -> int:
    """Deduplicate on ``identity`` and append rows not yet in the table, using null-safe equality.

    Rows with the same ``identity`` must belong to the same partition. The anti join against the
    table makes this idempotent: retrying a complete or interrupted append adds only missing rows.
    """
    existing_df = (
        table.create().read_partitions_of(df).select(*identity).alias("stored")
    )
    join_condition = " AND ".join(
        f"sent.{quoted(name)} <=> stored.{quoted(name)}" for name in identity
    )
    incoming_df = df.dropDuplicates(list(identity)).alias("sent")
    return table.append(
        incoming_df.join(existing_df, F.expr(join_condition), "left_anti")
    )


def recover_interrupted_merge(table: Table) -> None:
    """Publish the staged rows of a merge that was interrupted while replacing partitions."""
    for staging in Folder(table.spark, f"{table.path}/{_STAGING_DIR}").subfolders():
        if staging.holds(_PENDING) and not staging.holds(_RECOVERED):
            _publish_staged(_with_added_columns(table.open()), staging)
            staging.mark(_RECOVERED)


def _with_added_columns(table: Table) -> Table:
    return replace(table, columns={**table.columns, **table.added_columns()})


def _staged_table(table: Table, staging: Folder) -> Table:
    partitioning = table.partitioning.unclustered()
    return replace(table, path=staging.path, name=None, partitioning=partitioning)


@contextmanager
def _translate_ambiguous_match_error() -> Iterator[None]:
    try:
        yield
    except Exception as error:
        if match := re.search(rf"{AMBIGUOUS_MATCH} {{.*}}", str(error)):
            raise AmbiguousMatchError(match.group()) from error
        raise


def _stage_partitions(
    table: Table, merged: DataFrame, named: Sequence[PartitionValue], staging: Folder
) -> tuple[dict[str, int], list[PartitionValue]]:
    """Stage the ``named`` partitions. Return row counts per action and the changed partitions."""
    partitioning = table.partitioning
    action = F.col(ACTION)
    observation = Observation()
    # Observe after the shuffle so each row counts once even if the executor that merged it is lost.
    observed_df = partitioning.cluster(merged).observe(
        observation,
        F.count_if(~partitioning.among(named).eqNullSafe(True)).alias("strays"),
        partitioning.values_where(action.isin(*_CHANGE_ACTIONS)).alias("differing"),
        *(
            F.count_if(action == name).alias(name)
            for name in (*_CHANGE_ACTIONS, UNCHANGED)
        ),
    )
    _staged_table(table, staging).append(observed_df.filter(action != DELETED))
    counts = dict(observation.get)
    # Publishing a partition whose existing rows were not read would lose those rows.
    if counts.pop("strays"):
        raise ValueError(
            "the batch changed between two reads; store it before merging it"
        )
    changed_partitions = json.loads(counts.pop("differing"))
    return counts, changed_partitions


def _stage_changed_partitions(
    table: Table, merged: DataFrame, named: Sequence[PartitionValue], staging: Folder
) -> tuple[dict[str, int], list[PartitionValue]]:
    """Run :func:`_stage_partitions` on only the changed partitions of a materialized merge."""
    partitioning = table.partitioning
    action = F.col(ACTION)
    counts = dict.fromkeys(_CHANGE_ACTIONS, 0)
    changed_partitions = []
    if values := partitioning.values_in(merged.filter(action.isin(*_CHANGE_ACTIONS))):
        counts, changed_partitions = _stage_partitions(
            table, merged.filter(partitioning.among(values)), named, staging
        )
    return (
        counts | {UNCHANGED: merged.filter(action == UNCHANGED).count()},
        changed_partitions,
    )


def _publish_staged(table: Table, staging: Folder) -> None:
    """Publish staged data: partitions with a plan from a merge, or plain rows from a compaction."""
    if not staging.holds(_PLAN):
        table.replace_partitions(table.spark.read.parquet(staging.path))
        return
    has_rows = json.loads(staging.note(_PLAN))
    table.take_partitions(
        _staged_table(table, staging), list(filter(has_rows.get, has_rows))
    )
    for value in has_rows:
        if not has_rows[value]:
            table.clear_partition(value)
