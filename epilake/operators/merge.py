"""Key-based merge (upsert): update matched target rows and insert unmatched source rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.functions.values import all_not_null, quoted
from epilake.operators.frames import union_all
from epilake.operators.skew import lookup_join
from epilake.operators.versions import latest_values

ACTION = "row_action"
INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "same"
RETAINED = "kept"
DELETED = "deleted"

AMBIGUOUS_MATCH = "several incoming rows match the stored row"

_INCOMING_PREFIX = "_incoming_"

Assignments = tuple[str, ...] | Mapping[str, str] | None


@dataclass(frozen=True)
class MergeRule:
    """Defines how source rows match target rows and which columns the merge writes.

    Rows match when all ``keys`` are equal; null keys never match. ``update`` lists the columns
    overwritten on a match and ``insert`` those written for a new row; ``None`` means all target
    columns. ``version`` columns are always written, and a source row never overwrites a target row
    with a higher version.

    ``update`` and ``insert`` may instead map columns to SQL expressions over ``stored.<column>``
    (target) and ``incoming.<column>`` (source). When the ``delete_when`` expression is true, the
    matching target row is deleted and the source row is not inserted.
    """

    keys: tuple[str, ...]
    update: Assignments = None
    insert: Assignments = None
    version: tuple[str, ...] = ()
    delete_when: str | None = None

    @property
    def has_expressions(self) -> bool:
        return bool(
            _get_assignment_expressions(self.update)
            or _get_assignment_expressions(self.insert)
            or self.delete_when
        )

    def limited_to(self, columns: tuple[str, ...]) -> MergeRule:
        """Return a copy of the rule in which ``update`` and ``insert`` default to ``columns``."""
        update, insert = (
            columns if clause is None else clause
            for clause in (self.update, self.insert)
        )
        return replace(self, update=update, insert=insert)

    def updated(self, columns: list[str]) -> list[str]:
        """Return the columns written on update, given the target's ``columns``."""
        update_columns = (
            columns if self.update is None else [*self.version, *self.update]
        )
        return [name for name in dict.fromkeys(update_columns) if name not in self.keys]

    def inserted(self, columns: list[str]) -> list[str]:
        """Return the columns written on insert, given the target's ``columns``."""
        insert_columns = columns if self.insert is None else self.insert
        return list(dict.fromkeys([*self.keys, *self.version, *insert_columns]))


class DuplicatePolicy(Enum):
    """How to handle multiple source rows matching the same target row."""

    FAIL = "fail the merge"
    NEWEST = "let the highest version win"
    ABSENT = "nothing, because the caller has reduced the batch to one row per key"


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    rule: MergeRule,
    duplicate_policy: DuplicatePolicy = DuplicatePolicy.FAIL,
) -> DataFrame:
    """Return the merged target with a ``row_action`` of inserted, changed, same or kept.

    The target schema is fixed: extra source columns are not written, and a source missing a column
    to be copied raises ``ValueError``. All unmatched source rows are inserted, even if they share a
    key. Deleted rows remain in the result with the action ``deleted``.
    """
    if duplicate_policy is DuplicatePolicy.NEWEST and not rule.version:
        raise ValueError("choosing the newest of repeated rows needs version columns")
    source_df = _conform_source(source_df, target_df, rule)
    if duplicate_policy is DuplicatePolicy.ABSENT:
        return _apply_merge_rule(
            _join_target_and_source(target_df, source_df, rule, "full"), target_df, rule
        )

    # A raw batch may be skewed towards one key or null keys. Null keys bypass the joins, the source
    # is deduplicated before the shuffle for matching, and the anti join for new keys is salted.
    has_key = all_not_null(rule.keys)
    deduplicated_df = _deduplicate_source(source_df.filter(has_key), rule)
    joined_df = _join_target_and_source(
        target_df.filter(has_key), deduplicated_df, rule, "left"
    )
    if duplicate_policy is DuplicatePolicy.FAIL:
        joined_df = _fail_on_ambiguous_match(joined_df, rule)
    inserts_df = lookup_join(
        source_df.filter(has_key), target_df, rule.keys, source_df.columns, "left_anti"
    )
    unmatched_dfs = [
        _mark_target(target_df.filter(~has_key)),
        _mark_source(inserts_df.unionByName(source_df.filter(~has_key))),
    ]
    return _apply_merge_rule(union_all([joined_df, *unmatched_dfs]), target_df, rule)


def _incoming_column(name: str) -> str:
    return quoted(_INCOMING_PREFIX + name)


def _get_assignment_expressions(assignments: Assignments) -> Mapping[str, str]:
    return assignments if isinstance(assignments, Mapping) else {}


def _conform_source(
    source_df: DataFrame, target_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Select the source columns the rule may use, casting copied columns to the target types."""
    target_types = dict(target_df.dtypes)
    insert_columns = rule.inserted(target_df.columns)
    update_columns = rule.updated(target_df.columns)
    copied_columns = [
        name
        for name in insert_columns
        if name not in _get_assignment_expressions(rule.insert)
    ]
    copied_columns += [
        name
        for name in update_columns
        if name not in (*copied_columns, *_get_assignment_expressions(rule.update))
    ]
    schema_checks = (
        ("table", insert_columns + update_columns, target_types),
        ("batch", copied_columns, source_df.columns),
    )
    for side, required, available in schema_checks:
        if missing := [
            name for name in dict.fromkeys(required) if name not in available
        ]:
            raise ValueError(
                f"the {side} lacks columns that the merge writes: {missing}"
            )
    extra_columns = [
        name
        for name in source_df.columns
        if rule.has_expressions and name not in copied_columns
    ]
    return source_df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {target_types[name]}) AS {quoted(name)}"
            for name in copied_columns
        ),
        *map(quoted, extra_columns),
    )


def _deduplicate_source(source_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Keep one row per key, the latest if versioned, with the key's row count in ``_copies``."""
    latest_row = latest_values(source_df.columns, rule.version or rule.keys).alias(
        "_row"
    )
    grouped_df = source_df.groupBy(*rule.keys).agg(
        latest_row, F.count("*").alias("_copies")
    )
    value_columns = [
        f"_row.{quoted(name)}" for name in source_df.columns if name not in rule.keys
    ]
    return grouped_df.select(*rule.keys, *value_columns, "_copies")


def _join_target_and_source(
    target_df: DataFrame, source_df: DataFrame, rule: MergeRule, how: str
) -> DataFrame:
    """Join on the merge keys. Keys may be null, so marker columns show which sides are present."""
    condition = " AND ".join(
        f"{quoted(key)} = {_incoming_column(key)}" for key in rule.keys
    )
    return _mark_target(target_df).join(_mark_source(source_df), F.expr(condition), how)


def _mark_target(target_df: DataFrame) -> DataFrame:
    return target_df.selectExpr("*", "true AS _stored")


def _mark_source(source_df: DataFrame) -> DataFrame:
    prefixed_columns = (
        f"{quoted(name)} AS {_incoming_column(name)}" for name in source_df.columns
    )
    return source_df.selectExpr(*prefixed_columns, "true AS _sent")


def _fail_on_ambiguous_match(joined_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Fail on an ambiguous match. The check is a filter so that column pruning cannot remove it."""
    is_unambiguous = F.expr(f"coalesce({_incoming_column('_copies')}, 1) = 1")
    message = F.concat(F.lit(f"{AMBIGUOUS_MATCH} "), F.to_json(F.struct(*rule.keys)))
    return joined_df.filter(F.assert_true(is_unambiguous, message).isNull())


def _apply_merge_rule(
    joined_df: DataFrame, target_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Compute the merged column values and ``row_action`` for each joined row."""
    target_types = dict(target_df.dtypes)
    update_condition = "_stored IS NOT NULL AND _sent IS NOT NULL"
    if rule.version:
        source_version = ", ".join(
            f"{_incoming_column(name)} AS {quoted(name)}" for name in rule.version
        )
        target_version = ", ".join(quoted(name) for name in rule.version)
        update_condition += f" AND struct({source_version}) >= struct({target_version})"

    def resolve_assignments(
        columns: list[str], assignments: Assignments
    ) -> dict[str, str]:
        custom_exprs = _get_assignment_expressions(assignments)
        cast_exprs = {
            name: f"CAST(({sql}) AS {target_types[name]})"
            for name, sql in custom_exprs.items()
        }
        return {name: cast_exprs.get(name, _incoming_column(name)) for name in columns}

    on_update = resolve_assignments(rule.updated(target_df.columns), rule.update)
    on_insert = resolve_assignments(rule.inserted(target_df.columns), rule.insert)

    def build_column_sql(name: str) -> str:
        if name in on_update and on_update[name] == on_insert.get(name):
            return f"if(_updates OR _inserts, {on_update[name]}, {quoted(name)})"
        sql_by_flag = {"_updates": on_update.get(name), "_inserts": on_insert.get(name)}
        when_clauses = " ".join(
            f"WHEN {flag} THEN {sql}" for flag, sql in sql_by_flag.items() if sql
        )
        return (
            f"CASE {when_clauses} ELSE {quoted(name)} END"
            if when_clauses
            else quoted(name)
        )

    unchanged_condition = (
        " AND ".join(f"{quoted(name)} <=> {sql}" for name, sql in on_update.items())
        or "true"
    )
    delete_condition = f"({rule.delete_when or 'false'}) <=> true"
    action_sql = (
        f"CASE WHEN _inserts THEN '{INSERTED}' WHEN NOT _updates THEN '{RETAINED}' "
        f"WHEN {delete_condition} THEN '{DELETED}' WHEN {unchanged_condition} THEN '{UNCHANGED}' ELSE '{CHANGED}' END"
    )
    flagged_df = joined_df.selectExpr(
        "*", "_stored IS NULL AS _inserts", f"{update_condition} AS _updates"
    )
    if rule.has_expressions:
        flagged_df = _with_row_structs(flagged_df, target_df.columns).filter(
            f"NOT (_inserts AND {delete_condition})"
        )
    return flagged_df.selectExpr(
        *(f"{build_column_sql(name)} AS {quoted(name)}" for name in target_types),
        f"{action_sql} AS {ACTION}",
    )


def _with_row_structs(joined_df: DataFrame, target_columns: list[str]) -> DataFrame:
    """Add the ``stored`` and ``incoming`` structs referenced by a rule's SQL expressions."""
    source_columns = [
        name.removeprefix(_INCOMING_PREFIX)
        for name in joined_df.columns
        if name.startswith(_INCOMING_PREFIX)
    ]
    source_fields = ", ".join(
        f"{_incoming_column(name)} AS {quoted(name)}" for name in source_columns
    )
    target_fields = ", ".join(map(quoted, target_columns))
    return joined_df.selectExpr(
        "*",
        f"struct({target_fields}) AS stored",
        f"struct({source_fields}) AS incoming",
    )
