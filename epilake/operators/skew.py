"""Salted joins for skewed keys.

Rows are counted per key first. Skewed keys are split into salt buckets that go to different tasks,
and matching rows on the other side are replicated to every bucket. All other keys join as usual,
so the result is always the same as an unsalted join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epilake.functions.values import all_not_null
from epilake.session import materialize

# Caps the size of the broadcast list of salted keys. Any key excluded by this limit holds less
# than 1 / MOST_SLICED_KEYS of the rows.
MOST_SLICED_KEYS = 10_000

# Enough buckets to spread a single key across a whole cluster.
MAX_SALT_BUCKETS = 10_000

_LOOKUP_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    key_counts: DataFrame | None = None,
    slice_rows: int = 5_000,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size with few rows per key, salting skewed keys.

    ``spread_by`` lists the columns hashed into the salt, which should vary within a key. Pass
    ``key_counts`` if the ``count`` per key is available more cheaply. It affects only load balancing.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a lookup is one of the joins {_LOOKUP_JOIN_TYPES}, not {how!r}"
        )
    if key_counts is None:
        key_counts = rows.groupBy(*keys).count()
    skewed_keys_df = _find_skewed_keys(key_counts, keys, slice_rows)
    # Hashing the partition ID preserves the spread of identical rows and is stable across retries.
    salted_df = _slice(
        rows,
        skewed_keys_df,
        keys,
        F.xxhash64(*spread_by, F.spark_partition_id()),
        "_slice",
    )
    replicated_df = _replicate_across_salts(lookup_df, skewed_keys_df, keys, "_slice")
    return salted_df.join(replicated_df, [*keys, "_slice"], how).drop("_slice")


def fanout_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    slice_rows: int = 2_000,
) -> DataFrame:
    """Run a salted many-to-many left join. Either side may contain exact duplicate rows.

    Matches for a skewed key are spread over the cluster as a grid of salt bucket pairs, each with
    about ``slice_rows`` rows per side. Salts are derived from row position, so both inputs must
    return rows in the same order when a task is retried, as file scans do.
    """
    has_key = all_not_null(keys)
    null_key_df = left_df.filter(~has_key)
    left_df = left_df.filter(has_key)
    right_df = right_df.filter(has_key).withColumn("_matched", F.lit(True))
    all_keys_df = left_df.select(*keys, F.lit(False).alias("_matched")).union(
        right_df.select(*keys, "_matched")
    )
    counts_df = (
        all_keys_df.groupBy(*keys, "_matched")
        .count()
        .filter(F.col("count") > slice_rows)
    )
    counts_df = materialize(counts_df, "heavy-keys")
    left_skew_df = _find_skewed_keys(counts_df.filter("NOT _matched"), keys, slice_rows)
    right_skew_df = _find_skewed_keys(counts_df.filter("_matched"), keys, slice_rows)

    position_hash = F.xxhash64("_position")
    left_df = left_df.withColumn("_position", F.monotonically_increasing_id())
    left_df = _replicate_across_salts(
        _slice(left_df, left_skew_df, keys, position_hash, "_row"),
        right_skew_df,
        keys,
        "_column",
    )
    right_df = right_df.withColumn("_position", F.monotonically_increasing_id())
    right_df = _replicate_across_salts(
        _slice(right_df, right_skew_df, keys, position_hash, "_column"),
        left_skew_df,
        keys,
        "_row",
    )

    # A key skewed on the right always has matches, so an empty bucket must not emit unmatched rows.
    left_df = left_df.drop("_position").join(right_skew_df, list(keys), "left")
    return (
        left_df.join(right_df.drop("_position"), [*keys, "_row", "_column"], "left")
        .filter(F.col("_matched").isNotNull() | F.col("_slices").isNull())
        .drop("_row", "_column", "_slices", "_matched")
        .unionByName(null_key_df, allowMissingColumns=True)
    )


def _find_skewed_keys(
    key_counts: DataFrame, keys: Sequence[str], slice_rows: int
) -> DataFrame:
    """Return the keys with more than ``slice_rows`` rows and the number of salt buckets for each."""
    skewed_keys_df = key_counts.filter(F.col("count") > slice_rows).orderBy(
        F.desc("count"), *keys
    )
    num_buckets = F.least(
        F.ceil(F.col("count") / slice_rows), F.lit(MAX_SALT_BUCKETS)
    ).alias("_slices")
    return F.broadcast(
        skewed_keys_df.limit(MOST_SLICED_KEYS).select(*keys, num_buckets)
    )


def _slice(
    rows: DataFrame,
    skewed_keys_df: DataFrame,
    keys: Sequence[str],
    row_hash: Column,
    name: str,
) -> DataFrame:
    """Assign each row to one of its key's salt buckets."""
    salt = F.pmod(row_hash, F.coalesce("_slices", F.lit(1)))
    return (
        rows.join(skewed_keys_df, list(keys), "left")
        .withColumn(name, salt)
        .drop("_slices")
    )


def _replicate_across_salts(
    rows: DataFrame, skewed_keys_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Replicate each row to all of its key's salt buckets."""
    salts = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    return (
        rows.join(skewed_keys_df, list(keys), "left")
        .withColumn(name, salts)
        .drop("_slices")
    )
