import random

import pytest
from pyspark.sql import functions as F

from epilake.operators import skew
from epilake.operators.skew import fanout_left_join, lookup_join
from tests.support import assert_same_table, create_df, settings

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def create_skewed_df(spark, value_col, heavy_keys, seed):
    """Create 150 rows per hot key plus 150 with random keys, including duplicates and null keys."""
    rng = random.Random(seed)
    keys = [key for key in heavy_keys for _ in range(150)]
    keys += [rng.choice([None, *range(40)]) for _ in range(150)]
    return create_df(
        spark, f"key int, {value_col} int", [(key, rng.randrange(100)) for key in keys]
    )


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    skewed_df = create_skewed_df(spark, "n", heavy_keys=[0, 1], seed=1)
    lookup_df = create_df(
        spark, "key int, label int", [(key, -key) for key in range(0, 50, 2)]
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], ["n"], how, slice_rows=5)
    assert_same_table(joined_df, skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("slice_rows", "most_sliced"), [(1, 1_000), (20, 1_000), (2, 1)]
)
def test_fanout_join_matches_standard_join(spark, monkeypatch, slice_rows, most_sliced):
    monkeypatch.setattr(skew, "MOST_SLICED_KEYS", most_sliced)
    left_df = create_skewed_df(spark, "m", [0, 77], seed=2)
    right_df = create_skewed_df(spark, "n", [0, 3], seed=3)
    joined_df = fanout_left_join(left_df, right_df, ["key"], slice_rows)
    assert_same_table(joined_df, left_df.join(right_df, "key", "left"))


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = create_df(spark, "key int, n int", [(0, n) for n in range(400)])
    duplicates_df = create_df(spark, "key int, label int", [(0, 1)] * 400)
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        assert largest_task_share(skewed_df.join(duplicates_df, "key")) == 1
        joined_df = lookup_join(
            skewed_df, duplicates_df.limit(1), ["key"], ["n"], slice_rows=5
        )
        assert largest_task_share(joined_df) < 0.3
        constant_key_df = spark.range(0, 400, 1, 100).select(
            F.pmod("id", F.lit(1)).alias("key")
        )
        joined_df = lookup_join(
            constant_key_df, duplicates_df.limit(1), ["key"], ["key"], slice_rows=2
        )
        assert largest_task_share(joined_df) < 0.3
        assert (
            largest_task_share(
                fanout_left_join(skewed_df.limit(1), duplicates_df, ["key"], 5)
            )
            < 0.3
        )
