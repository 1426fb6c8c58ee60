import random

import pytest

from epilake.operators.merge import AMBIGUOUS_MATCH, MergeRule, DuplicatePolicy, merge
from tests.support import assert_rows, create_df

SCHEMA = "key string, a int, b int"
BY_KEY = MergeRule(("key",))

parametrize_duplicate_policy = pytest.mark.parametrize(
    "repeats", [DuplicatePolicy.FAIL, DuplicatePolicy.ABSENT]
)


@pytest.fixture
def merged(spark):
    def run_merge(target, source, rule=BY_KEY, repeats=DuplicatePolicy.FAIL):
        return merge(
            create_df(spark, SCHEMA, target),
            create_df(spark, SCHEMA, source),
            rule,
            repeats,
        )

    return run_merge


@parametrize_duplicate_policy
def test_labels_each_row_with_merge_action(merged, repeats):
    target = [("kept", 1, 1), ("same", 2, None), ("changed", 3, 3)]
    source = [("same", 2, None), ("changed", None, 4), ("inserted", 5, 5)]
    expected = [(*row, row[0]) for row in [target[0], *source]]
    assert_rows(merged(target, source, repeats=repeats), expected)


@parametrize_duplicate_policy
def test_unlisted_columns_are_preserved_on_update_and_null_on_insert(merged, repeats):
    rule = MergeRule(("key",), update=("a",), insert=("b",))
    result_df = merged([("old", 1, 1)], [("old", 2, 2), ("new", 3, 3)], rule, repeats)
    assert_rows(result_df, [("old", 2, 1, "changed"), ("new", None, 3, "inserted")])


@parametrize_duplicate_policy
def test_null_keys_never_match(merged, repeats):
    result_df = merged([(None, 1, 1)], [(None, 1, 1)], repeats=repeats)
    assert_rows(result_df, [(None, 1, 1, "kept"), (None, 1, 1, "inserted")])


@parametrize_duplicate_policy
def test_revised_measure_in_merge_key_inserts_new_row(merged, repeats):
    result_df = merged([("k", 1, 1)], [("k", 2, 2)], MergeRule(("key", "a")), repeats)
    assert_rows(result_df, [("k", 1, 1, "kept"), ("k", 2, 2, "inserted")])


@parametrize_duplicate_policy
def test_older_version_does_not_overwrite_newer(merged, repeats):
    rule = MergeRule(("key",), version=("a",))
    result_df = merged(
        [("x", 5, 0), ("y", 5, 0)], [("x", 4, 1), ("y", 6, 1)], rule, repeats
    )
    assert_rows(result_df, [("x", 5, 0, "kept"), ("y", 6, 1, "changed")])


def test_unmatched_source_duplicates_are_all_inserted(merged):
    result_df = merged([("other", 0, 0)], [("k", 1, 1), ("k", 1, 1)])
    assert_rows(result_df.filter("row_action <> 'kept'"), [("k", 1, 1, "inserted")] * 2)


def test_ambiguous_match_fails_even_when_all_columns_are_pruned(merged):
    with pytest.raises(Exception, match=AMBIGUOUS_MATCH):
        merged([("k", 0, 0)], [("k", 1, 1), ("k", 2, 2)]).count()


def test_enforces_target_schema(spark):
    target_df = create_df(spark, SCHEMA, [("k", 0, 0)])
    source_df = create_df(
        spark, "extra int, b bigint, a string, key string", [(9, 2, "1", "k")]
    )
    result_df = merge(target_df, source_df, BY_KEY)
    assert result_df.dtypes == [*target_df.dtypes, ("row_action", "string")]
    assert_rows(result_df, [("k", 1, 2, "changed")])
    with pytest.raises(ValueError, match=r"the batch lacks .*'b'"):
        merge(target_df, source_df.drop("b"), BY_KEY)
    with pytest.raises(ValueError, match=r"the table lacks .*'extra'"):
        merge(target_df, source_df, MergeRule(("key",), update=("extra",)))


def test_newest_policy_requires_version_column(merged):
    with pytest.raises(ValueError, match="version"):
        merged([], [], repeats=DuplicatePolicy.NEWEST)


@pytest.mark.parametrize("seed", range(3))
def test_random_raw_batches_match_nested_loop_reference(merged, seed):
    rng = random.Random(seed)
    keys = [None, "", *"abcdefghijklmnopqrst"]
    versions = rng.sample(range(99), 60)
    rows = [(rng.choice(keys), version, rng.choice([None, 1])) for version in versions]
    target, source = rows[:15], rows[15:]

    def find_matches(row, candidates):
        return [
            other for other in candidates if row[0] is not None and other[0] == row[0]
        ]

    expected = [(*row, "inserted") for row in source if not find_matches(row, target)]
    for row in target:
        latest = max(
            [row, *find_matches(row, source)], key=lambda candidate: candidate[1]
        )
        expected.append((*latest, "kept" if latest is row else "changed"))
    rule = MergeRule(("key",), version=("a",))
    assert_rows(merged(target, source, rule, DuplicatePolicy.NEWEST), expected)


@parametrize_duplicate_policy
def test_assignments_can_reference_source_and_target(merged, repeats):
    update = {"a": "stored.a + incoming.a", "b": "coalesce(incoming.b, stored.b)"}
    rule = MergeRule(
        ("key",), update, {"b": "incoming.a * 10"}, delete_when="incoming.a < 0"
    )
    target = [("sum", 1, 1), ("same", 2, 2), ("gone", 3, 3)]
    source = [
        ("sum", 4, None),
        ("same", 0, None),
        ("gone", -1, 3),
        ("new", 5, 5),
        ("no", -1, 0),
    ]
    expected = [
        ("sum", 5, 1, "changed"),
        ("same", 2, 2, "same"),
        ("new", None, 50, "inserted"),
    ]
    assert_rows(
        merged(target, source, rule, repeats), [*expected, ("gone", 2, 3, "deleted")]
    )
