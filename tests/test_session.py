import threading
from types import SimpleNamespace

import pytest

from epilake.session import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from epilake.tuning import table_settings
from tests.support import assert_rows, settings

SETTING = "spark.sql.codegen.hugeMethodLimit"


def mock_cluster_session(conf):
    """Return a mock SparkSession on YARN. Paths in its config do not need to exist."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path, second_path = (new_scratch_path(session, "work") for _ in range(2))
    assert first_path.startswith("hdfs:///shared/work-") and first_path != second_path


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(mock_cluster_session({}), "work")


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = materialize(spark.range(2), "numbers")
    assert materialized_df.inputFiles()
    assert_rows(materialized_df, [(0,), (1,)])


def test_jobs_run_concurrently_and_all_finish_before_error_is_raised(spark):
    start_barrier = threading.Barrier(3, timeout=30)
    results = []

    def run_job(divisor):
        start_barrier.wait()
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(results) == [0.5, 1]


def test_table_settings_apply_until_outermost_context_exits(spark):
    with table_settings(spark):
        with table_settings(spark):
            pass
        assert spark.conf.get(SETTING) == "8000"
    assert spark.conf.get(SETTING, None) is None


def test_table_settings_do_not_override_user_config(spark):
    with settings(spark, {SETTING: "9"}):
        with table_settings(spark):
            assert spark.conf.get(SETTING) == "9"
        assert spark.conf.get(SETTING) == "9"
