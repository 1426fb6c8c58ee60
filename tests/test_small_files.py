"""Tests for Spark tuning when the landing directory contains many small files."""

from epilake.tuning import create_small_file_session
from tests.support import settings

OPEN_COST = "spark.sql.files.openCostInBytes"


def test_small_file_session_does_not_override_user_config(spark):
    with settings(spark, {OPEN_COST: "9"}):
        assert create_small_file_session(spark).conf.get(OPEN_COST) == "9"
