"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from epilake.analytics.incidence import rolling_incidence, weekly_hotspots
from epilake.feeds import EPIDEMIOLOGY
from epilake.models import transmission
from epilake.sources.archive import read_current, read_lines
from epilake.sources.deliveries import UPDATES
from tests.support import settings


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan, root operator first.

    Automatic broadcast joins are disabled to simulate inputs that are too large to broadcast.
    """

    def explain(df):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"(\w+)(?: \w+)? +\(\d+\)$", plan, re.MULTILINE)


def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, empty_archive, plan_of
):
    operators = extract_operators(
        plan_of(read_current(spark, empty_archive, EPIDEMIOLOGY))
    )
    assert operators[operators.index("Exchange") + 1] == "SortAggregate"


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, empty_archive, plan_of):
    updates_df = read_current(spark, empty_archive, EPIDEMIOLOGY, deliveries=UPDATES)
    assert "GreaterThanOrEqual(delivery,1)" in plan_of(updates_df)
    assert "new_tested" not in plan_of(rolling_incidence(spark, empty_archive))


def test_ranking_applies_window_group_limit_before_shuffle(
    spark, empty_archive, plan_of
):
    operators = extract_operators(plan_of(weekly_hotspots(spark, empty_archive)))
    assert operators[operators.index("Exchange") + 1] == "WindowGroupLimit"


def test_transmission_fit_scales_partitions_with_row_count(
    spark, awkward_archive, plan_of, monkeypatch
):
    monkeypatch.setattr(transmission, "DAYS_PER_TASK", 1)
    row_count = read_lines(spark, awkward_archive, EPIDEMIOLOGY).count()
    plan = plan_of(transmission.transmission_model_fit(spark, awkward_archive))
    assert re.search(rf"\(location_key#\d+, {row_count}\), REPARTITION_BY_NUM", plan)
