"""Tests comparing sketch-based estimates with exact results."""

import numpy as np
import pytest

from epilake.analytics.incidence import approx_incidence_quantiles
from epilake.quality.profile import approx_reporting_locations
from epilake.specs import load_sql
from tests.support import run_sql


@pytest.fixture(params=["large_archive", "awkward_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, archive):
    exact = run_sql(
        archive, load_sql("epilake.quality", "exact_reporting_locations")
    ).to_pandas()
    estimated = approx_reporting_locations(spark, archive).toPandas()
    exact = exact.set_index(["feed", "period"]).sort_index()
    estimated = estimated.set_index(["feed", "period"]).sort_index()
    assert estimated.line_count.equals(exact.line_count)
    np.testing.assert_allclose(estimated, exact, rtol=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, archive):
    exact = run_sql(
        archive, load_sql("epilake.analytics", "daily_incidences")
    ).to_pandas()
    values_by_day = {
        day: np.sort(group.incidence) for day, group in exact.groupby("date")
    }
    estimates = approx_incidence_quantiles(spark, archive).collect()
    assert len(estimates) == 3 * len(values_by_day)
    for day, percentile, count, incidence in estimates:
        assert count == len(values_by_day[day])
        ranks = 1 + np.flatnonzero(values_by_day[day] == incidence)
        assert np.abs(ranks - count * percentile / 100).min() <= 1 + count / 100
