"""Tests for fitted models: holdout accuracy, ground truth recovery and absence of data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epilake.feeds import DEMOGRAPHICS, EPIDEMIOLOGY, HEALTH, HOSPITALIZATIONS, MOBILITY
from epilake.functions.development import HDI_THRESHOLDS
from epilake.models import weekly
from epilake.models.imputation import impute_life_expectancy, life_expectancy_imputation
from epilake.models.isotonic import cumulative_total_repair
from epilake.models.peer_groups import FEATURES, cluster_locations, location_clusters
from epilake.models.raking import rake_age_bands
from epilake.models.regression import fit_linear, fit_logistic
from epilake.models.transmission import (
    TransmissionAssumptions,
    fit_transmission,
    transmission_model_fit,
)
from epilake.sources.archive import read_current
from epilake.specs import load_sql
from tests.archives import generate_dirty_tables, write_archive
from tests.support import assert_same_table, create_df, run_sql


def validate_against_sql(result_df, archive, query_name):
    """Validate the columns covered by the reference query and return the full result in pandas."""
    actual = result_df.toArrow()
    expected = run_sql(archive, load_sql("epilake.models", query_name))
    assert_same_table(actual.select(expected.column_names), expected)
    return actual.to_pandas()


def error_relative_to_naive(pdf):
    """Return the forecast's mean absolute log error divided by that of a previous-week baseline."""
    errors = (
        np.log1p(pdf[["forecast", "previous"]]).sub(np.log1p(pdf.actual), axis=0).abs()
    )
    return errors.forecast.mean() / errors.previous.mean()


def area_under_curve(pdf):
    surged = pdf.surged.astype(bool)
    score_diffs = np.subtract.outer(
        pdf.probability[surged].values, pdf.probability[~surged].values
    )
    return (score_diffs > 0).mean()


def test_admissions_forecast_beats_naive_baseline(spark, large_archive):
    result_df = weekly.admissions_forecast(spark, large_archive)
    pdf = validate_against_sql(result_df, large_archive, "weekly_admissions").dropna(
        subset="actual"
    )
    assert error_relative_to_naive(pdf) <= 0.9


def test_surge_classifier_meets_holdout_auc_threshold(spark, large_archive):
    result_df = weekly.case_surge_classifier(spark, large_archive)
    pdf = validate_against_sql(result_df, large_archive, "weekly_surges").dropna(
        subset="surged"
    )
    assert area_under_curve(pdf) >= 0.7


@pytest.fixture(scope="module")
def lawful_archive(tmp_path_factory):
    """Write an archive of dirty data plus synthetic locations with known relationships.

    Each week's mobility determines the next week's case growth, 10% of cases are admitted a week
    later, and life expectancy is linear in the human development index (HDI).
    """
    rng = np.random.default_rng(0)
    tables = generate_dirty_tables(seed=2)

    def add_row(feed, key, day=None, **measures):
        metadata = {
            "line_id": len(tables[feed.name]),
            "delivery": 0,
            "landed_at": datetime.max,
        }
        tables[feed.name].append(
            {**metadata, "location_key": key, "date": day, **measures}
        )

    for key in (f"lawful{i}" for i in range(200)):
        hdi, cases = rng.uniform(0.4, 0.95), 2_000
        add_row(DEMOGRAPHICS, key, human_development_index=hdi)
        add_row(
            HEALTH, key, life_expectancy=None if key.endswith("7") else 40 + 45 * hdi
        )
        for week in range(6):
            mobility = rng.uniform(-40, 40)
            admissions = cases // 10
            for day in (date(2021, 3, 1) + timedelta(7 * week + n) for n in range(7)):
                add_row(EPIDEMIOLOGY, key, day, new_confirmed=str(cases))
                add_row(
                    HOSPITALIZATIONS,
                    key,
                    day + timedelta(7),
                    new_hospitalized_patients=admissions,
                )
                add_row(MOBILITY, key, day, mobility_retail_and_recreation=mobility)
            cases = int(cases * (1 + mobility / 100))
    return write_archive(tmp_path_factory.mktemp("lawful"), tables)


def collect_lawful_locations(df):
    return df.where(F.col("location_key").startswith("lawful")).toPandas()


def test_forecast_learns_that_admissions_lag_cases(spark, lawful_archive):
    pdf = collect_lawful_locations(
        weekly.admissions_forecast(spark, lawful_archive)
    ).dropna(subset="actual")
    assert error_relative_to_naive(pdf) <= 0.5


def test_classifier_learns_that_mobility_predicts_surges(spark, lawful_archive):
    pdf = collect_lawful_locations(
        weekly.case_surge_classifier(spark, lawful_archive)
    ).dropna(subset="surged")
    assert area_under_curve(pdf) >= 0.95


def test_imputation_recovers_withheld_life_expectancy(spark, lawful_archive):
    demographics_df = read_current(spark, lawful_archive, DEMOGRAPHICS)
    imputed_df = life_expectancy_imputation(spark, lawful_archive).join(
        demographics_df, "location_key"
    )
    pdf = collect_lawful_locations(imputed_df.where("reported IS NULL"))
    assert len(pdf) == 20
    np.testing.assert_allclose(
        pdf.completed, 40 + 45 * pdf.human_development_index, atol=1.5
    )


def test_weekly_predictions_stay_in_range_on_dirty_data(spark, awkward_archive):
    forecasts_df = weekly.admissions_forecast(spark, awkward_archive)
    surges_df = weekly.case_surge_classifier(spark, awkward_archive)
    forecast = validate_against_sql(
        forecasts_df, awkward_archive, "weekly_admissions"
    ).forecast
    assert forecast.between(0, np.inf, inclusive="left").all()
    assert (
        validate_against_sql(surges_df, awkward_archive, "weekly_surges")
        .probability.between(0, 1)
        .all()
    )


@pytest.mark.parametrize(
    ("model", "feeds", "prediction"),
    [
        (weekly.forecast_admissions, (HOSPITALIZATIONS, EPIDEMIOLOGY), "forecast"),
        (weekly.predict_surges, (EPIDEMIOLOGY, MOBILITY), "probability"),
    ],
)
def test_predictions_do_not_use_future_data(
    spark, small_archive, model, feeds, prediction
):
    week = weekly.TRAINING_CUTOFF + timedelta(weeks=1)
    full_dfs = [read_current(spark, small_archive, feed) for feed in feeds]
    past_dfs = [df.where(F.col("date") < week) for df in full_dfs]
    result_dfs = (
        model(*dfs).where(F.col("week_start") == week) for dfs in (full_dfs, past_dfs)
    )
    with_future, without_future = (
        dict(df.select("location_key", prediction).collect()) for df in result_dfs
    )
    assert with_future and without_future == pytest.approx(with_future, rel=1e-6)


def assert_compact_clusters(pdf):
    varying_features = pdf[[name for name in FEATURES if pdf[name].nunique() > 1]]
    points = varying_features / varying_features.std(ddof=0)

    def compute_sq_distances(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    centroids = points.groupby(pdf.cluster_id).mean().values
    nearest_sq_dist = (
        ((points.values[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assigned_sq_dist = compute_sq_distances(pdf.cluster_id)
    assert set(pdf.cluster_id) == {0, 1, 2, 3}
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.99
    assert (
        assigned_sq_dist.sum()
        <= compute_sq_distances(np.digitize(pdf[FEATURES[0]], HDI_THRESHOLDS)).sum()
        + 1e-9
    )


@pytest.mark.parametrize("archive", ["large_archive", "awkward_archive"])
def test_clusters_converge_and_are_at_least_as_compact_as_hdi_tiers(
    spark, request, archive
):
    data_dir = request.getfixturevalue(archive)
    assert_compact_clusters(
        validate_against_sql(
            location_clusters(spark, data_dir), data_dir, "peer_features"
        )
    )


def test_no_empty_clusters_when_all_locations_share_hdi_tier(spark, small_archive):
    demographics_df, health_df = (
        read_current(spark, small_archive, feed) for feed in (DEMOGRAPHICS, HEALTH)
    )
    constant_hdi_df = demographics_df.withColumn("human_development_index", F.lit(0.9))
    assert_compact_clusters(cluster_locations(constant_hdi_df, health_df).toPandas())


def test_out_of_fold_life_expectancy_estimates_beat_mean_baseline(spark, small_archive):
    result_df = life_expectancy_imputation(spark, small_archive)
    pdf = validate_against_sql(result_df, small_archive, "reported_life_expectancy")
    assert np.isfinite(pdf.estimate).all()
    assert pdf.completed.equals(pdf.reported.fillna(pdf.estimate))
    model_errors, baseline_errors = (
        pdf.reported - estimate for estimate in (pdf.estimate, pdf.reported.mean())
    )
    assert model_errors.abs().mean() <= 0.25 * baseline_errors.abs().mean()


def test_imputation_has_no_target_leakage(spark, awkward_archive):
    demographics_df, health_df = (
        read_current(spark, awkward_archive, feed) for feed in (DEMOGRAPHICS, HEALTH)
    )
    is_test_location = F.col("location_key") == "NA_B"
    perturbed_col = F.when(is_test_location, 1e6).otherwise(F.col("life_expectancy"))
    before, after = (
        impute_life_expectancy(demographics_df, df).where(is_test_location).first()
        for df in (health_df, health_df.withColumn("life_expectancy", perturbed_col))
    )
    assert after.reported == 1e6 and after.estimate == pytest.approx(
        before.estimate, rel=1e-12
    )


@pytest.mark.parametrize("sweeps", [1, 3, 20])
def test_raking_is_unchanged_when_children_are_split_across_tasks(
    spark, small_archive, sweeps
):
    demographics_df = read_current(spark, small_archive, DEMOGRAPHICS)
    distributed_df = rake_age_bands(demographics_df, sweeps, children_per_task=3)
    assert_same_table(distributed_df, rake_age_bands(demographics_df, sweeps))


def simulate_epidemics(true_r, num_locations):
    """Yield synthetic daily counts per location from the renewal equation, with noise and gaps."""
    assumptions = TransmissionAssumptions()
    rng = np.random.default_rng(0)
    weights = np.array(assumptions.generation_weights())
    infections = [400.0] * 30
    for r in np.repeat(true_r, 7):
        infections.append(r * weights @ infections[: -len(weights) - 1 : -1])
    for location in range(num_locations):
        for day in range(len(infections)):
            if day >= assumptions.death_delay and rng.random() < 0.95:
                cases = rng.poisson(infections[day] * rng.gamma(100, 0.01))
                admissions = rng.poisson(
                    0.1 * infections[day - assumptions.admission_delay]
                )
                deaths = rng.poisson(0.02 * infections[day - assumptions.death_delay])
                counts = map(int, (cases, admissions, deaths))
                yield f"L{location}", date(2021, 1, 4) + timedelta(
                    day - 30
                ), *counts, 1000, 5000.0


def fit_and_join_ground_truth(spark, daily_rows, true_r):
    schema = (
        "location_key string, date date, new_confirmed bigint, new_hospitalized_patients bigint, "
        "new_deceased bigint, cumulative_confirmed bigint, "
        "cumulative_persons_fully_vaccinated double"
    )
    populations_df = create_df(
        spark, "location_key string, population double", [("L0", 10_000.0)]
    )
    fitted_pdf = fit_transmission(
        create_df(spark, schema, daily_rows), populations_df
    ).toPandas()
    weeks = [date(2021, 1, 4) + timedelta(weeks=n) for n in range(len(true_r))]
    return fitted_pdf.merge(pd.DataFrame({"week_start": weeks, "truth": true_r}))


def test_transmission_fit_recovers_reproduction_numbers_from_weekly_reports(spark):
    true_r = [1.3] * 5 + [0.8] * 5
    sunday_rows = [
        row for row in simulate_epidemics(true_r, 40) if row[1].weekday() == 6
    ]
    single_report = ("once", date(2021, 1, 20), 7, None, None, None, None)
    pdf = fit_and_join_ground_truth(
        spark, [*sunday_rows, single_report], true_r
    ).set_index("location_key")
    assert pdf.loc["once", ["basis", "r_effective"]].tolist() == ["prior", 1.0]
    weekly_pdf = pdf[pdf.basis == "weekly"]
    assert weekly_pdf.index.nunique() == 40
    assert (weekly_pdf.r_effective - weekly_pdf.truth).abs().mean() < 0.1
    means = weekly_pdf.groupby("truth").r_effective.mean()
    np.testing.assert_allclose(means, means.index, atol=0.03)


def test_transmission_fit_recovers_known_reproduction_numbers(spark):
    true_r = [1.0, 1.3, 1.3, 1.1, 0.8, 0.8, 0.9, 1.2]
    pdf = fit_and_join_ground_truth(spark, simulate_epidemics(true_r, 40), true_r)
    assert len(pdf) == 40 * len(true_r)
    assert (pdf.r_effective - pdf.truth).abs().mean() < 0.05
    assert pdf.truth.between(pdf.r_low, pdf.r_high).mean() >= 0.85
    assert (pdf.r_high - pdf.r_low).median() < 0.25
    immunity_pdf = pdf.dropna(subset="susceptible_share")
    assert set(immunity_pdf.location_key) == {"L0"}
    np.testing.assert_allclose(
        immunity_pdf.r_without_immunity * 0.8 * 0.6, immunity_pdf.r_effective
    )


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
def test_transmission_fit_returns_ordered_finite_intervals(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    pdf = transmission_model_fit(spark, data_dir).toPandas()
    valid_cases_pdf = (
        read_current(spark, data_dir, EPIDEMIOLOGY)
        .where("new_confirmed >= 0")
        .toPandas()
    )
    assert set(valid_cases_pdf.location_key) <= set(pdf.location_key)
    assert len(pdf) and not pdf.duplicated(["location_key", "week_start"]).any()
    assert pdf.eval("0 <= r_low < r_effective < r_high < inf").all()


def test_regressions_fit_small_training_set(spark):
    df = create_df(spark, "x double, same double", [(0.0, 1.0), (1.0, 1.0), (2.0, 1.0)])
    prediction = fit_linear(df, ["x", "same"], F.col("x"))
    probability = fit_logistic(df, ["x", "same"], F.col("x") > 1)
    assert (
        np.diff(df.orderBy("x").select(prediction, probability).collect(), axis=0) > 0
    ).all()


@pytest.mark.parametrize("archive", ["small_archive", "awkward_archive"])
def test_repaired_totals_match_minimax_formula(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    pdf = validate_against_sql(
        cumulative_total_repair(spark, data_dir), data_dir, "reported_totals"
    )
    for _, series in pdf.sort_values("date").groupby(["location_key", "metric"]):
        prefix_sums = np.append(0, series.reported.cumsum())
        indices = np.arange(len(series))
        start, end = indices[:, None], indices[None, :]
        means = (prefix_sums[end + 1] - prefix_sums[start]) / np.maximum(
            end + 1 - start, 1
        )
        suffix_min = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
        expected = np.where(start <= end, suffix_min, -np.inf).max(axis=0)
        np.testing.assert_allclose(series.repaired, expected, rtol=1e-12)
        np.testing.assert_array_equal(series.increase, series.repaired.diff())
    assert not (pdf.increase < 0).any()
