"""Validate the models against brute-force reference implementations and held-out data."""

import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, when

from tests.builders import make_dataframe, make_record
from tests.comparison import (
    assert_tables_equal,
    to_pandas,
    get_physical_plan,
    read_records_as_pandas,
    collect_rows,
)
from vaxtally.models import (
    age_mix,
    case_mix,
    forecast,
    imputation,
    jobs,
    plausibility,
    uptake,
    week_effects,
)
from vaxtally.schema import AGE_BANDS, COUNT_COLUMNS
from vaxtally.sources.tables import read_records, read_table

MONDAY = date(2021, 1, 4)
FIRST_WEEK = date(2022, 1, 3)
LAST_WEEK = date(2022, 12, 26)


def age_mixes(data_dir: str) -> pd.DataFrame:
    records = read_records_as_pandas(data_dir)
    people = records.pivot_table("people", "site_id", "age_range", "sum", fill_value=0)
    people = people.reindex(columns=AGE_BANDS, fill_value=0)
    people = people[people.sum(axis=1) > 0]
    return people.div(people.sum(axis=1), axis=0)


def pairwise_distances(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    diffs = a.to_numpy(float)[:, None] - b.to_numpy(float)
    return pd.DataFrame(np.linalg.norm(diffs, axis=2), a.index, b.index)


def weekly_people(data_dir: str) -> pd.Series:
    return (
        read_records_as_pandas(data_dir).groupby(["site_id", "week_start"]).people.sum()
    )


def make_record_in_week(week_offset: int, record_id: int, **overrides) -> dict:
    return make_record(
        record_id,
        administration_date=MONDAY + timedelta(weeks=week_offset),
        **overrides,
    )


def assert_margins_agree(fitted: pd.DataFrame) -> None:
    for margin in ("site_id", "week_start"):
        totals = fitted.groupby(margin)[["people", "expected_people"]].sum()
        assert np.allclose(totals.expected_people, totals.people, rtol=1e-6)


def test_similar_sites_match_brute_force_nearest_neighbours(spark, data_dir):
    mixes = age_mixes(data_dir)
    distances = pairwise_distances(mixes, mixes)

    result = to_pandas(jobs.similar_sites(spark, data_dir)).sort_values("place")

    assert set(result.site_id) == set(mixes.index)
    for site, peers in result.groupby("site_id"):
        site_distances = distances[site].drop(site)
        assert list(peers.place) == [1, 2, 3, 4, 5] and peers.peer_id.is_unique
        assert np.allclose(peers.distance, site_distances[peers.peer_id], atol=1e-12)
        assert np.allclose(peers.distance, site_distances.nsmallest(5), atol=1e-6)


def test_sites_are_assigned_to_nearest_centroid(spark, data_dir):
    mixes = age_mixes(data_dir)

    result = to_pandas(jobs.site_age_mix_clusters(spark, data_dir)).set_index("site_id")

    assert sorted(result.index) == list(mixes.index)
    assert set(result.cluster_id) <= set(range(6))
    distances = pairwise_distances(mixes, mixes.groupby(result.cluster_id).mean()).loc[
        result.index
    ]
    assigned_distances = [
        distances.at[site, cluster] for site, cluster in result.cluster_id.items()
    ]
    assert np.allclose(result.distance, assigned_distances)
    assert (result.distance > distances.min(axis=1) + 1e-9).sum() <= 0.02 * len(result)


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    mixes = age_mixes(sample_dir)
    result = to_pandas(jobs.site_age_mix_clusters(spark, sample_dir))
    assert (result.distance**2).sum() <= 0.35 * (
        (mixes - mixes.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_warns_on_low_explained_variance(spark, caplog):
    rows = [
        make_record(site, site_id=site, age_range=band)
        for site, band in enumerate(AGE_BANDS)
    ]
    age_mix.clusters(make_dataframe(spark, rows))
    assert "clusters leave 44% of the spread" in caplog.text


def test_week_effects_are_multiplicative_and_match_marginal_totals(spark, data_dir):
    observed = weekly_people(data_dir)

    fitted = to_pandas(jobs.site_week_effects(spark, data_dir))

    cells = fitted.set_index(["site_id", "week_start"])
    assert cells.people.to_dict() == observed[observed > 0].to_dict()
    assert_margins_agree(fitted)
    log_expected = np.log(cells.expected_people).unstack().to_numpy()
    for row, next_row in zip(log_expected, log_expected[1:]):
        log_ratios = (row - next_row)[~np.isnan(row - next_row)]
        assert np.allclose(log_ratios, log_ratios[:1])


def test_week_effects_converge_for_short_lived_sites_and_disjoint_periods(spark):
    cells = [
        (site, site + offset + 5 * (site > 40))
        for site in range(60)
        for offset in range(3)
    ]
    rows = [
        make_record_in_week(
            week, record_id, site_id=site, males=10 ** (record_id * 7 % 5), females=0
        )
        for record_id, (site, week) in enumerate(cells)
    ]
    assert_margins_agree(
        to_pandas(week_effects.fit_site_week_effects(make_dataframe(spark, rows)))
    )


def test_week_effects_converge_with_extreme_outliers(spark):
    rows = [
        make_record_in_week(
            site + offset,
            9 * site + offset,
            site_id=site,
            males=2**31 - 1 if is_outlier else 50,
        )
        for site in range(40)
        for offset, is_outlier in enumerate(
            [site % 13 == 0, False, False, site % 17 == 5]
        )
    ]
    assert_margins_agree(
        to_pandas(week_effects.fit_site_week_effects(make_dataframe(spark, rows)))
    )


def test_uptake_curves_fit_as_well_as_grid_search(spark, data_dir):
    records = read_records_as_pandas(data_dir).query("additional_booster_dose > 0")
    weekly = records.groupby(["site_id", "week_start"]).additional_booster_dose.sum()
    doses_by_site = {
        site: doses[site]
        for site, doses in weekly.groupby("site_id")
        if len(doses) >= 8
    }
    rates = np.geomspace(0.01, 5, 40)[:, None, None]
    midpoints = np.arange(-52, 156, 0.5)[:, None]

    fits = to_pandas(jobs.uptake_curve_fit(spark, data_dir))

    assert sorted(fits.site_id) == sorted(doses_by_site)
    for fit in fits.itertuples():
        doses = doses_by_site[fit.site_id]
        t = np.array([(week - doses.index[0]).days / 7 for week in doses.index])
        y = doses.cumsum().to_numpy()
        assert (fit.active_weeks, fit.boosters) == (len(y), y[-1])
        assert fit.plateau > 0 and 0.01 <= fit.rate <= 5 and -52 <= fit.midpoint <= 156
        curve = fit.plateau / (1 + np.exp(-fit.rate * (t - fit.midpoint)))
        assert fit.rmse == pytest.approx(np.sqrt(np.mean((curve - y) ** 2)))
        sigmoids = 1 / (1 + np.exp(np.minimum(-rates * (t - midpoints), 300)))
        min_sse = (y @ y - (sigmoids @ y) ** 2 / (sigmoids**2).sum(axis=2)).min()
        assert fit.rmse <= np.sqrt(max(min_sse, 0) / len(y)) + 0.002 * fit.boosters


def test_uptake_curve_recovers_known_parameters(spark):
    cumulative_doses = np.rint(90_000 / (1 + np.exp(-0.4 * (np.arange(30) - 12))))
    rows = [
        make_record_in_week(week, week, additional_booster_dose=int(doses))
        for week, doses in enumerate(np.diff(cumulative_doses, prepend=0))
    ]
    [fit] = uptake.fit_uptake_curves(make_dataframe(spark, rows)).collect()
    assert (fit.plateau, fit.rate, fit.midpoint) == pytest.approx(
        (90_000, 0.4, 12), rel=1e-3
    )


def test_extra_iterations_do_not_improve_converged_uptake_curves(
    spark, sample_dir, caplog
):
    def compute_relative_rmse(**fit_options) -> pd.Series:
        fits = to_pandas(
            uptake.fit_uptake_curves(read_records(spark, sample_dir), **fit_options)
        )
        return (fits.rmse / fits.boosters).set_axis(fits.site_id)

    converged_rmse = compute_relative_rmse()
    assert "did not settle" not in caplog.text
    assert (converged_rmse - compute_relative_rmse(tolerance=0)).max() < 1e-7
    compute_relative_rmse(max_steps=3)
    assert "did not settle in 3 steps" in caplog.text


def test_forecast_weights_converge_to_local_minimum(spark, sample_dir, caplog):
    predictors_df = forecast.build_predictors(read_records(spark, sample_dir))
    training_df = predictors_df.where(col("week_start") < FIRST_WEEK)
    training_pdf = to_pandas(training_df)
    x = training_pdf[list(forecast.PREDICTORS)].to_numpy(float)

    def loss(weights: np.ndarray) -> float:
        error = np.abs(training_pdf.actual_people - x @ weights)
        row_losses = (error - np.log1p(error)) / np.sqrt(x.max(axis=1) + 1)
        return row_losses.sum() + ((weights - 0.25) ** 2).sum() / 2

    fitted = forecast.fit_weights(training_df)
    assert "did not settle" not in caplog.text
    perturbations = np.random.default_rng(0).normal(0, 1e-3, (200, 4))
    assert loss(fitted) < min(loss(fitted + delta) for delta in perturbations)
    forecast.fit_weights(training_df, max_passes=1)
    assert "did not settle in 1 passes" in caplog.text


def test_forecast_covers_every_week_following_an_active_week(spark, data_dir):
    people = weekly_people(data_dir).to_dict()
    lagged_people = {
        (site, week + timedelta(7)): count for (site, week), count in people.items()
    }
    expected = [
        (site, week, people.get((site, week), 0), previous)
        for (site, week), previous in lagged_people.items()
        if FIRST_WEEK <= week <= LAST_WEEK
    ]

    result = collect_rows(jobs.site_weekly_forecast(spark, data_dir))

    assert sorted(row[:4] for row in result) == sorted(expected)
    assert all(0 <= row[4] < np.inf for row in result)


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    result = to_pandas(jobs.site_weekly_forecast(spark, sample_dir))
    errors = (
        result[["forecast_people", "previous_people"]]
        .sub(result.actual_people, axis=0)
        .abs()
    )
    assert errors.forecast_people.sum() <= 0.9 * errors.previous_people.sum()


def test_forecast_has_no_lookahead_bias(spark, sample_dir):
    records = read_records(spark, sample_dir)
    cutoff = date(2022, 3, 7)

    def run_backtest(df):
        backtest_df = forecast.backtest(df, FIRST_WEEK, LAST_WEEK)
        return backtest_df.where(col("week_start") <= cutoff).drop("actual_people")

    assert_tables_equal(
        run_backtest(records.where(col("administration_date") < cutoff)),
        run_backtest(records),
    )


def test_imputation_covers_missing_and_held_out_suppliers(spark, data_dir):
    records = (
        read_records_as_pandas(data_dir)
        .drop_duplicates("record_id")
        .set_index("record_id")
    )
    should_impute = records.supplier.isna() | pd.to_datetime(
        records.administration_date
    ).dt.day.isin([10, 20, 30])

    result = to_pandas(jobs.missing_supplier_imputation(spark, data_dir)).set_index(
        "record_id"
    )

    assert result.index.is_unique
    assert result.supplier.to_dict() == records.supplier[should_impute].to_dict()
    assert set(result.predicted_supplier) <= set(records.supplier[~should_impute])
    assert result.confidence.between(0, 1).all()


def test_imputation_outperforms_majority_baseline_and_is_calibrated(spark, sample_dir):
    held_out = to_pandas(jobs.missing_supplier_imputation(spark, sample_dir)).dropna()
    accuracy = (held_out.predicted_supplier == held_out.supplier).mean()
    assert accuracy >= held_out.supplier.value_counts(normalize=True).max() + 0.12
    assert held_out.confidence.mean() == pytest.approx(accuracy, abs=0.05)


def test_imputation_does_not_leak_held_out_labels(spark, awkward_dir):
    records = read_records(spark, awkward_dir)
    is_held_out = dayofmonth("administration_date").isin(10, 20, 30)
    masked_df = records.withColumn(
        "supplier", when(is_held_out, "Z").otherwise(col("supplier"))
    )
    expected_df, result_df = map(imputation.impute_suppliers, [records, masked_df])
    assert_tables_equal(result_df.drop("supplier"), expected_df.drop("supplier"))


def test_imputation_scales_partition_count_with_input_size(spark, monkeypatch):
    labelled_rows = [
        make_record(n, site_id=n % 2, supplier="AB"[n % 2]) for n in range(100)
    ]
    unlabelled_rows = [make_record(100 + n, site_id=n, supplier=None) for n in range(2)]
    original_materialize = imputation.materialize
    plans = []

    def materialize_spy(df, label):
        plans.append(get_physical_plan(df))
        return original_materialize(df, label)

    monkeypatch.setattr(imputation, "materialize", materialize_spy)
    monkeypatch.setattr("vaxtally.operators.skew.ROWS_PER_TASK", 20)

    result_df = imputation.impute_suppliers(
        make_dataframe(spark, 2 * [*labelled_rows, *unlabelled_rows])
    )

    assert sorted(collect_rows(result_df)) == [
        (100, None, "A", 51 / 52),
        (101, None, "B", 51 / 52),
    ]
    assert set(re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plans[0])) == {
        "10",
        "11",
    }
    assert "Aggregate" not in plans[0].rsplit(" Exchange ", 1)[1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_adjusted_share_matches_row_level_logistic_regression(spark, data_dir):
    cohort = (
        read_records_as_pandas(data_dir)
        .query("previous_infection > 0")
        .fillna({"region": "(null)"})
    )
    month = cohort.administration_date.astype(str).str[:7]
    factors = pd.concat([cohort.age_range, cohort.supplier, month], axis=1).map(repr)
    x = np.column_stack([np.ones(len(cohort)), pd.get_dummies(factors).to_numpy(float)])
    y = (cohort.additional_booster_dose > 0).to_numpy(float)
    ridge = np.diag([0] + [0.0001 * len(y)] * (x.shape[1] - 1))
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        probability = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probability * (1 - probability)) @ x + ridge
        weights -= np.linalg.pinv(hessian) @ (x.T @ (probability - y) + ridge @ weights)
    by_region = cohort.assign(observed=100 * y, expected=100 * probability).groupby(
        "region"
    )

    result = to_pandas(jobs.booster_share_adjusted(spark, data_dir)).fillna(
        {"region": "(null)"}
    )

    result = result.set_index("region").sort_index()
    assert result.records.to_dict() == by_region.size().to_dict()
    assert np.allclose(result.observed_percentage, by_region["observed"].mean())
    assert np.allclose(
        result.expected_percentage, by_region["expected"].mean(), rtol=1e-8
    )


@pytest.mark.parametrize("boosters, share", [(None, 0.0), (3, 100.0)])
def test_adjusted_share_is_exact_for_single_class_input(spark, boosters, share):
    rows = [
        make_record(1, previous_infection=1, additional_booster_dose=boosters),
        make_record(2),
    ]
    adjusted_df = case_mix.adjusted_booster_share(make_dataframe(spark, rows))
    assert collect_rows(adjusted_df) == [("LOM", 1, share, share)]


def test_every_record_gets_one_finite_score(spark, data_dir):
    scores = to_pandas(jobs.unusual_record_scores(spark, data_dir))
    assert sorted(scores.record_id) == sorted(
        set(read_records_as_pandas(data_dir).record_id)
    )
    assert np.isfinite(scores[["score", "expected_people"]].to_numpy()).all()


def test_injected_entry_errors_get_high_anomaly_scores(spark, sample_dir):
    # Synthetic errors: multiply the male and female counts by 100 in about 1 in 200 records.
    should_inject = (
        (col("record_id") % 200 == 0) & (col("males") > 0) & (col("females") > 0)
    )
    records = read_records(spark, sample_dir)
    scaled_counts = {
        sex: col(sex) * when(should_inject, 100).otherwise(1)
        for sex in ("males", "females")
    }
    sites = read_table(spark, sample_dir, "sites")

    scores = to_pandas(
        plausibility.score_records(records.withColumns(scaled_counts), sites)
    )

    is_injected = scores.record_id.isin(
        to_pandas(records.where(should_inject)).record_id
    )
    assert (scores.score[is_injected] > scores.score.quantile(0.98)).mean() >= 0.95
    assert scores.score[~is_injected].median() < 1


def test_balanced_but_inflated_counts_get_high_anomaly_scores(spark, sample_dir):
    # Synthetic errors: multiply all six counts by 100 so that only the magnitude is anomalous.
    should_inject = (
        (col("record_id") % 200 == 0) & (col("males") > 0) & (col("females") > 0)
    )
    records = read_records(spark, sample_dir)
    factor = when(should_inject, 100).otherwise(1).cast("long")
    scaled_df = records.withColumns(
        {name: col(name) * factor for name in COUNT_COLUMNS}
    )

    scores = to_pandas(
        plausibility.score_records(scaled_df, read_table(spark, sample_dir, "sites"))
    )

    injected = scores[
        scores.record_id.isin(to_pandas(records.where(should_inject)).record_id)
    ]
    assert (injected.score > scores.score.quantile(0.95)).mean() >= 0.9
    assert (injected.main_reason == "unusual_size").mean() >= 0.95


def test_counts_are_scored_relative_to_site_age_band_and_month(spark):
    baseline = {
        "site_id": 1,
        "age_range": "20-29",
        "administration_date": date(2021, 6, 1),
    }
    low_volume_groups = [
        {"site_id": 2},
        {"age_range": "90+"},
        {"administration_date": date(2021, 8, 1)},
    ]
    large_counts = {"males": 500, "females": 500, "first_dose": 997}
    rows = [
        make_record(n, **baseline | {"site_id": 1 + 10 * (n % 9)}, **large_counts)
        for n in range(900)
    ]
    for group_id, overrides in enumerate(low_volume_groups, 1):
        rows += [
            make_record(1000 * group_id + n, **baseline | overrides) for n in range(100)
        ]
        rows.append(make_record(-group_id, **baseline | overrides, **large_counts))

    scores = plausibility.score_records(
        make_dataframe(spark, rows), make_dataframe(spark, [], "sites")
    )

    assert sorted(row.record_id for row in scores.where("score > 4").collect()) == [
        -3,
        -2,
        -1,
    ]
