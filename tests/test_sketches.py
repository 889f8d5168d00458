"""Tests that compare approximate aggregates and samples with exact counts."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.comparison import (
    assert_tables_equal,
    to_pandas,
    read_records_as_pandas,
    collect_rows,
)
from vaxtally.sketches import estimates, jobs, sampling
from vaxtally.sources.tables import read_records

STRATUM_COLUMNS = ["region", "age_range"]
NULL_LABELS = dict.fromkeys(STRATUM_COLUMNS, "(null)")


def test_site_reach_is_within_tolerance_of_exact_counts(spark, data_dir):
    valid_records = read_records_as_pandas(data_dir).dropna(
        subset=["supplier", "site_id", "week_start"]
    )
    sites = {
        key: set(group)
        for key, group in valid_records.groupby(["supplier", "week_start"]).site_id
    }

    result = collect_rows(jobs.approx_site_reach(spark, data_dir))

    assert sorted(row[:2] for row in result) == sorted(sites)
    for supplier, week, weekly_estimate, four_week_estimate in result:
        weekly_sites = [
            sites.get((supplier, week - timedelta(weeks=lag)), set())
            for lag in range(4)
        ]
        assert weekly_estimate == pytest.approx(len(weekly_sites[0]), rel=0.05, abs=2)
        assert four_week_estimate == pytest.approx(
            len(set().union(*weekly_sites)), rel=0.05, abs=2
        )


def test_site_reach_is_accurate_with_more_sites_than_registers(spark):
    records = spark.range(600_000).select(
        lit("A").alias("supplier"),
        (col("id") % 400_000).alias("site_id"),
        expr("date_add(DATE '2021-06-07', 7 * int(id / 300000))").alias(
            "administration_date"
        ),
    )
    second_week = max(collect_rows(estimates.estimate_distinct_sites(records)))
    assert second_week[2:] == pytest.approx((300_000, 400_000), rel=0.03)


def test_session_size_quantiles_are_within_rank_error(spark, data_dir):
    sizes = dict(
        list(
            read_records_as_pandas(data_dir)
            .fillna(NULL_LABELS)
            .groupby(STRATUM_COLUMNS)
            .people
        )
    )

    result = to_pandas(jobs.approx_session_size_quantiles(spark, data_dir)).fillna(
        NULL_LABELS
    )

    assert sorted(zip(result.region, result.age_range)) == sorted(sizes)
    for row in result.itertuples():
        session_sizes = sizes[row.region, row.age_range]
        assert row.records == len(session_sizes)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in session_sizes.values
            assert (session_sizes < value).mean() <= quantile + 0.002
            assert (session_sizes <= value).mean() >= quantile - 0.002


def test_busiest_sites_satisfy_frequency_and_error_bounds(spark, data_dir):
    counts = read_records_as_pandas(data_dir).groupby(["region", "site_id"]).size()
    totals = counts.groupby("region").transform("sum")

    result = to_pandas(jobs.approx_busiest_sites(spark, data_dir)).set_index(
        ["region", "site_id"]
    )

    assert set(counts.index[counts >= 0.01 * totals]) <= set(result.index)
    assert set(result.index) <= set(counts.index[counts >= 0.005 * totals])
    for key, row in result.iterrows():
        assert row.region_records == totals[key]
        assert abs(row.estimated_records - counts[key]) <= 0.005 * totals[key]


def test_busiest_sites_are_accurate_with_more_sites_than_counters(spark):
    site_expr = expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    )
    records = spark.range(500_000).select(
        lit("LOM").alias("region"), site_expr.alias("site_id")
    )
    [(_, site_id, estimate, _)] = collect_rows(estimates.find_busiest_sites(records))
    assert site_id == -1
    assert estimate == pytest.approx(5000, abs=1000)


def test_sample_has_up_to_twenty_weighted_records_per_stratum(spark, data_dir):
    records = (
        read_records_as_pandas(data_dir)
        .drop_duplicates("record_id")
        .fillna(NULL_LABELS)
    )

    sample = to_pandas(jobs.stratified_record_sample(spark, data_dir)).fillna(
        NULL_LABELS
    )

    assert sample.record_id.is_unique
    stratum_samples = dict(list(sample.groupby(STRATUM_COLUMNS)))
    assert len(stratum_samples) == records.groupby(STRATUM_COLUMNS).ngroups
    for stratum, record_ids in records.groupby(STRATUM_COLUMNS).record_id:
        assert len(stratum_samples[stratum]) == min(20, len(record_ids))
        assert set(stratum_samples[stratum].record_id) <= set(record_ids)
        assert np.allclose(
            stratum_samples[stratum].weight,
            len(record_ids) / len(stratum_samples[stratum]),
        )


def test_sample_is_not_biased_by_record_id(spark, sample_dir):
    records = read_records_as_pandas(sample_dir).drop_duplicates("record_id")
    ids = records.groupby(STRATUM_COLUMNS, dropna=False).record_id
    records = records.assign(lower=ids.rank(pct=True) <= 0.5)[
        ids.transform("size") >= 100
    ]

    sample = to_pandas(jobs.stratified_record_sample(spark, sample_dir))

    in_lower_half = records.lower[records.record_id.isin(sample.record_id)]
    assert in_lower_half.mean() == pytest.approx(
        0.5, abs=2 / np.sqrt(len(in_lower_half))
    )


def test_sample_depends_on_seed_not_row_order(spark, awkward_dir):
    records = read_records(spark, awkward_dir)
    sample = sampling.stratified_sample(records)
    assert_tables_equal(
        sampling.stratified_sample(records.repartition(5, "males")), sample
    )
    assert set(collect_rows(sampling.stratified_sample(records, seed=1))) != set(
        collect_rows(sample)
    )
