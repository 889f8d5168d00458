"""Modelling jobs that read from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vaxtally.models import (
    age_mix,
    case_mix,
    forecast,
    imputation,
    plausibility,
    uptake,
    week_effects,
)
from vaxtally.sources.tables import read_records, read_table


def similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar sites by age mix for each site, for like-for-like comparisons."""
    return age_mix.find_similar_sites(read_records(spark, data_dir))


def site_age_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into six segments by age mix."""
    return age_mix.clusters(read_records(spark, data_dir))


def site_week_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's expected weekly volume from its size and a shared week effect."""
    return week_effects.fit_site_week_effects(read_records(spark, data_dir))


def uptake_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an S-curve to each site's cumulative boosters to compare rate, timing and saturation."""
    return uptake.fit_uptake_curves(read_records(spark, data_dir))


def site_weekly_forecast(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2022, 1, 3),
    last_week: date = date(2022, 12, 26),
) -> DataFrame:
    """Forecast each active site's people count one week ahead, backtested over a year."""
    return forecast.backtest(read_records(spark, data_dir), first_week, last_week)


def missing_supplier_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing suppliers, and predict suppliers on held-out days to measure accuracy."""
    return imputation.impute_suppliers(read_records(spark, data_dir))


def booster_share_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's booster share with that expected from age, supplier and month."""
    return case_mix.adjusted_booster_share(read_records(spark, data_dir))


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each record given its site, age band and date."""
    sites = read_table(spark, data_dir, "sites")
    return plausibility.score_records(read_records(spark, data_dir), sites)
