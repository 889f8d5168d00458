"""Approximate aggregation and sampling jobs over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from vaxtally.sketches import estimates, sampling
from vaxtally.sources.tables import read_records


def approx_site_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many sites used each supplier, weekly and over a rolling four-week window."""
    return estimates.estimate_distinct_sites(read_records(spark, data_dir))


def approx_session_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p50, p90 and p99 of people per record, since backlogs distort the mean."""
    return estimates.session_size_quantiles(read_records(spark, data_dir))


def approx_busiest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with at least 1% of a region's records, which skew reports based on row counts."""
    return estimates.find_busiest_sites(read_records(spark, data_dir))


def stratified_record_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a deterministic, weighted audit sample of 20 records per region and age range."""
    return sampling.stratified_sample(read_records(spark, data_dir), seed=seed)
