"""Time series and coverage jobs over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from vaxtally.sources.tables import read_records, read_table
from vaxtally.trends import coverage, series, suppliers, waits


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily people counts per site, with a 7-day average and running total."""
    return series.daily_moving_average(read_records(spark, data_dir))


def regional_coverage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly first-dose, second-dose and booster coverage per region and age band."""
    population = read_table(spark, data_dir, "population")
    return coverage.regional_curve(read_records(spark, data_dir), population)


def site_coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each site's first doses reached 25, 50 and 75 percent of its residents."""
    population = read_table(spark, data_dir, "population")
    return coverage.site_milestones(read_records(spark, data_dir), population)


def supplier_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's monthly and prior-month share of people vaccinated per region."""
    return suppliers.share_by_month(read_records(spark, data_dir))


def leading_supplier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's streaks of weeks with the same top supplier, showing when it switched."""
    return suppliers.top_supplier_streaks(read_records(spark, data_dir))


def supplier_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of suppliers that sites frequently use together in the same week."""
    return suppliers.frequent_supplier_sets(read_records(spark, data_dir))


def second_dose_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the second-dose wait per region and age band, assuming FIFO order."""
    return waits.second_dose_wait(read_records(spark, data_dir))
