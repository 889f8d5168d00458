"""Report queries over a data directory. :mod:`vaxtally.plans.jobs` writes the results."""

from pyspark.sql import DataFrame, SparkSession

from vaxtally.reports import boosters, peaks, sites, suppliers, totals, zones
from vaxtally.sources.tables import read_records, read_table


def zone_avg_males(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average males per zone for young people's records with more than one booster."""
    return zones.zone_averages(read_records(spark, data_dir)).select(
        "geo_region", "avg_males"
    )


def zone_avg_females(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average females per zone for young people's records with more than one booster."""
    return zones.zone_averages(read_records(spark, data_dir)).select(
        "geo_region", "avg_females"
    )


def zone_averages_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sensitivity analysis of the zone report over all ages and five booster thresholds."""
    return zones.threshold_sweep(read_records(spark, data_dir))


def top_first_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 records by first doses in the youngest and oldest age bands."""
    return peaks.top_doses(read_records(spark, data_dir), "first_dose")


def top_second_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 records by second doses in the youngest and oldest age bands."""
    return peaks.top_doses(read_records(spark, data_dir), "second_dose")


def top_dose_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the top first-dose and second-dose records on date, sorted by total doses descending."""
    return peaks.top_dose_pairs(read_records(spark, data_dir))


def peak_dose_pairs_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each site's top first-dose and second-dose records by date."""
    return peaks.pairs_by_site(read_records(spark, data_dir))


def top_dates_by_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 dates by doses for the youngest and oldest bands, with peak records."""
    return peaks.top_dates(read_records(spark, data_dir))


def top_records_per_region_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three records by first doses per region and day, with their sites."""
    return peaks.top_records_per_region_day(read_records(spark, data_dir))


def booster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of previous-infection records with boosters, per region name."""
    return boosters.booster_share(read_records(spark, data_dir))


def booster_share_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booster report by age, weighted by previously infected people, not records."""
    return boosters.booster_share_by_people(read_records(spark, data_dir))


def supplier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's region count, adults vaccinated and most frequent region."""
    return suppliers.supplier_profile(read_records(spark, data_dir))


def supplier_regions_by_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each supplier's regions by people aged 30 to 89 and, separately, by record count."""
    return suppliers.rank_regions_by_people(read_records(spark, data_dir))


def site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's suppliers, most frequent supplier, adult totals and booster percentage."""
    return sites.site_profile(
        read_records(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def site_successor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve successor chains and roll up each site's people count to its final successor."""
    sites_df = read_table(spark, data_dir, "sites")
    return sites.successor_totals(read_records(spark, data_dir), sites_df)


def dose_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals by zone, supplier, age and month, with all subtotals."""
    return totals.dose_cube(read_records(spark, data_dir))


def age_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return doses by region and dose kind, with one column per age band."""
    return totals.age_band_crosstab(read_records(spark, data_dir))
