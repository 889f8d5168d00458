"""Record extracts and simple aggregations for tracing report metrics to their source data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    row_number,
)

from vaxtally.functions.aggregates import mean_where, sorted_distinct
from vaxtally.functions.counts import total_doses
from vaxtally.functions.labels import region_to_zone
from vaxtally.operators.groups import (
    most_frequent_per_group,
    filter_groups_by_distinct_count,
)
from vaxtally.operators.joins import semi_join
from vaxtally.operators.ranking import sort_with_salt, top_k
from vaxtally.reports import boosters, suppliers, zones
from vaxtally.schema import RECORD_COLUMNS, YOUNG_AGES, YOUNGEST_AND_OLDEST
from vaxtally.sources.tables import read_records, read_table
from vaxtally.sources.views import run_sql

REGION_ACTIVITY_SQL = """
    SELECT region,
           count(*) AS records,
           min(administration_date) AS first_day,
           max(administration_date) AS last_day
    FROM records
    GROUP BY region
"""

SUPPLIER_CONCENTRATION_SQL = """
    WITH by_code AS (
        SELECT supplier, istat_regional_code, count(*) AS records
        FROM records
        WHERE supplier IS NOT NULL
        GROUP BY supplier, istat_regional_code
    ), by_supplier AS (
        SELECT supplier, CAST(sum(records) AS BIGINT) AS records, max(records) AS in_top_region
        FROM by_code
        GROUP BY supplier
    )
    SELECT *, concentration.top_share > 0.5 AS mostly_one_region
    FROM (SELECT *, in_top_region / records AS top_share FROM by_supplier) AS concentration
"""


def _read_extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir).select("record_id", "site_id", *RECORD_COLUMNS)


def first_dose_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns of the first-dose ranking for all records."""
    return _read_extract_records(spark, data_dir).select(
        "record_id",
        "administration_date",
        "first_dose",
        col("region").alias("region_first_dose"),
    )


def record_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record to its geographic zone."""
    return _read_extract_records(spark, data_dir).select(
        "record_id", "region_name", region_to_zone().alias("geo_region")
    )


def young_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records for people aged 12 to 29."""
    return _read_extract_records(spark, data_dir).where(
        col("age_range").isin(*YOUNG_AGES)
    )


def young_boosted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records included in the zone report."""
    return _read_extract_records(spark, data_dir).where(zones.is_young_and_boosted())


def youngest_or_oldest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the youngest and oldest age groups' records, used by the peak dose report."""
    youngest, oldest = YOUNGEST_AND_OLDEST
    age = col("age_range")
    return _read_extract_records(spark, data_dir).where(
        (age == youngest) | (age == oldest)
    )


def multi_supplier_region_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records from regions with multiple suppliers, used by the booster report."""
    records_df = _read_extract_records(spark, data_dir)
    return semi_join(
        records_df,
        filter_groups_by_distinct_count(records_df, ["region"], "supplier"),
        ["region"],
    )


def records_with_registered_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join records to all registered names for their regional code; provinces can share a code."""
    names_df = read_table(spark, data_dir, "region_register").select(
        "istat_regional_code", col("region_name").alias("registered_name")
    )
    records_df = _read_extract_records(spark, data_dir).select(
        "record_id", "region_name", "istat_regional_code"
    )
    return records_df.join(names_df, "istat_regional_code")


def records_of_site_type(
    spark: SparkSession, data_dir: str, site_type: str = "hub"
) -> DataFrame:
    """Return the records for the given site type, enriched with the site name."""
    records_df = _read_extract_records(spark, data_dir)
    sites_df = read_table(spark, data_dir, "sites")
    join_condition = (records_df.site_id == sites_df.site_id) & (
        sites_df.site_type == site_type
    )
    return records_df.join(sites_df, join_condition).select(
        records_df["*"], sites_df.site_name
    )


def records_by_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort records by the sum of first and second doses, descending with nulls last."""
    records_df = _read_extract_records(spark, data_dir).select(
        "record_id", "administration_date", "region", "first_dose", "second_dose"
    )
    return sort_with_salt(records_df, [total_doses().desc(), "record_id"])


def top_booster_records(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top k records by booster count, breaking ties by lowest record ID."""
    return top_k(
        _read_extract_records(spark, data_dir),
        [desc("additional_booster_dose"), "record_id"],
        k,
    )


def region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's record count and first and last dates using a SQL view."""
    return run_sql(
        _read_extract_records(spark, data_dir), REGION_ACTIVITY_SQL, name="records"
    )


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each supplier's records in its most frequent region."""
    return run_sql(
        _read_extract_records(spark, data_dir),
        SUPPLIER_CONCENTRATION_SQL,
        name="records",
    )


def young_means_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone report's averages per region name, or null if no records qualify."""
    is_eligible = zones.is_young_and_boosted()
    mean_exprs = [
        mean_where(sex, is_eligible).alias(f"avg_{sex}") for sex in ("males", "females")
    ]
    return (
        _read_extract_records(spark, data_dir).groupBy("region_name").agg(*mean_exprs)
    )


def supplier_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per supplier and regional code, including null keys."""
    return (
        _read_extract_records(spark, data_dir)
        .groupBy(*suppliers.TALLY_KEYS)
        .agg(count("*").alias("records"))
    )


def supplier_code_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each supplier's regional codes by descending record count."""
    sort_order = (desc("records"), asc_nulls_last("istat_regional_code"))
    rank = row_number().over(Window.partitionBy("supplier").orderBy(*sort_order))
    return supplier_code_counts(spark, data_dir).withColumn("place", rank)


def usual_code_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent regional code for each supplier."""
    return most_frequent_per_group(
        _read_extract_records(spark, data_dir), ["supplier"], "istat_regional_code"
    )


def regions_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct regional codes per supplier."""
    region_count = count_distinct("istat_regional_code").alias("region_count")
    return _read_extract_records(spark, data_dir).groupBy("supplier").agg(region_count)


def adults_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplier report's adult totals, including records with a null supplier."""
    return (
        _read_extract_records(spark, data_dir)
        .groupBy("supplier")
        .agg(*suppliers.measures())
    )


def infection_counts_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numerator and denominator of the booster percentage per region name."""
    return (
        _read_extract_records(spark, data_dir)
        .groupBy("region_name")
        .agg(*boosters.aggregate_exprs())
    )


def suppliers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of distinct suppliers for each region."""
    distinct_suppliers = sorted_distinct("supplier").alias("suppliers")
    return (
        _read_extract_records(spark, data_dir).groupBy("region").agg(distinct_suppliers)
    )


def multi_supplier_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with multiple suppliers and their distinct supplier counts."""
    regions_df = filter_groups_by_distinct_count(
        _read_extract_records(spark, data_dir), ["region"], "supplier"
    )
    return regions_df.withColumnRenamed("distinct_values", "suppliers")
