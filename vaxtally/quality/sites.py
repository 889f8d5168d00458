"""Data quality checks for site reporting.

The data can be heavily skewed towards one site. Records are therefore aggregated to site-days
before any window or join by site, which bounds a site's row count by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    median,
    when,
)

from vaxtally.functions.aggregates import sum_where
from vaxtally.operators.filters import filter_not_null
from vaxtally.operators.groups import filter_groups_by_distinct_count
from vaxtally.operators.joins import semi_join
from vaxtally.trends.series import SITE_DAY_KEYS, people_by_site_day


def reconcile_with_register(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the reporting status and register mismatch counts for every site in either table."""
    daily_counts = (
        filter_not_null(records, "site_id")
        .groupBy(*SITE_DAY_KEYS, "region")
        .agg(count("*").alias("rows"))
    )
    register = sites.select(
        "site_id",
        "opened_on",
        "closed_on",
        col("region").alias("site_region"),
        lit(True).alias("registered"),
    )
    finding = (
        when(isnull("registered"), "unregistered")
        .when(isnull("rows"), "silent")
        .otherwise("reporting")
    )
    conditions = {
        "records": isnotnull("rows"),
        "before_opening": col("administration_date") < col("opened_on"),
        "after_closing": col("administration_date") > col("closed_on"),
        "other_region": col("region") != col("site_region"),
    }
    return (
        daily_counts.join(register, "site_id", "full")
        .groupBy("site_id", finding.alias("finding"))
        .agg(
            *[
                sum_where(col("rows"), cond).alias(name)
                for name, cond in conditions.items()
            ]
        )
    )


def find_reporting_gaps(records: DataFrame, min_days: int = 14) -> DataFrame:
    """Find gaps of at least ``min_days`` without records between two active days of a site."""
    site_window = Window.partitionBy("site_id").orderBy("administration_date")
    return (
        filter_not_null(records, *SITE_DAY_KEYS)
        .select(*SITE_DAY_KEYS)
        .distinct()
        .withColumn("day_before", lag("administration_date").over(site_window))
        .select(
            "site_id",
            date_add("day_before", 1).alias("gap_start"),
            date_sub("administration_date", 1).alias("gap_end"),
            (datediff("administration_date", "day_before") - 1).alias("missing_days"),
        )
        .where(col("missing_days") >= min_days)
    )


def find_daily_outliers(
    records: DataFrame, threshold: float = 10, min_days: int = 10
) -> DataFrame:
    """Find daily totals over ``threshold`` median absolute deviations (MAD) from the site median.

    Medians are exact. Sites with fewer than ``min_days`` days or a MAD of zero are skipped.
    """
    site_window = Window.partitionBy("site_id")
    abs_deviation = F.abs(col("people") - col("median_people"))
    return (
        people_by_site_day(records)
        .withColumn("days", count("*").over(site_window))
        .withColumn("median_people", median("people").over(site_window))
        .where(col("days") >= min_days)
        .withColumn("median_deviation", median(abs_deviation).over(site_window))
        .where(col("median_deviation") > 0)
        .where(abs_deviation > threshold * col("median_deviation"))
        .drop("days")
    )


def mixed_supplier_day_records(records: DataFrame) -> DataFrame:
    """Return all rows for site-days with more than one supplier."""
    non_null_records = filter_not_null(records, *SITE_DAY_KEYS, "supplier")
    return semi_join(
        records,
        filter_groups_by_distinct_count(non_null_records, SITE_DAY_KEYS, "supplier"),
        SITE_DAY_KEYS,
    )
