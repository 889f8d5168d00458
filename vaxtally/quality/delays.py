"""Reporting delay statistics and nowcasts that adjust recent totals for late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    lit,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

from vaxtally.functions.aggregates import sum_where
from vaxtally.functions.counts import people
from vaxtally.functions.dates import SECONDS_PER_DAY, month_start, reporting_lag_days
from vaxtally.operators.filters import filter_not_null
from vaxtally.operators.percentiles import exact_percentiles

DELAY_PERCENTILES = {
    "p50_seconds": 50,
    "p90_seconds": 90,
    "p99_seconds": 99,
    "max_seconds": 100,
}


def delay_percentiles(records: DataFrame) -> DataFrame:
    """Compute exact reporting delay percentiles per region and month.

    The delay is the number of seconds from 00:00 UTC on the administration date to ``reported_at``.
    """
    day_start = unix_date("administration_date").cast("long") * SECONDS_PER_DAY
    delays = records.withColumns(
        {"month_start": month_start(), "delay": unix_seconds("reported_at") - day_start}
    )
    return exact_percentiles(
        delays,
        ["region", "month_start"],
        "delay",
        DELAY_PERCENTILES,
        bin_width=SECONDS_PER_DAY // 24,
        count=count_distinct("record_id"),
    )


def nowcast(records: DataFrame, as_of_date: date, max_lag_days: int = 28) -> DataFrame:
    """Estimate final totals for the last ``max_lag_days`` days from data known on ``as_of_date``.

    Days at least ``max_lag_days`` old are considered settled. A day that is n days old is assumed
    to be as complete as the region's settled days were after n days. Records with a reporting lag
    above ``max_lag_days`` are excluded from both settled and recent days.
    """
    age = datediff(lit(as_of_date), "administration_date")
    lag = reporting_lag_days()
    is_settled = age >= max_lag_days
    cutoff = timestamp_seconds(
        (unix_date(lit(as_of_date)).cast("long") + 1) * SECONDS_PER_DAY
    )
    # Group settled records by lag and recent ones by age, so equal day offsets share a row.
    totals_by_offset = (
        filter_not_null(records, "region")
        .where(
            (col("administration_date") <= as_of_date) & (col("reported_at") < cutoff)
        )
        .where(lag <= max_lag_days)
        .groupBy(
            "region",
            when(is_settled, greatest(lag, lit(0))).otherwise(age).alias("days"),
        )
        .agg(
            sum_where(people(), is_settled).alias("settled_people"),
            F.sum(when(~is_settled, people())).alias("known_people"),
        )
    )
    region_window = Window.partitionBy("region")
    completeness = try_divide(
        F.sum("settled_people").over(region_window.orderBy("days")),
        F.sum("settled_people").over(region_window),
    )
    return (
        totals_by_offset.withColumn("completeness", completeness)
        .where(isnotnull("known_people"))
        .select(
            "region",
            date_sub(lit(as_of_date), col("days")).alias("administration_date"),
            "known_people",
            "completeness",
            try_divide("known_people", "completeness").alias("estimated_people"),
        )
    )
