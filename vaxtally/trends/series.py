"""People vaccinated at each site, by day and by week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from vaxtally.functions.counts import people
from vaxtally.functions.dates import week_start
from vaxtally.operators.filters import filter_not_null

SITE_DAY_KEYS = ("site_id", "administration_date")


def people_by_site_day(records: DataFrame) -> DataFrame:
    """Sum ``people`` for each site and date that has records."""
    valid_records = filter_not_null(records, *SITE_DAY_KEYS)
    return valid_records.groupBy(*SITE_DAY_KEYS).agg(F.sum(people()).alias("people"))


def people_by_site_week(records: DataFrame) -> DataFrame:
    """Sum ``people`` for each site and ``week_start`` that has records."""
    return (
        filter_not_null(records, *SITE_DAY_KEYS)
        .groupBy("site_id", week_start().alias("week_start"))
        .agg(F.sum(people()).alias("people"))
    )


def daily_moving_average(records: DataFrame) -> DataFrame:
    """Return each site's gap-filled daily series with a 7-day moving average and running total."""
    site_window = Window.partitionBy("site_id").orderBy("administration_date")
    days_to_next = datediff(
        lead("administration_date").over(site_window), "administration_date"
    )
    # Explode each active day to fill the gap after it, which avoids joining a calendar table.
    daily_series = (
        people_by_site_day(records)
        .withColumns(
            {
                "empty_days": coalesce(days_to_next - 1, lit(0)),
                "people_to_date": F.sum("people").over(site_window),
            }
        )
        .withColumn("offset", explode(sequence(lit(0), "empty_days")))
        .withColumns(
            {
                "administration_date": date_add("administration_date", col("offset")),
                "people": when(col("offset") == 0, col("people")).otherwise(0),
            }
        )
    )
    total_7_days_ago = lag(col("people_to_date") - col("people"), 6).over(site_window)
    return daily_series.select(
        *SITE_DAY_KEYS,
        "people",
        ((col("people_to_date") - total_7_days_ago) / 7).alias("mean_7_days"),
        lag("people", 7).over(site_window).alias("people_week_before"),
        "people_to_date",
    )
