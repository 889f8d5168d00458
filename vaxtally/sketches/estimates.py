"""Estimates that shuffle one small summary per task and group instead of raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_date,
)

from vaxtally.functions.counts import people
from vaxtally.functions.dates import week_start
from vaxtally.operators.filters import filter_not_null
from vaxtally.operators.percentiles import exact_percentiles
from vaxtally.workspace import materialize

SIZE_PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


def estimate_distinct_sites(records_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct sites per supplier, weekly and over a trailing four-week window.

    Weekly HyperLogLog sketches are merged for the four-week window. Each sketch has
    ``2 ** precision`` registers; the default gives a standard error of 0.8%.
    """
    supplier_window = Window.partitionBy("supplier").orderBy(unix_date("week_start"))
    rolling_window = supplier_window.rangeBetween(-21, 0)
    return (
        filter_not_null(records_df, "supplier", "site_id", "administration_date")
        .groupBy("supplier", week_start().alias("week_start"))
        .agg(hll_sketch_agg("site_id", precision).alias("sites"))
        .select(
            "supplier",
            "week_start",
            hll_sketch_estimate("sites").alias("sites_week"),
            hll_sketch_estimate(hll_union_agg("sites").over(rolling_window)).alias(
                "sites_4_weeks"
            ),
        )
    )


def session_size_quantiles(records_df: DataFrame) -> DataFrame:
    """Compute the median and upper percentiles of people per record, by region and age range.

    Sizes are low-cardinality integers, so a frequency table is smaller and faster than a quantile
    sketch, and gives exact results.
    """
    group_columns = ["region", "age_range"]
    histogram_df = materialize(
        records_df.groupBy(*group_columns, people().alias("people")).count(), "sizes"
    )
    return exact_percentiles(
        histogram_df,
        group_columns,
        "people",
        SIZE_PERCENTILES,
        2**16,
        count=F.sum("count"),
    )


def find_busiest_sites(records_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the heavy-hitter sites in each region.

    Every site with at least ``share`` of its region's records is returned, and no site with less
    than half that. A frequent-items sketch with ``20 / share`` counters has an error below
    ``share / 5``, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    threshold = 0.75 * share
    top_k = int(2 / share)
    num_counters = int(20 / share)
    top_sites = call_function(
        "approx_top_k", col("site_id"), lit(top_k), lit(num_counters)
    )
    return (
        filter_not_null(records_df, "region", "site_id")
        .groupBy("region")
        .agg(top_sites.alias("sites"), count("*").alias("region_records"))
        .select(
            "region",
            inline("sites").alias("site_id", "estimated_records"),
            "region_records",
        )
        .where(col("estimated_records") >= threshold * col("region_records"))
    )
