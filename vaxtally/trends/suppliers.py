"""Supplier usage trends across regions, sites and weeks."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    equal_null,
    lag,
    min_by,
    month,
    size,
    sort_array,
    when,
    year,
    zeroifnull,
)

from vaxtally.functions.aggregates import value_with_max_weight
from vaxtally.functions.counts import people
from vaxtally.functions.dates import month_start, week_start
from vaxtally.operators.filters import filter_not_null
from vaxtally.workspace import materialize_and_count


def share_by_month(records: DataFrame) -> DataFrame:
    """Compute each supplier's monthly and prior-month share of people vaccinated per region.

    The prior share is 0 if only other suppliers were used, and null if the region had no records.
    """
    month_index = year("month_start") * 12 + month("month_start")
    region_window = Window.partitionBy("region").orderBy(month_index)
    supplier_window = Window.partitionBy("region", "supplier").orderBy(month_index)
    total = F.sum("people")
    return (
        filter_not_null(records, "region", "supplier", "administration_date")
        .where((col("males") > 0) | (col("females") > 0))
        .groupBy("region", month_start().alias("month_start"), "supplier")
        .agg(F.sum(people()).alias("people"))
        .withColumns(
            {
                "share": col("people") / total.over(region_window.rangeBetween(0, 0)),
                "all_before": total.over(region_window.rangeBetween(-1, -1)),
            }
        )
        .withColumn(
            "previous_share",
            zeroifnull(total.over(supplier_window.rangeBetween(-1, -1)))
            / col("all_before"),
        )
        .drop("all_before")
    )


def top_supplier_streaks(records: DataFrame) -> DataFrame:
    """Find each site's streaks of active weeks with the same most frequent supplier."""
    site_window = Window.partitionBy("site_id").orderBy("week_start")
    is_new_streak = ~equal_null("supplier", "leader_before")
    return (
        _weekly_supplier_counts(records)
        .groupBy("site_id", "week_start")
        .agg(value_with_max_weight("supplier", "records").alias("supplier"))
        .withColumn("leader_before", lag("supplier").over(site_window))
        .withColumn(
            "first_week",
            F.max(when(is_new_streak, col("week_start"))).over(site_window),
        )
        .groupBy("site_id", "first_week")
        .agg(
            F.max("week_start").alias("last_week"),
            count("*").cast("int").alias("active_weeks"),
            F.min("supplier").alias("supplier"),
            min_by("leader_before", "week_start").alias("previous_supplier"),
        )
    )


def frequent_supplier_sets(
    records: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find sets of two or more suppliers with support of at least ``1 / support_denominator``.

    Each site-week is one basket of distinct suppliers. FP-growth prunes infrequent suppliers
    first and avoids enumerating every subset of a basket.
    """
    baskets, basket_count = materialize_and_count(
        _weekly_supplier_counts(records)
        .groupBy("site_id", "week_start")
        .agg(collect_list("supplier").alias("items"))
        .select("items"),
        "site_weeks",
    )
    basket_count = max(basket_count, 1)
    # Subtract 0.5 from the minimum count so that floating-point error cannot shift the threshold.
    min_count = -(-basket_count // support_denominator)
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return itemsets.where(size("items") > 1).select(
        sort_array("items").alias("suppliers"),
        col("freq").alias("site_weeks"),
        (col("freq") / basket_count).alias("support"),
    )


def _weekly_supplier_counts(records: DataFrame) -> DataFrame:
    return (
        filter_not_null(records, "site_id", "supplier", "administration_date")
        .groupBy("site_id", week_start().alias("week_start"), "supplier")
        .agg(count("*").alias("records"))
    )
