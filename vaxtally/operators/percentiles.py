"""Exact percentiles of integer values in groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, isnotnull, lit, when

from vaxtally.operators.joins import as_lookup, null_safe_join


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    bin_width: int,
    count: Column | None = None,
) -> DataFrame:
    """Return each group's number of ``records`` and one column for each of ``percentiles``.

    The p-th percentile is the smallest value that is greater than or equal to at least p% of the
    non-null values. ``count`` is the aggregate that counts them, and defaults to the row count.

    Spark's built-in exact percentile holds all distinct values of a group in one task's memory.
    Here one pass builds a histogram to locate each percentile's bin, and a second aggregates only
    those bins. A task processes a group's bins, or at most ``bin_width`` values of one bin.
    """
    count = F.count("*") if count is None else count
    binned = df.where(isnotnull(value_col)).withColumn(
        "_bin", floor(col(value_col) / bin_width)
    )
    histogram = binned.groupBy(*keys, "_bin").agg(count.alias("_size"))
    target_bins = as_lookup(
        _find_percentile_bins(histogram, keys, sorted(set(percentiles.values())))
    )

    cumulative_window = Window.partitionBy(*keys, "_percent").orderBy(value_col)
    percentile_exprs = [
        F.min(when(col("_percent") == percentile, col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        null_safe_join(binned, target_bins, [*keys, "_bin"])
        .groupBy(*target_bins.columns, value_col)
        .agg(count.alias("_size"))
        .withColumn("_up_to", F.sum("_size").over(cumulative_window))
        .where(col("_up_to") >= col("_rank_in_bin"))
        .groupBy(*keys)
        .agg(F.max("_total").alias("records"), *percentile_exprs)
    )


def _find_percentile_bins(
    histogram: DataFrame, keys: Sequence[str], percentiles: list[int]
) -> DataFrame:
    """Find the bin that contains each percentile of each group, and its rank within that bin."""
    group_window = Window.partitionBy(*keys)
    rank = expr("greatest((_total * _percent + 99) div 100, 1)")
    return (
        histogram.withColumn(
            "_before", F.sum("_size").over(group_window.orderBy("_bin")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(group_window))
        .withColumn("_percent", explode(lit(percentiles)))
        .withColumn("_rank_in_bin", rank - col("_before"))
        .where(col("_rank_in_bin").between(1, col("_size")))
        .select(*keys, "_bin", "_percent", "_rank_in_bin", "_total")
    )
