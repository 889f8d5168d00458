"""Top-k selection and row numbering that never sort a whole group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from vaxtally.functions.arrays import array_literal
from vaxtally.workspace import checkpoint_partitions

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order. Each task keeps only its local top ``k``."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked from 1 in ``place``.

    A group receives at most ``k`` rows from each task. Spark's window group limit ensures this for
    a small ``k``; for a larger one, an explicit top-k per input partition runs first.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).where(col("place") <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("_task", spark_partition_id())
        df = rank_and_limit(salted, *keys, "_task").drop("_task", "place")
    return rank_and_limit(df, *keys)


def sort_with_salt(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort globally, salting the sort key so that many equal rows can span several partitions.

    The salt is the input partition ID, used as the last range key. The partition count is fixed,
    because equal rows compress so well that adaptive execution would coalesce them again.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn("_task", spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "_task")
        .drop("_task")
        .sortWithinPartitions(*order_by)
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a global row number starting at 1. The result is globally sorted in that order.

    Rows are range-partitioned and numbered within each partition. Only each partition's row count
    and first ID are collected to the driver, to compute the offsets.
    """
    sorted_df = checkpoint_partitions(
        sort_with_salt(df, order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = array_literal(offsets, "bigint")[col("_range")]
    return sorted_df.select(*df.columns, (col("_serial") + offset).alias(output_col))
