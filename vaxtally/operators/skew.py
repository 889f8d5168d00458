"""Isolate a table's few skewed keys so that the remaining keys can be shuffled normally."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    grouping,
    pmod,
    rand,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType

from vaxtally.operators.joins import null_safe_join
from vaxtally.workspace import materialize_and_count

SKEW_THRESHOLD = 100_000
ROWS_PER_TASK = 500_000
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_SAMPLES_PER_SKEWED_KEY = 50


class TableProfile(NamedTuple):
    """A table's row count per group, its min and max key, and its regular and skewed rows.

    Groups are in ascending order, nulls first. Dates are given as epoch days (``unix_date``).
    """

    sizes: dict
    key_span: tuple
    ordinary: DataFrame
    crowded: DataFrame | None


def split_skewed_keys(
    df: DataFrame,
    key: str,
    skew_threshold: int = SKEW_THRESHOLD,
    sample_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows with regular keys and rows with skewed keys (``None`` if absent).

    A key is skewed if it has more than about ``skew_threshold`` rows, estimated from a sample of
    the key column, which must not be null. Every row is in exactly one output regardless of the
    sample. A caller that already scans the keys can sample them in that pass and supply each key's
    ``count`` as ``sample_counts``.
    """
    rate = _sampling_rate(skew_threshold)
    if sample_counts is None:
        sample_counts = df.select(key).sample(rate, seed=0).groupBy(key).count()
    skewed_keys, num_skewed_keys = materialize_and_count(
        sample_counts.where(col("count") > skew_threshold * rate).select(key),
        "crowded_keys",
    )
    if num_skewed_keys == 0:
        return df, None
    return df.join(skewed_keys, key, "left_anti"), df.join(
        skewed_keys, key, "left_semi"
    )


def profile_table(
    df: DataFrame, group_col: str, key: str, crowded_above: int = SKEW_THRESHOLD
) -> TableProfile:
    """Count rows per ``group_col`` (e.g. day or month) and detect skewed keys in a single pass."""
    sampled_key = _sampled_key(key, crowded_above)
    counts = (
        df.select(
            _group(df, group_col).alias("_group"),
            col(key).alias("_key"),
            sampled_key.alias(key),
        )
        .groupingSets([["_group"], [key]], "_group", key)
        .agg(
            (grouping("_group") == 0).alias("is_group"),
            count("*").alias("count"),
            F.min("_key").alias("lowest"),
            F.max("_key").alias("highest"),
        )
    )
    observation = Observation()
    group_sizes = sort_array(
        collect_list(when(col("is_group"), struct("_group", "count")))
    )
    key_range = struct(F.min("lowest"), F.max("highest"))
    sample_counts = counts.observe(
        observation, group_sizes.alias("sizes"), key_range.alias("span")
    ).dropna(subset=key)
    regular_df, skewed_df = split_skewed_keys(df, key, crowded_above, sample_counts)
    return TableProfile(
        dict(observation.get["sizes"]),
        tuple(observation.get["span"]),
        regular_df,
        skewed_df,
    )


def choose_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return the session's shuffle partition count, raised if needed to meet ``ROWS_PER_TASK``."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
        math.ceil(row_count / ROWS_PER_TASK),
    )


def reduce_by_key(
    df: DataFrame,
    key: str,
    reduce_fn: Callable[[DataFrame], DataFrame],
    crowded_above: int = SKEW_THRESHOLD,
    reduce_crowded: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``reduce_fn``, which must only combine rows sharing the high-cardinality ``key``.

    Spark's map-side partial aggregation would hold a whole input split in memory and save almost
    nothing, as most keys have few rows. Instead, rows are counted and shuffled first, into enough
    partitions that task size does not grow with the table. Only skewed keys are reduced before
    their shuffle; pass ``reduce_crowded`` for them if ``reduce_fn`` needs a key's rows in one task.
    """
    spark = df.sparkSession
    observation = Observation()
    # Unsampled rows are counted under a null key, so the same pass gives the total row count.
    counts = df.select(_sampled_key(key, crowded_above).alias(key)).groupBy(key).count()
    sample_counts = counts.observe(observation, F.sum("count").alias("rows")).dropna(
        subset=key
    )
    regular_df, skewed_df = split_skewed_keys(df, key, crowded_above, sample_counts)
    num_partitions = choose_partition_count(spark, observation.get["rows"] or 0)
    # Adaptive execution coalesces small partitions only if no explicit partition count is given.
    is_default_count = num_partitions == int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    partitioned = (
        regular_df.repartition(key)
        if is_default_count
        else regular_df.repartition(num_partitions, key)
    )
    reduced = reduce_fn(partitioned.select(*df.columns))
    return (
        reduced
        if skewed_df is None
        else reduced.unionByName((reduce_crowded or reduce_fn)(skewed_df))
    )


def deduplicate_rows(
    df: DataFrame, key: str, crowded_above: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return the distinct rows of a table whose ``key`` is mostly unique."""
    return reduce_by_key(df, key, lambda subset: subset.distinct(), crowded_above)


def deduplicate_by_range(
    df: DataFrame,
    range_col: str,
    key: str,
    crowded_above: int = SKEW_THRESHOLD,
    sort_first: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct rows in balanced, bounded-size range partitions of ``range_col``.

    If one value spans several partitions, its rows are distributed among them by a hash of ``key``.
    This takes one shuffle where ``distinct`` and a repartition would take two. Only skewed keys are
    deduplicated beforehand, as their duplicates would otherwise all go to a single task.

    Each partition is sorted by the columns in ``sort_first``, then by ``range_col`` and ``key``.
    """
    group_sizes, _, reduced, skewed_df = profile_table(
        df, range_col, key, crowded_above
    )
    if not group_sizes:
        return df
    if skewed_df is not None:
        reduced = reduced.unionByName(skewed_df.distinct())
    sort_cols = [*sort_first, range_col, key]
    other_cols = [name for name in df.columns if name not in sort_cols]
    partitioned = _partition_by_range(
        reduced.select(*sort_cols, *other_cols), range_col, key, group_sizes
    )
    return deduplicate_within_partitions(partitioned, partitioned.columns).select(
        *df.columns
    )


def deduplicate_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on non-skewed ``keys`` by which ``df`` is already partitioned.

    ``dropDuplicates`` would aggregate twice in a row. This takes one sort, or none if presorted.
    """
    running_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.withColumn("_copy", count("*").over(running_window))
        .where("_copy = 1")
        .drop("_copy")
    )


def _partition_by_range(
    df: DataFrame, range_col: str, key: str, group_sizes: dict
) -> DataFrame:
    """Repartition by a ``_range`` ID derived from the row count of each ``range_col`` value.

    ``repartitionByRange`` would need another full scan of all columns to find its bounds.
    """
    spark = df.sparkSession
    *offsets, row_count = accumulate(group_sizes.values(), initial=0)
    group_ranges = pa.table(
        {
            "_group": list(group_sizes),
            "_start": offsets,
            "_size": list(group_sizes.values()),
        }
    )
    # Adaptive execution never coalesces these partitions, so a small table gets just one per core.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )
    position = col("_start") + pmod(xxhash64(key), "_size")
    grouped = df.withColumn("_group", _group(df, range_col))
    return (
        null_safe_join(
            grouped, broadcast(spark.createDataFrame(group_ranges)), ["_group"], "left"
        )
        .select(
            *df.columns,
            (position / row_count * num_partitions).cast("int").alias("_range"),
        )
        .repartitionById(num_partitions, "_range")
    )


def _group(df: DataFrame, group_col: str) -> Column:
    """Return the column with dates as epoch days, as Python's date range is narrower than Spark's."""
    return (
        unix_date(group_col)
        if df.schema[group_col].dataType == DateType()
        else col(group_col)
    )


def _sampled_key(key: str, crowded_above: int) -> Column:
    """Return the key for sampled rows, else null. The sample is large enough to detect skew."""
    return when(rand(seed=0) < _sampling_rate(crowded_above), col(key))


def _sampling_rate(crowded_above: int) -> float:
    return min(1.0, _SAMPLES_PER_SKEWED_KEY / crowded_above)
