"""Per-group aggregations based on value frequencies and distinct counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from vaxtally.functions.aggregates import value_with_max_weight


def most_frequent_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's most frequent value and its number of ``occurrences``.

    Unlike ``mode``, this counts null as a value. Ties resolve to the lowest value, nulls last.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    return counts.groupBy(*keys).agg(
        value_with_max_weight(value_col, "_rows").alias(value_col),
        F.max("_rows").alias("occurrences"),
    )


def filter_groups_by_distinct_count(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: int = 1
) -> DataFrame:
    """Return the groups whose non-null ``distinct_values`` count exceeds ``threshold``."""
    return (
        df.groupBy(*keys)
        .agg(count_distinct(value_col).alias("distinct_values"))
        .where(col("distinct_values") > threshold)
    )
