"""Per-key ``row_number`` and ``lead``, where a skewed key may have too many rows for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, row_number

from vaxtally.operators.joins import as_lookup
from vaxtally.operators.ranking import SortOrder, with_global_row_number
from vaxtally.operators.skew import SKEW_THRESHOLD, split_skewed_keys


def number_distinct_rows(
    df: DataFrame,
    key: str,
    order_by: SortOrder,
    lead_col: str,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Deduplicate rows, then add a per-key ``number`` and the next ``lead_col`` as ``following``.

    A regular key is shuffled once, then deduplicated and numbered in a single task. A key with more
    than about ``skew_threshold`` rows is deduplicated before the shuffle and sorted across the
    cluster. Both paths give the same result. The key must not be null.
    """
    regular_df, skewed_df = split_skewed_keys(df, key, skew_threshold)
    numbered = _number_regular_keys(
        regular_df.select(*df.columns), key, order_by, lead_col
    )
    if skewed_df is None:
        return numbered
    return numbered.unionByName(_number_skewed_keys(skewed_df, key, order_by, lead_col))


def _number_regular_keys(
    df: DataFrame, key: str, order_by: SortOrder, lead_col: str
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order_by)
    return (
        df.repartition(key)
        .distinct()
        .withColumn("number", row_number().over(window).cast("long"))
        .withColumn("following", lead(lead_col).over(window))
    )


def _number_skewed_keys(
    df: DataFrame, key: str, order_by: SortOrder, lead_col: str
) -> DataFrame:
    numbered = with_global_row_number(df.distinct(), [key, *order_by], "_position")
    key_offsets = numbered.groupBy(key).agg(F.min("_position").alias("_start"))
    successors = numbered.select(
        key, (col("_position") - 1).alias("_position"), col(lead_col).alias("following")
    )
    return (
        numbered.join(as_lookup(key_offsets), key)
        .join(successors, [key, "_position"], "left")
        .withColumn("number", col("_position") - col("_start") + 1)
        .select(*df.columns, "number", "following")
    )
