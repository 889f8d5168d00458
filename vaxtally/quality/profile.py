"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    isnotnull,
    lit,
    stack,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, IntegralType

from vaxtally.schema import RECORD_COLUMNS


def column_profile(df: DataFrame, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Compute the null count, exact distinct count, range and mode of each column.

    A single scan computes value counts for all columns, and every statistic is derived from them.
    Integers and dates are encoded as numbers to preserve ordering; other types compare as strings.
    """
    date_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, DateType)
    ]
    integer_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    ]

    def encode_column(index: int, name: str) -> list[Column]:
        number, text = lit(0), lit("")
        if name in date_cols:
            number = unix_date(name)
        elif name in integer_cols:
            number = col(name)
        else:
            text = col(name).cast("string")
        return [lit(index), number.cast("long"), text]

    stack_exprs = [
        expr
        for index, name in enumerate(columns)
        for expr in encode_column(index, name)
    ]
    value_counts = (
        df.select(
            stack(lit(len(columns)), *stack_exprs).alias("index", "number", "text")
        )
        .groupBy("index", "number", "text")
        .agg(count("*").alias("rows"))
    )
    # Add a zero-count row per column so that every column appears even when the table is empty.
    zero_counts = df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("int").alias("index"), lit(0).alias("rows")
    )
    has_value = isnotnull("number") & isnotnull("text")
    value = when(has_value, struct("number", "text"))
    mode_sort_key = when(
        has_value, struct((-col("rows")).alias("rarity"), "number", "text")
    )
    profile = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(lit(list(columns))[col("index")].alias("column_name"))
        .agg(
            F.sum(when(~has_value, col("rows"))).alias("null_rows"),
            count_if(has_value).alias("distinct_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(mode_sort_key).alias("top_value"),
            F.max(when(has_value, col("rows")).otherwise(0)).alias("top_rows"),
        )
    )

    def as_text(name: str) -> Column:
        number = col(f"{name}.number")
        date_value = date_from_unix_date(number.try_cast("int"))
        return (
            when(col("column_name").isin(date_cols), date_value.cast("string"))
            .when(col("column_name").isin(integer_cols), number.cast("string"))
            .otherwise(col(f"{name}.text"))
        )

    return profile.withColumns(
        {n: as_text(n) for n in ("min_value", "max_value", "top_value")}
    )
