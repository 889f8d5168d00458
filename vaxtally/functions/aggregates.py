"""Aggregate expressions with the null handling and tie-breaking rules the reports rely on.

All support partial aggregation before the shuffle, so skewed groups add no extra cost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    min_by,
    sort_array,
    struct,
    when,
)

from vaxtally.functions.counts import clamp_non_negative


def mean_where(column: str, condition: Column) -> Column:
    """Average the non-null values in rows matching the condition, or null if there are none."""
    return avg(when(condition, col(column)))


def sum_where(value: Column, condition: Column) -> Column:
    """Sum the values in rows matching the condition, or 0 if no rows match."""
    return F.sum(when(condition, value).otherwise(0))


def sum_positive(column: str, condition: Column | None = None) -> Column:
    """Sum the positive values in rows matching the optional condition, or 0 if there are none."""
    return (
        F.sum(clamp_non_negative(column))
        if condition is None
        else sum_where(clamp_non_negative(column), condition)
    )


def sorted_distinct(column: str) -> Column:
    """Collect distinct non-null values into a sorted array. For low-cardinality columns only."""
    return sort_array(collect_set(column))


def value_with_max_weight(value_col: str, weight_col: str) -> Column:
    """Return the highest-weight value, possibly null. Break ties by lowest value, nulls last."""
    candidate = col(value_col)
    return min_by(candidate, struct(-col(weight_col), candidate.isNull(), candidate))
