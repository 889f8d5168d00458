"""Arithmetic on count columns, in 64 bits because adding two counts can overflow 32 bits."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, try_divide


def clamp_non_negative(column: str) -> Column:
    """Replace null and negative counts (reversals) with 0."""
    return greatest(col(column), lit(0).cast("long"))


def people() -> Column:
    """Add the male and female counts, treating nulls and negative values as 0."""
    return clamp_non_negative("males") + clamp_non_negative("females")


def total_doses() -> Column:
    """Add first and second doses as reported, keeping negative values and propagating nulls."""
    return col("first_dose").cast("long") + col("second_dose")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero."""
    return try_divide(numerator, denominator) * 100
