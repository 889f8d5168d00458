"""Array and map column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    explode,
    from_json,
    lit,
    sqrt,
    zip_with,
)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Predicate pushdown inlines a regular expression into every pushed filter. The optimizer cannot
    inline generator output, so a single-row ``explode`` acts as an optimization barrier.
    """
    return explode(array(expr))


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal that, unlike ``lit``, is a single expression at any length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_literal(mapping: Mapping[str, float], value_type: str) -> Column:
    """Build a string-to-number map literal as a single expression."""
    return from_json(lit(json.dumps(mapping)), f"map<string, {value_type}>")


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    """Compute the Euclidean distance between two arrays of equal length."""
    squared_diffs = zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
