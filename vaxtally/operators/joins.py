"""Skew-tolerant joins between a large table and a derived DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from vaxtally.workspace import materialize_and_count

BROADCAST_ROWS = 2_000_000


def as_lookup(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate for use as the lookup side of a join with a large table.

    Joined directly, the aggregate would share its shuffle with the join, which prevents adaptive
    query execution (AQE) from splitting skewed partitions. Once materialized, its size is known.
    If it is within both ``BROADCAST_ROWS`` and Spark's byte threshold, it is broadcast and the
    large table is not shuffled. Otherwise the join gets its own shuffle, where AQE handles skew.
    """
    materialized, row_count = materialize_and_count(summary, "lookup")
    return materialized if row_count <= BROADCAST_ROWS else materialized.hint("merge")


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``left`` rows whose key is in ``right``, keeping duplicates and dropping null keys."""
    lookup = as_lookup(right.select(*keys).distinct())
    return left.join(lookup, list(keys), "left_semi").select(*left.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join with null-safe equality. Key columns appear once."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
