"""Row filters that support predicate pushdown."""

import functools
import operator

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this is pushed down to Parquet."""
    return df.where(
        functools.reduce(operator.and_, (isnotnull(name) for name in columns))
    )
