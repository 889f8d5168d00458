"""Date expressions that are independent of the session time zone."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    expr,
    floor,
    isnull,
    lit,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def week_start(date_col: Column | str = "administration_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str = "administration_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def utc_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def reporting_lag_days() -> Column:
    """Return the days from administration to the UTC report date, negative if reported earlier."""
    return datediff(utc_day("reported_at"), "administration_date")


def is_in_dates(column: str, epoch_days: Collection[int | None]) -> Column:
    """Check whether a date is in ``epoch_days`` (``unix_date`` values). None matches null.

    The predicate uses the column directly, which allows partition pruning and row group skipping.
    """
    dates_sql = ", ".join(
        f"date_from_unix_date({day:d})" for day in epoch_days if day is not None
    )
    matches_date = expr(f"`{column}` IN ({dates_sql})") if dates_sql else lit(False)
    return matches_date | isnull(column) if None in epoch_days else matches_date
