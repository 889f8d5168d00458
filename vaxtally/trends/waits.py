"""Estimate the wait between first and second doses from aggregate counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    unix_date,
)

from vaxtally.functions.aggregates import sum_positive
from vaxtally.operators.filters import filter_not_null


def second_dose_wait(records: DataFrame, overdue_after_days: int = 42) -> DataFrame:
    """Estimate the second-dose wait per region and age band, assuming FIFO order.

    The n-th second dose is matched with the n-th first dose, without exploding to one row per
    dose. The total wait is the sum of the epoch days of the matched second doses minus that of
    the matched first doses. A second dose is overdue if its matching first dose was given more
    than ``overdue_after_days`` days earlier. Both metrics are derived from running totals.
    """
    group_keys = ["region", "age_range"]
    group_window = Window.partitionBy(*group_keys)
    cumulative_window = group_window.orderBy("day")
    overdue_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -overdue_after_days - 1
    )

    def count_doses_up_to(dose_col: str, limit_col: str) -> Column:
        """Count the day's doses whose sequence number is at most the value of ``limit_col``."""
        running_total = col(f"{dose_col}_to_date")
        return greatest(
            least(running_total, col(limit_col)) - (running_total - col(dose_col)),
            lit(0),
        )

    net_matched = count_doses_up_to("seconds", "matched") - count_doses_up_to(
        "firsts", "matched"
    )
    total_wait_days = F.sum(net_matched.cast("decimal(20, 0)") * col("day")).cast(
        "double"
    )
    overdue_count = F.sum(count_doses_up_to("seconds", "firsts_long_ago"))
    return (
        filter_not_null(records, *group_keys, "administration_date")
        .groupBy(*group_keys, unix_date("administration_date").alias("day"))
        .agg(
            sum_positive("first_dose").alias("firsts"),
            sum_positive("second_dose").alias("seconds"),
        )
        .withColumns(
            {
                "firsts_to_date": F.sum("firsts").over(cumulative_window),
                "seconds_to_date": F.sum("seconds").over(cumulative_window),
                "firsts_long_ago": coalesce(
                    F.sum("firsts").over(overdue_window), lit(0)
                ),
                "matched": least(
                    F.sum("firsts").over(group_window),
                    F.sum("seconds").over(group_window),
                ),
            }
        )
        .groupBy(*group_keys)
        .agg(
            F.max("matched").alias("matched_doses"),
            try_divide(total_wait_days, F.max("matched")).alias("mean_wait_days"),
            overdue_count.alias(f"waited_over_{overdue_after_days}_days"),
            (F.sum("firsts") - F.max("matched")).alias("still_waiting"),
        )
    )
