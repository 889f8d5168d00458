"""Coverage as doses per resident. It can exceed 1, as people may be vaccinated in another area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    when,
)

from vaxtally.functions.aggregates import sum_positive
from vaxtally.functions.dates import week_start
from vaxtally.operators.filters import filter_not_null
from vaxtally.workspace import materialize

_COVERAGE_DOSE_COLUMNS = {
    "first_coverage": "first_dose",
    "second_coverage": "second_dose",
    "booster_coverage": "additional_booster_dose",
}


def regional_curve(records: DataFrame, population: DataFrame) -> DataFrame:
    """Compute cumulative coverage per region and age band for every week of the campaign."""
    group_keys = ["region", "age_range"]
    weekly_doses = materialize(
        filter_not_null(records, "administration_date")
        .groupBy(*group_keys, week_start().alias("week_start"))
        .agg(
            *[
                sum_positive(dose).alias(dose)
                for dose in _COVERAGE_DOSE_COLUMNS.values()
            ]
        ),
        "weekly_doses",
    )
    week_epoch_day = unix_date("week_start")
    first_week, last_week = weekly_doses.select(
        F.min(week_epoch_day), F.max(week_epoch_day)
    ).first()
    week_starts = sequence(
        lit(first_week).cast("int"), lit(last_week).cast("int"), lit(7)
    )

    cumulative_window = Window.partitionBy(*group_keys).orderBy("week_start")
    coverage_columns = [
        (sum_positive(dose).over(cumulative_window) / col("residents")).alias(name)
        for name, dose in _COVERAGE_DOSE_COLUMNS.items()
    ]
    return (
        _sum_residents(population, group_keys)
        .withColumn("monday", explode(week_starts))
        .withColumn("week_start", date_from_unix_date("monday"))
        .join(weekly_doses, [*group_keys, "week_start"], "left")
        .select(*group_keys, "week_start", "residents", *coverage_columns)
    )


def site_milestones(
    records: DataFrame, population: DataFrame, percents: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Return the date first-dose coverage reached each of ``percents``, per site and age band."""
    group_keys = ["site_id", "age_range"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("administration_date")
    cumulative_doses = (
        filter_not_null(records, *group_keys, "administration_date")
        .where(col("first_dose") > 0)
        .groupBy(*group_keys, "administration_date")
        .agg(F.sum("first_dose").alias("doses"))
        .withColumn("doses_to_date", F.sum("doses").over(cumulative_window))
    )
    milestone_dates = [
        F.min(
            when(
                col("doses_to_date") * 100 >= col("residents") * percent,
                col("administration_date"),
            )
        ).alias(f"reached_{percent}")
        for percent in percents
    ]
    # Avoid a broadcast: both sides grow with the number of sites and are already co-partitioned.
    return (
        _sum_residents(population, group_keys)
        .join(cumulative_doses.hint("merge"), group_keys, "left")
        .groupBy(*group_keys, "residents")
        .agg(sum_positive("doses").alias("first_doses"), *milestone_dates)
    )


def _sum_residents(population: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return (
        filter_not_null(population, *group_keys)
        .where(col("residents") > 0)
        .groupBy(*group_keys)
        .agg(F.sum("residents").alias("residents"))
    )
