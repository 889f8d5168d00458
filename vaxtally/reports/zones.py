"""The zone report: average size of young people's booster sessions per geographic zone."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from vaxtally.functions.labels import region_to_zone
from vaxtally.schema import DEFAULT_ZONE, YOUNG_AGES, ZONES

INPUT_COLUMNS = (
    "region_name",
    "age_range",
    "males",
    "females",
    "additional_booster_dose",
)
SWEEP_THRESHOLDS = (0, 1, 5, 10, 50)

_SEXES = ("males", "females")


def is_young_and_boosted(
    ages: Sequence[str] = YOUNG_AGES, booster_above: int = 1
) -> Column:
    """Return the report's filter predicate. By default it requires more than one booster."""
    return col("age_range").isin(*ages) & (
        col("additional_booster_dose") > booster_above
    )


def zone_averages(
    records: DataFrame,
    ages: Sequence[str] = YOUNG_AGES,
    booster_above: int = 1,
    zones: Mapping[str, Sequence[str]] = ZONES,
    default_zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Return ``records``, ``avg_males`` and ``avg_females`` per ``geo_region``. Supports streaming.

    The averages use each record's full count, not just the people who received a booster. They
    ignore nulls and include negative values.
    """
    return (
        records.where(is_young_and_boosted(ages, booster_above))
        .groupBy(region_to_zone("region_name", zones, default_zone).alias("geo_region"))
        .agg(
            count("*").alias("records"),
            *[avg(sex).alias(f"avg_{sex}") for sex in _SEXES],
        )
    )


def measures(condition: Column) -> list[Column]:
    """Return additive sums and counts for averaging the records that match ``condition``."""
    values = {sex: when(condition, col(sex)) for sex in _SEXES}
    return [
        count_if(condition).alias("covered_records"),
        *[F.sum(value).alias(f"sum_{sex}") for sex, value in values.items()],
        *[count(value).alias(f"count_{sex}") for sex, value in values.items()],
    ]


def report_from_aggregates(aggregated_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Build the report from :func:`measures` grouped by ``region_name`` and any extra columns."""
    avg_exprs = [
        try_divide(F.sum(f"sum_{sex}"), F.sum(f"count_{sex}")).alias(f"avg_{sex}")
        for sex in _SEXES
    ]
    return (
        aggregated_df.where(col("covered_records") > 0)
        .groupBy(region_to_zone().alias("geo_region"), *extra_keys)
        .agg(F.sum("covered_records").alias("records"), *avg_exprs)
    )


def threshold_sweep(
    records: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Build the report for every age label and threshold (the ``booster_above`` column).

    Records are aggregated once, grouped by the number of thresholds they exceed. Only the
    aggregates are then exploded to one row per exceeded threshold.
    """
    sorted_thresholds = sorted(set(thresholds))
    boosters = col("additional_booster_dose")
    num_exceeded = sum(
        (boosters > threshold).cast("int") for threshold in sorted_thresholds
    )
    aggregated_df = (
        records.where(boosters > sorted_thresholds[0])
        .groupBy("region_name", "age_range", num_exceeded.alias("passed"))
        .agg(*measures(lit(True)))
        .withColumn(
            "booster_above", explode(F.slice(lit(sorted_thresholds), 1, col("passed")))
        )
    )
    return report_from_aggregates(aggregated_df, "age_range", "booster_above").select(
        "booster_above",
        "geo_region",
        "age_range",
        "records",
        "avg_males",
        "avg_females",
    )
