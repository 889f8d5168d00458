"""The booster report: how often records of previously infected people also report boosters.

Covers regions with multiple suppliers. The supplier filter applies per ``region``, but results are
grouped by ``region_name``; the two columns can disagree and are never used interchangeably.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    dense_rank,
    desc,
    isnotnull,
    when,
)

from vaxtally.functions.aggregates import sorted_distinct, sum_positive
from vaxtally.functions.counts import percentage

GROUP_KEYS = ("region", "region_name", "supplier")
INPUT_COLUMNS = (*GROUP_KEYS, "previous_infection", "additional_booster_dose")


def is_infected() -> Column:
    """Return a predicate for records with people vaccinated after an infection."""
    return col("previous_infection") > 0


def is_boosted() -> Column:
    """Return a predicate for records with at least one booster."""
    return col("additional_booster_dose") > 0


def aggregate_exprs() -> list[Column]:
    """Return the record count expressions for the percentage's denominator and numerator."""
    return [
        count_if(is_infected()).alias("infected_records"),
        count_if(is_infected() & is_boosted()).alias("boosted_records"),
    ]


def boosted_percentage() -> Column:
    """Compute the percentage from :func:`aggregate_exprs`; null if no previous infections."""
    return percentage(F.sum("boosted_records"), F.sum("infected_records"))


def tallies(records: DataFrame) -> DataFrame:
    """Compute :func:`aggregate_exprs` by region, region name and supplier. Supports streaming."""
    return (
        records.where(isnotnull("region")).groupBy(*GROUP_KEYS).agg(*aggregate_exprs())
    )


def from_tallies(tallied: DataFrame, suppliers_above: int = 1) -> DataFrame:
    """Build the report from :func:`tallies` output, which may have extra grouping columns."""
    return (
        _filter_by_supplier_count(tallied, suppliers_above)
        .groupBy("region_name")
        .agg(
            boosted_percentage().alias("percentage"),
            sorted_distinct("supplier").alias("suppliers"),
        )
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort by percentage descending with nulls last, then by region name."""
    return report.orderBy(desc("percentage"), "region_name")


def booster_share(records: DataFrame, suppliers_above: int = 1) -> DataFrame:
    """Return the ``percentage`` (of records, not people) and ``suppliers`` per ``region_name``.

    The records are scanned once; the supplier filter runs on the aggregates.
    """
    return sort_report(from_tallies(tallies(records), suppliers_above))


def booster_share_by_people(records: DataFrame, suppliers_above: int = 1) -> DataFrame:
    """Return the percentage per region name and age, weighted by previously infected people."""
    tallied = records.groupBy(*GROUP_KEYS, "age_range").agg(
        sum_positive("previous_infection").alias("infected_people"),
        sum_positive("previous_infection", is_boosted()).alias("in_boosted_records"),
    )
    return (
        _filter_by_supplier_count(tallied, suppliers_above)
        .where(col("infected_people") > 0)
        .groupBy("region_name", "age_range")
        .agg(
            F.sum("infected_people").alias("infected_people"),
            F.sum("in_boosted_records").alias("in_boosted_records"),
        )
        .withColumn(
            "percentage", percentage(col("in_boosted_records"), col("infected_people"))
        )
    )


def _filter_by_supplier_count(tallied: DataFrame, suppliers_above: int) -> DataFrame:
    """Filter the aggregates to regions with more than ``suppliers_above`` distinct suppliers.

    Each window partition has one row per label combination, regardless of the record count.
    """
    region_window = Window.partitionBy("region")
    supplier_rank = dense_rank().over(region_window.orderBy(asc_nulls_last("supplier")))
    return (
        tallied.where(isnotnull("region"))
        .withColumn(
            "supplier_number", when(isnotnull("supplier"), supplier_rank).otherwise(0)
        )
        .withColumn("region_suppliers", F.max("supplier_number").over(region_window))
        .where(col("region_suppliers") > suppliers_above)
    )
