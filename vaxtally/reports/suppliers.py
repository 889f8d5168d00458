"""The supplier report: where each supplier's vaccine was used, and for how many adults.

By default the adult totals exclude the 70-79 age band, for consistency with the published report.
Pass ``adult_ages=AGES_30_TO_89`` to include it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, isnotnull, row_number

from vaxtally.functions.aggregates import value_with_max_weight, sum_positive
from vaxtally.schema import ADULT_AGES, AGES_30_TO_89

TALLY_KEYS = ("supplier", "istat_regional_code")
INPUT_COLUMNS = (*TALLY_KEYS, "age_range", "males", "females")


def measures(adult_ages: Sequence[str] = ADULT_AGES) -> list[Column]:
    """Return aggregate expressions for the record count (all ages) and adult totals by sex."""
    is_adult = col("age_range").isin(*adult_ages)
    return [
        count("*").alias("records"),
        sum_positive("males", is_adult).alias("total_males"),
        sum_positive("females", is_adult).alias("total_females"),
    ]


def tallies(records: DataFrame, adult_ages: Sequence[str] = ADULT_AGES) -> DataFrame:
    """Compute :func:`measures` by supplier and regional code. Supports streaming."""
    return (
        records.where(isnotnull("supplier"))
        .groupBy(*TALLY_KEYS)
        .agg(*measures(adult_ages))
    )


def from_tallies(tallied: DataFrame) -> DataFrame:
    """Build the report from :func:`tallies` output, which may have extra grouping columns."""
    sum_exprs = [F.sum(name).alias(name) for name in ("total_males", "total_females")]
    return (
        tallied.where(isnotnull("supplier"))
        .groupBy(*TALLY_KEYS)
        .agg(F.sum("records").alias("records"), *sum_exprs)
        .groupBy("supplier")
        .agg(
            count("istat_regional_code").alias("region_count"),
            *sum_exprs,
            value_with_max_weight("istat_regional_code", "records").alias(
                "most_frequent_istat"
            ),
        )
    )


def in_report_order(report: DataFrame) -> DataFrame:
    """Sort by total adults descending, then by supplier."""
    return report.orderBy(_total_adults().desc(), "supplier")


def supplier_profile(
    records: DataFrame, adult_ages: Sequence[str] = ADULT_AGES
) -> DataFrame:
    """Return each supplier's region count, adult totals and most frequent regional code.

    A null code is not counted as a region but can be the most frequent. Uses one scan and no joins.
    """
    return in_report_order(from_tallies(tallies(records, adult_ages)))


def rank_regions_by_people(
    records: DataFrame, ages: Sequence[str] = AGES_30_TO_89
) -> DataFrame:
    """Rank each supplier's regional codes by total adults (``place``) and by adult record count."""

    def rank_by(measure: Column) -> Column:
        order = (measure.desc(), asc_nulls_last("istat_regional_code"))
        return row_number().over(Window.partitionBy("supplier").orderBy(*order))

    return tallies(records.where(col("age_range").isin(*ages)), ages).withColumns(
        {"place": rank_by(_total_adults()), "place_by_records": rank_by(col("records"))}
    )


def _total_adults() -> Column:
    return col("total_males") + col("total_females")
