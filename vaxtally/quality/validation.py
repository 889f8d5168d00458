"""Record-level validation rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from vaxtally.functions.dates import reporting_lag_days
from vaxtally.operators.skew import deduplicate_rows
from vaxtally.schema import AGE_BANDS, COUNT_COLUMNS, DOSE_COLUMNS, RECORD_COLUMNS

REGION_COLUMNS = ("region", "istat_regional_code", "region_name")


def validate_records(records: DataFrame, register: DataFrame) -> DataFrame:
    """Deduplicate the records and list the names of the rules each one violates in ``problems``."""
    known_regions = register.select(*REGION_COLUMNS, lit(True).alias("registered"))
    violations = [
        when(cond, name).otherwise("") for name, cond in _validation_rules().items()
    ]
    return (
        deduplicate_rows(records, "record_id")
        .join(known_regions, list(REGION_COLUMNS), "left")
        .select(
            *records.columns, array_remove(array(*violations), "").alias("problems")
        )
    )


def _validation_rules() -> dict[str, Column]:
    """Map rule names to predicates that are true on violation. A null result counts as a pass."""

    def sum_columns(columns) -> Column:
        return sum(col(name).cast("long") for name in columns)

    def any_null(columns) -> Column:
        return greatest(*map(isnull, columns))

    return {
        "missing_value": any_null(RECORD_COLUMNS),
        "negative_count": least(*COUNT_COLUMNS) < 0,
        "unbalanced": sum_columns(["males", "females"]) != sum_columns(DOSE_COLUMNS),
        "unknown_age": ~col("age_range").isin(*AGE_BANDS),
        "unknown_region": ~any_null(REGION_COLUMNS) & isnull("registered"),
        "reported_early": reporting_lag_days() < 0,
    }
