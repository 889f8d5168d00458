"""Dashboard tables. Both pre-aggregate the records before a cube or unpivot expands the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id

from vaxtally.functions.aggregates import sum_positive, sum_where
from vaxtally.functions.dates import month_start
from vaxtally.functions.labels import classify, region_to_zone
from vaxtally.schema import AGE_BANDS, COUNT_COLUMNS, DOSE_COLUMNS

CUBE_DIMENSIONS = ("geo_region", "supplier", "age_range", "month_start")


def dose_cube(records: DataFrame) -> DataFrame:
    """Count records and sum positive counts by zone, supplier, age and month, with all subtotals.

    ``summed_over`` is the grouping ID, which distinguishes subtotals from nulls in the data. Its
    bits 8, 4, 2 and 1 mark the rolled-up dimensions, in the order listed above.
    """
    measure_cols = ("records", *COUNT_COLUMNS)
    return (
        records.withColumns(
            {"geo_region": region_to_zone(), "month_start": month_start()}
        )
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("records"),
            *[sum_positive(c).alias(c) for c in COUNT_COLUMNS]
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            *[F.sum(c).alias(c) for c in measure_cols]
        )
        .select("summed_over", *CUBE_DIMENSIONS, *measure_cols)
    )


def age_band_crosstab(records: DataFrame) -> DataFrame:
    """Sum positive doses by region and dose kind, with a column per age band plus ``age_other``."""
    bands = {
        "age_" + band.replace("-", "_").replace("+", "_plus"): [band]
        for band in AGE_BANDS
    }
    pivot_exprs = [
        sum_where(col("doses"), col("band") == name).alias(name)
        for name in [*bands, "age_other"]
    ]
    return (
        records.groupBy("region", "age_range")
        .agg(*[sum_positive(kind).alias(kind) for kind in DOSE_COLUMNS])
        .withColumn("band", classify(col("age_range"), bands, "age_other"))
        .unpivot(["region", "band"], list(DOSE_COLUMNS), "dose_kind", "doses")
        .groupBy("region", "dose_kind")
        .agg(*pivot_exprs)
    )
