"""Export jobs for document collections. Each returns the documents read back from the store.

``target`` is a document store or a directory, and defaults to scratch space.
Large collections written to a directory or to scratch space are compressed with gzip.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vaxtally.functions.aggregates import sum_positive
from vaxtally.functions.counts import people
from vaxtally.functions.labels import region_to_zone
from vaxtally.schema import RECORD_COLUMNS
from vaxtally.sinks.documents import Target, open_store
from vaxtally.sources.tables import read_records
from vaxtally.workspace import materialize_and_count


def record_documents_export(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Overwrite the ``records`` collection with every fact table row and its zone."""
    documents = read_records(spark, data_dir).select(
        "record_id", *RECORD_COLUMNS, region_to_zone().alias("geo_region")
    )
    materialized_df, row_count = materialize_and_count(documents)
    store = open_store(spark, target, row_count)
    store.replace("records", materialized_df)
    return store.read(spark, "records", documents.schema)


def site_totals_export(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Overwrite the ``site_totals`` collection with record and people counts per site."""
    totals, row_count = materialize_and_count(
        read_records(spark, data_dir)
        .groupBy("site_id")
        .agg(count("*").alias("records"), F.sum(people()).alias("people"))
    )
    store = open_store(spark, target, row_count)
    store.replace("site_totals", totals)
    return store.read(spark, "site_totals", totals.schema)


def site_totals_by_sex_export(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Store each site's males in ``site_totals_by_sex``, then append documents for its females."""
    totals, row_count = materialize_and_count(
        read_records(spark, data_dir)
        .groupBy("site_id")
        .agg(
            sum_positive("males").alias("males"),
            sum_positive("females").alias("females"),
        )
    )
    store = open_store(spark, target, row_count)
    store.replace("site_totals_by_sex", totals.select("site_id", "males"))
    store.append("site_totals_by_sex", totals.select("site_id", "females"))
    return store.read(spark, "site_totals_by_sex", totals.schema)


def site_doses_export(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Write each site's first-dose and second-dose totals to two collections, using one scan."""
    dose_cols = {"site_first_doses": "first_dose", "site_second_doses": "second_dose"}
    totals, row_count = materialize_and_count(
        read_records(spark, data_dir)
        .groupBy("site_id")
        .agg(
            *[
                sum_positive(dose_col).alias(name)
                for name, dose_col in dose_cols.items()
            ]
        )
    )
    collections = {
        name: totals.select("site_id", col(name).alias("doses")) for name in dose_cols
    }
    store = open_store(spark, target, row_count)
    store.replace_each(collections)
    first_df, second_df = [
        store.read(spark, name, documents.schema).select(
            lit(name).alias("collection"), "*"
        )
        for name, documents in collections.items()
    ]
    return first_df.unionByName(second_df)
