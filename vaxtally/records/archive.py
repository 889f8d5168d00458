"""Archive of deduplicated records, stored as a plain Parquet table partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from vaxtally import filesystem
from vaxtally.functions.counts import people
from vaxtally.functions.dates import is_in_dates, month_start
from vaxtally.operators.skew import (
    SKEW_THRESHOLD,
    deduplicate_by_range,
    deduplicate_within_partitions,
    profile_table,
)
from vaxtally.schema import TABLE_SCHEMAS

ARCHIVE_SCHEMA = TABLE_SCHEMAS["vaccinations"] + ", load_id int, month_start date"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived records, with their ``month_start`` and the ``load_id`` that added them."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def load_into_archive(
    batch: DataFrame, path: str, load_id: int, crowded_above: int = SKEW_THRESHOLD
) -> None:
    """Append records that are not yet archived, partitioned by administration month.

    Existing files are never rewritten. Loads are idempotent: rerunning a completed or failed load
    adds only the missing records. A record with more than ``crowded_above`` copies is treated as
    skewed and deduplicated across multiple tasks.
    """
    spark = batch.sparkSession
    batch = batch.withColumn("month_start", month_start())
    if filesystem.exists(spark, path):
        unarchived = _exclude_archived(batch, read_archive(spark, path), crowded_above)
        new_records = unarchived.hint("rebalance", "month_start")
    else:
        new_records = deduplicate_by_range(
            batch, "month_start", "record_id", crowded_above
        )
    new_records.withColumn("load_id", lit(load_id)).write.parquet(
        path, mode="append", partitionBy="month_start"
    )


def summarize_by_month(archive: DataFrame, since_load: int) -> DataFrame:
    """Return monthly totals of records, records added from ``since_load`` onwards, and people."""
    return archive.groupBy("month_start").agg(
        count("*").alias("records"),
        count_if(col("load_id") >= since_load).alias("added_records"),
        F.sum(people()).alias("people"),
    )


def _exclude_archived(
    batch: DataFrame, archive: DataFrame, crowded_above: int
) -> DataFrame:
    """Return the deduplicated records in ``batch`` that are not yet archived.

    Duplicates share a month, so ids are read only from the batch's month partitions. Within those,
    the scan skips files whose id range does not overlap the batch's.
    """
    profile = profile_table(batch, "month_start", "record_id", crowded_above)
    archived = archive.where(
        is_in_dates("month_start", profile.sizes)
        & col("record_id").between(*profile.key_span)
    )
    # The anti join leaves only new rows, already partitioned and sorted for deduplication.
    new_records = deduplicate_within_partitions(
        profile.ordinary.join(archived, "record_id", "left_anti"), ["record_id"]
    )
    if profile.crowded is None:
        return new_records
    deduped_skewed = profile.crowded.dropDuplicates(["record_id"])
    return new_records.unionByName(
        deduped_skewed.join(archived, "record_id", "left_anti")
    )
