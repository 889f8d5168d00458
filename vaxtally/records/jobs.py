"""Record management jobs. Tables are written to ``target``, or a scratch directory by default."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaxtally.operators.skew import deduplicate_rows
from vaxtally.records import archive, history, listing
from vaxtally.records.current import RecordTable
from vaxtally.records.supplier_totals import SupplierTotals, compare_totals
from vaxtally.sinks.tables import write_table
from vaxtally.sources.tables import read_records, read_revisions
from vaxtally.workspace import output_path


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with redelivered duplicates removed."""
    return deduplicate_rows(read_records(spark, data_dir), "record_id")


def distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered and resubmitted records by content and count their occurrences."""
    return listing.distinct_records(read_records(spark, data_dir))


def records_ranked_by_doses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the national ranking of all rows by first plus second doses, sorted by rank."""
    ranking = listing.rank_by_doses(read_records(spark, data_dir))
    return write_table(ranking, output_path(spark, target, "ranking"))


def archive_records(
    spark: SparkSession, data_dir: str, target: str | None = None, load_id: int = 1
) -> DataFrame:
    """Append new records to the archive under ``load_id`` and return a monthly summary."""
    path = output_path(spark, target, "archive")
    archive.load_into_archive(read_records(spark, data_dir), path, load_id)
    return archive.summarize_by_month(
        archive.read_archive(spark, path), since_load=load_id
    )


def monthly_archive_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    split_on: date = date(2022, 1, 1),
) -> DataFrame:
    """Build the archive in two loads and replay the second, to show the effect of late data.

    The second load contains records reported at or after 00:00 UTC on ``split_on``. It appends
    late-arriving records to earlier month partitions, and replaying it is a no-op.
    """
    records = read_records(spark, data_dir)
    path = output_path(spark, target, "archive")
    in_second_load = col("reported_at") >= datetime.combine(split_on, time(), UTC)
    for load_id, predicate in enumerate(
        [~in_second_load, in_second_load, in_second_load], start=1
    ):
        archive.load_into_archive(records.where(predicate), path, load_id)
    return archive.summarize_by_month(archive.read_archive(spark, path), since_load=2)


def apply_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the records and merge updates, inserts and deletes, keeping the latest version."""
    table = RecordTable(spark, output_path(spark, target, "current_records"))
    table.add_records(read_records(spark, data_dir))
    table.apply_revisions(read_revisions(spark, data_dir))
    return table.read()


def record_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every record version with its validity interval, for auditing."""
    records = read_records(spark, data_dir)
    versions = history.record_history(records, read_revisions(spark, data_dir))
    return write_table(versions, output_path(spark, target, "history"))


def supplier_totals_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the stored supplier totals from the revisions and compare to the unrevised totals."""
    totals = SupplierTotals(spark, output_path(spark, target, "supplier_totals"))
    totals.refresh(read_records(spark, data_dir), read_revisions(spark, data_dir))
    return compare_totals(totals.read_unrevised(), totals.read())


def totals_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly regional totals as of each publication date, to trace restatements."""
    return history.totals_as_known(
        read_records(spark, data_dir), read_revisions(spark, data_dir)
    )
