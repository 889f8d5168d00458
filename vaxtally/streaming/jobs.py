"""Incremental streaming jobs: process new input in a data folder, then return the stored result.

With a ``target`` folder, the next run resumes from the checkpoint. ``files_per_batch`` limits
the batch size. To run continuously, call the underlying stream function with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from vaxtally.functions.counts import people
from vaxtally.sources.tables import has_table, read_table, stream_table
from vaxtally.streaming import ingest, reports, revisions, sites
from vaxtally.streaming.runner import result_table
from vaxtally.workspace import output_path


def _result(spark: SparkSession, query: StreamingQuery, folder: str) -> DataFrame:
    query.awaitTermination()
    return result_table(spark, folder).read()


def stream_zone_averages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update the zone averages as records arrive."""
    folder = output_path(spark, target, "live_zone_averages")
    records = stream_table(spark, data_dir, "vaccinations", files_per_batch)
    return _result(spark, reports.zone_averages(records, folder), folder)


def stream_peak_doses(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update both top-100 dose lists as records arrive."""
    folder = output_path(spark, target, "live_peak_doses")
    records = stream_table(spark, data_dir, "vaccinations", files_per_batch)
    return _result(spark, reports.peak_doses(records, folder), folder)


def stream_booster_share(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update the booster report as records arrive, including a region once it has two suppliers."""
    folder = output_path(spark, target, "live_booster_share")
    records = stream_table(spark, data_dir, "vaccinations", files_per_batch)
    return _result(spark, reports.booster_share(records, folder), folder)


def stream_supplier_profile(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update the supplier report as records arrive."""
    folder = output_path(spark, target, "live_supplier_profile")
    records = stream_table(spark, data_dir, "vaccinations", files_per_batch)
    return _result(spark, reports.supplier_profile(records, folder), folder)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update deduplicated daily totals per site, counting late records by administration date."""
    folder = output_path(spark, target, "live_daily_totals")
    records = stream_table(spark, data_dir, "vaccinations", files_per_batch)
    query = sites.daily_totals(records, read_table(spark, data_dir, "sites"), folder)
    return _result(spark, query, folder)


def stream_upload_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Group each site's submissions into upload sessions to monitor its reporting patterns."""
    folder = output_path(spark, target, "live_upload_sessions")
    records = stream_table(spark, data_dir, "vaccinations", files_per_batch)
    sessions = _result(spark, sites.upload_sessions(records, folder), folder)
    return sessions.drop(*sites.SESSION_DATE_COLUMNS)


def stream_quick_revisions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Join the revision and record streams, keeping revisions made within a week of the report."""
    folder = output_path(spark, target, "live_quick_revisions")
    records = stream_table(spark, data_dir, "vaccinations", files_per_batch)
    changes = stream_table(spark, data_dir, "vaccination_revisions", files_per_batch)
    return _result(spark, revisions.quick_revisions(records, changes, folder), folder)


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Ingest new CSV files, deduplicated by content, and return totals by day and region.

    ``source`` is a data folder or a folder of CSV files.
    """
    folder = output_path(spark, target, "live_deliveries")
    if has_table(spark, source, "vaccination_files"):
        files = stream_table(spark, source, "vaccination_files", files_per_batch)
        query = ingest.ingest_deliveries(files, folder)
    else:
        query = ingest.ingest_inbox(
            spark, source, folder, files_per_batch=files_per_batch
        )
    return (
        _result(spark, query, folder)
        .groupBy("administration_date", "region")
        .agg(count("*").alias("records"), F.sum(people()).alias("people"))
    )
