"""Ingest delivered CSV files as they arrive in a table or an inbox folder."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from vaxtally import filesystem
from vaxtally.operators.joins import as_lookup
from vaxtally.sinks.versioned import VersionedTable
from vaxtally.sources import deliveries
from vaxtally.sources.csv_files import CsvFiles, FolderFiles, StoredFiles, uri_to_path
from vaxtally.sources.tables import stream_reader
from vaxtally.streaming.ledger import DeduplicationLedger
from vaxtally.streaming.runner import result_table, start
from vaxtally.workspace import materialize

# Only file paths are read from this source, so file size does not matter.
_FILE_LISTING_OPTIONS = {
    "format": "binaryFile",
    "schema": "path string, modificationTime timestamp, length bigint, content binary",
    "recursiveFileLookup": True,
}


def rejected_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the table of rejected files and their invalid columns for the stream in ``folder``."""
    return VersionedTable(spark, f"{folder}/rejected_files")


def ingest_deliveries(
    files: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append each file's records, deduplicating files by ``content`` regardless of ID or name."""
    return _ingest(files, StoredFiles, folder, interval)


def ingest_inbox(
    spark: SparkSession,
    inbox: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int = 0,
) -> StreamingQuery:
    """Like :func:`ingest_deliveries`, but read files of any size recursively from a folder.

    The stream emits only file paths, and each batch reads its files in parallel blocks. Files that
    Spark's readers skip, such as empty files, are detected by listing the inbox in each batch.
    """

    def select_paths(files: DataFrame) -> DataFrame:
        return files.select(uri_to_path("_metadata.file_path").alias("path"))

    def open_batch(batch_df: DataFrame) -> CsvFiles:
        session = batch_df.sparkSession
        rejected = rejected_table(spark, folder)
        inbox_files = filesystem.list_leaf_paths(session, inbox)
        skipped = inbox_files.subtract(
            select_paths(session.read.load(inbox, **_FILE_LISTING_OPTIONS))
        )
        if rejected.exists:
            skipped = skipped.subtract(rejected.read().select("file_name"))
        paths = [filesystem.escape_glob(path) for (path,) in batch_df.collect()]
        return FolderFiles(session, paths, batch_df.union(skipped))

    path_stream = select_paths(
        stream_reader(spark, files_per_batch).load(inbox, **_FILE_LISTING_OPTIONS)
    )
    return _ingest(path_stream, open_batch, folder, interval)


def read_new_records(
    source: CsvFiles, accepted: DataFrame, new_files: DataFrame
) -> DataFrame:
    """Read the records of the new files. Duplicates are usually few, so anti-join against them."""
    duplicates = accepted.select("file_id").join(new_files, "file_id", "left_anti")
    files_to_read = source.files.join(as_lookup(duplicates), "file_id", "left_anti")
    return deliveries.delivered_records(source, files_to_read)


def _ingest(
    stream: DataFrame,
    open_batch: Callable[[DataFrame], CsvFiles],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    spark = stream.sparkSession
    ledger = DeduplicationLedger(
        spark, f"{folder}/contents", key="digest", date_column="first_date"
    )
    records = result_table(spark, folder)
    rejected = rejected_table(spark, folder)

    # Duplicate files have the same first date, so it can be used to prune the ledger lookup.
    ledger_date = coalesce("first_date", lit(date(2000, 1, 1))).alias("first_date")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        source = open_batch(batch_df)
        checked = materialize(
            deliveries.check_headers(source.summaries()).drop("content"), "files"
        )
        accepted = checked.where("accepted")
        unique_files = accepted.groupBy("digest", ledger_date).agg(
            F.min("file_id").alias("file_id")
        )
        records.append(
            read_new_records(source, accepted, ledger.admit(unique_files, batch_id)),
            batch_id,
        )
        rejected.append(deliveries.rejected_files(checked), batch_id)

    return start(stream, handle_batch, folder, interval)
