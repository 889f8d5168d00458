"""Read Parquet tables from a data folder. Table ``name`` is the file or folder ``name.parquet``."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from vaxtally import filesystem
from vaxtally.schema import TABLE_SCHEMAS


class ColumnError(ValueError):
    """Raised when a required column is missing or duplicated in a source."""


def require_columns(
    required_columns: Sequence[str], actual_columns: Sequence[str], source: str
) -> None:
    """Raise a :class:`ColumnError` listing any required columns not present exactly once."""
    counts = Counter(name.lower() for name in actual_columns)
    errors = [
        f"{name} is {'repeated' if counts[name] else 'missing'}"
        for name in required_columns
        if counts[name] != 1
    ]
    if errors:
        raise ColumnError(f"Cannot read {source}: {', '.join(errors)}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``data_dir`` is a folder that contains the table."""
    return filesystem.exists(spark, table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns are read as null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def check_tables(spark: SparkSession, data_dir: str) -> None:
    """Validate that each table in the folder has all its declared columns."""
    for name in TABLE_SCHEMAS:
        if has_table(spark, data_dir, name):
            path = table_path(data_dir, name)
            declared_columns = read_table(spark, data_dir, name).columns
            require_columns(declared_columns, spark.read.parquet(path).columns, path)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table: the record columns, ``record_id``, ``site_id`` and ``reported_at``.

    Rows with the same ``record_id`` are redelivered duplicates. To deduplicate, select the ID with
    the required columns and apply ``distinct``.
    """
    return read_table(spark, data_dir, "vaccinations")


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read record upserts and deletes. Rows with the same ``revision_id`` are duplicates."""
    return read_table(spark, data_dir, "vaccination_revisions")


def stream_reader(spark: SparkSession, files_per_batch: int = 0) -> DataStreamReader:
    """Create a file stream reader. ``files_per_batch=0`` leaves the micro-batch size unlimited."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    # By default, the file source ignores files more than a week older than the newest one.
    return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 0
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The file source rejects a single-file path, but accepts a glob that matches it.
        path = re.sub(r"(.)$", r"[\1]", path)
    return (
        stream_reader(spark, files_per_batch).schema(TABLE_SCHEMAS[name]).parquet(path)
    )
