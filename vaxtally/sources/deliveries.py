"""Parse records from the CSV files that regional offices deliver, each with its own header.

Every delivery is either loaded or reported as rejected; none is silently skipped.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType

from vaxtally import filesystem
from vaxtally.functions import csv_text
from vaxtally.functions.arrays import evaluate_once
from vaxtally.schema import RECORD_COLUMNS, RECORD_SCHEMA
from vaxtally.sources.csv_files import CsvFiles, FolderFiles, StoredFiles
from vaxtally.sources.tables import has_table, read_table

log = logging.getLogger(__name__)


def load_deliveries(spark: SparkSession, source: str) -> CsvFiles:
    """Load deliveries from ``source``: a data folder, a CSV file or a folder of CSV files."""
    if has_table(spark, source, "vaccination_files"):
        return StoredFiles(read_table(spark, source, "vaccination_files"))
    return FolderFiles(spark, [source], filesystem.list_leaf_paths(spark, source))


def parse_header(header_column: str = "first_line") -> Column:
    """Parse a header line into an array of lowercase column names."""
    return transform(csv_text.split_fields(lower(header_column)), csv_text.unescaped)


def check_headers(
    files_df: DataFrame,
    columns: Sequence[str] = RECORD_COLUMNS,
    header_column: str = "first_line",
) -> DataFrame:
    """Add the parsed ``header`` and its validation results.

    A file is ``accepted`` if it has no ``missing_columns`` and no ``repeated_columns``.
    """
    required = lit(sorted(columns))
    header = col("header")

    def is_duplicate(name: Column) -> Column:
        return size(header) - size(array_remove(header, name)) > 1

    duplicate_candidates = when(array_distinct(header) == header, array()).otherwise(
        required
    )
    return (
        files_df.withColumn("header", evaluate_once(parse_header(header_column)))
        .withColumns(
            {
                "missing_columns": array_except(required, header),
                "repeated_columns": F.filter(duplicate_candidates, is_duplicate),
            }
        )
        .withColumn(
            "accepted", size(concat("missing_columns", "repeated_columns")) == 0
        )
    )


def rejected_files(checked_df: DataFrame) -> DataFrame:
    """Return the files rejected by :func:`check_headers`, with their missing or duplicate columns.

    The ``reason`` is ``faulty_header``, ``no_header`` (also for an empty file or folder), or
    ``hidden`` for a name that starts with ``_`` or ``.``, such as an incomplete upload.
    """
    reason = (
        when(col("is_hidden"), "hidden")
        .when(col("first_line") == "", "no_header")
        .otherwise("faulty_header")
    )
    return checked_df.where(~col("accepted")).select(
        "file_id",
        "file_name",
        "missing_columns",
        "repeated_columns",
        reason.alias("reason"),
    )


def report_rejected_files(source: CsvFiles, path: str) -> None:
    """Write :func:`rejected_files` to ``path`` as JSON Lines, and warn if there are any."""
    observation = Observation()
    rejected_df = rejected_files(check_headers(source.files))
    rejected_df.observe(observation, F.count("*").alias("files")).write.json(
        path, mode="overwrite"
    )
    if count := observation.get["files"]:
        log.warning(
            "Rejected %d files; %s names them and the columns at fault", count, path
        )


def split_lines(
    source: CsvFiles,
    checked_df: DataFrame,
    columns: Sequence[str],
    header_line_number: Column,
) -> DataFrame:
    """Split the non-empty lines after each checked file's header, for use with :func:`field`.

    ``surplus`` is the line's field count minus the header's.
    """
    positions = transform(
        lit(list(columns)), lambda name: array_position("header", name) - 1
    )
    lines_df = source.lines(
        checked_df,
        positions.cast("array<int>").alias("places"),
        size("header").alias("width"),
        header_line_number.alias("header_at"),
    )
    return (
        lines_df.where((col("line_number") > col("header_at")) & (col("line") != ""))
        .withColumn("fields", evaluate_once(csv_text.split_fields(col("line"))))
        .withColumn("surplus", size("fields") - col("width"))
    )


def field(index: int) -> Column:
    """Return the raw value of ``columns[index]`` from :func:`split_lines`.

    The value is null if the file lacks the column or the line lacks the field.
    """
    return expr(f"get(fields, places[{index}])")


def parse_lines(source: CsvFiles, chosen: DataFrame | None = None) -> DataFrame:
    """Parse the data lines of accepted files into records, optionally limited to ``chosen`` files.

    Empty, missing and unparseable fields become null.
    """
    accepted_df = check_headers(source.files if chosen is None else chosen).where(
        "accepted"
    )
    raw_values = {
        _as_written(name): field(index) for index, name in enumerate(RECORD_COLUMNS)
    }
    parsed_values = {
        column.name: csv_text.parse_field(
            col(_as_written(column.name)), column.dataType
        )
        for column in RECORD_SCHEMA
    }
    lines_df = split_lines(source, accepted_df, RECORD_COLUMNS, lit(1)).withColumns(
        raw_values
    )
    return lines_df.withColumns(
        {**parsed_values, "line_number": col("line_number").cast("int")}
    )


def validate_lines(source: CsvFiles) -> DataFrame:
    """Return :func:`parse_lines` output with the ``raw_line`` and, if malformed, a ``reason``.

    The reasons are ``too_few_fields``, ``too_many_fields`` and ``unreadable``. For ``unreadable``
    lines, ``bad_columns`` lists the columns that failed to parse.
    """
    field_count_diff = col("surplus")
    parse_failures = [
        when(
            (field_count_diff == 0) & isnull(name) & (col(_as_written(name)) != ""),
            name,
        )
        for name in sorted(RECORD_COLUMNS)
        if not isinstance(RECORD_SCHEMA[name].dataType, StringType)
    ]
    reason = (
        when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(size("bad_columns") > 0, "unreadable")
    )
    return (
        parse_lines(source)
        .withColumn("bad_columns", array_compact(array(*parse_failures)))
        .withColumns({"raw_line": col("line"), "reason": reason})
    )


def delivered_records(source: CsvFiles, chosen: DataFrame | None = None) -> DataFrame:
    """Return one record per line from :func:`parse_lines`, including malformed lines."""
    return parse_lines(source, chosen).select("file_id", "line_number", *RECORD_COLUMNS)


def _as_written(name: str) -> str:
    return f"{name}_as_written"
