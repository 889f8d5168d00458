"""Read records from a bulk source: the fact table or a CSV extract of any size.

Extracts follow the same parsing rules as delivered files, but are treated as a single dataset: a
file with a missing column fails the job. Empty files and blank lines before a header are allowed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, col, isnotnull, posexplode, size, when
from pyspark.sql.types import DataType, IntegerType, StringType

from vaxtally.functions import csv_text
from vaxtally.schema import RECORD_COLUMNS, RECORD_SCHEMA
from vaxtally.sources.csv_files import FolderFiles
from vaxtally.sources.deliveries import check_headers, field, parse_header, split_lines
from vaxtally.sources.tables import ColumnError, has_table, require_columns, table_path

MAX_COLUMNS = 10_000


def load_records(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = RECORD_COLUMNS,
    infer_types: bool = False,
) -> DataFrame:
    """Load record ``columns`` from ``source``, which is either a data folder or a CSV extract."""
    if not has_table(spark, source, "vaccinations"):
        return read_csv_extract(spark, source, columns, infer_types)
    records_df = spark.read.parquet(table_path(source, "vaccinations"))
    require_columns(columns, records_df.columns, source)
    return records_df.select(*columns)


def read_csv_extract(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = RECORD_COLUMNS,
    infer_types: bool = False,
) -> DataFrame:
    """Read ``columns`` from a CSV file with a header, or from a folder of such files.

    Columns are matched by name, ignoring order and case. ``None`` selects the union of all files'
    columns, with lowercase names and nulls where a file lacks a column. Record columns are cast to
    their declared types, with invalid values becoming null. Other columns are strings.

    ``infer_types`` costs an extra pass. It widens numeric record columns to fit their parseable
    values, and gives each non-record column the narrowest type that fits all its values.
    """
    source = FolderFiles(spark, [path])
    files_df = source.files.where(isnotnull("filled_at"))
    names = _collect_column_names(files_df, path) if columns is None else list(columns)
    checked_df = check_headers(files_df, names, "first_filled")

    is_valid = size("repeated_columns") == 0 if columns is None else col("accepted")
    file_to_check = (
        checked_df.orderBy(is_valid, "file_name").select("header", "file_name").first()
    )
    header, file_path = file_to_check or ([], path)
    require_columns(
        [name for name in names if columns or name in header], header, file_path
    )

    lines_df = split_lines(source, checked_df, names, col("filled_at"))
    type_masks = [None] * len(names)
    if infer_types:
        type_masks = lines_df.select(
            [_compatible_types(name, field(i)) for i, name in enumerate(names)]
        ).first()
    return lines_df.select(
        [
            csv_text.parse_field(
                field(index), _resolve_column_type(name, type_mask)
            ).alias(name)
            for index, (name, type_mask) in enumerate(zip(names, type_masks))
        ]
    )


def _collect_column_names(files_df: DataFrame, path: str) -> list[str]:
    columns_df = files_df.select(
        posexplode(parse_header("first_filled")).alias("place", "name")
    )
    positions_df = (
        columns_df.where(col("name") != "")
        .groupBy("name")
        .agg(F.min("place").alias("place"))
    )
    names = [
        row.name for row in positions_df.orderBy("place", "name").take(MAX_COLUMNS + 1)
    ]
    if not 0 < len(names) <= MAX_COLUMNS:
        raise ColumnError(
            f"Cannot read {path}: it must have 1 to {MAX_COLUMNS} named columns"
        )
    return names


def _compatible_types(name: str, value: Column) -> Column:
    """Aggregate a bitmask of compatible types, ignoring non-numeric values in record columns."""
    type_mask = csv_text.compatible_type_mask(value)
    is_number = type_mask.bitwiseAND(csv_text.DOUBLE) != 0
    return bit_and(when(is_number, type_mask) if name in RECORD_COLUMNS else type_mask)


def _resolve_column_type(name: str, type_mask: int | None) -> DataType:
    declared_type = RECORD_SCHEMA[name].dataType if name in RECORD_COLUMNS else None
    if type_mask and declared_type in (None, IntegerType()):
        return next(
            data_type for bit, data_type in csv_text.TYPES.items() if type_mask & bit
        )
    return declared_type or StringType()
