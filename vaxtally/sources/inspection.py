"""Profile delivered CSV files before loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_and,
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    posexplode,
    sort_array,
    transform,
    when,
)

from vaxtally.functions import csv_text
from vaxtally.functions.arrays import evaluate_once
from vaxtally.operators.joins import as_lookup
from vaxtally.schema import RECORD_COLUMNS
from vaxtally.sources.csv_files import CsvFiles
from vaxtally.sources.deliveries import check_headers
from vaxtally.workspace import materialize


def header_report(source: CsvFiles) -> DataFrame:
    """Report each file's header errors, data line count and the file it duplicates (``copy_of``).

    Duplicates are detected by digest to avoid shuffling file contents.
    """
    extra_columns = array_except("header", lit(["", *RECORD_COLUMNS]))
    checked_df = materialize(
        check_headers(source.summaries()).select(
            "file_id",
            "accepted",
            "missing_columns",
            "repeated_columns",
            sort_array(extra_columns).alias("extra_columns"),
            "data_lines",
            "digest",
        ),
        "headers",
    )
    duplicates_df = (
        checked_df.groupBy("digest")
        .agg(F.min("file_id").alias("copy_of"), count("*").alias("files"))
        .where(col("files") > 1)
        .drop("files")
    )
    return (
        checked_df.join(as_lookup(duplicates_df), "digest", "left")
        .withColumn("copy_of", nullif("copy_of", "file_id"))
        .drop("digest")
    )


def inferred_types(source: CsvFiles) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column.

    The candidates are ``int``, ``bigint``, ``double`` and ``date``. The type falls back to
    ``string`` if none fits or the column has no values.
    """
    header = col("first_line")
    names = transform(csv_text.split_fields(header), csv_text.unescaped)
    # Keep the header line with null fields, so that header-only files still report their columns.
    fields = when(col("line_number") > 1, csv_text.split_fields(col("line")))
    cells_df = (
        source.lines(
            source.files.where(header != "").withColumn("names", evaluate_once(names)),
            "names",
        )
        .withColumn("fields", fields)
        .select("file_id", "fields", posexplode("names").alias("place", "column_name"))
        .withColumn("value", get("fields", col("place")))
    )
    candidate_types = [
        when(col("fitting").bitwiseAND(bit) != 0, data_type.simpleString())
        for bit, data_type in csv_text.TYPES.items()
    ]
    return (
        cells_df.groupBy(
            "file_id", (col("place") + 1).alias("column_number"), "column_name"
        )
        .agg(bit_and(csv_text.compatible_type_mask(col("value"))).alias("fitting"))
        .withColumn("inferred_type", coalesce(*candidate_types, lit("string")))
        .drop("fitting")
    )
