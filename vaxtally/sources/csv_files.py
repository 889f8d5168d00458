"""Expose a set of CSV files as a DataFrame of files and a DataFrame of numbered lines.

Files are stored either as table rows or in a folder. In both cases the caller parses each header
once, and the derived columns are propagated to that file's lines.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    size,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from vaxtally.functions import csv_text
from vaxtally.operators.joins import as_lookup
from vaxtally.session import rebind_to_session, with_settings
from vaxtally.workspace import materialize

_DATE_PATTERN = "20[0-9]{2}-[0-9]{2}-[0-9]{2}"


class CsvFiles(ABC):
    """Base class for CSV file sources.

    ``files`` has one row per file, with ``file_id``, ``file_name`` and ``first_line``.
    """

    files: DataFrame

    @abstractmethod
    def lines(self, files_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Return one row per line of ``files_df``, a subset of ``files``.

        The output has ``file_id``, the ``extra_columns``, ``line_number`` and ``line``.
        """

    @abstractmethod
    def summaries(self) -> DataFrame:
        """Return ``files`` with statistics that require a content scan.

        Adds a ``digest`` shared only by exact duplicates, the count of non-empty ``data_lines``
        after the first line, and the ``first_date`` found anywhere in the file.
        """


class StoredFiles(CsvFiles):
    """CSV files stored one per row in a ``content`` column. Null is treated as empty."""

    def __init__(self, table: DataFrame):
        self.files = table.select(
            "file_id",
            "file_name",
            "content",
            csv_text.extract_header(col("content")).alias("first_line"),
            lit(False).alias("is_hidden"),
        )

    def lines(self, files_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        content_df = files_df.select("file_id", *extra_columns, "content")
        return content_df.select(
            "*", posexplode(csv_text.split_lines(col("content"))).alias("index", "line")
        ).select(
            *content_df.columns[:-1], (col("index") + 1).alias("line_number"), "line"
        )

    def summaries(self) -> DataFrame:
        content = coalesce("content", lit(""))
        data_lines = F.filter(
            csv_text.split_lines(content),
            lambda line, index: (index > 0) & (line != ""),
        )
        return self.files.withColumns(
            {
                "digest": sha2(content, 256),
                "data_lines": size(data_lines).cast("long"),
                "first_date": regexp_substr(content, lit(_DATE_PATTERN)).try_cast(
                    "date"
                ),
            }
        )


class FolderFiles(CsvFiles):
    """Files of any name or size, optionally compressed, read recursively from ``paths``.

    Spark splits large files into blocks and reads them in parallel. A first pass counts the lines
    per block and extracts the headers without parsing. The resulting lookup table gives each line
    its line number and header. ``files`` also has the first non-blank line in ``first_filled``
    and its line number in ``filled_at``.

    Spark's readers skip empty files and names that start with ``_`` or ``.``. If such paths are
    in ``listing``, they still get a row in ``files``, as files with no lines.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        listing: DataFrame | None = None,
    ):
        self._lines = _read_lines(spark, paths)
        non_blank_serial = when(col("raw_line").rlike(r"\S"), col("serial"))
        blocks_df = self._lines.groupBy("file_id", "block", "uri", "size").agg(
            count("*").alias("lines"),
            F.sum(octet_length("raw_line") + 1).alias("bytes"),
            F.max("serial").alias("last_serial"),
            F.min(non_blank_serial).alias("filled_serial"),
            min_by("raw_line", non_blank_serial).alias("filled"),
        )
        file_window = Window.partitionBy("file_id")
        # Without a trailing line feed, the size difference is -1, or 2 if there is a 3-byte BOM.
        is_unterminated = (col("size") - F.sum("bytes").over(file_window)).isin(-1, 2)
        position_columns = {
            "shift": F.sum("lines").over(file_window.orderBy("block"))
            - col("last_serial"),
            "unended": when(
                is_unterminated, F.sum("lines").over(file_window)
            ).otherwise(0),
        }
        self._blocks = materialize(blocks_df.withColumns(position_columns), "blocks")

        header_line_number = col("filled_serial") + col("shift")
        files_df = self._blocks.groupBy(
            "file_id", uri_to_path("uri").alias("file_name"), "size"
        ).agg(
            min_by(
                _strip_carriage_return("filled", header_line_number), header_line_number
            ).alias("first_filled"),
            F.min(header_line_number).alias("filled_at"),
        )
        if listing is not None:
            files_df = files_df.join(listing.toDF("file_name"), "file_name", "full")
        self.files = files_df.withColumns(
            {
                "file_id": coalesce("file_id", xxhash64("file_name")),
                "first_line": when(
                    col("filled_at") == 1, col("first_filled")
                ).otherwise(""),
                "is_hidden": isnull("file_id") & col("file_name").rlike("/[_.]"),
            }
        )

    def lines(self, files_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
        return self._numbered(files_df.select("file_id", *extra_columns)).drop(
            "raw_line"
        )

    def summaries(self) -> DataFrame:
        line_number = col("line_number")
        date_text = regexp_substr("line", lit(_DATE_PATTERN))
        hashes = [
            bit_xor(xxhash64(lit(salt), line_number, "raw_line")) for salt in range(2)
        ]
        stats_df = (
            self._numbered(self.files.select("file_id"))
            .groupBy("file_id")
            .agg(
                concat_ws(":", *hashes).alias("digest"),
                count_if((line_number > 1) & (col("line") != "")).alias("data_lines"),
                min_by(
                    date_text.try_cast("date"), when(date_text.isNotNull(), line_number)
                ).alias("first_date"),
            )
        )
        return self.files.join(stats_df, "file_id", "left").withColumns(
            {
                "digest": concat_ws(":", "size", "digest"),
                "data_lines": zeroifnull("data_lines"),
            }
        )

    def _numbered(self, files_df: DataFrame) -> DataFrame:
        blocks_df = self._blocks.select("file_id", "block", "shift", "unended")
        lines_df = self._lines.join(
            as_lookup(blocks_df.join(files_df, "file_id")), ["file_id", "block"]
        )
        line_number = col("serial") + col("shift")
        line = _strip_carriage_return("raw_line", line_number).alias("line")
        return lines_df.select(
            *files_df.columns, line_number.alias("line_number"), line, "raw_line"
        )


def uri_to_path(uri_column: str) -> Column:
    """Convert a column of file URIs to the path format used by ``filesystem.list_leaf_paths``."""
    return url_decode(
        replace(regexp_replace(uri_column, ":///", ":/"), lit("+"), lit("%2B"))
    )


def _strip_carriage_return(column: str, line_number: Column) -> Column:
    """Strip a trailing carriage return only if it is part of a CRLF line ending."""
    is_crlf = col(column).endswith("\r") & (line_number != col("unended"))
    return when(is_crlf, left(column, length(column) - 1)).otherwise(col(column))


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with a ``serial`` that is consecutive within a block and stable across scans."""
    if paths:
        # Pin the partition count. Otherwise splits depend on the core count, which changes as
        # executors are added or removed.
        config_key = "spark.sql.files.minPartitionNum"
        min_partitions = (
            spark.conf.get(config_key, None) or spark.sparkContext.defaultParallelism
        )
        reader = with_settings(spark, {config_key: min_partitions}).read
        text_df = reader.text(list(paths), lineSep="\n", recursiveFileLookup=True)
        metadata_columns = [
            f"_metadata.{name}"
            for name in ("file_path", "file_block_start", "file_size")
        ]
        text_df = rebind_to_session(spark, text_df.select("value", *metadata_columns))
    else:
        text_df = spark.createDataFrame(
            [], "value string, uri string, block long, size long"
        )
    return text_df.toDF("raw_line", "uri", "block", "size").withColumns(
        {"file_id": xxhash64("uri"), "serial": monotonically_increasing_id()}
    )
