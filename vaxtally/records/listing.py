"""Full-table deduplication and ranking of records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_first,
    lead,
    row_number,
)

from vaxtally.functions.counts import total_doses
from vaxtally.operators.ranking import with_global_row_number
from vaxtally.operators.skew import SKEW_THRESHOLD, reduce_by_key
from vaxtally.records.versions import CONTENT_COLUMNS


def distinct_records(
    records: DataFrame, crowded_above: int = SKEW_THRESHOLD
) -> DataFrame:
    """Deduplicate by content, counting ``copies`` (rows) and ``submissions`` (distinct record ids).

    A content hash co-locates duplicates; they are still compared column by column. Groups with
    more than ``crowded_above`` rows are treated as skewed and counted across multiple tasks.
    """
    content_hash = F.hash(*CONTENT_COLUMNS).alias("content_hash")
    rows = records.select(content_hash, *CONTENT_COLUMNS, "record_id")
    counts = reduce_by_key(
        rows,
        "content_hash",
        _count_by_sorting,
        crowded_above,
        reduce_crowded=_count_by_grouping,
    )
    return counts.select("first_record_id", *CONTENT_COLUMNS, "copies", "submissions")


def rank_by_doses(records: DataFrame) -> DataFrame:
    """Sort all rows by first plus second doses, descending, and add their rank as ``place``."""
    rows = records.select(
        "record_id", "administration_date", "region", total_doses().alias("total_doses")
    )
    ranking = with_global_row_number(rows, [desc("total_doses"), "record_id"], "place")
    return ranking.select("place", *rows.columns)


def _count_by_sorting(rows: DataFrame) -> DataFrame:
    """Count duplicates with a single sort.

    Sorting buffers each row once, whereas grouping would keep it in several hash tables. With ids
    descending, the last row of each group has the lowest id and the final value of both counts.
    """
    content_window = Window.partitionBy("content_hash", *CONTENT_COLUMNS).orderBy(
        desc_nulls_first("record_id")
    )
    running_counts = rows.select(
        *CONTENT_COLUMNS,
        col("record_id").alias("first_record_id"),
        row_number().over(content_window).cast("long").alias("copies"),
        dense_rank().over(content_window).cast("long").alias("submissions"),
        lead("content_hash").over(content_window).isNull().alias("is_last"),
    )
    return running_counts.where("is_last").drop("is_last")


def _count_by_grouping(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*CONTENT_COLUMNS, "record_id")
        .agg(count("*").alias("copies"))
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.sum("copies").alias("copies"),
            count("*").alias("submissions"),
        )
    )
