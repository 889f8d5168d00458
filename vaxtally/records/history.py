"""Record version history and point-in-time totals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lead, lit

from vaxtally.functions.counts import people
from vaxtally.functions.dates import month_start, utc_day
from vaxtally.operators.sequences import number_distinct_rows
from vaxtally.operators.skew import SKEW_THRESHOLD
from vaxtally.records.versions import (
    CONTENT_COLUMNS,
    VERSION_ORDER,
    records_to_versions,
    get_latest_versions,
    revisions_to_versions,
)

# Default cutoff dates: the first day of each quarter, from April 2021 to April 2023.
PUBLICATION_DAYS = tuple(date(2021 + q // 4, 1 + 3 * (q % 4), 1) for q in range(1, 10))


def record_history(
    records: DataFrame, revisions: DataFrame, crowded_above: int = SKEW_THRESHOLD
) -> DataFrame:
    """Return every record version with its version number and validity interval (SCD Type 2).

    Records with more than ``crowded_above`` rows are treated as skewed and sorted across tasks.
    """
    versions = records_to_versions(records).unionByName(
        revisions_to_versions(revisions)
    )
    numbered = number_distinct_rows(
        versions, "record_id", VERSION_ORDER, "changed_at", crowded_above
    )
    return numbered.select(
        "record_id",
        col("number").cast("int").alias("version_number"),
        "revision_id",
        col("changed_at").alias("valid_from"),
        col("following").alias("valid_to"),
        "deleted",
        *CONTENT_COLUMNS,
    )


def totals_as_known(
    records: DataFrame, revisions: DataFrame, cutoffs: Sequence[date] = PUBLICATION_DAYS
) -> DataFrame:
    """Return record and people totals by region and month as of 00:00 UTC on each cutoff date.

    Only a record's latest version between two cutoffs is ever visible, so at most one version per
    cutoff is kept, however often the record was revised. Versions are aggregated by the range of
    cutoffs for which they were valid, and only those aggregates are exploded per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    first_visible_index = sum(
        (col("changed_on") >= cutoff).cast("int") for cutoff in cutoffs
    )
    versions = (
        records_to_versions(records)
        .unionByName(revisions_to_versions(revisions))
        .withColumn("changed_on", utc_day("changed_at"))
        .select(
            "record_id",
            *VERSION_ORDER,
            "deleted",
            "region",
            month_start().alias("month_start"),
            people().alias("people"),
            first_visible_index.alias("seen_from"),
        )
    )
    record_window = Window.partitionBy("record_id").orderBy("seen_from")
    visible_dates = F.slice(
        lit(cutoffs), col("seen_from") + 1, col("seen_to") - col("seen_from")
    )
    return (
        get_latest_versions(versions, "seen_from")
        .withColumn(
            "seen_to", lead("seen_from", default=len(cutoffs)).over(record_window)
        )
        .where(~col("deleted"))
        .groupBy("seen_from", "seen_to", "region", "month_start")
        .agg(count("*").alias("records"), F.sum("people").alias("people"))
        .withColumn("known_on", explode(visible_dates))
        .groupBy("known_on", "region", "month_start")
        .agg(F.sum("records").alias("records"), F.sum("people").alias("people"))
    )
