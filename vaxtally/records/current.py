"""Maintain the table of current records and merge revisions into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vaxtally.functions.dates import utc_day
from vaxtally.operators.skew import deduplicate_by_range
from vaxtally.records.versions import (
    records_to_versions,
    get_latest_versions,
    revisions_to_versions,
    get_newer_versions,
)
from vaxtally.sinks.versioned import VersionedTable
from vaxtally.workspace import materialize_and_count


class RecordTable:
    """Table of the latest version of each record, partitioned by the month of its last change.

    Deleted records are kept as tombstones, so an older, late-arriving upsert cannot restore them.
    The result is therefore independent of input order, batching and duplicate delivery. Merges are
    atomic: one that fails midway leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.stored = VersionedTable(spark, path, date_column="changed_on")

    def read(self) -> DataFrame:
        """Return the non-deleted records, with the timestamp and revision of their last change."""
        return self.stored.read().where(~col("deleted")).drop("deleted", "changed_on")

    def add_records(self, records: DataFrame) -> None:
        """Merge rows from the fact table."""
        versions = _with_change_date(records_to_versions(records))
        if self.stored.exists:
            self._merge(versions)
        else:
            # Sort by month first so that the write can reuse the deduplication sort.
            versions = self.stored.with_month(versions)
            self.stored.load(
                deduplicate_by_range(
                    versions, "changed_on", "record_id", sort_first=["month"]
                )
            )

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Merge upserts and deletes."""
        versions = _with_change_date(revisions_to_versions(revisions))
        if self.stored.exists:
            self._merge(versions)
        else:
            self.stored.replace(get_latest_versions(versions))

    def _merge(self, versions: DataFrame) -> None:
        """Detect changes using a few narrow columns and upsert only the changed rows."""
        newer_versions = get_newer_versions(versions, self.stored.read()).select(
            *versions.columns
        )
        changes, change_count = materialize_and_count(newer_versions, "changes")
        if change_count:
            self.stored.upsert(changes, ["record_id"])


def _with_change_date(versions: DataFrame) -> DataFrame:
    return versions.withColumn("changed_on", utc_day("changed_at"))
