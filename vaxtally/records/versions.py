"""A unified version history of records and their revisions.

A version has ``record_id``, the content columns, ``changed_at``, ``revision_id`` (null for the
original record) and ``deleted``. Versions of a record are ordered by timestamp, then by revision
ID, with the original record sorting first on equal timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from vaxtally.operators.skew import reduce_by_key
from vaxtally.schema import RECORD_COLUMNS

CONTENT_COLUMNS = (*RECORD_COLUMNS, "site_id")
VERSION_ORDER = ("changed_at", "revision_id")


def records_to_versions(records: DataFrame) -> DataFrame:
    """Convert fact table rows to the version schema without deduplicating."""
    return records.select(
        "record_id",
        *CONTENT_COLUMNS,
        col("reported_at").alias("changed_at"),
        lit(None).cast("long").alias("revision_id"),
        lit(False).alias("deleted"),
    )


def revisions_to_versions(revisions: DataFrame) -> DataFrame:
    """Convert revision feed rows to the version schema without deduplicating."""
    return revisions.select(
        "record_id",
        *CONTENT_COLUMNS,
        col("revised_at").alias("changed_at"),
        "revision_id",
        (col("change_type") == "delete").alias("deleted"),
    )


def get_latest_versions(versions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return each record's latest version, using partitions small enough to sort in memory."""
    keys = ["record_id", *extra_keys]
    version = struct(*[name for name in versions.columns if name not in keys])
    latest = max_by(version, _version_sort_key()).alias("version")
    reduced_df = reduce_by_key(
        versions, "record_id", lambda df: df.groupBy(*keys).agg(latest)
    )
    return reduced_df.select(*keys, "version.*")


def get_current_records(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the record columns of each record's latest version, excluding deleted records."""
    versions = records_to_versions(records).unionByName(
        revisions_to_versions(revisions)
    )
    return (
        get_latest_versions(versions.drop("site_id"))
        .where(~col("deleted"))
        .select(*RECORD_COLUMNS)
    )


def get_newer_versions(incoming_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each record's latest incoming version if it is new or supersedes the current one.

    ``current_df`` must have one version per record. The superseded version is returned in the
    ``replaced`` struct, which is null for new records.
    """
    existing_df = current_df.select(
        "record_id", struct(*current_df.columns).alias("replaced")
    )
    return (
        get_latest_versions(incoming_df)
        .join(existing_df, "record_id", "left")
        .where(
            isnull("replaced.changed_at")
            | (_version_sort_key() > _version_sort_key("replaced."))
        )
    )


def _version_sort_key(prefix: str = "") -> Column:
    """Build a struct sort key. Nulls sort first, so the original precedes its revisions on ties."""
    return struct(*[col(prefix + name).alias(name) for name in VERSION_ORDER])
