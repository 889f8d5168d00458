"""Streaming aggregations per site: daily totals and upload sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    isnull,
    lit,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from vaxtally.functions.counts import people
from vaxtally.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    reporting_lag_days,
    utc_day,
)
from vaxtally.operators.filters import filter_not_null
from vaxtally.operators.joins import null_safe_join
from vaxtally.streaming.ledger import DeduplicationLedger
from vaxtally.streaming.runner import result_table, start
from vaxtally.trends.series import SITE_DAY_KEYS
from vaxtally.workspace import materialize

# Stored with each session so that a batch can look up adjacent sessions by date.
SESSION_DATE_COLUMNS = {"started_on": "session_start", "ended_on": "session_end"}

_SESSION_KEY = ["site_id", "session_start"]


def daily_totals(
    records: DataFrame,
    sites: DataFrame,
    folder: str,
    interval: str | None = None,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Maintain totals of deduplicated records per site and administration date.

    Late records count toward their administration date. Each batch upserts only changed totals.
    """
    spark = records.sparkSession
    ledger = DeduplicationLedger(
        spark, f"{folder}/records", key="record_id", date_column="reported_on"
    )
    totals = result_table(spark, folder, date_column="administration_date")
    measures = ("records", "people", "late_records")

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*SITE_DAY_KEYS)
            .agg(*[F.sum(name).alias(name) for name in measures])
            .join(sites, "site_id", "left")
            .select(*SITE_DAY_KEYS, "site_type", *measures)
        )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records = ledger.admit(batch_df, batch_id)
        partial_totals = new_records.select(*SITE_DAY_KEYS, *measures)
        if totals.exists:
            affected_keys = new_records.select(*SITE_DAY_KEYS).distinct()
            stored = null_safe_join(
                totals.read_days(new_records), affected_keys, SITE_DAY_KEYS, "left_semi"
            )
            partial_totals = partial_totals.unionByName(stored.drop("site_type"))
        totals.upsert(aggregate_totals(partial_totals), SITE_DAY_KEYS, batch_id)

    increments = records.select(
        "record_id",
        utc_day("reported_at").alias("reported_on"),
        *SITE_DAY_KEYS,
        lit(1).alias("records"),
        people().alias("people"),
        when(reporting_lag_days() > late_after_days, 1)
        .otherwise(0)
        .alias("late_records"),
    )
    return start(increments, handle_batch, folder, interval)


def upload_sessions(
    records: DataFrame,
    folder: str,
    interval: str | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each site's uploads, grouping consecutive submissions at most ``gap`` apart.

    Each batch is sessionized and merged with the adjacent stored sessions, so a late row can
    still merge two existing sessions. Only changed sessions are written.
    """
    sessions = result_table(records.sparkSession, folder, date_column="started_on")
    gap_seconds = int(gap.total_seconds())

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rows in the same gap-sized time bucket always share a session. Pre-aggregating them
        # leaves only a few dozen rows per day to sort, even for the busiest site.
        time_bucket = floor(unix_seconds("session_start") / gap_seconds)
        new_sessions = _merge_sessions(
            _aggregate_sessions(batch_df, time_bucket), gap_seconds
        )
        if not sessions.exists:
            sessions.replace(new_sessions, batch_id)
        elif not sessions.has_batch(batch_id):
            new_sessions = materialize(new_sessions, "found")
            adjacent = materialize(
                _find_adjacent_sessions(sessions.read(), new_sessions, gap_seconds),
                "near",
            )
            merged = materialize(
                _merge_sessions(adjacent.unionByName(new_sessions), gap_seconds),
                "merged",
            )
            superseded = adjacent.join(merged, _SESSION_KEY, "left_anti")
            changed = merged.subtract(adjacent.select(*merged.columns))
            sessions.upsert(changed, _SESSION_KEY, batch_id, removed=superseded)

    submissions = filter_not_null(records, "site_id").select(
        "site_id",
        col("reported_at").alias("session_start"),
        col("reported_at").alias("session_end"),
        lit(1).alias("records"),
        col("administration_date").alias("oldest_date"),
        col("administration_date").alias("newest_date"),
    )
    return start(submissions, handle_batch, folder, interval)


def _aggregate_sessions(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate partial sessions into one session per site and ``group_key``."""
    return (
        partial_sessions.groupBy("site_id", group_key.alias("span"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("records").alias("records"),
            F.min("oldest_date").alias("oldest_date"),
            F.max("newest_date").alias("newest_date"),
        )
        .drop("span")
    )


def _merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each site's sessions that overlap or are at most ``gap_seconds`` apart."""
    site_window = Window.partitionBy("site_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros("reached")
    is_new_session = isnull("reached") | (idle_micros > gap_seconds * MICROS_PER_SECOND)
    labelled = sessions.withColumn("reached", previous_end).withColumn(
        "opened_at", F.max(when(is_new_session, col("session_start"))).over(site_window)
    )
    date_columns = {
        name: utc_day(timestamp) for name, timestamp in SESSION_DATE_COLUMNS.items()
    }
    return _aggregate_sessions(labelled, col("opened_at")).withColumns(date_columns)


def _find_adjacent_sessions(
    stored: DataFrame, new_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the stored sessions on or near the dates of a new session for the same site."""
    margin_days = gap_seconds // SECONDS_PER_DAY + 1
    date_ranges = new_sessions.select(
        col("site_id").alias("site"),
        date_sub("started_on", margin_days).alias("first"),
        date_add("ended_on", margin_days).alias("last"),
    ).distinct()

    def overlaps(start_date: Column, end_date: Column) -> Column:
        return (col("ended_on") >= start_date) & (col("started_on") <= end_date)

    # Filter on the batch's overall date bounds as literals so that the scan can skip files.
    bounds = date_ranges.select(
        unix_date(F.min("first")), unix_date(F.max("last"))
    ).first()
    candidates = stored.where(
        overlaps(*[date_from_unix_date(lit(day)) for day in bounds])
    )
    is_adjacent = (col("site_id") == col("site")) & overlaps(col("first"), col("last"))
    return candidates.join(date_ranges, is_adjacent, "left_semi")
