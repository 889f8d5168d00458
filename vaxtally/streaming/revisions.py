"""Join the revision stream with the record stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnull, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from vaxtally.functions.counts import people
from vaxtally.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, utc_day
from vaxtally.streaming.ledger import DeduplicationLedger
from vaxtally.streaming.runner import result_table, start


def quick_revisions(
    records: DataFrame,
    revisions: DataFrame,
    folder: str,
    interval: str | None = None,
    within_days: int = 7,
) -> StreamingQuery:
    """Store each revision that was made at most ``within_days`` after its record was reported.

    Either side may arrive first, and the other may be arbitrarily late. A match is emitted in the
    batch where the second side arrives, by looking up the relevant dates in the other's ledger.
    """
    spark = records.sparkSession
    record_ledger = DeduplicationLedger(
        spark, f"{folder}/records", key="record_id", date_column="day"
    )
    revision_ledger = DeduplicationLedger(
        spark, f"{folder}/revisions", key="revision_id", date_column="day"
    )
    matches_table = result_table(spark, folder)

    record_stream = records.select(
        "record_id",
        "reported_at",
        utc_day("reported_at").alias("day"),
        people().alias("people_reported"),
    )
    revision_stream = revisions.select(
        "revision_id",
        "record_id",
        "revised_at",
        utc_day("revised_at").alias("day"),
        "change_type",
        when(col("change_type") == "delete", 0)
        .otherwise(people())
        .alias("people_revised"),
    )

    def join_revisions(records_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
        delay_micros = unix_micros("revised_at") - unix_micros("reported_at")
        return (
            revisions_df.join(records_df, "record_id")
            .where(
                delay_micros.between(
                    0, within_days * SECONDS_PER_DAY * MICROS_PER_SECOND
                )
            )
            .select(
                "revision_id",
                "record_id",
                "change_type",
                floor(delay_micros / MICROS_PER_SECOND).alias("seconds_after"),
                "people_reported",
                "people_revised",
            )
        )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_record = isnull("revision_id")
        new_records = record_ledger.admit(
            batch_df.where(is_record).select(record_stream.columns), batch_id
        )
        new_revisions = revision_ledger.admit(
            batch_df.where(~is_record).select(revision_stream.columns), batch_id
        )
        candidate_records = record_ledger.near(new_revisions, range(-within_days, 1))
        prior_revisions = revision_ledger.near(
            new_records, range(within_days + 1), without_batch=batch_id
        )
        matches = join_revisions(candidate_records, new_revisions).unionByName(
            join_revisions(new_records, prior_revisions)
        )
        matches_table.append(matches, batch_id)

    combined_stream = record_stream.unionByName(
        revision_stream, allowMissingColumns=True
    )
    return start(combined_stream, handle_batch, folder, interval)
