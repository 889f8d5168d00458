"""Start streaming queries and access their result tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vaxtally.sinks.versioned import VersionedTable
from vaxtally.workspace import short_lived_scratch


def result_table(
    spark: SparkSession, folder: str, date_column: str | None = None
) -> VersionedTable:
    """Return the result table of the stream in ``folder``."""
    return VersionedTable(spark, f"{folder}/result", date_column)


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query passing each batch and its ID to ``handle_batch``, which must be idempotent.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes the available input and terminates. Scratch tables are deleted after each batch.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            handle_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )
