"""Streaming versions of the four reports. Each writes its full result after every batch.

They reuse the batch report functions, which keeps streaming and batch results consistent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vaxtally.reports import boosters, peaks, suppliers, zones
from vaxtally.session import rebind_to_session, with_settings
from vaxtally.streaming.runner import result_table, start

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_MAX_STATE_PARTITIONS = 64


def zone_averages(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the zone report incrementally. The state is one row per zone."""
    return _start_report_stream(
        zones.zone_averages(records), lambda report: report, folder, interval
    )


def booster_share(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the booster report incrementally.

    The state holds aggregates for all regions, so a region's earlier records are included once it
    has a second supplier.
    """
    return _start_report_stream(
        boosters.tallies(records), boosters.from_tallies, folder, interval
    )


def supplier_profile(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update the supplier report incrementally. State is one row per supplier and regional code."""
    return _start_report_stream(
        suppliers.tallies(records), suppliers.from_tallies, folder, interval
    )


def peak_doses(
    records: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Update both top-N lists incrementally. The stored lists are the only state."""
    peaks_table = result_table(records.sparkSession, folder)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        peaks_table.merge(peaks.both_lists(batch_df), peaks.both_lists, batch_id)

    doses = peaks.unpivot_doses(records.select(*peaks.INPUT_COLUMNS))
    return start(doses, handle_batch, folder, interval)


def _start_report_stream(
    state: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    spark = state.sparkSession
    report_table = result_table(spark, folder)

    def handle_batch(aggregates: DataFrame, _batch_id: int) -> None:
        # Write replayed batches too, since Spark commits state only when the aggregates are read.
        report_table.replace(build_report(aggregates))

    # A query's state partition count is fixed at first start, and every batch checkpoints each one.
    # A count sized for the raw records would write thousands of files for a few thousand rows.
    shuffle_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))
    state_partitions = min(
        shuffle_partitions, spark.sparkContext.defaultParallelism, _MAX_STATE_PARTITIONS
    )
    state = rebind_to_session(
        with_settings(spark, {_SHUFFLE_PARTITIONS_CONF: state_partitions}), state
    )
    return start(state, handle_batch, folder, interval, output_mode="complete")
