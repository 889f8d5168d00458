"""Shuffle large numbers of small records by group, using compressed Arrow blocks.

For per-word records, the overhead of a Spark row would be several times the payload. Instead, each
task packs the records for one destination bucket (the ``station`` column) into a compressed Arrow
block, and Spark shuffles the blocks. To keep blocks large, a batch is split across at most
``FAN_OUT`` buckets. More groups than that require multiple shuffle rounds, each of which routes on
one digit of the group id (radix partitioning).

Which results a task can finalize locally depends on which records share a batch. Each input
partition must therefore be sorted, so that a retried task emits the same blocks.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vaxtally.llm.batches import iter_sorted_groups, split_runs
from vaxtally.llm.fingerprints import mix64

FAN_OUT = 256

_BLOCK_SCHEMA = "station int, settled boolean, block binary"

Batches = Iterator[pa.RecordBatch]


class ShuffleSteps(NamedTuple):
    """Map, combine and reduce callbacks for Arrow record batches with an integer ``group`` column.

    ``produce`` maps a task's input to records. ``combine`` runs before each shuffle round: it
    merges duplicate records so that they do not skew a group, and returns the records still to be
    shuffled and the results that are already final. ``finish`` reduces a group to its results.
    """

    produce: Callable[[Batches], Batches]
    combine: Callable[[pa.RecordBatch], tuple[pa.RecordBatch, pa.RecordBatch]]
    finish: Callable[[pa.RecordBatch], pa.RecordBatch]


def estimate_num_groups(df: DataFrame, n_records: int, records_per_group: int) -> int:
    """Return the number of groups needed for each to fit in memory, with at least one per core."""
    return max(
        -(-n_records // records_per_group),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def run_shuffle(
    df: DataFrame,
    steps: ShuffleSteps,
    n_groups: int,
    schema: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Shuffle and reduce the records, returning all results. Group ids must be < ``n_groups``."""
    blocks = shuffle_blocks(df, steps, n_groups, fan_out)
    return blocks.mapInArrow(lambda batches: reduce_blocks(batches, steps), schema)


def reduce_blocks(blocks: Batches, steps: ShuffleSteps) -> Batches:
    """Reduce one partition of :func:`shuffle_blocks`. The results can feed another shuffle."""
    for _, is_final, payload in _deserialize_blocks(blocks):
        yield payload if is_final else steps.finish(payload)


def shuffle_blocks(
    df: DataFrame, steps: ShuffleSteps, n_groups: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Serialize and shuffle records so that each group's blocks are contiguous in one partition."""
    strides = [1]
    while strides[0] * fan_out < n_groups:
        strides.insert(0, strides[0] * fan_out)

    def combine_and_route(records: pa.RecordBatch, bucket: int, stride: int) -> Batches:
        records, final_results = steps.combine(records)
        yield _serialize_block(bucket, True, final_results)
        targets = records["group"].to_numpy() // stride * stride + bucket % stride
        order = np.argsort(targets, kind="stable")
        for target, indices in split_runs(
            pa.record_batch({"row": order}), targets[order]
        ):
            yield _serialize_block(target, False, records.take(indices["row"]))

    def map_partition(batches: Batches) -> Batches:
        partition_hash = int(mix64(np.array([TaskContext.get().partitionId()]))[0])
        for bucket, records in enumerate(steps.produce(batches), partition_hash):
            yield from combine_and_route(records, bucket % n_groups, strides[0])
        pa.default_memory_pool().release_unused()

    def make_router(stride: int) -> Callable[[Batches], Batches]:
        def route_blocks(blocks: Batches) -> Batches:
            for bucket, is_final, payload in _deserialize_blocks(blocks):
                if is_final:
                    yield _serialize_block(bucket, True, payload)
                else:
                    yield from combine_and_route(payload, bucket, stride)

        return route_blocks

    n_partitions = min(
        n_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def repartition_and_sort(blocks: DataFrame) -> DataFrame:
        repartitioned = blocks.repartitionById(n_partitions, "station")
        return repartitioned.sortWithinPartitions("station", "block")

    blocks = df.mapInArrow(map_partition, _BLOCK_SCHEMA)
    for stride in strides[1:]:
        blocks = repartition_and_sort(blocks).mapInArrow(
            make_router(stride), _BLOCK_SCHEMA
        )
    return repartition_and_sort(blocks)


def _serialize_block(
    bucket: int, is_final: bool, payload: pa.RecordBatch
) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
        writer.write_batch(payload)
    block = sink.getvalue().to_pybytes()
    return pa.record_batch(
        {
            "station": pa.array([bucket], pa.int32()),
            "settled": [is_final],
            "block": [block],
        }
    )


def _deserialize_blocks(blocks: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """For each bucket, stream its final results, then yield its pending records as one batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for bucket, batches in iter_sorted_groups(blocks, "station"):
        records = []
        for batch in batches:
            for is_final, block in zip(batch["settled"].to_pylist(), batch["block"]):
                payload = pa.ipc.open_stream(
                    block.as_py(), options=options
                ).read_next_batch()
                if is_final:
                    yield bucket, True, payload
                else:
                    records.append(payload)
        if records:
            records = [pa.concat_batches(records)]
            pa.default_memory_pool().release_unused()
            yield bucket, False, records.pop()
