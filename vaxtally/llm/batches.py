"""Run NumPy and Arrow code inside Spark tasks, in batches of a few megabytes of text.

Documents are never split, so a task needs enough memory for one batch or its longest document.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import StructType

from vaxtally.llm.corpus import with_struct_fields

MEGABYTE = 1024 * 1024

T = TypeVar("T")

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    The default batch is 10,000 documents, and both the JVM and Python hold several copies. The
    setting is left on the session because it is read at execution time. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * MEGABYTE)


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence[pa.Array]],
    output_ddl: str,
    batch_size: int = MEGABYTE,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by calling ``compute`` with one Arrow array per input.

    The first input must be a string or array column. Its size determines the rows per call.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    names = schema.names

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch(
            map(pa.RecordBatch.from_struct_array, structs), batch_size
        ):
            yield pa.StructArray.from_arrays(compute(*batch.columns), names=names)
        pa.default_memory_pool().release_unused()

    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    return with_struct_fields(
        df, arrow_udf(process_batches, schema)(input_struct), names
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], target_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_size`` bytes or elements in the first column."""
    buffered, remaining = [], target_size
    for batch in batches:
        first_col = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(first_col.type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(first_col).fill_null(0).to_numpy() + 1)
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(batch)
            )
            buffered.append(batch.slice(start, stop - start))
            remaining -= offsets[stop] - offsets[start]
            start = stop
            if remaining <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining = [], target_size
    if buffered:
        yield pa.concat_batches(buffered)


def split_runs(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the key and batch slice for each run of consecutive rows with equal ``keys``."""
    for start, stop in pairwise([*np.flatnonzero(run_start_mask(keys)), len(keys)]):
        yield int(keys[start]), batch.slice(start, stop - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by an integer column, yielding each key and its batch iterator."""
    runs = (
        run for batch in batches for run in split_runs(batch, batch[key_col].to_numpy())
    )
    for key, group in groupby(runs, lambda run: run[0]):
        yield key, (batch_slice for _, batch_slice in group)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter for tasks that evaluates ``factory(*args)`` once per Python worker process.

    The arguments are broadcast and must be plain, fixed-size data.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


class BoundedCache:
    """Memoize an expensive function over distinct strings in a size-limited cache.

    When capacity is exceeded, the newer half is evicted because frequent strings appear early.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 64 * MEGABYTE
    ):
        self.compute, self.capacity = compute, capacity
        self.keys = pa.array([], pa.string())
        self.values = compute(self.keys)

    def __call__(self, strings: pa.Array) -> pa.Array:
        """Return the result for each string, computing only cache misses."""
        if self.keys.nbytes + self.values.nbytes > self.capacity:
            half = len(self.keys) // 2
            self.keys, self.values = self.keys[:half], self.values[:half]

        encoded = strings.cast(pa.string()).dictionary_encode()
        cache_indices = lookup_indices(self.keys, encoded.dictionary)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.keys) + np.arange(len(misses))
        new_keys = encoded.dictionary.take(misses)
        batches = rebatch([pa.record_batch({"key": new_keys})], MEGABYTE // 16)
        self.values = pa.concat_arrays(
            [self.values, *(self.compute(b["key"]) for b in batches)]
        )
        self.keys = pa.concat_arrays([self.keys, new_keys])
        return self.values.take(cache_indices).take(encoded.indices)


def lookup_indices(keys: pa.Array, query_keys: pa.Array) -> np.ndarray:
    """Return the index in ``keys``, or -1, for each of a small set of distinct ``query_keys``."""
    matches = pc.index_in(keys, query_keys)
    indices = np.full(len(query_keys), -1, np.int32)
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    _, offsets_buffer, data = (strings := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of adjacent offsets."""
    value_offsets = lists.offsets.to_numpy()
    return pa.ListArray.from_arrays(
        value_offsets[offsets] - value_offsets[0], lists.flatten()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start
