"""Helpers for the few steps that run NumPy inside tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SparseVector = tuple[np.ndarray, np.ndarray]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def flatten(list_column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the parent row index of each."""
    lengths = pc.list_value_length(list_column).to_numpy()
    return pc.list_flatten(list_column).to_numpy(), np.repeat(
        np.arange(len(lengths)), lengths
    )


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], SparseVector]
) -> SparseVector:
    """Sum the sparse vectors (indices, values) from ``batch_fn``, as one pass of a model fit.

    The sum is computed in Spark and collected to the driver, so its length must depend on the
    model size, not on the row count.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(batch_fn(batch)), names=["entry", "value"])

    totals = (
        df.mapInArrow(map_batches, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return totals["entry"].to_numpy(), totals["value"].to_numpy()
