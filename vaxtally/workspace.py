"""Scratch space in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are stored there instead of on executors, so they survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from vaxtally import filesystem
from vaxtally.session import rebind_to_session, with_settings

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vaxtally-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. By default, it is deleted when the JVM exits."""
    folder = filesystem.make_temporary_folder(spark, shared_folder(spark), "vaxtally")
    _scoped_scratch_paths.get([]).append(folder)
    return f"{folder}/{label}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    created_folders: list[str] = []
    token = _scoped_scratch_paths.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in created_folders:
            filesystem.remove_folder(spark, folder)


def output_path(spark: SparkSession, target: str | None, name: str) -> str:
    """Return the path for output ``name``, under ``target`` if given or else in scratch space."""
    return f"{target}/{name}" if target else scratch_path(spark, name)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics. A join broadcasts the
    result if it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Run :func:`materialize` and immediately delete the shuffle files it produced.

    Spark would otherwise keep them until a later garbage collection.
    """
    spark = rows.sparkSession
    cleanup_session = with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    return rebind_to_session(
        spark, materialize(rebind_to_session(cleanup_session, rows), label)
    )


def materialize_and_observe(
    rows: DataFrame, metric: Column, label: str
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return a count or sum observed on write (0 if empty)."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("total")), label)
    return materialized, observation.get["total"] or 0


def materialize_and_count(
    rows: DataFrame, label: str = "rows"
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and also return the row count."""
    return materialize_and_observe(rows, count("*"), label)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` so that each later read sees the same partitions in the same order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
