"""File system operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any file system the session can read from.
"""

import functools
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file rather than a directory."""
    fs, path = _resolve_path(spark, location)
    return fs.isFile(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters in ``location``, since Spark readers treat all paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of all paths matching a glob pattern."""
    fs, path = _resolve_path(spark, pattern)
    return sorted(status.getPath().getName() for status in fs.globStatus(path) or ())


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, path = _resolve_path(spark, pattern)
    sorted_statuses = fs.globStatus(path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def list_leaf_paths(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of every file and empty directory at or below a glob pattern.

    Hidden entries are included. Paths are listed one directory level at a time and passed to
    Spark without leaving the JVM.
    """
    apache, level_dfs = spark._jvm.org.apache, []
    commons = apache.commons.collections4
    to_string = commons.TransformerUtils.stringValueTransformer()
    fs, path = _resolve_path(spark, pattern)
    if fs.isDirectory(path):
        path = path.suffix("/*")
    while statuses := fs.globStatus(path):
        paths = commons.IteratorUtils.getIterator(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        path_strings = commons.CollectionUtils.collect(paths, to_string)
        level_ds = spark._jsparkSession.createDataset(
            path_strings, apache.spark.sql.Encoders.STRING()
        )
        level_dfs.append(DataFrame(level_ds.toDF(), spark))
        path = path.suffix("/*")
    empty_df = spark.range(0).select(lit("").alias("path"))
    paths_df = functools.reduce(DataFrame.union, level_dfs, empty_df)
    return paths_df.subtract(paths_df.select(regexp_replace("path", r"/[^/]*\z", "")))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically. The destination must not already exist."""
    fs, path = _resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by someone else")


def remove_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, path = _resolve_path(spark, location)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"Cannot create {location}")
    fs.deleteOnExit(path)
    return location
