"""A versioned Parquet table with atomic commits.

Spark's overwrite mode deletes before it writes, so a job that fails midway loses the table. Here
each change is written to a new folder under ``data``, then a numbered commit file under
``_commits`` lists the folders that make up the table. Data files are immutable.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    unix_date,
    year,
)
from pyspark.sql.types import StructType

from vaxtally import filesystem
from vaxtally.functions.dates import is_in_dates
from vaxtally.operators.joins import null_safe_join

_UNDATED_PARTITION = 0

# Folders written by this process. Only these are eligible for deletion.
_written_by_process: set[str] = set()


class _Folder(NamedTuple):
    name: str
    month: int
    batch: int | None


class _CommitState(NamedTuple):
    """Contents of a commit file. ``overlays`` are folders of upserts that are merged on read."""

    version: int = 0
    last_batch: int = -1
    schema: dict | None = None
    folders: Sequence[_Folder] = ()
    key: Sequence[str] = ()
    overlays: Sequence[str] = ()
    overlay_rows: int = 0
    base_rows: int = 0


class VersionedTable:
    """A table at ``path`` that supports a single writer and concurrent readers.

    If ``date_column`` is set, the table is partitioned by month. A write may carry an increasing
    ``batch`` ID. Batches that are already committed are skipped, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, date_column: str | None = None):
        self.spark = spark
        self.path = path
        self.date_column = date_column
        latest_commit = filesystem.find_last_matching_path(
            spark, f"{path}/_commits/*.json"
        )
        self._state = (
            self._read_commit(latest_commit) if latest_commit else _CommitState()
        )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state.version

    @property
    def last_batch(self) -> int:
        """The latest committed batch ID, or -1 if there is none."""
        return self._state.last_batch

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch is already committed."""
        return batch is not None and batch <= self.last_batch

    def folders(self) -> list[str]:
        """Return the current version's folders. Others under ``data`` hold only older versions."""
        return self._folders_of(self._state)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._with_upserts(self._scan(self._state.folders))

    def read_days(
        self, dates_df: DataFrame, without_batch: int | None = None
    ) -> DataFrame:
        """Read the rows for the dates in ``dates_df``, optionally excluding one appended batch."""
        dates = (
            dates_df.select(unix_date(self.date_column), self._month())
            .distinct()
            .collect()
        )
        months = {month for _, month in dates}
        folders = [folder for folder in self._state.folders if folder.month in months]
        if without_batch is not None:
            folders = [folder for folder in folders if folder.batch != without_batch]
        date_filter = is_in_dates(self.date_column, [day for day, _ in dates])
        return self._with_upserts(self._scan(folders)).where(date_filter)

    def read_last_batch(self) -> DataFrame:
        """Read the rows appended by the latest batch."""
        return self._scan(
            [f for f in self._state.folders if f.batch == self.last_batch]
        )

    def with_month(self, rows: DataFrame) -> DataFrame:
        """Add the ``month`` partition column."""
        return rows.withColumn("month", self._month())

    def load(self, rows: DataFrame) -> None:
        """Overwrite the table without a shuffle. ``rows`` must already be partitioned by date.

        Output of :meth:`with_month` that is sorted by month and date is not sorted again.
        """
        self._store(
            rows if "month" in rows.columns else self.with_month(rows), [], None
        )

    def replace(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if not self.has_batch(batch):
            self._store(self._arrange(rows), [], batch)

    def append(
        self, rows: DataFrame, batch: int | None = None, compact_at: int = 64
    ) -> None:
        """Append rows, first compacting earlier batches if ``compact_at`` have accumulated."""
        if self.has_batch(batch):
            return
        self.compact()
        batch_folders = [
            folder for folder in self._state.folders if folder.batch is not None
        ]
        if len({folder.batch for folder in batch_folders}) >= compact_at:
            retained = [
                folder for folder in self._state.folders if folder.batch is None
            ]
            self._store(self._arrange(self._scan(batch_folders)), retained, None)
        self._store(self._arrange(rows), self._state.folders, batch)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Apply ``combine`` to the union of ``rows`` and the existing rows of the same months.

        This rewrites those partitions, so it suits small tables. ``rows`` must already be in
        combined form.
        """
        if not self.exists:
            self.replace(rows, batch)
        elif not self.has_batch(batch):
            self.compact()
            affected, retained = self._split_by_months(rows)
            merged_df = combine(self._scan(affected).unionByName(rows))
            self._store(self._arrange(merged_df), retained, batch)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        batch: int | None = None,
        removed: DataFrame | None = None,
        compact_at: int = 64,
    ) -> None:
        """Upsert ``rows`` by ``key`` and delete the rows in ``removed``.

        Keys must be unique across both inputs, and key matching is null-safe. Only the changes are
        written, as an overlay that is merged on read. Existing overlays are first compacted into
        the base table if they reach a quarter of its row count, or into a single overlay if they
        reach ``compact_at`` folders.
        """
        if not self.exists:
            self.replace(rows, batch)
        elif not self.has_batch(batch):
            if (
                self._state.overlays
                and 4 * self._state.overlay_rows > self._base_rows()
            ):
                self.compact()
            elif len(self._state.overlays) >= compact_at:
                self._overlay(self._upserts(), key, None, [])
            changes_df = rows.withColumn("_removed", lit(False))
            if removed is not None:
                changes_df = changes_df.unionByName(
                    removed.withColumn("_removed", lit(True))
                )
            self._overlay(changes_df, key, batch, self._state.overlays)

    def compact(self) -> None:
        """Merge the overlays into the affected month partitions, so that reads need no join."""
        if self._state.overlays:
            upserts_df = self._upserts()
            base_df = self._scan(self._state.folders)
            matched_df = null_safe_join(
                base_df, upserts_df, self._state.key, "left_semi"
            )
            affected, retained = self._split_by_months(
                matched_df.unionByName(upserts_df.drop("_removed"))
            )
            self._store(
                self._arrange(self._with_upserts(self._scan(affected))), retained, None
            )

    def reclaim(self, keep_versions: int = 10) -> list[str]:
        """Vacuum old versions, retaining the latest ``keep_versions`` for active readers.

        Only folders written by this process are deleted. Other unreferenced folders are returned,
        and the table's owner may delete them at any time.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        retained_versions = range(
            max(self.version - keep_versions, 0) + 1, self.version + 1
        )
        states = [
            self._read_commit(self._commit_path(version))
            for version in retained_versions
        ]
        in_use = {folder for state in states for folder in self._folders_of(state)}

        skipped_folders = []
        for name in filesystem.list_matching_names(
            self.spark, f"{self.path}/data/[0-9]*-*"
        ):
            location = f"{self.path}/data/{name}"
            if int(name.partition("-")[0]) > self.version:
                continue
            months = filesystem.list_matching_names(self.spark, f"{location}/month=*")
            paths = {location, *(f"{location}/{month}" for month in months)}
            unused = (
                sorted(paths - in_use - {location}) if paths & in_use else [location]
            )
            for folder in unused:
                if location in _written_by_process:
                    filesystem.remove_folder(self.spark, folder)
                else:
                    skipped_folders.append(folder)
        return skipped_folders

    def _base_rows(self) -> int:
        """Return the base table's row count, computed lazily and saved with the next commit."""
        if not self._state.base_rows:
            self._state = self._state._replace(
                base_rows=self._scan(self._state.folders).count()
            )
        return self._state.base_rows

    def _split_by_months(self, rows: DataFrame) -> tuple[list[_Folder], list[_Folder]]:
        """Split the folders into those whose month occurs in ``rows`` and the rest."""
        months = {_UNDATED_PARTITION}
        if self.date_column:
            months = {
                month for (month,) in rows.select(self._month()).distinct().collect()
            }
        affected = [folder for folder in self._state.folders if folder.month in months]
        return affected, [
            folder for folder in self._state.folders if folder.month not in months
        ]

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance by ``month``, so that each month's task count scales with its size."""
        if not self.date_column:
            return rows
        return self.with_month(rows).hint("rebalance", "month")

    def _month(self) -> Column:
        date_column = self.date_column
        return coalesce(
            year(date_column) * 100 + F.month(date_column), lit(_UNDATED_PARTITION)
        )

    def _scan(self, folders: Collection[_Folder]) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"Nothing was committed to {self.path}")
        schema = StructType.fromJson(self._state.schema)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{f.name}" for f in folders]
        )

    def _scan_overlays(self) -> DataFrame:
        schema = StructType.fromJson(self._state.schema)
        reader = self.spark.read.schema(
            schema.add("_removed", "boolean").add("_version", "long")
        )
        return reader.parquet(*[f"{self.path}/{name}" for name in self._state.overlays])

    def _upserts(self) -> DataFrame:
        """Return the latest change for each key in the overlays."""
        changes_df = self._scan_overlays()
        key = self._state.key
        if len(self._state.overlays) == 1:
            return changes_df.drop("_version")
        values = struct(
            *[name for name in changes_df.columns if name not in (*key, "_version")]
        )
        latest_df = changes_df.groupBy(*key).agg(
            max_by(values, "_version").alias("_values")
        )
        return latest_df.select(*key, "_values.*")

    def _with_upserts(self, base_df: DataFrame) -> DataFrame:
        if not self._state.overlays:
            return base_df
        key = self._state.key
        unchanged_df = null_safe_join(
            base_df, self._scan_overlays().select(*key), key, "left_anti"
        )
        return unchanged_df.unionByName(
            self._upserts().where(~col("_removed")).drop("_removed")
        )

    def _store(
        self, df: DataFrame, retained: Sequence[_Folder], batch: int | None
    ) -> None:
        """Write ``df`` and commit it with the ``retained`` folders, clearing all overlays."""
        name = self._new_folder()
        location = f"{self.path}/{name}"
        if self.date_column:
            # Sorting enables data skipping for reads that filter by date.
            sorted_df = df.sortWithinPartitions("month", self.date_column)
            sorted_df.write.parquet(location, partitionBy="month")
            schema = df.drop("month").schema
            written = [
                _Folder(f"{name}/{child}", int(child.removeprefix("month=")), batch)
                for child in filesystem.list_matching_names(
                    self.spark, f"{location}/month=*"
                )
            ]
        else:
            df.write.parquet(location)
            schema = df.schema
            written = [_Folder(name, _UNDATED_PARTITION, batch)]
        self._commit(
            _CommitState(schema=schema.jsonValue(), folders=[*retained, *written]),
            batch,
        )

    def _overlay(
        self,
        changes_df: DataFrame,
        key: Sequence[str],
        batch: int | None,
        retained: Sequence[str],
    ) -> None:
        """Write the changes as a new overlay and commit it with the ``retained`` overlays."""
        state = self._state
        name = self._new_folder()
        observation = Observation()
        versioned_df = changes_df.hint("rebalance").withColumn(
            "_version", lit(self.version).cast("long")
        )
        versioned_df.observe(observation, count("*").alias("rows")).write.parquet(
            f"{self.path}/{name}"
        )
        new_state = state._replace(
            key=list(key),
            overlays=[*retained, name],
            overlay_rows=observation.get["rows"]
            + (state.overlay_rows if retained else 0),
        )
        self._commit(new_state, batch)

    def _new_folder(self) -> str:
        name = f"data/{self.version + 1}-{uuid.uuid4().hex}"
        _written_by_process.add(f"{self.path}/{name}")
        return name

    def _commit(self, state: _CommitState, batch: int | None) -> None:
        last_batch = self.last_batch if batch is None else batch
        state = state._replace(version=self.version + 1, last_batch=last_batch)
        text = json.dumps(state._asdict())
        filesystem.publish_text(self.spark, self._commit_path(state.version), text)
        self._state = state

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:012d}.json"

    def _read_commit(self, location: str) -> _CommitState:
        state = _CommitState(**json.loads(filesystem.read_text(self.spark, location)))
        return state._replace(folders=[_Folder(*folder) for folder in state.folders])

    def _folders_of(self, state: _CommitState) -> list[str]:
        names = [*(folder.name for folder in state.folders), *state.overlays]
        return [f"{self.path}/{name}" for name in names]
