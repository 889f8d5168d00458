"""Deduplicate rows across batches, regardless of how far apart they arrive.

A streaming ``dropDuplicates`` without a watermark would keep every key in executor state
indefinitely and shuffle all duplicates of a row to one task. A ledger stores the keys in a table
instead, and duplicates are removed within each task before the shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, date_add, explode

from vaxtally.sinks.versioned import VersionedTable


class DeduplicationLedger:
    """A persistent table of the rows a stream has seen, one per ``key``.

    ``date_column`` must be non-null and identical across duplicates of a row, since a batch is
    compared only with stored rows that have the same dates.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, date_column: str):
        self.key = key
        self.table = VersionedTable(spark, path, date_column)

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return previously unseen rows. Replaying a batch returns the same result."""
        if not self.table.has_batch(batch_id):
            new_rows = df.dropDuplicates([self.key])
            if self.table.exists:
                existing_rows = self.table.read_days(df)
                new_rows = new_rows.join(existing_rows, self.key, "left_anti").select(
                    *df.columns
                )
            self.table.append(new_rows, batch_id)
        return self.table.read_last_batch()

    def near(
        self, df: DataFrame, day_offsets: range, without_batch: int | None = None
    ) -> DataFrame:
        """Return the stored rows whose date is a date in ``df`` plus one of ``day_offsets``."""
        date_column = self.table.date_column
        shifted = explode(
            array(*[date_add(date_column, offset) for offset in day_offsets])
        )
        dates = df.select(date_column).distinct().select(shifted.alias(date_column))
        return self.table.read_days(dates, without_batch)
