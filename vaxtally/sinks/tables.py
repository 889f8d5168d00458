"""Plain Parquet tables that are fully overwritten on every job run."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


class QuarantineResult(NamedTuple):
    """The valid and quarantined rows, read back from storage."""

    sound: DataFrame
    quarantined: DataFrame


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(
    df: DataFrame,
    path: str,
    is_sound: Column,
    sound_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> QuarantineResult:
    """Write valid rows to ``path/outcome=sound`` and the rest to ``path/outcome=quarantined``.

    A single write produces both partitions, so validation runs once and each row lands in exactly
    one of them. A column needed by only one partition is null in the other.
    """

    def mask_column(name: str) -> Column:
        if name in sound_columns and name in quarantine_columns:
            return col(name)
        outcome = "sound" if name in sound_columns else "quarantined"
        return when(col("outcome") == outcome, col(name)).alias(name)

    output_cols = dict.fromkeys([*sound_columns, *quarantine_columns])
    labelled_df = df.withColumn(
        "outcome", when(is_sound, "sound").otherwise("quarantined")
    )
    table = write_table(
        labelled_df.select(*map(mask_column, output_cols), "outcome"), path, ["outcome"]
    )
    return QuarantineResult(
        sound=table.where(col("outcome") == "sound").select(*sound_columns),
        quarantined=table.where(col("outcome") == "quarantined").select(
            *quarantine_columns
        ),
    )
