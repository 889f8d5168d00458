"""Incrementally maintained aggregate tables for the supplier report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    raise_error,
    struct,
    when,
)

from vaxtally.functions.aggregates import sum_where
from vaxtally.functions.counts import people
from vaxtally.operators.joins import semi_join
from vaxtally.operators.skew import deduplicate_rows
from vaxtally.records.versions import (
    VERSION_ORDER,
    records_to_versions,
    get_latest_versions,
    revisions_to_versions,
    get_newer_versions,
)
from vaxtally.reports.suppliers import TALLY_KEYS
from vaxtally.schema import ADULT_AGES
from vaxtally.sinks.versioned import VersionedTable
from vaxtally.workspace import materialize_and_count


class SupplierTotals:
    """Deduplicated ``records`` and ``adults`` totals by supplier and regional code.

    Maintains two tables: totals as originally reported, and totals with revisions applied. Each
    change is first written to a write-ahead journal as added or retracted versions, then merged
    into both tables under its batch ID. The journal lets a later refresh skip records and
    revisions that were already processed, and recover from an interrupted refresh.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.reported = VersionedTable(spark, f"{path}/reported")
        self.totals = VersionedTable(spark, f"{path}/totals")
        self.journal = VersionedTable(spark, f"{path}/journal")

    def read(self) -> DataFrame:
        """Return a snapshot of the current totals, unaffected by later refreshes."""
        return self.totals.read()

    def read_unrevised(self) -> DataFrame:
        """Return the totals for the same records with no revisions applied."""
        return self.reported.read()

    def refresh(self, records: DataFrame, revisions: DataFrame) -> None:
        """Update the totals with unprocessed records, then with unprocessed revisions."""
        self.add_records(records)
        self.apply_revisions(revisions)

    def add_records(self, records: DataFrame) -> None:
        """Add new records to the totals, skipping any that were already processed."""
        self._post_journal()
        new_df = deduplicate_rows(
            _contributions(records_to_versions(records)), "record_id"
        )
        if not self.journal.exists:
            self._note(new_df.withColumn("enters", lit(True)))
            return

        added_df = self._entered()
        is_original = isnull("revision_id")
        unprocessed_df = new_df.join(
            added_df.where(is_original), "record_id", "left_anti"
        )
        new_df, row_count = materialize_and_count(unprocessed_df, "new")
        if row_count == 0:
            return
        # If a revision arrived before its record, retract the older of the two versions.
        revised_df = get_latest_versions(
            semi_join(added_df.where(~is_original), new_df, ["record_id"])
        )
        conflicts_df = revised_df.unionByName(
            new_df.join(revised_df, "record_id", "left_semi")
        )
        retractions_df = conflicts_df.subtract(
            get_latest_versions(conflicts_df)
        ).withColumn("enters", lit(False))
        self._note(new_df.withColumn("enters", lit(True)).unionByName(retractions_df))

    def apply_revisions(self, revisions: DataFrame) -> None:
        """Retract the current version of each revised record and add its latest version."""
        self._post_journal()
        current_df = get_latest_versions(
            semi_join(self._entered(), revisions, ["record_id"])
        )
        incoming_df = _contributions(revisions_to_versions(revisions))
        changes = posexplode(array(col("replaced"), struct(*current_df.columns)))
        self._note(
            get_newer_versions(incoming_df, current_df)
            .select(changes.alias("side", "version"))
            .where(isnotnull("version"))
            .select("version.*", (col("side") == 1).alias("enters"))
        )

    def _entered(self) -> DataFrame:
        return self.journal.read().where("enters").drop("enters")

    def _note(self, entries: DataFrame) -> None:
        self.journal.append(entries, batch=self.journal.last_batch + 1)
        self._post_journal()

    def _post_journal(self) -> None:
        batch_id = self.journal.last_batch
        if self.totals.has_batch(batch_id):
            return
        entries = self.journal.read_last_batch()
        originals_df = entries.where(col("enters") & isnull("revision_id"))
        self.reported.merge(_sum_totals(originals_df), _sum_totals, batch_id)

        sign = when(col("enters"), 1).otherwise(-1)
        deltas_df = entries.withColumns(
            {name: sign * col(name) for name in ("records", "adults")}
        )
        self.totals.merge(_sum_totals(deltas_df), _apply_deltas, batch_id)


def compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return two snapshots of the totals side by side, using 0 for missing rows."""
    snapshots_df = before.withColumn("state", lit("before")).unionByName(
        after.withColumn("state", lit("after"))
    )
    return snapshots_df.groupBy(*TALLY_KEYS).agg(
        *[
            sum_where(col(measure), col("state") == state).alias(f"{measure}_{state}")
            for measure in ("records", "adults")
            for state in ("before", "after")
        ]
    )


def _contributions(versions: DataFrame) -> DataFrame:
    """Compute what each version contributes to the totals while current (0 for deletes)."""
    is_active = ~col("deleted")
    adults = when(is_active & col("age_range").isin(*ADULT_AGES), people()).otherwise(0)
    return versions.select(
        "record_id",
        *VERSION_ORDER,
        *TALLY_KEYS,
        is_active.cast("long").alias("records"),
        adults.alias("adults"),
    )


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TALLY_KEYS).agg(
        F.sum("records").alias("records"), F.sum("adults").alias("adults")
    )


def _apply_deltas(rows: DataFrame) -> DataFrame:
    """Add deltas to the totals. Fail on a negative total, which indicates a corrupt table."""
    error_expr = raise_error(
        "A supplier total would be negative; rebuild the totals in a new folder"
    )
    has_records = when(least("records", "adults") < 0, error_expr).otherwise(
        col("records") > 0
    )
    return _sum_totals(rows).where(has_records)
