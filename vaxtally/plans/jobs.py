"""Jobs that compute reports, write them to collections and return the stored results.

``source`` is a data directory or a CSV extract with a header. ``target`` is a document store or a
directory; if omitted, the collections are written to a scratch directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vaxtally.operators.joins import as_lookup
from vaxtally.plans import publication, recovery
from vaxtally.quality import regions
from vaxtally.records.versions import get_current_records
from vaxtally.reports import boosters, peaks, suppliers, zones
from vaxtally.schema import RECORD_COLUMNS
from vaxtally.sinks.documents import JsonLinesStore, MongoStore, Target, open_store
from vaxtally.sources import deliveries
from vaxtally.sources.bulk import load_records
from vaxtally.sources.tables import has_table, read_records, read_revisions, read_table
from vaxtally.workspace import materialize, scratch_path

log = logging.getLogger(__name__)


def zone_averages_job(
    spark: SparkSession, source: str, target: Target = None, infer_types: bool = False
) -> DataFrame:
    """Write the zone report to ``zone_averages``, with one document per zone and sex."""
    records = load_records(spark, source, zones.INPUT_COLUMNS, infer_types)
    store = open_store(spark, target)
    publication.publish_zone_averages(materialize(zones.zone_averages(records)), store)
    return store.read(spark, "zone_averages", publication.COLLECTIONS["zone_averages"])


def peak_doses_job(
    spark: SparkSession, source: str, target: Target = None, infer_types: bool = False
) -> DataFrame:
    """Write the peak dose report to ``top_first_dose``, ``top_second_dose``, ``top_dose_pairs``."""
    records = load_records(spark, source, peaks.INPUT_COLUMNS, infer_types)
    top_lists = materialize(peaks.both_lists(peaks.unpivot_doses(records)), "top_lists")
    top_first, top_second = [
        peaks.select_top_list(top_lists, kind) for kind in peaks.DOSE_KINDS
    ]
    pairs = publication.publish_peak_doses(
        top_first, top_second, open_store(spark, target)
    )
    return peaks.in_report_order(pairs)


def booster_share_job(
    spark: SparkSession, source: str, target: Target = None, infer_types: bool = False
) -> DataFrame:
    """Write the booster report to ``booster_share``."""
    records = load_records(spark, source, boosters.INPUT_COLUMNS, infer_types)
    report = materialize(boosters.from_tallies(boosters.tallies(records)))
    store = open_store(spark, target)
    store.replace("booster_share", report)
    return boosters.sort_report(store.read(spark, "booster_share", report.schema))


def supplier_profile_job(
    spark: SparkSession, source: str, target: Target = None, infer_types: bool = False
) -> DataFrame:
    """Write the supplier report to ``supplier_profile``."""
    records = load_records(spark, source, suppliers.INPUT_COLUMNS, infer_types)
    report = materialize(suppliers.from_tallies(suppliers.tallies(records)))
    store = open_store(spark, target)
    store.replace("supplier_profile", report)
    return suppliers.in_report_order(
        store.read(spark, "supplier_profile", report.schema)
    )


def publish_reports(
    spark: SparkSession, source: str, target: Target = None, infer_types: bool = False
) -> DataFrame:
    """Publish all four reports from the fact table or a CSV extract and return document counts."""
    records = load_records(spark, source, infer_types=infer_types)
    if not has_table(spark, source, "vaccinations"):
        records = materialize(records, "records")
    store = open_store(spark, target)
    publication.publish_all_reports(records, store)
    return publication.document_counts(spark, store)


def all_reports_job(
    spark: SparkSession, source: str, target: Target = None, rejected: str | None = None
) -> DataFrame:
    """Ingest delivered CSV files and publish all four reports to their six collections.

    ``source`` is a data directory, a CSV file or a directory of CSV files. Each line is parsed
    once. Files that cannot be loaded are listed with their invalid columns at ``rejected``, which
    defaults to ``rejected_files`` alongside the collections when the target is a directory.
    """
    store = open_store(spark, target)
    if rejected is None:
        folder = (
            store.folder
            if isinstance(store, JsonLinesStore)
            else scratch_path(spark, "run")
        )
        rejected = f"{folder}/rejected_files"
    files = deliveries.load_deliveries(spark, source)
    records = materialize(
        deliveries.delivered_records(files).select(*RECORD_COLUMNS), "records"
    )
    deliveries.report_rejected_files(files, rejected)
    publication.publish_all_reports(records, store)
    return publication.stored_documents(spark, store)


def corrected_reports_job(
    spark: SparkSession, data_dir: str, target: Target = None
) -> DataFrame:
    """Publish all four reports after deduplicating, applying revisions and fixing region names."""
    current_records = materialize(
        get_current_records(
            read_records(spark, data_dir), read_revisions(spark, data_dir)
        ),
        "standing",
    )
    register = read_table(spark, data_dir, "region_register")
    corrected = regions.repair_names(
        current_records, as_lookup(regions.match_names(current_records, register))
    )
    store = open_store(spark, target)
    publication.publish_all_reports(corrected, store)
    return publication.stored_documents(spark, store)


def reports_restart(
    spark: SparkSession, source: str, target: Target = None, stop_after_writes: int = 1
) -> DataFrame:
    """Simulate a failure between two writes, restart the run and return document counts."""
    store = open_store(spark, target)
    recovery.simulate_restart(load_records(spark, source), store, stop_after_writes)
    return publication.document_counts(spark, store)


def document_database_publish(
    spark: SparkSession, source: str, target: Target = None
) -> DataFrame:
    """Publish all reports to the MongoDB database configured in the Spark session.

    Without ``spark.mongodb.write.connection.uri`` and ``spark.mongodb.write.database``, and
    without a ``target``, this is a dry run to a scratch directory, flagged in ``dry_run``.
    """
    target = target or MongoStore.from_session(spark)
    if target is None:
        log.warning("%s is not set, so this is a dry run", MongoStore.URI_SETTING)
    return publish_reports(spark, source, target).withColumn(
        "dry_run", lit(target is None)
    )
