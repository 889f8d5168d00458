"""Publish the four reports to their six collections.

The first write to each collection overwrites it, so publishing is idempotent and a run that
failed at any point can be recovered by rerunning it.
"""

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from vaxtally.reports import boosters, peaks, suppliers, zones
from vaxtally.sinks.documents import DocumentStore
from vaxtally.workspace import materialize

log = logging.getLogger(__name__)

COLLECTIONS = {
    "zone_averages": "geo_region string, avg_males double, avg_females double",
    "top_first_dose": "administration_date date, first_dose int, region_first_dose string",
    "top_second_dose": "administration_date date, second_dose int, region_second_dose string",
    "top_dose_pairs": (
        "administration_date date, first_dose int, region_first_dose string, "
        "second_dose int, region_second_dose string"
    ),
    "booster_share": "region_name string, percentage double, suppliers array<string>",
    "supplier_profile": (
        "supplier string, region_count bigint, total_males bigint, total_females bigint, "
        "most_frequent_istat int"
    ),
}


def publish_zone_averages(averages: DataFrame, store: DocumentStore) -> None:
    """Write two documents per zone, one for each sex. ``averages`` is read twice."""
    store.replace("zone_averages", averages.select("geo_region", "avg_males"))
    store.append("zone_averages", averages.select("geo_region", "avg_females"))


def publish_peak_doses(
    top_first: DataFrame, top_second: DataFrame, store: DocumentStore
) -> DataFrame:
    """Write both top lists, join the stored lists, then write and return the resulting pairs.

    All three collections are bounded by the list length, so each is read back as one partition.
    """
    spark = top_first.sparkSession
    top_lists = {"top_first_dose": top_first, "top_second_dose": top_second}
    store.replace_each(top_lists)
    stored_lists = [
        store.read(spark, name, df.schema).coalesce(1) for name, df in top_lists.items()
    ]
    pairs = peaks.join_top_lists(*stored_lists)
    store.replace("top_dose_pairs", pairs)
    return store.read(spark, "top_dose_pairs", pairs.schema).coalesce(1)


def publish_all_reports(records: DataFrame, store: DocumentStore) -> None:
    """Overwrite all six collections using two passes over the records.

    One pass pre-aggregates at a grain shared by the zone, booster and supplier reports. The other
    computes both top lists. Nothing is written to the target until both have succeeded.
    """
    keys = dict.fromkeys([*boosters.GROUP_KEYS, *suppliers.TALLY_KEYS])
    measures = zones.measures(zones.is_young_and_boosted()) + boosters.aggregate_exprs()
    aggregates = materialize(
        records.groupBy(*keys).agg(*measures, *suppliers.measures()), "tallies"
    )
    top_lists = materialize(peaks.both_lists(peaks.unpivot_doses(records)), "top_lists")
    try:
        publish_zone_averages(zones.report_from_aggregates(aggregates), store)
        publish_peak_doses(
            *[peaks.select_top_list(top_lists, kind) for kind in peaks.DOSE_KINDS],
            store
        )
        store.replace_each(
            {
                "booster_share": boosters.from_tallies(aggregates),
                "supplier_profile": suppliers.from_tallies(aggregates),
            }
        )
    except Exception:
        log.error(
            "The report run failed and may have left %s half written; run it again",
            store,
        )
        raise


def stored_documents(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """Return the union of all six collections, tagging each document with its ``collection``."""
    collections = [
        store.read(spark, name, schema).select(lit(name).alias("collection"), "*")
        for name, schema in COLLECTIONS.items()
    ]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), collections
    )


def document_counts(spark: SparkSession, store: DocumentStore) -> DataFrame:
    """Count the ``documents`` in each of the six collections, returning 0 for empty ones."""
    counts = [count_if(col("collection") == name).alias(name) for name in COLLECTIONS]
    return (
        stored_documents(spark, store)
        .agg(*counts)
        .unpivot([], list(COLLECTIONS), "collection", "documents")
    )
