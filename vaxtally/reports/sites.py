"""Reports with one row per site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from vaxtally.functions.aggregates import value_with_max_weight, sorted_distinct
from vaxtally.functions.counts import people
from vaxtally.operators.chains import resolve_chain_ends
from vaxtally.operators.filters import filter_not_null
from vaxtally.operators.joins import as_lookup
from vaxtally.reports import boosters, suppliers
from vaxtally.workspace import materialize


def site_profile(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return suppliers, top supplier, adult totals and booster percentage per reporting site."""
    profiles = (
        filter_not_null(records, "site_id")
        .groupBy("site_id", "supplier")
        .agg(*suppliers.measures(), *boosters.aggregate_exprs())
        .groupBy("site_id")
        .agg(
            sorted_distinct("supplier").alias("suppliers"),
            value_with_max_weight("supplier", "records").alias(
                "most_frequent_supplier"
            ),
            F.sum("total_males").alias("total_males"),
            F.sum("total_females").alias("total_females"),
            boosters.boosted_percentage().alias("booster_percentage"),
        )
    )
    return sites.select("site_id", "site_name", "site_type").join(
        profiles, "site_id", "right"
    )


def successor_totals(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each registered site's final successor and the people count rolled up to it.

    If a site's successor chain leads into a cycle, only its ``own_people`` is populated.
    """
    site_totals = records.groupBy("site_id").agg(F.sum(people()).alias("own_people"))
    resolved_df = materialize(
        resolve_chain_ends(sites, "site_id", "successor_id")
        .join(site_totals, "site_id", "left")
        .select(
            "site_id",
            col("chain_end").alias("final_site_id"),
            col("hops").cast("int"),
            coalesce("own_people", lit(0)).alias("own_people"),
        ),
        "credited",
    )
    group_totals = resolved_df.groupBy("final_site_id").agg(
        F.sum("own_people").alias("group_people")
    )
    return resolved_df.join(as_lookup(group_totals), "final_site_id", "left").select(
        *resolved_df.columns, "group_people"
    )
