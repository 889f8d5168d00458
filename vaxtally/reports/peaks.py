"""The peak dose report: top records by dose count in the youngest and oldest age bands.

Ties are broken by date and then region, so the results are deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    inline,
    row_number,
    struct,
    when,
)

from vaxtally.functions.aggregates import value_with_max_weight
from vaxtally.functions.counts import clamp_non_negative, total_doses
from vaxtally.operators.filters import filter_not_null
from vaxtally.operators.joins import as_lookup
from vaxtally.operators.ranking import top_k, top_k_per_group
from vaxtally.schema import YOUNGEST_AND_OLDEST

DOSE_KINDS = ("first_dose", "second_dose")
INPUT_COLUMNS = ("administration_date", "region", "age_range", *DOSE_KINDS)
DEFAULT_TOP_K = 100


def top_doses(
    records: DataFrame,
    kind: str,
    ages: Sequence[str] = YOUNGEST_AND_OLDEST,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return date, doses and region for the top ``k`` rows of one dose kind, in rank order."""
    return _select_list_columns(
        top_k(_filter_by_age(records, ages), _list_order(kind), k), kind, kind
    )


def unpivot_doses(
    records: DataFrame, ages: Sequence[str] = YOUNGEST_AND_OLDEST
) -> DataFrame:
    """Filter to ``ages`` and unpivot the two dose columns into ``dose_kind`` and ``doses``."""
    id_cols = [name for name in records.columns if name not in DOSE_KINDS]
    return _filter_by_age(records, ages).unpivot(
        id_cols, list(DOSE_KINDS), "dose_kind", "doses"
    )


def both_lists(entries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute both top-k lists in one pass over :func:`unpivot_doses` output or earlier lists."""
    return top_k_per_group(entries, ["dose_kind"], _list_order("doses"), k).select(
        "dose_kind", "place", "administration_date", "doses", "region"
    )


def select_top_list(
    ranked_df: DataFrame, kind: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Select one list from :func:`both_lists`, with the schema and order of :func:`top_doses`."""
    return _select_list_columns(
        top_k(ranked_df.where(col("dose_kind") == kind), ["place"], k), "doses", kind
    )


def join_top_lists(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Join the first-dose and second-dose lists on date, regardless of region, and deduplicate."""
    # Each top-k list is already a single partition, so a merge join needs no shuffle or broadcast.
    return in_report_order(
        first_df.join(second_df.hint("merge"), "administration_date").distinct()
    )


def in_report_order(pairs: DataFrame) -> DataFrame:
    """Sort by total doses descending, with nulls last."""
    return pairs.orderBy(total_doses().desc())


def top_dose_pairs(
    records: DataFrame,
    ages: Sequence[str] = YOUNGEST_AND_OLDEST,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Join the two top-k lists on date, returning at most ``k`` squared rows for any input size."""
    return join_top_lists(*[top_doses(records, kind, ages, k) for kind in DOSE_KINDS])


def pairs_by_site(
    records: DataFrame,
    ages: Sequence[str] = YOUNGEST_AND_OLDEST,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the distinct same-date dose pairs from each site's two top-k lists."""
    entries = unpivot_doses(filter_not_null(records, "site_id"), ages)
    order = [desc("doses"), asc_nulls_last("administration_date")]
    ranked_df = top_k_per_group(entries, ["site_id", "dose_kind"], order, k)

    # Each set has at most k elements. Wrap doses in structs because collect_set drops nulls.
    dose_sets = [
        collect_set(when(col("dose_kind") == kind, struct(col("doses").alias(kind))))
        for kind in DOSE_KINDS
    ]
    return (
        filter_not_null(ranked_df, "administration_date")
        .groupBy("site_id", "administration_date")
        .agg(dose_sets[0].alias("firsts"), dose_sets[1].alias("seconds"))
        .select("site_id", "administration_date", inline("firsts"), "seconds")
        .select("site_id", "administration_date", "first_dose", inline("seconds"))
        .withColumn("total_doses", total_doses())
    )


def top_dates(
    records: DataFrame,
    ages: Sequence[str] = YOUNGEST_AND_OLDEST,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` dates by first plus second doses, with each date's peak record."""
    doses = clamp_non_negative("first_dose") + clamp_non_negative("second_dose")
    daily_totals = (
        filter_not_null(_filter_by_age(records, ages), "administration_date")
        .groupBy("administration_date", "region")
        .agg(F.sum(doses).alias("doses"), F.max(doses).alias("largest"))
        .groupBy("administration_date")
        .agg(
            F.sum("doses").alias("total_doses"),
            F.max("largest").alias("peak_doses"),
            value_with_max_weight("region", "largest").alias("peak_region"),
        )
    )
    order = [desc("total_doses"), col("administration_date")]
    # An unpartitioned window is safe here because it runs on at most k rows.
    rank = row_number().over(Window.orderBy(*order))
    return top_k(daily_totals, order, k).select(
        "administration_date",
        rank.alias("place"),
        "total_doses",
        "peak_doses",
        "peak_region",
    )


def top_records_per_region_day(records: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` deduplicated records by first doses per region and day.

    Deduplicating first would shuffle the whole table. A top-k record must have one of its group's
    ``k`` largest distinct dose values, so these are computed by aggregation and the smallest is
    used as a threshold. Only records at or above the threshold are shuffled.
    """
    group_keys = ["region", "administration_date"]
    valid_df = filter_not_null(records, *group_keys, "first_dose")
    distinct_doses = valid_df.select(*group_keys, "first_dose").distinct()
    thresholds_df = (
        top_k_per_group(distinct_doses, group_keys, [desc("first_dose")], k)
        .groupBy(*group_keys)
        .agg(F.min("first_dose").alias("floor"))
    )
    detail_cols = ["record_id", "site_id", "age_range", "first_dose"]
    candidates = (
        valid_df.join(as_lookup(thresholds_df), group_keys)
        .where(col("first_dose") >= col("floor"))
        .select(*group_keys, *detail_cols)
        .distinct()
    )
    ranked_df = top_k_per_group(
        candidates, group_keys, [desc("first_dose"), "record_id"], k
    )
    return ranked_df.select(*group_keys, "place", *detail_cols)


def _filter_by_age(records: DataFrame, ages: Sequence[str]) -> DataFrame:
    return records.where(col("age_range").isin(*ages))


def _list_order(dose_col: str) -> list[Column]:
    return [
        desc(dose_col),
        asc_nulls_last("administration_date"),
        asc_nulls_last("region"),
    ]


def _select_list_columns(entries: DataFrame, dose_col: str, kind: str) -> DataFrame:
    return entries.select(
        "administration_date",
        col(dose_col).alias(kind),
        col("region").alias(f"region_{kind}"),
    )
