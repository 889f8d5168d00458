"""Impute missing suppliers for records that the supplier report would otherwise drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofmonth,
    equal_null,
    grouping_id,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)

from vaxtally.functions.aggregates import value_with_max_weight
from vaxtally.functions.dates import month_start
from vaxtally.operators.joins import as_lookup, null_safe_join
from vaxtally.operators.skew import (
    SHUFFLE_PARTITIONS_CONF,
    deduplicate_rows,
    choose_partition_count,
)
from vaxtally.session import rebind_to_session, with_settings
from vaxtally.workspace import materialize

# Grouping keys in fallback order, from most specific to most general. Sites use the same
# supplier for months, and children receive different vaccines.
IMPUTATION_CONTEXTS = (
    ("site_id", "month", "child"),
    ("site_id", "child"),
    ("age_range", "month"),
)
HELD_OUT_DAYS = (10, 20, 30)

_FEATURES = sorted({name for context in IMPUTATION_CONTEXTS for name in context})


def impute_suppliers(
    records: DataFrame,
    held_out_days: Sequence[int] = HELD_OUT_DAYS,
    min_records: int = 5,
) -> DataFrame:
    """Predict the supplier for records that have none or fall on a held-out day of the month.

    The prediction is the most frequent supplier in the first context with at least ``min_records``
    training records, and ``confidence`` is its smoothed share of that group. Held-out records are
    excluded from training, so comparing their ``supplier`` with the prediction measures accuracy.
    """
    is_held_out = dayofmonth("administration_date").isin(list(held_out_days))
    features = records.select(
        "record_id",
        "supplier",
        "site_id",
        "age_range",
        month_start().alias("month"),
        equal_null("age_range", lit("0-12")).alias("child"),
        when(is_held_out, False).otherwise(isnotnull("supplier")).alias("training"),
    )
    train_df = deduplicate_rows(features.where("training"), "record_id")
    # The number of per-site groups grows with the input, so scale the shuffle partitions to match.
    spark = records.sparkSession
    tuned_spark = with_settings(
        spark, {SHUFFLE_PARTITIONS_CONF: choose_partition_count(spark, records.count())}
    )
    top_suppliers = rebind_to_session(
        spark,
        materialize(
            _most_frequent_suppliers(rebind_to_session(tuned_spark, train_df)), "usual"
        ),
    )

    predict_df = deduplicate_rows(features.where(~col("training")), "record_id")
    prediction_cols = [f"guess_{index}" for index in range(len(IMPUTATION_CONTEXTS))]
    for prediction_col, context in zip(prediction_cols, IMPUTATION_CONTEXTS):
        lookup = top_suppliers.where(
            _matches_context(context) & (col("records") >= min_records)
        )
        # Size each lookup separately so that small ones are broadcast regardless of the site count.
        lookup = as_lookup(lookup.select(*context, col("guess").alias(prediction_col)))
        predict_df = null_safe_join(predict_df, lookup, context, "left")
    global_fallback = top_suppliers.where(_matches_context(())).select("guess").scalar()
    return predict_df.withColumn(
        "guess", coalesce(*prediction_cols, global_fallback)
    ).select("record_id", "supplier", "guess.*")


def _most_frequent_suppliers(train_df: DataFrame) -> DataFrame:
    """Return the prediction (``guess``) and ``records`` count per context group and overall."""
    prediction = struct(
        value_with_max_weight("supplier", "records").alias("predicted_supplier"),
        ((F.max("records") + 1) / (F.sum("records") + 2)).alias("confidence"),
    )
    grouping_sets = [[*context, "supplier"] for context in (*IMPUTATION_CONTEXTS, ())]
    return (
        train_df.groupingSets(grouping_sets, *_FEATURES, "supplier")
        .agg(
            shiftright(grouping_id(), 1).alias("left_out"), count("*").alias("records")
        )
        .groupBy("left_out", *_FEATURES)
        .agg(prediction.alias("guess"), F.sum("records").alias("records"))
    )


def _matches_context(context: Sequence[str]) -> Column:
    """Return a predicate for one context's rows. ``left_out`` is a bitmask of unused features."""
    bitmask = "".join("0" if name in context else "1" for name in _FEATURES)
    return col("left_out") == int(bitmask, 2)
