"""Compute an anomaly score for each record to prioritize likely data entry errors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    var_pop,
    when,
)

from vaxtally.functions.counts import people, clamp_non_negative
from vaxtally.functions.dates import month_start
from vaxtally.operators.joins import as_lookup, null_safe_join
from vaxtally.operators.skew import deduplicate_rows
from vaxtally.schema import AGE_BANDS, COUNT_COLUMNS, DOSE_COLUMNS
from vaxtally.workspace import materialize

_GROUP_KEYS = ("site_id", "band", "month")
# Shrinkage prior: each site gets this many typical pseudo-records, with this standard deviation in
# log count. This keeps sites with few records from getting extreme scores.
_PRIOR_RECORDS = 5
_PRIOR_STDDEV = 0.5
# Fixed score for pass/fail checks: a negative count, or a date outside the site's operating period.
_RULE_VIOLATION_SCORE = 3.0


def score_records(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return deduplicated records with ``expected_people``, a ``score`` and its ``main_reason``.

    The expected log count is the mean for the site type, age band and month, plus a per-site
    offset. Deviations are measured in the site's standard deviations, and the score is their
    Euclidean norm. Scores below 2 are normal; scores above 4 should be reviewed.
    """
    features = records.select(
        "record_id",
        "site_id",
        "administration_date",
        "age_range",
        when(col("age_range").isin(*AGE_BANDS), col("age_range")).alias("band"),
        month_start().alias("month"),
        people().alias("people"),
        sum(clamp_non_negative(name) for name in DOSE_COLUMNS).alias("doses"),
        (least(*COUNT_COLUMNS) < 0).alias("has_negative"),
    )
    counts = deduplicate_rows(
        features.select("record_id", *_GROUP_KEYS, "people"), "record_id"
    )
    baselines = _compute_baselines(counts, sites)
    components = _anomaly_components()
    max_score = greatest(*components)
    return (
        null_safe_join(deduplicate_rows(features, "record_id"), baselines, _GROUP_KEYS)
        .withColumns(components)
        .select(
            "record_id",
            "site_id",
            "administration_date",
            "age_range",
            "people",
            greatest(exp("expected") - 1, lit(0.0)).alias("expected_people"),
            sqrt(sum(col(name) * col(name) for name in components)).alias("score"),
            coalesce(*[when(col(c) == max_score, c) for c in components]).alias(
                "main_reason"
            ),
        )
    )


def _log_count(count_col: str) -> Column:
    return log(col(count_col) + 1)


def _anomaly_components() -> dict[str, Column]:
    log_people = _log_count("people")
    record_date = col("administration_date")
    out_of_period = (record_date < col("opened_on")) | (record_date > col("closed_on"))
    return {
        "unusual_size": F.abs(log_people - col("expected")) / col("spread"),
        "doses_differ_from_people": F.abs(log_people - _log_count("doses"))
        / col("spread"),
        "negative_count": when(col("has_negative"), _RULE_VIOLATION_SCORE).otherwise(
            0.0
        ),
        "site_not_open": when(out_of_period, _RULE_VIOLATION_SCORE).otherwise(0.0),
    }


def _compute_baselines(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the baseline for each site, age band and month.

    Each row has the ``expected`` log count, its standard deviation (``spread``) and the site's
    operating period.
    """
    group_stats = materialize(
        counts.groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("n"),
            avg(_log_count("people")).alias("mean"),
            var_pop(_log_count("people")).alias("variance"),
        )
        .join(
            sites.select("site_id", "site_type", "opened_on", "closed_on"),
            "site_id",
            "left",
        ),
        "cells",
    )
    n, mean = col("n"), col("mean")
    peer_keys = ("site_type", "band", "month")
    peer_means = group_stats.groupBy(*peer_keys).agg(
        (F.sum(n * mean) / F.sum(n)).alias("peer_mean")
    )

    site_window = Window.partitionBy("site_id")
    smoothed_count = F.sum(n).over(site_window) + _PRIOR_RECORDS
    site_offset = (
        F.sum(n * (mean - col("peer_mean"))).over(site_window) / smoothed_count
    )
    sum_squares = F.sum(n * (col("variance") + (mean - col("expected")) ** 2)).over(
        site_window
    )
    return as_lookup(
        null_safe_join(group_stats, as_lookup(peer_means), peer_keys)
        .withColumn("expected", col("peer_mean") + site_offset)
        .withColumn(
            "spread",
            sqrt((sum_squares + _PRIOR_RECORDS * _PRIOR_STDDEV**2) / smoothed_count),
        )
        .select(*_GROUP_KEYS, "expected", "spread", "opened_on", "closed_on")
    )
