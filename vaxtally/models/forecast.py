"""Forecast each active site's people count one week ahead."""

import logging
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    floor,
    greatest,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    unix_date,
)

from vaxtally.operators.joins import as_lookup
from vaxtally.trends.series import people_by_site_week
from vaxtally.workspace import materialize

log = logging.getLogger(__name__)

# Last week's count; the two-week minimum, which is robust to backlog spikes; the four-week median;
# and that median scaled by the global trend (last week's counts relative to medians, all sites).
PREDICTORS = ("previous_people", "recent_low", "typical", "typical_with_tide")

# Relative floating-point error allowed between two sums of the same terms.
_ROUNDING_TOLERANCE = 1e-12
# Round fitted values to this many decimals so that summation order cannot affect a forecast.
_DIGITS = 5


def backtest(records: DataFrame, first_week: date, last_week: date) -> DataFrame:
    """Return weekly forecasts and actuals from ``first_week`` (a Monday) through ``last_week``.

    Weights are fitted only on weeks before ``first_week``, and each forecast uses only prior weeks.
    """
    features = build_predictors(records).where(col("week_start") <= last_week)
    weights = fit_weights(features.where(col("week_start") < first_week))
    return features.where(col("week_start") >= first_week).select(
        "site_id",
        "week_start",
        "actual_people",
        "previous_people",
        greatest(_linear_prediction(weights), lit(0.0)).alias("forecast_people"),
    )


def build_predictors(records: DataFrame) -> DataFrame:
    """Build one row of predictors per site for each week that follows an active week."""
    site_window = Window.partitionBy("site_id").orderBy(unix_date("week_start"))

    def over_weeks(aggregate: Column, start: int, end: int) -> Column:
        return aggregate.over(site_window.rangeBetween(7 * start, 7 * end))

    recent = col("recent")
    median_index = (size(recent) - 1) / 2
    site_weeks = materialize(
        people_by_site_week(records)
        .select(
            "site_id",
            date_add("week_start", 7).alias("week_start"),
            coalesce(over_weeks(F.sum("people"), 1, 1), lit(0)).alias("actual_people"),
            col("people").alias("previous_people"),
            over_weeks(F.min("people"), -1, 0).alias("recent_low"),
            sort_array(over_weeks(collect_list("people"), -3, 0)).alias("recent"),
        )
        .withColumn(
            "typical", (recent[floor(median_index)] + recent[ceil(median_index)]) / 2
        )
        .drop("recent"),
        "site_weeks",
    )
    # Square roots prevent one very large site or backlog from dominating the global trend.
    trend = ((F.sum(sqrt("previous_people")) + 1) / (F.sum(sqrt("typical")) + 1)) ** 2
    weekly_trends = site_weeks.groupBy("week_start").agg(
        F.round(trend, _DIGITS).alias("tide")
    )
    return site_weeks.join(as_lookup(weekly_trends), "week_start").withColumn(
        "typical_with_tide", col("typical") * least(col("tide"), lit(2.0))
    )


def fit_weights(
    train_df: DataFrame, tolerance: float = 1e-7, max_passes: int = 100
) -> np.ndarray:
    """Fit weights that minimize absolute error, smoothed within about one person of zero.

    Rows are weighted by the inverse square root of their largest predictor so that no single
    backlog dominates the fit. Each iteration takes a Newton step damped towards iteratively
    reweighted least squares (IRLS), which is slow but never overshoots. Fitting stops when every
    weight update is below ``tolerance``, or logs a warning after ``max_passes`` iterations.
    With no training rows, the weights stay uniform.
    """
    weights = np.full(len(PREDICTORS), 1 / len(PREDICTORS))
    damping = 0.1
    loss, neg_gradient, hessian, irls_hessian = _compute_loss_and_derivatives(
        train_df, weights
    )
    for _ in range(max_passes):
        if np.abs(np.linalg.solve(hessian, neg_gradient)).max() < tolerance:
            break
        step = np.linalg.solve(hessian + damping * irls_hessian, neg_gradient)
        trial = _compute_loss_and_derivatives(train_df, weights + step)
        if trial[0] <= loss * (1 + _ROUNDING_TOLERANCE):
            weights, damping = weights + step, damping / 10
            loss, neg_gradient, hessian, irls_hessian = trial
        else:
            damping = max(10 * damping, 0.01)
    else:
        log.warning("The forecast weights did not settle in %d passes", max_passes)
    return weights.round(_DIGITS)


def _compute_loss_and_derivatives(train_df: DataFrame, weights: np.ndarray) -> tuple:
    """Return the loss, negative gradient, Hessian, and the IRLS upper bound on the curvature."""
    error = col("actual_people") - _linear_prediction(weights)
    residuals = train_df.withColumns(
        {
            "error": error,
            "size": F.abs(error) + 1,
            "share": 1 / sqrt(greatest(*PREDICTORS) + 1),
        }
    )
    products = [f"{left} * {right}" for left in PREDICTORS for right in PREDICTORS]
    terms = [
        "share * (size - 1 - ln(size))",
        *(f"share * error / size * {name}" for name in PREDICTORS),
        *(f"share / size / size * {product}" for product in products),
        *(f"share / size * {product}" for product in products),
    ]
    loss, *sums = residuals.selectExpr(
        *(f"coalesce(sum({term}), 0)" for term in terms)
    ).first()
    n = len(PREDICTORS)
    prior_diff = 1 / len(PREDICTORS) - weights
    hessian, irls_hessian = np.reshape(sums[n:], (2, n, n))
    return (
        loss + prior_diff @ prior_diff / 2,
        sums[:n] + prior_diff,
        hessian + np.eye(n),
        irls_hessian,
    )


def _linear_prediction(weights: np.ndarray) -> Column:
    return sum(col(name) * float(weight) for name, weight in zip(PREDICTORS, weights))
