"""Model people per site and week as the product of a site factor and a campaign-wide week factor.

Given the week factors, a site's factor follows from its own total, so only the week factors (one
per calendar week) need to be estimated. Newton's method converges in a few passes, whereas
iterative proportional fitting can take hundreds if sites are active only for short periods.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_from_unix_date,
    inline,
    lit,
    size,
    struct,
    unix_date,
)

from vaxtally.functions.arrays import array_literal
from vaxtally.operators.arrow import (
    SparseVector,
    flatten,
    register_pickle_by_value,
    sum_over_batches,
)
from vaxtally.trends.series import people_by_site_week
from vaxtally.workspace import materialize

register_pickle_by_value(__name__)

_MAX_STEP_SIZE = 8.0
_MAX_ITERATIONS = 200


def fit_site_week_effects(records: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Return each site-week with a positive ``people`` count and its fitted ``expected_people``.

    Expected and actual totals agree for every site, and for every week to within ``tolerance``.
    """
    # Aggregate to one row per site, with at most one cell per calendar week.
    cell = struct(unix_date("week_start").alias("monday"), "people")
    sites = materialize(
        people_by_site_week(records)
        .where(col("people") > 0)
        .groupBy("site_id")
        .agg(collect_list(cell).alias("cells"), F.sum("people").alias("total")),
        "site_weeks",
    )
    mondays, factors = _fit_week_factors(sites, tolerance)

    # Use a dense array so that each factor can be looked up by its week offset.
    first_monday = int(mondays[0]) if len(mondays) else 0
    factor_lookup = array_literal(
        np.bincount((mondays - first_monday) // 7, factors).tolist(), "double"
    )

    def get_week_factor(monday: Column) -> Column:
        return factor_lookup[((monday - first_monday) / 7).cast("int")]

    factor_sum = aggregate(
        "cells", lit(0.0), lambda acc, week: acc + get_week_factor(week.monday)
    )
    site_factors = sites.withColumn("size", col("total") / factor_sum)
    return site_factors.select("site_id", "size", inline("cells")).select(
        "site_id",
        date_from_unix_date("monday").alias("week_start"),
        "people",
        (col("size") * get_week_factor(col("monday"))).alias("expected_people"),
    )


def _fit_week_factors(
    sites: DataFrame, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed weeks, as ascending epoch days, and their fitted factors."""
    weeks = (
        sites.select(
            (col("total") / size("cells")).alias("even_share"), inline("cells")
        )
        .groupBy("monday")
        .agg(F.sum("people").alias("actual"), F.sum("even_share").alias("even"))
        .toArrow()
        .sort_by("monday")
    )
    mondays, actual, baseline = (column.to_numpy() for column in weeks.columns)
    if len(mondays) == 0:
        return mondays, baseline

    active_weeks = sites.select("cells.monday", "total")
    log_factors = np.log(actual / baseline)
    step = residual = np.zeros(len(mondays))
    for _ in range(_MAX_ITERATIONS):
        factors = np.exp(log_factors + step)
        indices, values = sum_over_batches(
            active_weeks, partial(_compute_week_overlap, mondays, factors)
        )
        overlap = np.bincount(indices, values, len(mondays) ** 2).reshape(
            len(mondays), -1
        )
        expected = overlap.sum(axis=1)
        if np.abs(expected / actual - 1).max() <= tolerance:
            return mondays, factors
        # The residual is the gradient of the log likelihood. Accept the step if the average
        # directional derivative at its endpoints is non-negative; otherwise backtrack.
        if (residual + actual - expected) @ step >= 0:
            log_factors = log_factors + step
            residual = actual - expected
            step = _newton_step(overlap, expected, residual)
        else:
            step = step / 2
    raise ArithmeticError(
        f"The week factors did not settle in {_MAX_ITERATIONS} passes"
    )


def _newton_step(
    overlap: np.ndarray, expected: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Compute a damped Newton step in the log factors.

    Damping each week by its own residual bounds the step by ``_MAX_STEP_SIZE``, and decays as the
    fit converges. A small ridge term remains, since the model is invariant to scaling all factors.
    """
    damping = np.abs(residual) / _MAX_STEP_SIZE + 1e-13 * expected
    return np.linalg.solve(np.diag(expected + damping) - overlap, residual)


def _compute_week_overlap(
    mondays: np.ndarray, factors: np.ndarray, sites: pa.RecordBatch
) -> SparseVector:
    """For each pair of weeks ``(i, j)``, sum ``total * share_i * share_j`` over the sites."""
    epoch_days, site_idx = flatten(sites["monday"])
    week_idx = np.searchsorted(mondays, epoch_days)
    shares = np.zeros((len(sites), len(mondays)))
    shares[site_idx, week_idx] = factors[week_idx]
    shares /= shares.sum(axis=1, keepdims=True)
    matrix = (shares.T * sites["total"].to_numpy()) @ shares
    return np.flatnonzero(matrix), matrix[matrix != 0]
