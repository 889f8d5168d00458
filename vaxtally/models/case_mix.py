"""Compare each region's booster share with the share expected from its age, supplier and month mix.

Expected shares come from a national logistic regression with an intercept and one weight per factor
level. Rare levels make the problem ill-conditioned, so gradient methods need over a hundred
iterations, whereas Newton's method needs about ten.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    exp,
    explode,
    lit,
    to_json,
)

from vaxtally.functions.arrays import map_literal
from vaxtally.functions.counts import percentage
from vaxtally.functions.dates import month_start
from vaxtally.operators.arrow import (
    SparseVector,
    register_pickle_by_value,
    sum_over_batches,
)
from vaxtally.reports.boosters import is_boosted, is_infected
from vaxtally.workspace import materialize

register_pickle_by_value(__name__)

FACTORS = ("age_range", "supplier", "month")

_INTERCEPT = "(intercept)"
_MAX_STEP = 3.0
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


def adjusted_booster_share(
    records: DataFrame, l2_penalty: float = 0.00005
) -> DataFrame:
    """Return the observed and expected percentage of infection records with boosters, by region.

    The model minimizes the mean log loss plus ``l2_penalty`` times the squared weights. It is
    fitted on record counts grouped by all factors, so the input is scanned only once.
    """
    # One term per factor level. JSON encoding keeps null and the empty string as distinct levels.
    terms = [lit(_INTERCEPT), *[to_json(create_map(lit(c), col(c))) for c in FACTORS]]
    cells = materialize(
        records.where(is_infected())
        .withColumn("month", month_start())
        .groupBy("region", *FACTORS)
        .agg(count("*").alias("records"), count_if(is_boosted()).alias("boosted"))
        .select("region", array(*terms).alias("terms"), "records", "boosted"),
        "cells",
    )
    if weights := _fit_logistic_regression(cells, l2_penalty):
        weight_map = map_literal(weights, "double")
        log_odds = sum(weight_map[col("terms")[index]] for index in range(len(terms)))
        expected = col("records") / (1 + exp(-log_odds))
    else:
        expected = col("boosted")
    return cells.groupBy("region").agg(
        F.sum("records").alias("records"),
        percentage(F.sum("boosted"), F.sum("records")).alias("observed_percentage"),
        percentage(F.sum(expected), F.sum("records")).alias("expected_percentage"),
    )


def _fit_logistic_regression(cells: DataFrame, l2_penalty: float) -> dict[str, float]:
    """Return the fitted weight of each term, or an empty dict if the outcome is constant."""
    marginals = (
        cells.select(explode("terms").alias("term"), "records", "boosted")
        .groupBy("term")
        .agg(F.sum("records"), F.sum("boosted"))
    )
    totals = {
        term: (n_records, n_boosted)
        for term, n_records, n_boosted in marginals.collect()
    }
    n_records, n_boosted = totals.get(_INTERCEPT, (0, 0))
    if n_boosted in (0, n_records):
        return {}

    terms = sorted(totals)
    n_terms = len(terms)
    is_intercept = np.array([term == _INTERCEPT for term in terms])
    ridge = np.where(is_intercept, 0, 2 * l2_penalty * n_records)
    weights = np.where(is_intercept, np.log(n_boosted / (n_records - n_boosted)), 0)
    for _ in range(_MAX_ITERATIONS):
        indices, values = sum_over_batches(
            cells, partial(_compute_hessian_and_gradient, terms, weights)
        )
        row, column = np.divmod(indices, n_terms)
        is_gradient = row == n_terms
        gradient = (
            np.bincount(column[is_gradient], values[is_gradient], n_terms)
            + ridge * weights
        )
        hessian = row[~is_gradient], column[~is_gradient], values[~is_gradient]
        step = _solve_conjugate_gradient(
            partial(_hessian_vector_product, *hessian, ridge),
            -gradient,
            _hessian_diagonal(*hessian, ridge),
        )
        step_norm = np.abs(step).max()
        weights = weights + step * _MAX_STEP / max(step_norm, _MAX_STEP)
        if step_norm < _CONVERGENCE_TOLERANCE:
            return dict(zip(terms, weights.tolist()))
    raise ArithmeticError(
        f"The logistic model did not settle in {_MAX_ITERATIONS} passes"
    )


def _compute_hessian_and_gradient(
    terms: list[str], weights: np.ndarray, cells: pa.RecordBatch
) -> SparseVector:
    """Return the row-major Hessian of the total log loss, with the gradient as an extra row."""
    n_terms = len(terms)
    term_ids = pc.index_in(pc.list_flatten(cells["terms"]), pa.array(terms))
    active = term_ids.to_numpy().astype(np.int64).reshape(len(cells), -1)
    n_active = active.shape[1]
    n_records = cells["records"].to_numpy()
    n_boosted = cells["boosted"].to_numpy()
    probability = 1 / (1 + np.exp(-weights[active].sum(axis=1)))

    flat_indices = [
        active[:, :, None] * n_terms + active[:, None, :],
        n_terms * n_terms + active,
    ]
    values = [
        np.repeat(n_records * probability * (1 - probability), n_active * n_active),
        np.repeat(n_records * probability - n_boosted, n_active),
    ]
    indices, inverse = np.unique(
        np.concatenate(flat_indices, axis=None), return_inverse=True
    )
    return indices, np.bincount(inverse, np.concatenate(values))


def _hessian_vector_product(
    row, column, values, ridge: np.ndarray, vector: np.ndarray
) -> np.ndarray:
    return np.bincount(row, values * vector[column], len(vector)) + ridge * vector


def _hessian_diagonal(row, column, values, ridge: np.ndarray) -> np.ndarray:
    return np.bincount(row, values * (row == column), len(ridge)) + ridge


def _solve_conjugate_gradient(
    matvec: Callable, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a linear system with the Jacobi-preconditioned conjugate gradient method.

    No dense matrix is needed, regardless of the number of factor levels.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(10 * len(rhs)):
        if norm_sq <= 1e-20 * initial_norm_sq:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
