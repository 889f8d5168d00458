"""Fit a logistic curve to each site's cumulative booster doses.

The curve is ``plateau / (1 + exp(-rate * (t - midpoint)))``, with ``t`` in weeks since the site's
first booster. Spark aggregates each site to a weekly series, and tasks fit the sites in batches.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
    unix_date,
)

from vaxtally.functions.dates import week_start
from vaxtally.operators.arrow import flatten, register_pickle_by_value
from vaxtally.operators.filters import filter_not_null
from vaxtally.workspace import materialize_and_observe

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

RATE_RANGE = (0.01, 5.0)
MIDPOINT_RANGE = (-52.0, 156.0)

# The error can have several local minima, so each site keeps the best fit from a few initial
# guesses. Each guess is a rate and the cumulative dose fraction whose week sets the midpoint.
_INITIAL_GUESSES = ((0.1, 0.5), (0.5, 0.25), (3.0, 0.75))
# A fit has converged after this many consecutive, increasingly damped steps without improvement.
_MAX_STALLED_STEPS = 12


def fit_uptake_curves(
    records: DataFrame,
    min_weeks: int = 8,
    tolerance: float = 1e-9,
    max_steps: int = 5000,
) -> DataFrame:
    """Return the least-squares curve and ``rmse`` per site with at least ``min_weeks`` active weeks.

    A fit converges when no step gives a relative error reduction above ``tolerance``. Logs a
    warning with the number of sites that do not converge within ``max_steps``.
    """
    series = (
        filter_not_null(records, "site_id", "administration_date")
        .where(col("additional_booster_dose") > 0)
        .groupBy("site_id", unix_date(week_start()).alias("monday"))
        .agg(F.sum("additional_booster_dose").alias("doses"))
        .groupBy("site_id")
        .agg(
            count("*").cast("int").alias("active_weeks"),
            F.sum("doses").alias("boosters"),
            sort_array(collect_list(struct("monday", "doses"))).alias("weeks"),
        )
        .where(col("active_weeks") >= min_weeks)
        .select("site_id", "active_weeks", "boosters", "weeks.monday", "weeks.doses")
    )
    fits = series.mapInArrow(
        lambda batches: (_fit_batch(batch, tolerance, max_steps) for batch in batches),
        "site_id long, active_weeks int, boosters long, "
        "plateau double, rate double, midpoint double, rmse double, moving boolean",
    )
    fits, unconverged_count = materialize_and_observe(
        fits, count_if("moving"), "curves"
    )
    if unconverged_count:
        log.warning(
            "The curves of %d sites did not settle in %d steps",
            unconverged_count,
            max_steps,
        )
    return fits.drop("moving")


def _fit_batch(
    batch: pa.RecordBatch, tolerance: float, max_steps: int
) -> pa.RecordBatch:
    fits = np.array(
        [
            _minimize_error(batch, *guess, tolerance, max_steps)
            for guess in _INITIAL_GUESSES
        ]
    )
    error, plateau, rate, midpoint, unconverged = fits[
        fits[:, 0].argmin(axis=0), :, range(len(batch))
    ].T
    boosters = batch["boosters"].to_numpy()
    return pa.record_batch(
        {
            **{name: batch[name] for name in ("site_id", "active_weeks", "boosters")},
            "plateau": plateau * boosters,
            "rate": rate,
            "midpoint": midpoint,
            "rmse": np.sqrt(error / batch["active_weeks"].to_numpy()) * boosters,
            "moving": unconverged > 0,
        }
    )


def _minimize_error(
    batch: pa.RecordBatch,
    initial_rate: float,
    initial_fraction: float,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, ...]:
    """Return each site's error, plateau, rate, midpoint, and whether it failed to converge."""
    active_series = all_series = _SiteSeriesBatch(batch)
    midpoint = np.clip(active_series.time_of(initial_fraction) - 0.5, *MIDPOINT_RANGE)
    rate = np.full(len(batch), initial_rate)
    damping = np.full(len(batch), 0.01)
    stalled_steps = np.zeros(len(batch), int)
    active = np.arange(len(batch))
    for _ in range(max_steps):
        rate[active], midpoint[active], improvement = active_series.improve(
            rate[active], midpoint[active], damping[active]
        )
        damping[active] = np.maximum(
            damping[active] * np.where(improvement > 0, 1 / 4, 6), 1e-6
        )
        stalled_steps[active] = np.where(
            improvement > tolerance, 0, stalled_steps[active] + 1
        )
        if (stalled_steps[active] >= _MAX_STALLED_STEPS).any():
            active = np.flatnonzero(stalled_steps < _MAX_STALLED_STEPS)
            if not len(active):
                break
            active_series = _SiteSeriesBatch(batch.take(active))
    return (
        *all_series.curve(rate, midpoint)[:2],
        rate,
        midpoint,
        stalled_steps < _MAX_STALLED_STEPS,
    )


class _SiteSeriesBatch:
    """The concatenated series of many sites, with cumulative doses normalized to end at 1."""

    def __init__(self, batch: pa.RecordBatch):
        mondays, self.site = flatten(batch["monday"])
        doses, _ = flatten(batch["doses"])
        self.starts = np.searchsorted(self.site, range(len(batch)))
        first_idx = self.starts[self.site]
        cumulative = np.cumsum(doses)
        self.t = (mondays - mondays[first_idx]) / 7
        self.y = (cumulative - cumulative[first_idx] + doses[first_idx]) / self.total(
            doses
        )[self.site]

    def total(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def time_of(self, fraction: float) -> np.ndarray:
        """Return the week in which each site first reached ``fraction`` of its total doses."""
        return np.minimum.reduceat(
            np.where(self.y >= fraction, self.t, np.inf), self.starts
        )

    def curve(self, rate: np.ndarray, midpoint: np.ndarray):
        """Return the squared error, the closed-form optimal plateau and the unscaled sigmoid."""
        exponent = -rate[self.site] * (self.t - midpoint[self.site])
        sigmoid = 1 / (1 + np.exp(np.minimum(exponent, 700)))
        plateau = self.total(sigmoid * self.y) / self.total(sigmoid * sigmoid)
        return (
            self.total((plateau[self.site] * sigmoid - self.y) ** 2),
            plateau,
            sigmoid,
        )

    def improve(self, rate: np.ndarray, midpoint: np.ndarray, damping: np.ndarray):
        """Take one Levenberg-Marquardt step; return rate, midpoint and relative error reduction."""
        prev_error, plateau, sigmoid = self.curve(rate, midpoint)
        best = np.array([prev_error, rate, midpoint])
        for rate_step, midpoint_step in self._steps(
            rate, midpoint, plateau, sigmoid, damping
        ):
            # Limit the step size, or the fit could get stuck in a flat region of the error surface.
            scale = np.maximum(
                np.maximum(np.abs(rate_step), np.abs(midpoint_step) * rate), 1
            )
            new_rate = np.clip(rate * np.exp(rate_step / scale), *RATE_RANGE)
            # Cap the midpoint: far beyond the last observation, it would only inflate the plateau.
            max_midpoint = np.minimum(
                MIDPOINT_RANGE[1], self.time_of(1.0) + 20 / new_rate
            )
            new_midpoint = np.clip(
                midpoint + midpoint_step / scale, MIDPOINT_RANGE[0], max_midpoint
            )
            error = self.curve(new_rate, new_midpoint)[0]
            best = np.where(error < best[0], [error, new_rate, new_midpoint], best)
        return best[1], best[2], (prev_error - best[0]) / (prev_error + 1e-30)

    def _steps(self, rate, midpoint, plateau, sigmoid, damping) -> list[tuple]:
        """Return a joint (log rate, midpoint) step, plus one per parameter for fits at a bound."""
        slope = (plateau * rate)[self.site] * sigmoid * (1 - sigmoid)
        # Project out the component of each derivative that a change of plateau would absorb.
        u, v = (
            deriv
            - sigmoid
            * (self.total(deriv * sigmoid) / self.total(sigmoid * sigmoid))[self.site]
            for deriv in (slope * (self.t - midpoint[self.site]), -slope)
        )
        residual = self.y - plateau[self.site] * sigmoid
        uu, vv = (self.total(deriv**2) * (1 + damping) + 1e-30 for deriv in (u, v))
        uv = self.total(u * v)
        ur = self.total(u * residual)
        vr = self.total(v * residual)
        determinant = uu * vv - uv * uv
        joint_step = (vv * ur - uv * vr) / determinant, (
            uu * vr - uv * ur
        ) / determinant
        return [joint_step, (ur / uu, 0), (0, vr / vv)]
