"""Least absolute deviations (LAD) line fit for small sets of weighted points. Runs on executors."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each ternary search step keeps two thirds of the slope range; this many reach double precision.
_SEARCH_STEPS = 90


def fit_lad_line(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Return the intercept, slope and mean absolute error of the weighted LAD line.

    For a given slope the optimal intercept is the weighted median of the residuals, and the
    resulting error is convex in the slope. The search is bounded by twice the ratio of the absolute
    deviations of ``y`` and ``x``, because any steeper slope fits worse than a horizontal line.
    """

    def median_and_deviation(values: np.ndarray) -> tuple[float, float]:
        order = np.argsort(values)
        cumulative_weight = np.cumsum(weight[order])
        median = values[
            order[np.searchsorted(cumulative_weight, cumulative_weight[-1] / 2)]
        ]
        return float(median), float(np.average(np.abs(values - median), weights=weight))

    def compute_mae(slope: float) -> float:
        return median_and_deviation(y - slope * x)[1]

    slope = 0.0
    x_deviation = median_and_deviation(x)[1]
    if x_deviation > 0:
        high = 2 * compute_mae(0.0) / x_deviation
        low = -high
        for _ in range(_SEARCH_STEPS):
            third = (high - low) / 3
            if compute_mae(low + third) <= compute_mae(high - third):
                high -= third
            else:
                low += third
        slope = (low + high) / 2
    intercept, min_mae = median_and_deviation(y - slope * x)
    return intercept, slope, min_mae
