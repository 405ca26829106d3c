"""Train gradient-boosted trees on a bounded sample of labelled spans and compile them to SQL.

As a SQL expression, the model can score each element of an array in place. An MLlib model would
need one row per span, plus a shuffle of all texts to join the predictions back.
"""

from dataclasses import dataclass

import numpy as np

from fareloom.functions.columns import double_sql

MIN_SPLIT_GAIN = 0.5
CALIBRATION_STEPS = 100


@dataclass(frozen=True)
class BoostingConfig:
    n_trees: int = 40
    depth: int = 4
    step: float = 0.4
    l2: float = 1.0


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: BoostingConfig,
) -> tuple[str, np.ndarray]:
    """Fit boosted trees with logistic loss.

    Returns SQL for the log-odds of a feature array ``f``, and the log-odds of each input row.
    Features must be non-negative integers. Rows with weight 0 are scored but do not affect the fit.
    """
    trees, margins = [], np.zeros(len(labels))
    for _ in range(config.n_trees):
        probs = logistic(margins)
        residuals = weights * (labels - probs)
        hessians = weights * probs * (1 - probs)
        tree, predictions = _grow_tree(
            features, residuals, hessians, config.depth, config
        )
        trees.append(tree)
        margins += predictions
    return " + ".join(trees), margins


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling on held-out margins. Return the scale and shift for calibrated log-odds."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        probs = logistic(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + np.eye(2)
        coefs += np.linalg.solve(hessian, (targets - probs) @ design)
    return float(coefs[0]), float(coefs[1])


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that achieves the target ``precision``."""
    for threshold in np.arange(0.5, 1, 0.01):
        selected = labels[probs >= threshold]
        if selected.sum() >= precision * len(selected):
            return float(threshold)
    return 1.0


def logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    config: BoostingConfig,
) -> tuple[str, np.ndarray]:
    split = _best_split(features, residuals, hessians, config.l2) if depth else None
    if split is None:
        leaf_value = config.step * residuals.sum() / (hessians.sum() + config.l2)
        return double_sql(leaf_value), np.full(len(residuals), leaf_value)
    feature, threshold = split
    left_mask = features[:, feature] <= threshold
    branches = []
    predictions = np.empty(len(residuals))
    for mask in (left_mask, ~left_mask):
        subset = features[mask], residuals[mask], hessians[mask]
        branch, predictions[mask] = _grow_tree(*subset, depth - 1, config)
        branches.append(branch)
    return (
        f"CASE WHEN f[{feature}] <= {threshold} THEN {branches[0]} ELSE {branches[1]} END",
        predictions,
    )


def _best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, l2: float
) -> tuple[int, int] | None:
    """Return the feature and threshold with the best second-order gain, if above the minimum."""
    best, best_gain = None, MIN_SPLIT_GAIN
    for feature, column in enumerate(features.T):
        cum_residual, cum_hessian = (
            np.bincount(column, stat, 1).cumsum() for stat in (residuals, hessians)
        )
        left_scores = cum_residual**2 / (cum_hessian + l2)
        gains = (
            left_scores
            + (cum_residual[-1] - cum_residual) ** 2
            / (cum_hessian[-1] - cum_hessian + l2)
            - left_scores[-1]
        )
        if gains.max() > best_gain:
            best = (feature, int(gains.argmax()))
            best_gain = gains.max()
    return best
