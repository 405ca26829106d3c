"""Multinomial logistic regression by Newton's method, with one Spark aggregation per step.

MLlib's ``LogisticRegression`` is not used because it takes the logarithm of a probability after
computing it. For an outlier such as a 600-mile trip at a low fare, that probability underflows, the
loss becomes infinite, and the optimiser silently stops far from the minimum. This module computes
the loss directly from the margins. With so few features the Hessian is also cheap, so a fit takes
about ten passes over the data where L-BFGS takes sixty or more.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fareloom.functions.columns import array_sql, double_sql

# Stop once the next step's expected decrease falls below this fraction of the objective.
TOLERANCE = 1e-9

# Separable classes drive an unpenalised loss towards zero; treat a loss below this as converged.
NEGLIGIBLE_LOSS = 1e-9

_MIN_STEP_SIZE = 2.0**-30


@dataclass(frozen=True)
class SoftmaxModel:
    """A fitted model with one row of ``coefficients`` per class and the final ``objective``."""

    coefficients: np.ndarray
    objective: float


class _Derivatives(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_softmax(
    examples: DataFrame,
    terms: Sequence[str],
    n_classes: int,
    l2_penalty: np.ndarray,
    max_iter: int,
) -> SoftmaxModel:
    """Minimise weighted log-loss plus ``l2_penalty / 2`` times each term's squared coefficients.

    ``examples`` must have a zero-based ``class_index``, a ``weight`` and the ``terms`` as doubles.
    An intercept is a term that is always 1. Each term's coefficients sum to zero over the classes.
    """
    log_loss = _log_loss(examples, terms, n_classes)
    penalty_diagonal = np.tile(l2_penalty, n_classes)

    def objective(coefficients: np.ndarray) -> _Derivatives:
        loss = log_loss(coefficients)
        flat_coefficients = coefficients.ravel()
        return _Derivatives(
            loss.value + float(penalty_diagonal @ flat_coefficients**2) / 2,
            loss.gradient + penalty_diagonal * flat_coefficients,
            loss.hessian + np.diag(penalty_diagonal),
        )

    coefficients = np.zeros((n_classes, len(terms)))
    if n_classes == 1:
        return SoftmaxModel(coefficients, 0.0)
    current = objective(coefficients)
    for _ in range(max_iter):
        direction = _newton_direction(current).reshape(coefficients.shape)
        direction -= direction.mean(axis=0)
        expected_decrease = -float(current.gradient @ direction.ravel())
        if (
            expected_decrease <= TOLERANCE * current.value
            or current.value <= NEGLIGIBLE_LOSS
        ):
            break
        step = 1.0
        while (
            candidate := objective(coefficients + step * direction)
        ).value >= current.value:
            step /= 2
            if step < _MIN_STEP_SIZE:
                return SoftmaxModel(coefficients, current.value)
        coefficients, current = coefficients + step * direction, candidate
    return SoftmaxModel(coefficients, current.value)


def _log_loss(
    examples: DataFrame, terms: Sequence[str], n_classes: int
) -> Callable[[np.ndarray], _Derivatives]:
    """Return a function that computes the log-loss, gradient and Hessian in a single pass."""
    classes = range(n_classes)
    class_pairs = list(combinations(classes, 2))
    softmax_exprs = [
        f"greatest({', '.join(f'lead_{k}' for k in classes)}) AS largest",
        *[f"exp(lead_{k} - largest) AS odds_{k}" for k in classes],
        " + ".join(f"odds_{k}" for k in classes) + " AS all_odds",
        *[f"odds_{k} / all_odds AS p_{k}" for k in classes],
    ]
    summands = [
        "largest + log(all_odds)",
        *[
            f"(p_{k} - int(class_index = {k})) * {term}"
            for k in classes
            for term in terms
        ],
        *[
            f"p_{j} * p_{k} * {a} * {b}"
            for j, k in class_pairs
            for a, b in combinations_with_replacement(terms, 2)
        ],
    ]
    sums = expr(array_sql(f"sum(weight * ({summand}))" for summand in summands)).alias(
        "sums"
    )

    def evaluate(coefficients: np.ndarray) -> _Derivatives:
        margin_diffs = [
            f"{_margin_difference_sql(coefficients, k, terms)} AS lead_{k}"
            for k in classes
        ]
        ((totals,),) = (
            examples.selectExpr("*", *margin_diffs, *softmax_exprs)
            .select(sums)
            .collect()
        )
        (value,), gradient, products = np.split(
            np.array(totals), [1, 1 + coefficients.size]
        )
        return _Derivatives(
            float(value), gradient, _hessian(products, class_pairs, coefficients.shape)
        )

    return evaluate


def _margin_difference_sql(
    coefficients: np.ndarray, k: int, terms: Sequence[str]
) -> str:
    """Return SQL for the margin of class ``k`` minus the margin of the example's true class.

    Spark passes array literals to generated code by reference but inlines scalar literals. Using
    arrays lets each pass reuse the code compiled for the previous one, which halves its run time.
    """
    return " + ".join(
        f"{array_sql(map(double_sql, diffs))}[class_index] * {term}"
        for term, diffs in zip(terms, (coefficients[k] - coefficients).T)
    )


def _hessian(
    products: np.ndarray, class_pairs: Sequence[tuple[int, int]], shape: tuple[int, int]
) -> np.ndarray:
    """Assemble the Hessian. Each class pair adds curvature along its coefficient difference."""
    n_classes, n_terms = shape
    identity = np.eye(n_classes)
    upper_indices = np.triu_indices(n_terms)
    hessian = np.zeros((n_classes * n_terms,) * 2)
    for (j, k), upper_values in zip(
        class_pairs, products.reshape(len(class_pairs), -1)
    ):
        block = np.empty((n_terms, n_terms))
        block[upper_indices] = block.T[upper_indices] = upper_values
        hessian += np.kron(
            np.outer(identity[j] - identity[k], identity[j] - identity[k]), block
        )
    return hessian


def _newton_direction(derivatives: _Derivatives) -> np.ndarray:
    """Solve for the Newton direction.

    Uses least squares, because constant or duplicate terms make the Hessian singular.
    """
    scale = np.sqrt(np.diag(derivatives.hessian))
    scale[scale == 0] = 1.0
    scaled_hessian = derivatives.hessian / np.outer(scale, scale)
    return (
        -np.linalg.lstsq(scaled_hessian, derivatives.gradient / scale, rcond=1e-12)[0]
        / scale
    )
