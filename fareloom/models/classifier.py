"""Multinomial logistic regression for the fare band.

Trips with identical features and band are first aggregated into one weighted row. This leaves the
loss unchanged, and each training pass reads every distinct example only once.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count

from fareloom.config import FARE_CLASSES, FEATURES
from fareloom.functions.columns import array_sql, double_sql, quoted
from fareloom.functions.fares import classify_fare
from fareloom.functions.missing import all_finite
from fareloom.models.fitted import WEIGHT, FitResult, EmptyTrainingSetError
from fareloom.models.softmax import fit_softmax
from fareloom.operators.metrics import LABEL, PREDICTION
from fareloom.operators.spread import varies_sql
from fareloom.sources.tables import create_report_table
from fareloom.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticConfig:
    """Hyperparameters for the logistic regression classifier.

    If ``c`` is set, the objective is ``c`` times the summed log-loss plus half the squared weights
    of the unscaled features. Otherwise it is the log-loss alone. Intercepts are never penalised.
    """

    max_iter: int = 100
    c: float | None = None

    @property
    def name(self) -> str:
        """The model name used in reports."""
        return "logistic" if self.c is None else "logistic_l2"


LOGISTIC = LogisticConfig()
LOGISTIC_L2 = LogisticConfig(max_iter=1000, c=1.0)


@dataclass(frozen=True)
class FareClassModel:
    """A fitted fare band classifier.

    ``coefficients`` has one row per observed band: the feature weights, then the intercept.
    ``objective`` is the final penalised loss per trip over the ``n_trips`` training trips.
    """

    bands: list[int]
    features: Sequence[str]
    coefficients: np.ndarray
    n_trips: int
    objective: float

    def pipeline(self) -> PipelineModel:
        """Build a SQL-only pipeline that predicts the most probable band. Ties go to the lowest."""
        terms = [*map(quoted, self.features), "1"]
        margins = [
            " + ".join(
                f"{double_sql(value)} * {term}" for value, term in zip(row, terms)
            )
            for row in self.coefficients
        ]
        band_sql = str(self.bands[-1])
        for k in reversed(range(len(margins) - 1)):
            is_max = " AND ".join(
                f"{margins[k]} >= {other}" for other in margins[k + 1 :]
            )
            band_sql = f"if({is_max}, {self.bands[k]}, {band_sql})"
        stage = SQLTransformer(
            statement=f"SELECT *, {band_sql} AS {PREDICTION} FROM __THIS__"
        )
        return PipelineModel([stage])


def fit_classifier(
    train: DataFrame,
    config: LogisticConfig = LOGISTIC,
    features: Sequence[str] = FEATURES,
) -> FitResult:
    """Fit the fare band classifier to clean trips."""
    start_time = time.perf_counter()
    model = fit_examples(merge_examples(train, features), config, features)
    return FitResult(model.pipeline(), model.n_trips, time.perf_counter() - start_time)


def merge_examples(
    trips: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[Column] = ()
) -> DataFrame:
    """Count clean trips grouped by features, fare band (as ``label``) and the ``by`` columns."""
    grouped = trips.groupBy(*by, *features, classify_fare().alias(LABEL))
    return materialize(grouped.agg(count("*").alias(WEIGHT)))


def fit_examples(
    examples: DataFrame,
    config: LogisticConfig = LOGISTIC,
    features: Sequence[str] = FEATURES,
) -> FareClassModel:
    """Fit to the output of :func:`merge_examples`, ignoring rows with an infinite feature.

    Features are standardised for the fit, with the penalty scaled to match, and the coefficients
    are converted back to the original scale. Only observed bands become classes, because an empty
    class has no finite intercept.
    """
    examples = examples.withColumn("usable", all_finite(*features))
    bands, n_trips, n_invalid, centre, scale = _compute_training_stats(
        examples, features
    )
    if not bands:
        raise EmptyTrainingSetError
    if n_invalid:
        log.warning("%d trips with an infinite feature get no weight", n_invalid)

    terms = {
        f"term_{i}": f"({quoted(name)} - {double_sql(centre[i])}) / {double_sql(scale[i])}"
        for i, name in enumerate(features)
    } | {"intercept": double_sql(1)}
    standardised = examples.filter("usable").selectExpr(
        f"array_position({array_sql(map(str, bands))}, {LABEL}) - 1 AS class_index",
        f"{WEIGHT} / {n_trips} AS weight",
        *[f"{sql} AS {name}" for name, sql in terms.items()],
    )
    l2_strength = 0.0 if config.c is None else 1 / (config.c * n_trips)
    l2_penalty = np.append(l2_strength / np.square(scale), 0.0)
    fitted = fit_softmax(
        standardised, list(terms), len(bands), l2_penalty, config.max_iter
    )

    weights = fitted.coefficients[:, :-1] / scale
    coefficients = np.column_stack(
        [weights, fitted.coefficients[:, -1] - weights @ centre]
    )
    return FareClassModel(bands, features, coefficients, n_trips, fitted.objective)


def coefficient_report(
    trips: DataFrame,
    config: LogisticConfig = LOGISTIC_L2,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit to clean trips and report each band's weights and intercept, with the final objective.

    The report is empty if there are fewer than two bands to distinguish.
    """
    schema = "fare_class int, term string, coefficient double, n_trips bigint, objective double"
    try:
        model = fit_examples(merge_examples(trips, features), config, features)
    except EmptyTrainingSetError:
        return create_report_table(trips.sparkSession, [], schema)
    fit_stats = {"n_trips": model.n_trips, "objective": model.objective}
    rows = [
        {"fare_class": band, "term": term, "coefficient": coefficient, **fit_stats}
        for band, row in zip(model.bands, model.coefficients)
        for term, coefficient in zip([*features, "intercept"], row)
    ]
    return create_report_table(
        trips.sparkSession, rows if len(model.bands) > 1 else [], schema
    )


def _compute_training_stats(examples: DataFrame, features: Sequence[str]) -> Row:
    """Return the observed bands, total and invalid trip counts, and feature centres and scales.

    A constant feature is centred exactly on its value, so that it drops out of the fit.
    """
    masked = [
        f"if(usable, {name}, NULL) AS {name}"
        for name in map(quoted, [*features, LABEL])
    ]
    bands_sql = array_sql(
        f"if(bool_or({LABEL} = {band}), {band}, NULL)" for band in FARE_CLASSES
    )
    agg_exprs = (
        f"array_compact({bands_sql})",
        f"sum({WEIGHT})",
        f"sum(if({LABEL} IS NULL, {WEIGHT}, 0))",
        array_sql(
            f"if({varies_sql(x)}, avg({quoted(x)}), min({quoted(x)}))" for x in features
        ),
        array_sql(f"if({varies_sql(x)}, stddev_pop({quoted(x)}), 1)" for x in features),
    )
    return examples.selectExpr(WEIGHT, *masked).selectExpr(*agg_exprs).first()
