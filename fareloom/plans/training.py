"""Fit models on the training set, evaluate them on the test set and report their metrics."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fareloom.concurrency import map_concurrently
from fareloom.config import FARE_CLASS, FARE, LIBRARY, TRIP_ID
from fareloom.functions.columns import has_column
from fareloom.functions.fares import classify_fare
from fareloom.models.classifier import LOGISTIC, LOGISTIC_L2, LogisticConfig
from fareloom.models.fitted import FitResult, predict
from fareloom.models.regressor import TREES_50, TREES_100, GBTConfig
from fareloom.models.training_set import TrainingSet
from fareloom.operators.cleaning import clean
from fareloom.operators.keys import with_trip_id
from fareloom.operators.metrics import (
    LABEL,
    MACRO_METRICS,
    PREDICTION,
    REGRESSION_METRICS,
    WEIGHTED_METRICS,
    classification_metrics,
    regression_metrics,
)
from fareloom.operators.ranking import head
from fareloom.operators.splits import (
    TEST,
    TRAIN,
    filter_split,
    split_exact,
    split_random,
)
from fareloom.plans.splitting import split_by_band
from fareloom.sources import files
from fareloom.sources.csv import write_report
from fareloom.sources.tables import create_report_table, write_table

log = logging.getLogger(__name__)

Split = Callable[[DataFrame], DataFrame]

_OUTPUT_COLUMNS = {
    "regression": (FARE, "predicted_fare"),
    "classification": (FARE_CLASS, "predicted_band"),
}


@dataclass(frozen=True)
class Experiment:
    """A model configuration, a split method and the metrics to report."""

    settings: GBTConfig | LogisticConfig
    split: Split
    metrics: tuple[str, ...]

    @property
    def task(self) -> str:
        """The task type: ``regression`` for fares or ``classification`` for fare bands."""
        return (
            "regression" if isinstance(self.settings, GBTConfig) else "classification"
        )


FARE_50 = Experiment(TREES_50, split_random, REGRESSION_METRICS)
FARE_100 = Experiment(TREES_100, split_exact, REGRESSION_METRICS)
BAND_PLAIN = Experiment(LOGISTIC, split_random, ("accuracy", *WEIGHTED_METRICS))
BAND_L2 = Experiment(LOGISTIC_L2, split_by_band, ("accuracy", *MACRO_METRICS))

# All four models use the same split and report every metric, so their results are comparable.
COMPARISON_EXPERIMENTS = (
    Experiment(TREES_50, split_random, REGRESSION_METRICS),
    Experiment(TREES_100, split_random, REGRESSION_METRICS),
    Experiment(LOGISTIC, split_random, ("accuracy", *WEIGHTED_METRICS, *MACRO_METRICS)),
    Experiment(
        LOGISTIC_L2, split_random, ("accuracy", *WEIGHTED_METRICS, *MACRO_METRICS)
    ),
)


@dataclass(frozen=True)
class ExperimentResult:
    """An experiment's result. ``predictions`` has ``trip_id``, ``label`` and ``prediction``."""

    experiment: Experiment
    fit: FitResult
    predictions: DataFrame
    n_test: int
    metrics: dict[str, float | None]


def build_modelling_table(trips: DataFrame) -> DataFrame:
    """Return the clean trips with a ``trip_id`` split key, generating the column if missing."""
    if has_column(trips, TRIP_ID):
        return clean(trips, keep=[TRIP_ID])
    return with_trip_id(clean(trips))


def run_experiment(
    df: DataFrame, experiment: Experiment, predictions_path: str | None = None
) -> ExperimentResult:
    """Split the output of :func:`build_modelling_table`, then fit and evaluate a model.

    The test set is scored once for all metrics. Predictions are written to ``predictions_path``
    if it is set.
    """
    return _fit_and_evaluate(
        *_prepare_split(df, experiment.split), experiment, predictions_path
    )


def run_experiments(
    df: DataFrame,
    experiments: Sequence[Experiment],
    predictions_dir: str | None = None,
    side_by_side: bool = False,
) -> list[ExperimentResult]:
    """Run several experiments as in :func:`run_experiment`, preparing each distinct split once.

    Models are fitted sequentially by default, so their ``train_time`` values are comparable.
    ``side_by_side`` fits them concurrently, which finishes sooner, but the timings then include
    resource contention. If ``predictions_dir`` is set, predictions are saved there by model name.
    """
    split_fns = dict.fromkeys(experiment.split for experiment in experiments)
    datasets = {split_fn: _prepare_split(df, split_fn) for split_fn in split_fns}

    def run(experiment: Experiment) -> ExperimentResult:
        path = predictions_dir and files.join_path(
            predictions_dir, experiment.settings.name
        )
        return _fit_and_evaluate(*datasets[experiment.split], experiment, path)

    if side_by_side:
        return map_concurrently(df.sparkSession, run, experiments)
    return [run(experiment) for experiment in experiments]


def build_model_report(results: Sequence[ExperimentResult]) -> DataFrame:
    """Return one row per model, with a column for each metric reported by any model."""
    rows = [
        {
            "library": LIBRARY,
            "task": result.experiment.task,
            "model": result.experiment.settings.name,
            "train_time": result.fit.train_time,
            "n_train": result.fit.n_train,
            "n_test": result.n_test,
            **result.metrics,
        }
        for result in results
    ]
    metrics = dict.fromkeys(name for result in results for name in result.metrics)
    schema = (
        "library string, task string, model string, train_time double, n_train bigint, "
        f"n_test bigint, {', '.join(f'{name} double' for name in metrics)}"
    )
    return create_report_table(results[0].predictions.sparkSession, rows, schema)


def train_and_report(
    trips: DataFrame, experiment: Experiment, output_dir: str
) -> ExperimentResult:
    """Run one experiment on raw trips, writing ``predictions`` and ``report`` to ``output_dir``."""
    result = run_experiment(
        build_modelling_table(trips),
        experiment,
        files.join_path(output_dir, "predictions"),
    )
    write_report(build_model_report([result]), files.join_path(output_dir, "report"))
    return result


def compare_models(
    trips: DataFrame,
    report_path: str,
    experiments: Sequence[Experiment] = COMPARISON_EXPERIMENTS,
    predictions_dir: str | None = None,
    side_by_side: bool = False,
) -> DataFrame:
    """Clean raw trips, call :func:`run_experiments`, then write and return the model report."""
    results = run_experiments(
        build_modelling_table(trips), experiments, predictions_dir, side_by_side
    )
    report = build_model_report(results)
    write_report(report, report_path)
    return report


def train_and_save_predictions(
    trips: DataFrame,
    output_dir: str,
    experiments: Sequence[Experiment] = (FARE_50, BAND_PLAIN),
) -> DataFrame:
    """Run a regression, a classification or both on one split of raw trips, and save the results.

    Writes ``predictions`` (one table per model) and a CSV ``report`` to ``output_dir``, overwriting
    them on a rerun. Logs five predictions per model. Returns the saved predictions joined on
    ``trip_id``, with the labels followed by ``predicted_fare`` and ``predicted_band``.
    """
    predictions_dir = files.join_path(output_dir, "predictions")
    results = run_experiments(
        build_modelling_table(trips), experiments, predictions_dir
    )
    write_report(build_model_report(results), files.join_path(output_dir, "report"))
    for result in results:
        for row in head(result.predictions, order_by=[TRIP_ID]).collect():
            log.info(
                "%s: trip %s has %s, predicted %s",
                result.experiment.settings.name,
                *row,
            )

    col_pairs = [_OUTPUT_COLUMNS[result.experiment.task] for result in results]
    dfs = [
        result.predictions.toDF(TRIP_ID, *pair)
        for result, pair in zip(results, col_pairs)
    ]
    label_cols, pred_cols = zip(*col_pairs)
    return reduce(lambda a, b: a.join(b, TRIP_ID), dfs).select(
        TRIP_ID, *label_cols, *pred_cols
    )


def _prepare_split(df: DataFrame, split_fn: Split) -> tuple[TrainingSet, DataFrame]:
    split_df = split_fn(df)
    return TrainingSet(filter_split(split_df, TRAIN)), filter_split(split_df, TEST)


def _fit_and_evaluate(
    train: TrainingSet,
    test: DataFrame,
    experiment: Experiment,
    predictions_path: str | None,
) -> ExperimentResult:
    fit = train.fit(experiment.settings)
    if experiment.task == "regression":
        label, evaluate = col(FARE), regression_metrics
    else:
        label = classify_fare()
        evaluate = classification_metrics

    scored = predict(fit.model, test).select(TRIP_ID, label.alias(LABEL), PREDICTION)
    if predictions_path:
        scored = write_table(scored, predictions_path)
    stats = evaluate(scored).first()
    log.info(
        "%s: %d train and %d test trips",
        experiment.settings.name,
        fit.n_train,
        stats.n_trips,
    )
    metrics = {name: stats[name] for name in experiment.metrics}
    return ExperimentResult(experiment, fit, scored, stats.n_trips, metrics)
