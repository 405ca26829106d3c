"""Refit the fare regressor after a new batch and promote it if it beats the current model.

Each promoted model is saved to a new version directory, and the latest complete version is the
current model. Versions are never overwritten, so an interrupted run leaves a complete model active.
"""

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from fareloom.concurrency import map_concurrently
from fareloom.config import FARE, SOURCE_FILE, TRIP_ID
from fareloom.models.fitted import is_saved, load_model, predict, save_model
from fareloom.models.regressor import TREES_50, GBTConfig, fit_regressor
from fareloom.operators.cleaning import clean
from fareloom.operators.layouts import union_all
from fareloom.operators.lookup import broadcast_if_small
from fareloom.operators.metrics import (
    LABEL,
    PREDICTION,
    absolute_error,
    regression_metric_aggs,
)
from fareloom.operators.splits import TEST, TRAIN, filter_split, split_random
from fareloom.sources import files
from fareloom.sources.csv import write_report
from fareloom.sources.tables import read_table, create_report_table, write_table
from fareloom.workspace import materialize

CURRENT, REFITTED = "current", "refitted"
REPORT_SCHEMA = (
    "model string, n_train bigint, n_test bigint, mae double, rmse double, baseline_mae double, "
    "chosen boolean"
)


@dataclass(frozen=True)
class ModelVersion:
    """A fitted regressor with the row count and mean fare of its training data."""

    model: PipelineModel
    n_train: int
    mean_fare: float


def refresh_regressor(
    existing: DataFrame,
    batch: DataFrame,
    output_dir: str,
    gbt_config: GBTConfig = TREES_50,
) -> DataFrame:
    """Evaluate the current and a refitted model on a 20% holdout of the new files' clean trips.

    The current model is loaded from ``output_dir``, or fitted on the existing trips if none exists.
    The refitted model is trained on the rest of the batch plus the existing files that the batch
    does not replace, and is promoted if its MAE is lower. Writes both models' ``predictions`` and a
    CSV ``report`` to ``output_dir``, and returns the report. Metrics are null for a model with no
    training or test data.
    """
    spark = existing.sparkSession
    current_version = load_current_model(spark, output_dir)
    train, test = _split_for_refit(existing, batch)
    fit_fns = {
        CURRENT: lambda: current_version or _fit_version(clean(existing), gbt_config),
        REFITTED: lambda: _fit_version(train, gbt_config),
    }
    versions = dict(
        zip(fit_fns, map_concurrently(spark, lambda name: fit_fns[name](), fit_fns))
    )

    scored = union_all(
        [_score_version(test, name, version) for name, version in versions.items()]
    )
    scored = write_table(scored, files.join_path(output_dir, "predictions"))
    metrics_df = scored.groupBy("model").agg(
        count("*").alias("n_test"),
        *regression_metric_aggs(names=["mae", "rmse"]),
        avg(absolute_error(LABEL, "baseline")).alias("baseline_mae"),
    )
    metrics = {name: {"n_test": 0, "mae": None} for name in versions}
    metrics |= {row.model: row.asDict() for row in metrics_df.collect()}
    old_mae = metrics[CURRENT]["mae"]
    new_mae = metrics[REFITTED]["mae"]
    chosen = (
        REFITTED if None not in (old_mae, new_mae) and new_mae < old_mae else CURRENT
    )

    rows = [
        {
            "model": name,
            "n_train": version.n_train if version else 0,
            "chosen": name == chosen,
        }
        | metrics[name]
        for name, version in versions.items()
    ]
    report = create_report_table(spark, rows, REPORT_SCHEMA)
    write_report(report, files.join_path(output_dir, "report"))
    if versions[chosen] is not current_version:
        _promote_version(spark, versions[chosen], output_dir)
    return report


def load_current_model(spark: SparkSession, output_dir: str) -> ModelVersion | None:
    """Load the latest complete model version in ``output_dir``, or return None if there is none."""
    for number in reversed(_list_version_numbers(spark, output_dir)):
        model_path, stats_path = _get_version_paths(output_dir, number)
        if is_saved(spark, model_path):
            return ModelVersion(
                load_model(spark, model_path), *read_table(spark, stats_path).first()
            )
    return None


def _split_for_refit(
    existing: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets for a refit.

    Redelivered files are excluded from the test set to avoid leakage, since the current model was
    trained on most of their trips.
    """
    existing_files, batch_files = map(_file_names, (existing, batch))
    history, incoming = (
        clean(trips, keep=[TRIP_ID, SOURCE_FILE]) for trips in (existing, batch)
    )
    new = split_random(incoming.join(existing_files, SOURCE_FILE, "anti"))
    redelivered = incoming.join(existing_files, SOURCE_FILE, "semi")
    unchanged = history.join(batch_files, SOURCE_FILE, "anti")
    return union_all([unchanged, redelivered, filter_split(new, TRAIN)]), filter_split(
        new, TEST
    )


def _file_names(trips: DataFrame) -> DataFrame:
    source_files = materialize(trips.select(SOURCE_FILE).distinct())
    return broadcast_if_small(source_files, source_files.count())


def _fit_version(train: DataFrame, config: GBTConfig) -> ModelVersion | None:
    n_train, mean_fare = train.agg(count("*"), avg(FARE)).first()
    return (
        ModelVersion(fit_regressor(train, config).model, n_train, mean_fare)
        if n_train
        else None
    )


def _score_version(
    test: DataFrame, model_name: str, version: ModelVersion | None
) -> DataFrame:
    scored = (
        predict(version.model, test)
        if version
        else test.withColumn(PREDICTION, lit(None))
    )
    return scored.select(
        lit(model_name).alias("model"),
        TRIP_ID,
        col(FARE).alias(LABEL),
        col(PREDICTION).cast("double"),
        lit(version and version.mean_fare).cast("double").alias("baseline"),
    )


def _promote_version(
    spark: SparkSession, version: ModelVersion, output_dir: str
) -> None:
    latest_number = max(_list_version_numbers(spark, output_dir), default=0)
    model_path, stats_path = _get_version_paths(output_dir, latest_number + 1)
    stats = {"n_train": version.n_train, "mean_fare": version.mean_fare}
    write_table(
        create_report_table(spark, [stats], "n_train bigint, mean_fare double"),
        stats_path,
    )
    save_model(spark, version.model, model_path)


def _list_version_numbers(spark: SparkSession, output_dir: str) -> list[int]:
    models_dir = files.join_path(output_dir, "models")
    names = (
        files.list_names(spark, models_dir) if files.exists(spark, models_dir) else []
    )
    return sorted(int(name) for name in names if re.fullmatch(r"\d{6}", name))


def _get_version_paths(output_dir: str, number: int) -> tuple[str, str]:
    version_dir = files.join_path(output_dir, f"models/{number:06}")
    return files.join_path(version_dir, "regressor"), files.join_path(
        version_dir, "training"
    )
