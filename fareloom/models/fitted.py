"""Shared helpers for the regressor and classifier, both MLlib pipelines that add ``prediction``."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fareloom.functions.columns import quoted
from fareloom.operators.layouts import with_lower_case_names
from fareloom.operators.metrics import PREDICTION
from fareloom.sources import files

# Column holding the number of trips that an aggregated training row represents.
WEIGHT = "weight"

_SAVED_MARKER = "_saved"


class EmptyTrainingSetError(ValueError):
    """Raised when there are no trips to fit a model to."""

    def __init__(self) -> None:
        super().__init__("there are no trips to train on")


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its training trip count and training time in seconds."""

    model: PipelineModel
    n_train: int
    train_time: float


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = PREDICTION
) -> DataFrame:
    """Add a prediction column to a batch or streaming DataFrame. Scoring runs in the JVM."""
    # Unlike Spark SQL, MLlib treats column names as case-sensitive.
    scored = model.transform(with_lower_case_names(df))
    return scored.selectExpr(
        *map(quoted, df.columns), f"{PREDICTION} AS {quoted(output_col)}"
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one, then write a completion marker."""
    files.require_replaceable(spark, path, parts="metadata|stages")
    model.write().overwrite().save(path)
    files.touch(spark, files.join_path(path, _SAVED_MARKER))


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at ``path``."""
    return files.exists(spark, files.join_path(path, _SAVED_MARKER))


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a model written by :func:`save_model`."""
    if not is_saved(spark, path):
        raise FileNotFoundError(f"there is no complete model at {path}")
    return PipelineModel.load(path)
