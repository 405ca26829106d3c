"""Evaluate predictions. Each family of metrics uses a single aggregation over the scored rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr

from fareloom.config import FARE_CLASSES, TRIP_ID
from fareloom.functions.columns import array_sql, column, quoted
from fareloom.operators.ranking import top_per_group
from fareloom.operators.spread import varies_sql

LABEL, PREDICTION = "label", "prediction"

# Per-class metrics, computed from the counts of actual, predicted and correctly predicted trips.
_CLASS_SCORES = {
    "precision": "try_divide(n_correct, n_predicted)",
    "recall": "try_divide(n_correct, n_true)",
    "f1": "try_divide(2 * n_correct, n_true + n_predicted)",
}

REGRESSION_METRICS = ("mae", "mse", "rmse", "r2")
WEIGHTED_METRICS = tuple(f"{score}_weighted" for score in _CLASS_SCORES)
MACRO_METRICS = tuple(f"{score}_macro" for score in _CLASS_SCORES)


def absolute_error(
    label: Column | str = LABEL, prediction: Column | str = PREDICTION
) -> Column:
    """Return the absolute difference between the label and the prediction."""
    return F.abs(column(label) - column(prediction))


def regression_metric_aggs(
    label: str = LABEL,
    prediction: str = PREDICTION,
    names: Sequence[str] = REGRESSION_METRICS,
) -> list[Column]:
    """Build aggregate expressions for the named regression metrics.

    ``r2`` is the fraction of label variance explained by the predictions. It can be negative, and
    is null if the labels are constant.
    """
    error = f"({quoted(label)} - {quoted(prediction)})"
    mse = f"avg({error} * {error})"
    metric_sql = {
        "mae": f"avg(abs{error})",
        "mse": mse,
        "rmse": f"sqrt({mse})",
        "r2": f"if({varies_sql(label)}, 1 - try_divide({mse}, var_pop({quoted(label)})), NULL)",
    }
    return [expr(f"{metric_sql[name]} AS {name}") for name in names]


def regression_metrics(
    scored: DataFrame,
    label: str = LABEL,
    prediction: str = PREDICTION,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_trips`` and all regression metrics, overall or per group."""
    metric_aggs = regression_metric_aggs(label, prediction)
    return scored.groupBy(*by).agg(count("*").alias("n_trips"), *metric_aggs)


def classification_metrics(
    scored: DataFrame,
    label: str = LABEL,
    prediction: str = PREDICTION,
    weight: str | None = None,
) -> DataFrame:
    """Return one row of ``n_trips``, ``accuracy``, and weighted and macro precision, recall and F1.

    Weighted averages use class support. Macro averages give equal weight to every class that occurs
    as a label or prediction. A per-class metric is 0 when its denominator is 0. ``weight`` names a
    column with the number of trips each row represents.
    """
    weight_sql = "1" if weight is None else quoted(weight)
    grouped = scored.groupBy(
        column(label).alias("truth"), column(prediction).alias("guess")
    )
    per_class_df = (
        grouped.agg(expr(f"sum({weight_sql}) AS n"))
        .coalesce(1)
        .selectExpr("*", "posexplode(array(truth, guess)) AS (role, class)")
        .filter("class IS NOT NULL")
        .groupBy("class")
        .agg(
            expr("sum(if(role = 0, n, 0)) AS n_true"),
            expr("sum(if(role = 1, n, 0)) AS n_predicted"),
            expr("sum(if(role = 0 AND truth = guess, n, 0)) AS n_correct"),
        )
        .filter("n_true + n_predicted > 0")
        .selectExpr(
            "*",
            *[f"coalesce({sql}, 0) AS {name}" for name, sql in _CLASS_SCORES.items()],
        )
    )
    return per_class_df.selectExpr(
        "coalesce(sum(n_true), 0) AS n_trips",
        "sum(n_correct) / sum(n_true) AS accuracy",
        *[
            f"sum({score} * n_true) / sum(n_true) AS {score}_weighted"
            for score in _CLASS_SCORES
        ],
        *[f"avg({score}) AS {score}_macro" for score in _CLASS_SCORES],
    )


def confusion_matrix(
    scored: DataFrame,
    label: str = LABEL,
    prediction: str = PREDICTION,
    classes: Sequence[int] = FARE_CLASSES,
) -> DataFrame:
    """Return all confusion matrix cells, including zeros, with row- and column-normalized values.

    A label or prediction outside ``classes`` fails the job.
    """
    label, prediction, classes_sql = (
        quoted(label),
        quoted(prediction),
        ", ".join(map(str, classes)),
    )
    is_unknown_sql = (
        f"{label} NOT IN ({classes_sql}) OR {prediction} NOT IN ({classes_sql})"
    )
    scored = scored.filter(
        f"if({is_unknown_sql}, raise_error('a class is not among {classes_sql}'), true)"
    )
    cells_sql = array_sql(f"""struct(
            {actual} AS true_band,
            {predicted} AS predicted_band,
            count_if({label} = {actual} AND {prediction} = {predicted}) AS n_trips,
            count_if({label} = {actual}) AS n_true,
            count_if({prediction} = {predicted}) AS n_predicted
        )""" for actual, predicted in product(classes, classes))
    return scored.selectExpr(f"inline({cells_sql})").selectExpr(
        "true_band",
        "predicted_band",
        "n_trips",
        "coalesce(try_divide(n_trips, n_true), 0) AS share_of_true",
        "coalesce(try_divide(n_trips, n_predicted), 0) AS share_of_predicted",
    )


def get_largest_errors(
    scored: DataFrame,
    by: Sequence[str],
    n: int,
    label: str = LABEL,
    prediction: str = PREDICTION,
    key: str = TRIP_ID,
) -> DataFrame:
    """Return the ``n`` worst predictions per group, with their ``abs_error`` and ``error_rank``."""
    errors_df = scored.withColumn("abs_error", absolute_error(label, prediction))
    return top_per_group(errors_df, by, [desc("abs_error"), asc(key)], n, "error_rank")
