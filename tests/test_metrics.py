import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from fareloom.operators.metrics import (
    classification_metrics,
    confusion_matrix,
    regression_metrics,
)
from tests.compare import assert_same_rows
from tests.samples import df_from_columns


def test_regression_metrics_match_hand_calculated_values(spark):
    predictions_df = df_from_columns(
        spark,
        zone=[1, 1, 1, 1, 2, 2],
        label=[10.0, 20.0, 30.0, 40.0, 0.1, 0.1],
        prediction=[12.0, 18.0, 33.0, 39.0, 0.1, 2.1],
    )
    expected = [(1, 4, 2.0, 4.5, 4.5**0.5, 0.964), (2, 2, 1.0, 2.0, 2**0.5, None)]
    assert_same_rows(regression_metrics(predictions_df, by=["zone"]), expected)


def test_macro_averages_include_classes_seen_only_in_predictions(spark):
    predictions_df = df_from_columns(
        spark, label=[0, 0, 1, 1], prediction=[0, 1, 1, 2], trips=[2, 1, 1, 1]
    )
    expected = [(5, 0.6, 0.8, 0.6, 0.68, 0.5, 7 / 18, 13 / 30)]
    assert_same_rows(classification_metrics(predictions_df, weight="trips"), expected)


def test_macro_averages_exclude_absent_classes(spark):
    predictions_df = df_from_columns(spark, label=[0, 2], prediction=[0, 2])
    assert_same_rows(classification_metrics(predictions_df), [(2, *[1.0] * 7)])


def test_extra_class_counts_in_metrics_but_must_be_declared_for_confusion_matrix(spark):
    predictions_df = df_from_columns(spark, label=[0, 1, 3, 3], prediction=[0, 1, 0, 1])
    assert classification_metrics(predictions_df).first()[:2] == (4, 0.5)
    with pytest.raises(SparkRuntimeException, match="not among"):
        confusion_matrix(predictions_df).collect()
    assert (
        sum(
            row.n_trips
            for row in confusion_matrix(predictions_df, classes=range(4)).collect()
        )
        == 4
    )


def test_metrics_match_mllib(spark):
    rng = random.Random(5)
    labels = [float(rng.choice([0, 0, 0, 1, 1, 2])) for _ in range(300)]
    predictions = [
        label if rng.random() < 0.7 else float(rng.randrange(3)) for label in labels
    ]
    predictions_df = df_from_columns(
        spark, label=labels, prediction=predictions
    ).coalesce(1)

    actual = regression_metrics(predictions_df).first()
    for name in ("mae", "mse", "rmse", "r2"):
        assert actual[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(predictions_df)
        )

    actual = classification_metrics(predictions_df).first()
    mllib_metric_names = {
        "accuracy": "accuracy",
        "precision_weighted": "weightedPrecision",
        "recall_weighted": "weightedRecall",
        "f1_weighted": "f1",
    }
    for name, mllib_name in mllib_metric_names.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
            predictions_df
        )
        assert actual[name] == pytest.approx(expected)
