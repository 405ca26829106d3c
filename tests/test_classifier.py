import math
import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from fareloom.config import FEATURES
from fareloom.functions.fares import classify_fare
from fareloom.models.classifier import (
    LOGISTIC_L2,
    coefficient_report,
    fit_classifier,
    fit_examples,
    merge_examples,
)
from fareloom.models.fitted import EmptyTrainingSetError, predict
from tests.compare import to_tuples
from tests.samples import df_from_rows, make_clean_trips


def make_noisy_trips(n):
    rng = random.Random(2)
    return [
        trip | {"fare_amount": trip["fare_amount"] * rng.uniform(0.8, 1.2)}
        for trip in make_clean_trips(n)
    ]


def objective_and_gradient(trips, coefficients):
    """Compute the reference L2-regularized cross-entropy loss and gradient, averaged over trips."""
    design_matrix = np.array(
        [[*(trip[name] for name in FEATURES), 1.0] for trip in trips]
    )
    bands = np.digitize([trip["fare_amount"] for trip in trips], [15, 40])
    _, class_indices = np.unique(bands, return_inverse=True)
    logits = design_matrix @ coefficients.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    one_hot_labels = np.eye(len(coefficients))[class_indices]
    weights = coefficients * [1, 1, 1, 1, 1, 0]
    loss = -(one_hot_labels * log_probs).sum() + (weights**2).sum() / 2
    return loss / len(trips), (
        (np.exp(log_probs) - one_hot_labels).T @ design_matrix + weights
    ) / len(trips)


CASES = {
    "a cheap trip of 900 miles": make_noisy_trips(500) * 40
    + [make_clean_trips(1)[0] | {"trip_distance": 900.0, "fare_amount": 7.5}],
    "no middle band and a constant feature": [
        trip | {"payment_type": 1}
        for trip in make_noisy_trips(300)
        if not 15 <= trip["fare_amount"] < 40
    ],
}


@pytest.mark.parametrize("case", CASES)
def test_reported_coefficients_minimize_objective(spark, case):
    rows = to_tuples(coefficient_report(df_from_rows(spark, CASES[case])))
    assert [term for _, term, *_ in rows[:6]] == [*FEATURES, "intercept"]
    coefficients = np.array([row[2] for row in rows]).reshape(-1, 6)
    objective, gradient = objective_and_gradient(CASES[case], coefficients)
    assert rows[0][3:] == (len(CASES[case]), pytest.approx(objective))
    assert np.abs(gradient).max() < 1e-4 * objective
    assert coefficients[:, -1].sum() == pytest.approx(0, abs=1e-9)


def test_fit_matches_converged_mllib_model(spark):
    trips = df_from_rows(spark, make_noisy_trips(300)).coalesce(1)
    fit = fit_examples(merge_examples(trips), LOGISTIC_L2)
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(trips)
    mllib_model = LogisticRegression(
        family="multinomial",
        regParam=1 / 300,
        standardization=False,
        maxIter=300,
        tol=1e-9,
    ).fit(features_df.withColumn("label", classify_fare()))
    assert fit.objective == pytest.approx(
        mllib_model.summary.objectiveHistory[-1], rel=1e-5
    )
    assert fit.coefficients[:, :-1] == pytest.approx(
        mllib_model.coefficientMatrix.toArray(), abs=0.01
    )


@pytest.mark.parametrize("fares", [(50.0, 50.0), (5.0, 50.0)])
def test_predicts_single_or_separable_bands_correctly(spark, fares):
    trips = [
        trip | {"fare_amount": fares[trip["trip_distance"] > 4]}
        for trip in make_clean_trips(60)
    ]
    infinite_distance_trip = trips[0] | {"trip_distance": math.inf, "fare_amount": 50.0}
    train_df = df_from_rows(spark, [*trips, infinite_distance_trip])
    fit = fit_classifier(train_df)
    assert fit.n_train == 61
    predictions_df = predict(fit.model, train_df).select("prediction", classify_fare())
    assert all(prediction == label for prediction, label in to_tuples(predictions_df))


def test_too_few_bands_yield_no_coefficients_and_empty_training_set_raises(spark):
    assert coefficient_report(df_from_rows(spark, make_clean_trips(1))).count() == 0
    assert coefficient_report(df_from_rows(spark, [])).count() == 0
    with pytest.raises(EmptyTrainingSetError):
        fit_classifier(df_from_rows(spark, []))
