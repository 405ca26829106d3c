import math

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor

from fareloom.config import FEATURES
from fareloom.models import regressor
from fareloom.models.fitted import (
    EmptyTrainingSetError,
    is_saved,
    load_model,
    predict,
    save_model,
)
from fareloom.models.regressor import (
    TREES_50,
    TREES_100,
    GBTConfig,
    errors_by_tree,
    fit_regressor,
)
from fareloom.operators.metrics import regression_metrics
from fareloom.operators.quantiles import compute_bin_edges
from tests.compare import assert_same_rows, to_tuples
from tests.samples import df_from_rows, df_from_columns, make_clean_trips

SMALL_ENSEMBLE = GBTConfig(n_trees=3, depth=3)


@pytest.fixture(scope="module")
def trips(spark):
    """Return trips with whole-mile distances, so any binning method gives each value its own bin."""
    rounded_trips = [
        t | {"trip_distance": math.ceil(t["trip_distance"])}
        for t in make_clean_trips(900)
    ]
    return df_from_rows(spark, rounded_trips)


@pytest.fixture(scope="module")
def fit(trips):
    return fit_regressor(trips, SMALL_ENSEMBLE)


def predictions(model, trips):
    return predict(model, trips).select("trip_id", "prediction")


def test_presets():
    assert TREES_50 == GBTConfig(n_trees=50, depth=6, step=0.1, bins=32, seed=42)
    assert TREES_100 == GBTConfig(n_trees=100, depth=6, step=0.1, bins=256, seed=42)


def test_fit_on_aggregated_cells_matches_fit_on_individual_trips(trips, fit):
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(trips)
    reference_model = GBTRegressor(labelCol="fare_amount", maxIter=3, maxDepth=3).fit(
        features_df.coalesce(1)
    )
    expected = reference_model.transform(features_df).select("trip_id", "prediction")
    assert_same_rows(predictions(fit.model, trips), expected, tolerance=1e-6)
    assert fit.n_train == 900


def test_model_is_independent_of_partitioning(trips, fit):
    repartitioned_fit = fit_regressor(trips.repartition(5), SMALL_ENSEMBLE)
    assert_same_rows(
        predictions(repartitioned_fit.model, trips),
        predictions(fit.model, trips),
        tolerance=0,
    )


@pytest.mark.parametrize("bins", [32, 256])
def test_model_is_independent_of_task_count(spark, monkeypatch, bins):
    """Nearly every trip has its own cell, and the two highest-fare trips have unique `rare` values."""
    trips = spark.range(70_000).selectExpr(
        "id AS trip_id",
        *[f"pmod(xxhash64(id, '{name}'), {bins}) AS {name}" for name in "abcd"],
        "if(id IN (1, 2), 4 + id, id % 4) AS rare",
        "a * a / 9 + sqrt(b) + if(id IN (1, 2), 9e4 * (id + 1), 0) AS fare_amount",
    )
    results = []
    for n_tasks in (1, 3, 8):
        monkeypatch.setattr(regressor, "MIN_CELLS_PER_TASK", 70_000 / n_tasks)
        monkeypatch.setattr(regressor, "MAX_CELLS_PER_TASK", 70_000 / n_tasks)
        fit = fit_regressor(
            trips, GBTConfig(n_trees=2, depth=4, bins=bins), [*"abcd", "rare"]
        )
        results.append(
            to_tuples(predictions(fit.model, trips.filter("trip_id < 3000")))
        )
    assert_same_rows(results[1], results[0])
    assert_same_rows(results[2], results[0])
    assert dict(results[0])[2] > 270_000 - 1000


def test_errors_decrease_per_tree_and_end_at_final_model_metrics(trips, fit):
    mse_by_tree, mae_by_tree = errors_by_tree(fit.model, trips, ["squared", "absolute"])
    final_metrics = regression_metrics(predict(fit.model, trips), "fare_amount").first()
    assert mse_by_tree == sorted(mse_by_tree, reverse=True)
    assert (mse_by_tree[-1], mae_by_tree[-1]) == pytest.approx(
        (final_metrics.mse, final_metrics.mae)
    )
    assert errors_by_tree(fit.model, trips.limit(0), ["squared"]) == [[None] * 3]


def test_saved_model_gives_same_predictions_regardless_of_column_case(
    spark, trips, fit, tmp_path
):
    model_path = str(tmp_path / "model")
    assert not is_saved(spark, model_path)
    save_model(spark, fit.model, model_path)
    mixed_case_df = trips.withColumnRenamed("pulocationid", "PULocationID")
    loaded_model = load_model(spark, model_path)
    assert_same_rows(
        predictions(loaded_model, mixed_case_df), predictions(fit.model, trips)
    )


def test_bins_are_equal_frequency_and_isolate_frequent_values(spark):
    df = df_from_columns(
        spark,
        even=list(range(120)),
        lumpy=[*range(30), *[30] * 60, *range(31, 61)],
        few=[1] * 118 + [2, 9],
    )
    expected = {"even": [0, 30, 60, 90], "lumpy": [0, 30, 31], "few": [1, 2, 9]}
    assert compute_bin_edges(df, df.columns, 4) == expected


def test_extreme_and_unseen_values_get_finite_predictions(spark, caplog):
    first, second, third = make_clean_trips(3)
    train = [
        first,
        second | {"trip_distance": math.inf},
        third | {"fare_amount": math.inf},
    ]
    model = fit_regressor(
        df_from_rows(spark, train), GBTConfig(n_trees=2, depth=2)
    ).model
    unseen = first | {"pulocationid": -5, "trip_distance": 1e300}
    actual = to_tuples(predictions(model, df_from_rows(spark, [*train, unseen])))
    assert [math.isfinite(prediction) for _, prediction in actual] == [True] * 4
    assert "1 trips with an infinite fare_amount" in caplog.text


def test_empty_training_set_raises(spark):
    with pytest.raises(EmptyTrainingSetError):
        fit_regressor(df_from_rows(spark, []), SMALL_ENSEMBLE)
