"""Tests for the model jobs, using small ensembles to keep them fast."""

import hashlib
import statistics
import time
from dataclasses import replace
from unittest.mock import Mock

import pytest

from fareloom.config import FEATURES
from fareloom.models import training_set
from fareloom.models.classifier import LogisticConfig
from fareloom.models.regressor import GBTConfig
from fareloom.plans import refresh, scoring, study, training, validation
from fareloom.queries.preparation import clean_trips
from fareloom.queries.splits import (
    SPLIT_EXACT_SQL,
    SPLIT_RANDOM_SQL,
    SPLIT_STRATIFIED_SQL,
)
from fareloom.sources.tables import load_table, read_table
from tests.compare import assert_same_rows, read_report, run_sql, to_tuples
from tests.samples import (
    MONTHLY_FILES,
    NAN,
    TRIPS_SCHEMA,
    df_from_rows,
    make_clean_trips,
    write_parquet,
)

FAST_TREES = GBTConfig(n_trees=2, depth=4)
FAST_LOGISTIC = LogisticConfig(max_iter=3)


def split_hash(trip):
    return hashlib.md5(f"42:{trip['trip_id']}".encode()).hexdigest()


def is_test(trip):
    return split_hash(trip) < "33333333"


@pytest.fixture
def preparations(monkeypatch):
    """Return a callable that counts the feature distributions, cell tables and example tables built."""
    names = ("feature_distributions", "fill_cells", "merge_examples")
    for name in names:
        monkeypatch.setattr(training_set, name, Mock(wraps=getattr(training_set, name)))
    return lambda: tuple(getattr(training_set, name).call_count for name in names)


def make_fast_experiment(experiment):
    if experiment.task == "regression":
        return replace(experiment, settings=replace(experiment.settings, n_trees=3))
    return experiment


@pytest.mark.parametrize(
    ("experiment", "split_sql"),
    [
        (training.FARE_50, SPLIT_RANDOM_SQL),
        (training.FARE_100, SPLIT_EXACT_SQL),
        (training.BAND_PLAIN, SPLIT_RANDOM_SQL),
        (training.BAND_L2, SPLIT_STRATIFIED_SQL),
    ],
    ids=["trees_50", "trees_100", "logistic", "logistic_l2"],
)
def test_experiments_are_accurate_on_test_split(
    spark, medium_data, tmp_path, experiment, split_sql
):
    trips = load_table(spark, medium_data, "trips")
    result = training.train_and_report(
        trips, make_fast_experiment(experiment), str(tmp_path)
    )
    ids, labels, predictions = zip(*to_tuples(result.predictions))
    split_by_id = dict(
        to_tuples(run_sql(f"SELECT trip_id, split FROM ({split_sql})", medium_data))
    )
    assert sorted(ids) == sorted(
        trip_id for trip_id, split in split_by_id.items() if split == "test"
    )

    (report,) = read_report(tmp_path / "report")
    assert list(report)[3:] == ["train_time", "n_train", "n_test", *experiment.metrics]
    assert (int(report["n_train"]), int(report["n_test"])) == (
        len(split_by_id) - len(ids),
        len(ids),
    )
    if experiment.task == "regression":
        mae = statistics.fmean(abs(a - b) for a, b in zip(labels, predictions))
        mean = statistics.fmean(labels)
        assert float(report["mae"]) == pytest.approx(mae)
        assert mae < statistics.fmean(abs(label - mean) for label in labels) / 4
    else:
        accuracy = statistics.fmean(a == b for a, b in zip(labels, predictions))
        assert float(report["accuracy"]) == pytest.approx(accuracy)
        assert accuracy > 0.9


@pytest.mark.parametrize(
    "settings", [FAST_TREES, FAST_LOGISTIC], ids=["trees", "logistic"]
)
def test_held_out_fares_do_not_leak_into_training(spark, settings):
    original_trips = make_clean_trips(300)
    modified_trips = [
        trip | {"fare_amount": 999.0} if is_test(trip) else trip
        for trip in original_trips
    ]
    experiment = replace(training.FARE_50, settings=settings, metrics=())
    original_predictions, modified_predictions = (
        training.run_experiment(
            df_from_rows(spark, trips), experiment
        ).predictions.drop("label")
        for trips in (original_trips, modified_trips)
    )
    assert_same_rows(original_predictions, modified_predictions)


def test_study_runs_on_file_without_keys_and_overwrites_reports(
    spark, tmp_path, lookup_csv
):
    keyless_schema = TRIPS_SCHEMA.remove(0).remove(0)
    trips_path = write_parquet(
        tmp_path / "month.parquet", make_clean_trips(201), keyless_schema
    )
    stale_report = tmp_path / "reports" / "models" / "part-stale.csv"
    stale_report.parent.mkdir(parents=True)
    stale_report.write_text("left by an earlier run")
    fare, band = study.EXACT_STUDY.experiments
    experiments = (
        replace(fare, settings=FAST_TREES),
        replace(band, settings=FAST_LOGISTIC),
    )
    fast_study = replace(study.EXACT_STUDY, experiments=experiments)

    regression, classification = study.run_study(
        spark,
        trips_path,
        lookup_csv,
        str(tmp_path / "reports"),
        fast_study,
        str(tmp_path / "kept"),
    ).collect()

    for row in (regression, classification):
        assert read_table(spark, str(tmp_path / "kept" / row.model)).count() == 41
    assert (regression.n_train, regression.n_test, classification.n_test) == (
        160,
        41,
        41,
    )
    assert regression.rmse**2 == pytest.approx(regression.mse)
    assert regression.accuracy is classification.mae is None
    assert [row["task"] for row in read_report(stale_report.parent)] == [
        "regression",
        "classification",
    ]
    assert len(read_report(tmp_path / "reports" / "timings")) == 6
    profile = read_report(tmp_path / "reports" / "profile")
    assert [row["column_name"] for row in profile] == keyless_schema.names
    assert {row["n_rows"] for row in profile} == {"201"}


def test_score_delivery_scores_only_rows_with_valid_features(spark, tmp_path):
    overrides = [
        {},
        {"fare_amount": None},
        {"trip_distance": NAN},
        {"pulocationid": None},
    ]
    overrides += [{"passenger_count": 0}]
    base_trip = make_clean_trips(1)[0] | {"trip_distance": 1.0}
    delivery = df_from_rows(
        spark,
        [base_trip | override | {"trip_id": n} for n, override in enumerate(overrides)],
    )
    scoring.fit_and_save(
        df_from_rows(spark, make_clean_trips(300)),
        str(tmp_path / "models"),
        FAST_TREES,
        FAST_LOGISTIC,
    )
    scored_df = scoring.score_delivery(
        delivery, str(tmp_path / "models"), str(tmp_path / "scored")
    )
    assert scored_df.columns == [
        *TRIPS_SCHEMA.names,
        "scored",
        "predicted_fare",
        "predicted_band",
    ]
    assert [row[-3:] for row in to_tuples(scored_df.orderBy("trip_id"))] == [
        *[(True, pytest.approx(8, abs=2), 0)] * 2,
        *[(False, None, None)] * 3,
    ]


def test_learning_curve_has_a_row_per_tree(spark):
    trips = make_clean_trips(300)
    n_test = sum(map(is_test, trips))
    curve = validation.compute_learning_curve(
        df_from_rows(spark, trips), replace(FAST_TREES, n_trees=3)
    ).collect()
    assert [row[:3] for row in curve] == [(n, 300 - n_test, n_test) for n in (1, 2, 3)]
    assert curve[0].train_rmse > curve[1].train_rmse > curve[2].train_rmse
    assert all(row.test_mae <= row.test_rmse for row in curve)


def test_tuning_evaluates_only_best_model_on_test_split(spark, preparations):
    trips = make_clean_trips(400)
    rows = validation.tune_regressor(
        df_from_rows(spark, trips), (1, 3), (1, 3)
    ).collect()
    assert {(row.n_trees, row.depth) for row in rows} == {
        (1, 1),
        (1, 3),
        (3, 1),
        (3, 3),
    }
    assert {row.n_train for row in rows} == {
        sum(split_hash(trip) >= "66666666" for trip in trips)
    }
    best = min(rows, key=lambda row: row.validation_mae)
    assert (
        [row for row in rows if row.chosen]
        == [best]
        == [row for row in rows if row.test_mae]
    )
    assert (best.n_trees, best.depth) == (3, 3)
    assert preparations() == (1, 1, 0)


@pytest.mark.parametrize("side_by_side", [False, True])
def test_compare_models_prepares_training_data_once(
    spark, tmp_path, preparations, side_by_side
):
    configs = (
        FAST_TREES,
        replace(FAST_TREES, n_trees=1, bins=64),
        FAST_LOGISTIC,
        replace(FAST_LOGISTIC, c=1.0),
    )
    experiments = [
        replace(e, settings=config)
        for e, config in zip(training.COMPARISON_EXPERIMENTS, configs)
    ]
    trips = df_from_rows(spark, make_clean_trips(200))
    start_time = time.perf_counter()
    report = training.compare_models(
        trips, str(tmp_path), experiments, side_by_side=side_by_side
    )
    elapsed = time.perf_counter() - start_time
    assert preparations() == (1, 2, 1)
    assert [0 < row.train_time < elapsed for row in report.collect()] == [True] * 4


def test_predictions_of_both_models_are_saved_with_report(spark, tmp_path, caplog):
    trips = make_clean_trips(300)
    experiments = replace(training.FARE_50, settings=FAST_TREES), training.BAND_PLAIN
    with caplog.at_level("INFO", "fareloom"):
        predictions_df = training.train_and_save_predictions(
            df_from_rows(spark, trips), str(tmp_path), experiments
        )
    assert predictions_df.columns[1:] == [
        "fare_amount",
        "fare_class",
        "predicted_fare",
        "predicted_band",
    ]
    rows, (fare_report, band_report) = predictions_df.collect(), read_report(
        tmp_path / "report"
    )
    assert sorted(row.trip_id for row in rows) == [
        t["trip_id"] for t in trips if is_test(t)
    ]
    assert float(fare_report["mae"]) == pytest.approx(
        statistics.fmean(abs(r[1] - r[3]) for r in rows)
    )
    assert float(band_report["accuracy"]) == pytest.approx(
        statistics.fmean(r[2] == r[4] for r in rows)
    )
    assert caplog.text.count("predicted") == 10


def test_refitted_model_is_promoted_when_better_and_fully_saved(spark, tmp_path):
    stored_trips = make_clean_trips(300)
    reissued_trips = make_clean_trips(40, MONTHLY_FILES[:1], seed=1)
    high_fare_trips = [
        t | {"fare_amount": 2 * t["fare_amount"]}
        for t in make_clean_trips(300, ["new"], seed=2)
    ]
    test_fares = [trip["fare_amount"] for trip in high_fare_trips if is_test(trip)]

    def run_refresh(delivery):
        tables = df_from_rows(spark, stored_trips), df_from_rows(spark, delivery)
        return refresh.refresh_regressor(
            *tables, str(tmp_path), GBTConfig(1, depth=3)
        ).collect()

    current, refitted = run_refresh(reissued_trips + high_fare_trips)
    assert current[:3] == ("current", 300, len(test_fares))
    assert refitted[:3] == (
        "refitted",
        200 + 40 + 300 - len(test_fares),
        len(test_fares),
    )
    assert (current.chosen, refitted.chosen) == (False, True)
    mean = statistics.fmean(trip["fare_amount"] for trip in stored_trips)
    assert current.baseline_mae == pytest.approx(
        statistics.fmean(abs(x - mean) for x in test_fares)
    )
    assert read_table(spark, str(tmp_path / "predictions")).count() == 2 * len(
        test_fares
    )
    assert [row["chosen"] for row in read_report(tmp_path / "report")] == [
        "false",
        "true",
    ]

    # Simulate an interrupted save of a later model version.
    (tmp_path / "models" / "000002" / "regressor" / "stages").mkdir(parents=True)
    current, _ = run_refresh(reissued_trips)
    assert tuple(current) == ("current", refitted.n_train, 0, None, None, None, True)


def test_refresh_with_empty_input_saves_no_model(spark, tmp_path):
    empty_df = df_from_rows(spark, [])
    current, refitted = to_tuples(
        refresh.refresh_regressor(empty_df, empty_df, str(tmp_path))
    )
    assert current == ("current", 0, 0, None, None, None, True)
    assert refitted == ("refitted", 0, 0, None, None, None, False)
    assert refresh.load_current_model(spark, str(tmp_path)) is None


def test_every_fold_is_accurate_despite_extreme_distances(spark, medium_data):
    trips = clean_trips(spark, medium_data)
    folds = validation.cross_validate(trips).collect()
    assert [row.fold for row in folds] == [0, 1, 2, 3, 4]
    n_trips = trips.count()
    assert sum(row.n_test for row in folds) == n_trips
    assert all(row.n_train + row.n_test == n_trips for row in folds)
    assert all(row.accuracy > 0.9 for row in folds)


def test_validation_returns_no_rows_for_single_fold_or_file(spark):
    trips = df_from_rows(spark, make_clean_trips(1))
    assert validation.cross_validate(trips).count() == 0
    assert validation.run_monthly_backtest(trips).count() == 0


def test_backtest_detects_month_with_fare_increase(spark):
    trips = make_clean_trips(601)
    for trip in trips[2::3]:
        trip["fare_amount"] += 20
    stable_month, high_fare_month = validation.run_monthly_backtest(
        df_from_rows(spark, trips), FAST_TREES
    ).collect()
    assert stable_month[:4] == (MONTHLY_FILES[1], MONTHLY_FILES[0], 201, 200)
    assert high_fare_month[:4] == (MONTHLY_FILES[2], MONTHLY_FILES[1], 200, 200)
    mean = statistics.fmean(trip["fare_amount"] for trip in trips[0::3])
    baseline = statistics.fmean(abs(trip["fare_amount"] - mean) for trip in trips[1::3])
    assert stable_month.baseline_mae == pytest.approx(baseline)
    assert stable_month.mae < baseline / 4
    assert high_fare_month.mae == pytest.approx(20, abs=1)


def test_permutation_importance_identifies_distance_as_only_predictor(spark):
    trips = make_clean_trips(600)
    rows = validation.permutation_importance(
        df_from_rows(spark, trips), FAST_TREES
    ).collect()
    first, *others = sorted(rows, key=lambda row: row.importance_rank)
    assert {row.feature for row in rows} == set(FEATURES)
    assert (first.feature, first.n_test) == ("trip_distance", sum(map(is_test, trips)))
    assert first.shuffled_mae > 5 * first.base_mae
    assert all(
        row.shuffled_mae == pytest.approx(row.base_mae, rel=0.3) for row in others
    )
    assert others == sorted(others, key=lambda row: (-row.shuffled_mae, row.feature))


def test_overcharged_trips_are_flagged_as_suspect(spark):
    trips = make_clean_trips(401)
    overcharged = trips[10:13]
    for i, trip in enumerate(overcharged):
        trip.update(trip_distance=1.0 + i, fare_amount=150.0)
    shallow_config = GBTConfig(n_trees=1, depth=2)
    rows = validation.flag_suspect_fares(
        df_from_rows(spark, trips), 0.005, shallow_config
    ).collect()
    assert sorted(row.trip_id for row in rows) == [trip["trip_id"] for trip in trips]
    assert {row.trip_id for row in rows if row.suspect} == {
        trip["trip_id"] for trip in overcharged
    }
