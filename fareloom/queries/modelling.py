"""Train, evaluate and apply the fare regressor and the fare band classifier."""

from pyspark.sql import DataFrame, SparkSession

from fareloom.config import SOURCE_FILE, TRIP_ID
from fareloom.models.classifier import coefficient_report
from fareloom.operators.cleaning import clean
from fareloom.plans import refresh, scoring, training, validation
from fareloom.queries.preparation import clean_trips
from fareloom.sources import files
from fareloom.sources.tables import load_table
from fareloom.workspace import create_scratch_folder


def fare_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 50-tree GBT regressor and predict fares on the test split."""
    return _held_out_predictions(spark, data_dir, training.FARE_50)


def fare_regression_100_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a 100-tree GBT regressor and predict fares on an exact 20% test split."""
    return _held_out_predictions(spark, data_dir, training.FARE_100)


def fare_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the unregularized classifier and predict fare bands on the test split."""
    return _held_out_predictions(spark, data_dir, training.BAND_PLAIN)


def fare_band_l2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the L2-regularized classifier and predict fare bands on a stratified 20% test split."""
    return _held_out_predictions(spark, data_dir, training.BAND_L2)


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all four models on the same split and report all metrics."""
    trips = load_table(spark, data_dir, "trips")
    report = training.compare_models(trips, create_scratch_folder(spark, "comparison"))
    return report.select("model", *report.drop("library", "model").columns)


def study_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test trip's actual fare and band with both models' saved predictions."""
    trips = load_table(spark, data_dir, "trips")
    return training.train_and_save_predictions(
        trips, create_scratch_folder(spark, "predictions")
    )


def fare_model_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current and retrained regressors on held-out incoming trips and select one."""
    stored = load_table(spark, data_dir, "trips")
    incoming = load_table(spark, data_dir, "trips_incoming")
    return refresh.refresh_regressor(
        stored, incoming, create_scratch_folder(spark, "refresh")
    )


def score_incoming_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save models on stored trips, then predict fares and bands for incoming trips."""
    scratch_dir = create_scratch_folder(spark, "scoring")
    model_dir = files.join_path(scratch_dir, "models")
    output_dir = files.join_path(scratch_dir, "scored")
    scoring.fit_and_save(load_table(spark, data_dir, "trips"), model_dir)
    scored = scoring.score_delivery(
        load_table(spark, data_dir, "trips_incoming"), model_dir, output_dir
    )
    return scored.select(TRIP_ID, "scored", "predicted_fare", "predicted_band")


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test error after each of 100 trees to help choose the ensemble size."""
    return validation.compute_learning_curve(clean_trips(spark, data_dir))


def band_classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularized classifier to convergence on all clean trips and report coefficients."""
    return coefficient_report(clean(load_table(spark, data_dir, "trips")))


def band_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation to assess the stability of the classifier's metrics."""
    return validation.cross_validate(clean_trips(spark, data_dir))


def fare_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation MAE for each tree count and depth, and test MAE for the best model."""
    return validation.tune_regressor(clean_trips(spark, data_dir))


def monthly_fare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the regressor by training on each month and evaluating on the next."""
    return validation.run_monthly_backtest(
        clean(load_table(spark, data_dir, "trips"), keep=[SOURCE_FILE])
    )


def fare_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation feature importance for the fare regressor."""
    return validation.permutation_importance(clean_trips(spark, data_dir))


def suspect_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold fare predictions for all clean trips, flagging the largest errors."""
    return validation.flag_suspect_fares(clean_trips(spark, data_dir))


def _held_out_predictions(
    spark: SparkSession, data_dir: str, experiment: training.Experiment
) -> DataFrame:
    trips = load_table(spark, data_dir, "trips")
    output_dir = create_scratch_folder(spark, experiment.task)
    return training.train_and_report(trips, experiment, output_dir).predictions
