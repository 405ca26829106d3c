"""The end-to-end fare study, from raw files to reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareloom.config import MODEL_COLUMNS, TIP
from fareloom.functions.columns import require_columns
from fareloom.plans.training import (
    BAND_L2,
    BAND_PLAIN,
    FARE_50,
    FARE_100,
    Experiment,
    compare_models,
)
from fareloom.plans.workload import WorkloadResult, run_workload
from fareloom.sources import files
from fareloom.sources.csv import write_report
from fareloom.sources.tables import read_table, create_report_table


@dataclass(frozen=True)
class Study:
    """The experiments to run, and whether the grouped mean excludes null passenger counts."""

    experiments: tuple[Experiment, ...]
    drop_null_keys: bool


# Random split, 50 trees, no regularization and weighted metrics.
STANDARD_STUDY = Study((FARE_50, BAND_PLAIN), drop_null_keys=False)

# Exact and stratified splits, 100 trees, L2 regularization and macro metrics.
EXACT_STUDY = Study((FARE_100, BAND_L2), drop_null_keys=True)


def run_study(
    spark: SparkSession,
    trips_path: str,
    lookup_path: str,
    reports_dir: str,
    study: Study = STANDARD_STUDY,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Profile Parquet trips, time the six queries, then train and evaluate the study's models.

    Writes the CSV reports ``profile``, ``timings`` and ``models`` to ``reports_dir``, overwriting
    them on a rerun. If ``predictions_dir`` is set, each model's test predictions are saved there.
    Returns the model report.
    """
    profile_path, timings_path, models_path = (
        files.join_path(reports_dir, n) for n in ("profile", "timings", "models")
    )
    for report_path in (profile_path, timings_path, models_path):
        files.require_no_overlap(spark, report_path, trips_path, lookup_path)
    if predictions_dir:
        files.require_no_overlap(
            spark,
            predictions_dir,
            trips_path,
            lookup_path,
            profile_path,
            timings_path,
            models_path,
        )
    raw_trips = read_table(spark, trips_path)
    require_columns(raw_trips, [*MODEL_COLUMNS, TIP])

    workload = run_workload(
        spark, trips_path, lookup_path, timings_path, study.drop_null_keys
    )
    write_report(_build_profile(raw_trips, workload), profile_path)
    return compare_models(raw_trips, models_path, study.experiments, predictions_dir)


def _build_profile(raw_trips: DataFrame, workload: WorkloadResult) -> DataFrame:
    """Build the table profile, reusing the workload's counts to avoid another scan."""
    rows = [
        {
            "position": position,
            "column_name": name,
            "data_type": data_type,
            "n_rows": workload.n_rows,
            "n_non_null": workload.n_non_null[name],
        }
        for position, (name, data_type) in enumerate(raw_trips.dtypes, start=1)
    ]
    schema = "position int, column_name string, data_type string, n_rows bigint, n_non_null bigint"
    return create_report_table(raw_trips.sparkSession, rows, schema)
