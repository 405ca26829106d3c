import statistics

import pytest

from fareloom.plans import quarantine, workload
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.tables import load_table, read_table
from tests.compare import read_report, to_tuples
from tests.samples import (
    NAN,
    TRIPS_SCHEMA,
    df_from_rows,
    df_from_columns,
    make_clean_trips,
    write_parquet,
)


def test_workload_reports_results_and_timings_for_all_six_queries(
    spark, tmp_path, lookup_csv
):
    columns = (
        "passenger_count",
        "trip_distance",
        "pulocationid",
        "fare_amount",
        "tip_amount",
    )
    trips = [(1, 2.0, 1, 10.0, 2.0), (1, 4.0, 2, 20.0, NAN), (-1, 9.0, 5, 7.0, 0.0)]
    trips += [(None, NAN, None, NAN, 1.0)]
    trips_path = write_parquet(
        tmp_path / "trips.parquet", [dict(zip(columns, trip)) for trip in trips]
    )

    workload_run = workload.run_workload(
        spark, trips_path, lookup_csv, str(tmp_path / "timings")
    )

    expected_counts = {
        (workload.COUNT_STEP, name, None): 3 * (name in columns)
        for name in TRIPS_SCHEMA.names
    }
    results = to_tuples(workload_run.results())
    assert {row[:3]: row[3] for row in results} == expected_counts | {
        (workload.READ_STEP, None, None): 4,
        (workload.FORMULA_STEP, None, None): 9,
        (workload.STDDEV_STEP, None, None): pytest.approx(statistics.stdev([2, 4, 9])),
        (workload.GROUP_MEAN_STEP, None, 1): 15,
        (workload.GROUP_MEAN_STEP, None, -1): 7,
        (workload.GROUP_MEAN_STEP, None, None): None,
        (workload.JOIN_STEP, None, None): 3,
    }
    report = read_report(tmp_path / "timings")
    assert [row["operation"][0] for row in report] == list("123456")
    reported_timings = {(row["operation"], float(row["duration"])) for row in report}
    assert reported_timings == {(row[0], row[4]) for row in results}


def test_workload_rejects_report_path_overlapping_input(spark, tmp_path, lookup_csv):
    trips_path = write_parquet(tmp_path / "in" / "trips.parquet", make_clean_trips(2))
    with pytest.raises(ValueError, match="overlap"):
        workload.run_workload(spark, trips_path, lookup_csv, str(tmp_path / "in"))


@pytest.mark.parametrize(
    ("names", "runs"), [("abc", {1: 10, 3: 30}), ("a", {1: 30}), ("", {})]
)
def test_scaling_report_benchmarks_increasing_file_counts(spark, tmp_path, names, runs):
    table = MonthlyTable(spark, str(tmp_path))
    table.replace_files(
        df_from_rows(spark, make_clean_trips(30, names) if names else [])
    )
    report = workload.build_scaling_report(
        table, df_from_columns(spark, locationid=[1])
    ).collect()
    assert len(report) == 6 * len(runs)
    assert {row.n_files: row.n_rows for row in report} == runs
    assert all((row.growth_exponent is None) == (len(runs) == 1) for row in report)


def test_every_trip_is_either_cleaned_or_quarantined(spark, odd_data, tmp_path):
    trips_df = load_table(spark, odd_data, "trips")
    output_path = str(tmp_path / "good")
    quarantine_path = str(tmp_path / "bad")
    rejected_df = quarantine.clean_with_quarantine(
        trips_df, output_path, quarantine_path
    )
    valid_df = read_table(spark, output_path)
    assert rejected_df.columns == [*trips_df.columns, "stage", "reasons"]
    all_ids_df = valid_df.select("trip_id").union(rejected_df.select("trip_id"))
    assert sorted(to_tuples(all_ids_df)) == sorted(
        to_tuples(trips_df.select("trip_id"))
    )


def test_every_legacy_trip_is_either_converted_or_quarantined(
    spark, odd_data, tmp_path
):
    trips_df = load_table(spark, odd_data, "trips_legacy")
    output_path = str(tmp_path / "good")
    quarantine_path = str(tmp_path / "bad")
    converted_df = quarantine.conform_legacy(trips_df, output_path, quarantine_path)
    rejected_df = read_table(spark, quarantine_path)
    assert converted_df.columns == trips_df.columns
    assert rejected_df.dtypes == [*trips_df.dtypes, ("offending_columns", "string")]
    assert 0 < rejected_df.count() == trips_df.count() - converted_df.count()
    with pytest.raises(ValueError, match="rate_code"):
        quarantine.conform_legacy(
            trips_df.drop("rate_code"), output_path, quarantine_path
        )
