import statistics

import pytest

from fareloom.operators.file_stats import compute_cumulative_stats
from fareloom.operators.spread import compute_correlations, sample_stddev
from fareloom.operators.zone_stats import borough_summary
from tests.compare import assert_same_rows, to_tuples
from tests.samples import (
    MONTHLY_FILES,
    NAN,
    df_from_rows,
    df_from_columns,
    make_clean_trips,
)

LARGE_OFFSET = 1e9


def offset_trip_distances(trips):
    return [
        trip | {"trip_distance": trip["trip_distance"] + LARGE_OFFSET} for trip in trips
    ]


def test_stddev_of_constant_values_is_exactly_zero(spark):
    df = df_from_columns(spark, x=[0.1] * 1003).repartition(7)
    assert to_tuples(df.agg(sample_stddev("x"))) == [(0.0,)]
    assert to_tuples(df.limit(1).agg(sample_stddev("x"))) == [(None,)]


def test_pooled_stddev_is_numerically_stable_with_large_offset(spark):
    trips = offset_trip_distances(make_clean_trips(200))
    zones = df_from_columns(spark, locationid=[1, 2, 3, 4, 5], borough=["North"] * 5)
    actual = borough_summary(df_from_rows(spark, trips), zones).first().distance_stddev
    assert actual == pytest.approx(
        statistics.stdev(trip["trip_distance"] for trip in trips)
    )


def test_cumulative_stddev_handles_all_nan_and_large_offset_files(spark):
    nan_trips = [
        trip | {"trip_distance": NAN} for trip in make_clean_trips(3, MONTHLY_FILES[:1])
    ]
    base_trips = make_clean_trips(20, MONTHLY_FILES[1:2])
    offset_trips = offset_trip_distances(make_clean_trips(20, MONTHLY_FILES[2:]))
    actual = compute_cumulative_stats(
        df_from_rows(spark, offset_trips + nan_trips + base_trips)
    )
    stddevs = [
        statistics.stdev(t["trip_distance"] for t in trips)
        for trips in (base_trips, base_trips + offset_trips)
    ]
    expected = [(1, None), (2, stddevs[0]), (3, stddevs[1])]
    assert_same_rows(actual.select("n_files", "distance_stddev"), expected)


def test_correlation_is_shift_invariant_and_null_for_constant_column(spark):
    x, y = [1.0, 2.0, 4.0, 8.0], [3.0, 1.0, 4.0, 9.0]
    df = df_from_columns(
        spark, x=[value + LARGE_OFFSET for value in x], y=y, fixed=[0.1] * 4
    )
    expected = [("x", "y", 4, statistics.correlation(x, y))]
    expected += [("x", "fixed", 4, None), ("y", "fixed", 4, None)]
    assert_same_rows(compute_correlations(df, df.columns), expected, tolerance=1e-6)
