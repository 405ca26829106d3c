"""Test reports on small synthetic datasets against hand-calculated expected values."""

import hashlib
from datetime import datetime

import pytest

from fareloom.models.features import assemble
from fareloom.models.route_means import predict_by_route_mean
from fareloom.operators import audits, cleaning, layouts, lookup, metrics, zone_stats
from fareloom.plans import splitting
from tests.compare import assert_same_rows, to_tuples
from tests.samples import NAN, df_from_columns


@pytest.fixture(scope="module")
def trips(spark):
    return df_from_columns(
        spark,
        trip_id=[1, 2, 3, 4, 5],
        trip_distance=[1.0, 3.0, 8.0, 2.0, 4.0],
        passenger_count=[1, 2, 1, 1, 1],
        pulocationid=[1, 1, 1, 2, 9],
        dolocationid=[2, 2, 1, 1, 1],
        payment_type=[1, 1, 1, 2, 1],
        fare_amount=[10.0, 14.0, 45.0, 20.0, 11.0],
        tip_amount=[2.0, 0.0, None, 0.0, 1.0],
    )


@pytest.fixture(scope="module")
def zones(spark):
    """Return a lookup where zone 2 maps to two boroughs, zone 3 has no trips, and zone 9 is missing."""
    return df_from_columns(
        spark, locationid=[1, 2, 2, 3, None], borough=["N", "N", "S", "S", "X"]
    )


@pytest.fixture(scope="module")
def faulty(spark):
    return df_from_columns(
        spark,
        source_file=["jan", "jan", "jan", "jan", "feb"],
        trip_distance=[1.0, 0.0, 2.0, 3.0, NAN],
        passenger_count=[1, 1, 1, 1, None],
        pulocationid=[1, 1, None, 1, 1],
        dolocationid=[2, 2, 2, 2, 2],
        payment_type=[1, 1, 1, 1, 0],
        fare_amount=[10.0, 20.0, 7.0, 12.0, 30.0],
        tip_amount=[1.0, 1.0, 1.0, NAN, 1.0],
    )


def test_diff_lookup_versions(spark, trips, zones):
    new_zones = df_from_columns(
        spark, locationid=[1, 2, 9, 9], borough=["N", "S", "E", "E"]
    )
    expected = [
        (2, 2, 1, 1, -1, "changed"),
        (3, 1, 0, 0, 0, "removed"),
        (9, 0, 2, 1, 2, "added"),
    ]
    assert_same_rows(lookup.diff_lookup_versions(trips, zones, new_zones), expected)


def test_summarize_missing_patterns(faulty):
    expected = [
        ("", 2, 1, 15.0),
        ("pulocationid", 1, 0, 7.0),
        ("tip_amount", 1, 1, 12.0),
        ("trip_distance,passenger_count", 1, 0, 30.0),
    ]
    assert_same_rows(cleaning.summarize_missing_patterns(faulty), expected)


def test_leakage_report(spark):
    split_df = df_from_columns(
        spark,
        split=["train", "train", "test", "test", "test", "test", "test"],
        zone=[1, None, 1, 1, 1, 5, 5],
        fare=[9, 5, 9, 9, 8, None, None],
    )
    report = splitting.build_leakage_report(
        split_df, {"record": ["zone", "fare"], "zone": ["zone"]}
    )
    assert_same_rows(report, [("record", 5, 2, 0.4), ("zone", 5, 3, 0.6)])


def test_audit_files(spark):
    january = datetime(2025, 1, 31, 23, 59)
    february = datetime(2025, 2, 1)
    raw_df = df_from_columns(
        spark,
        trip_id=[1, 2, 3, 4, 5],
        source_file=["y_2025-01", "y_2025-01", "y_2025-01", "y_2025-02", "y_2025-02"],
        pickup_ts=[str(january), str(january), None, str(january), str(february)],
    ).selectExpr("trip_id", "source_file", "cast(pickup_ts AS timestamp_ntz)")
    expected = [
        ("y_2025-01", 3, 1, 0, 1, january, january),
        ("y_2025-02", 2, 0, 1, 1, january, february),
    ]
    assert_same_rows(audits.audit_files(raw_df), expected)


def test_schema_drift_report(spark):
    old_df = df_from_columns(spark, Seats=[1.5, NAN])
    new_df = df_from_columns(spark, seats=[1], fee=[2.0])
    expected = [
        ("old", "seats", "double", "double", "same", 2, 1),
        ("old", "fee", None, "double", "absent", 2, 0),
        ("new", "seats", "bigint", "double", "widened", 1, 1),
        ("new", "fee", "double", "double", "same", 1, 1),
    ]
    assert_same_rows(
        layouts.build_schema_drift_report({"old": old_df, "new": new_df}), expected
    )


def test_join_coverage(trips, zones):
    expected = [
        (1, 3, 1, 3, "matched"),
        (2, 1, 2, 2, "multiplied"),
        (3, 0, 1, 0, "unused"),
        (9, 1, 0, 0, "unmatched"),
    ]
    assert_same_rows(lookup.compute_join_coverage(trips, zones), expected)


def test_borough_flows(trips, zones):
    expected = [
        ("N", "N", 4, 22.25, 3.5),
        ("N", "S", 2, 12.0, 2.0),
        ("S", "N", 1, 20.0, 2.0),
    ]
    assert_same_rows(zone_stats.borough_flows(trips, zones), expected)


def test_fare_band_distribution(trips, zones):
    expected = [
        ("N", 1, 0, 2, 2 / 3),
        ("N", 1, 2, 1, 1 / 3),
        ("N", 2, 1, 1, 1),
        ("S", 2, 1, 1, 1),
    ]
    assert_same_rows(zone_stats.fare_band_distribution(trips, zones), expected)


def test_route_stats(trips):
    expected = [
        (1, 2, 2, 12.0, 2**0.5, 8.0),
        (1, 1, 1, 45.0, None, None),
        (2, 1, 1, 20.0, None, 15.0),
        (9, 1, 1, 11.0, None, 9.0),
    ]
    assert_same_rows(zone_stats.route_stats(trips), expected)


def test_predict_by_route_mean(spark, trips):
    test_df = df_from_columns(spark, pulocationid=[1, 1, 7], dolocationid=[2, 7, 1])
    expected = [
        (1, 2, 12.0, "route", 2),
        (1, 7, 23.0, "zone", 3),
        (7, 1, 20.0, "all", 5),
    ]
    assert_same_rows(predict_by_route_mean(trips, test_df), expected)


def test_confusion_matrix(spark):
    cells = to_tuples(
        metrics.confusion_matrix(
            df_from_columns(spark, label=[0, 0, 1], prediction=[0, 1, 1])
        )
    )
    nonzero_cells = [(0, 0, 1, 0.5, 1.0), (0, 1, 1, 0.5, 0.5), (1, 1, 1, 1.0, 0.5)]
    zero_cells = [
        (*cell, 0, 0.0, 0.0)
        for cell in ((0, 2), (1, 0), (1, 2), (2, 0), (2, 1), (2, 2))
    ]
    assert_same_rows(cells, nonzero_cells + zero_cells)


def test_largest_errors(spark):
    predictions_df = df_from_columns(
        spark,
        zone=[1, 1, 1, None],
        trip_id=[3, 2, 1, 4],
        label=[10.0, 10.0, 10.0, 5.0],
        prediction=[1.0, 13.0, 7.0, 5.0],
    )
    largest_errors_df = metrics.get_largest_errors(predictions_df, ["zone"], 2).select(
        "trip_id", "abs_error", "error_rank"
    )
    assert_same_rows(largest_errors_df, [(3, 9.0, 1), (1, 3.0, 2), (4, 0.0, 1)])


def test_compare_splits(spark):
    """Three of the ten trip IDs have low hashes, and the five lowest hashes are in the lowest fare band."""
    ids_by_hash = sorted(
        range(100),
        key=lambda trip_id: hashlib.md5(f"42:{trip_id}".encode()).hexdigest(),
    )
    fares = [1.0, 2.0, 3.0, 4.0, 5.0, 41.0, 42.0, 43.0, 44.0, 45.0]
    trips_df = df_from_columns(
        spark, trip_id=ids_by_hash[:3] + ids_by_hash[-7:], fare_amount=fares
    )
    expected = [
        ("random", "test", 0, 3, 1.0, 2.0),
        ("random", "train", 0, 2, 2 / 7, 4.5),
        ("random", "train", 2, 5, 5 / 7, 43.0),
        ("exact", "test", 0, 2, 1.0, 1.5),
        ("exact", "train", 0, 3, 3 / 8, 4.0),
        ("exact", "train", 2, 5, 5 / 8, 43.0),
        ("stratified", "test", 0, 1, 0.5, 1.0),
        ("stratified", "test", 2, 1, 0.5, 41.0),
        ("stratified", "train", 0, 4, 0.5, 3.5),
        ("stratified", "train", 2, 4, 0.5, 43.5),
    ]
    assert_same_rows(splitting.compare_splits(trips_df), expected)


def test_cleaning_funnel(faulty):
    assert_same_rows(
        cleaning.compute_cleaning_funnel(faulty),
        [("jan", 4, 3, 3, 2, 0.5), ("feb", 1, 0, 0, 0, 0.0)],
    )


def test_assemble(faulty):
    vectors = sorted(
        vector for (vector,) in to_tuples(assemble(faulty).select("features"))
    )
    assert vectors == [[0, 1, 1, 2, 1], [1, 1, 1, 2, 1], [3, 1, 1, 2, 1]]
