"""Test approximate quantiles and distinct counts against exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from fareloom.config import FEATURES
from fareloom.operators.quantiles import (
    RESOLUTION,
    compute_distribution,
    compute_quantiles,
)
from fareloom.queries import statistics
from fareloom.queries.sql import CLEAN_SQL
from tests.compare import run_sql, to_tuples
from tests.samples import NAN, df_from_columns

DATA_FIXTURES = ["medium_data", "odd_data", "empty_data"]


def assert_near_rank(value, sorted_values, probability, resolution=RESOLUTION):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = len(sorted_values) / resolution + 1
    assert min_rank <= max_rank, f"{value} does not occur"
    assert (
        min_rank - tolerance <= probability * len(sorted_values) <= max_rank + tolerance
    )


def test_sketch_compression_bounds_size_and_rank_error(spark):
    rng = random.Random(3)
    values = [1e9 + rng.expovariate(1) for _ in range(6000)] + [1e9 + 0.5] * 3000
    df = df_from_columns(spark, group=[1] * 9002, x=[*values, NAN, None])
    sketch_df = compute_distribution(df, "group", "x", resolution=50, lanes=(16, 2))
    assert sketch_df.count() <= 4 * 50
    probabilities = [step / 20 for step in range(21)]
    ((_, n_values, quantiles),) = to_tuples(
        compute_quantiles(sketch_df, "group", probabilities)
    )
    assert n_values == len(values)
    for probability, value in zip(probabilities, quantiles):
        assert_near_rank(value, sorted(values), probability, resolution=50)


def test_sketch_is_independent_of_shuffle_partition_count(spark, configure):
    df = spark.range(30_000).selectExpr("1 AS group", "sqrt(id) AS x")
    sketches = []
    for n_partitions in (4, 400):
        configure("spark.sql.shuffle.partitions", n_partitions)
        sketches.append(
            sorted(to_tuples(compute_distribution(df, "group", "x", resolution=2)))
        )
    assert sketches[0] == sketches[1]
    assert len(sketches[0]) <= 64 * 4


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_fare_quantiles_per_zone_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = f"SELECT pulocationid, list_sort(list(fare_amount)) FROM ({CLEAN_SQL}) GROUP BY 1"
    fares_by_zone = dict(to_tuples(run_sql(query, data_dir)))
    rows = to_tuples(statistics.approx_fare_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (zone, len(fares)) for zone, fares in fares_by_zone.items()
    )
    for zone, _, *quantiles in rows:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert_near_rank(value, fares_by_zone[zone], probability)


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_feature_bin_edges_are_evenly_spaced_quantiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = run_sql(CLEAN_SQL, data_dir)
    sorted_values = {
        name: sorted(trips[name].to_pylist()) for name in FEATURES if len(trips)
    }
    rows = to_tuples(statistics.approx_feature_bins(spark, data_dir))
    expected = [
        (name, edge_index, len(trips))
        for name in sorted_values
        for edge_index in range(1, 32)
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for name, edge_index, _, value in rows:
        assert_near_rank(value, sorted_values[name], edge_index / 32)


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_distinct_counts_are_within_five_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    trips = run_sql("SELECT * FROM trips", data_dir)
    non_null_values = defaultdict(
        list, {(None, name): [] for name in trips.column_names}
    )
    for trip in trips.to_pylist():
        for name, value in trip.items():
            for scope in (trip["source_file"], None):
                non_null_values[scope, name] += (
                    [] if value is None or value != value else [value]
                )
    rows = to_tuples(statistics.approx_distinct_profile(spark, data_dir))
    assert len(rows) == len(non_null_values)
    for scope, name, n_non_null, estimate in rows:
        exact_count = len(set(non_null_values[scope, name]))
        assert n_non_null == len(non_null_values[scope, name])
        assert estimate == pytest.approx(exact_count, abs=max(2, 0.05 * exact_count))
        assert (estimate == 0) == (n_non_null == 0)
