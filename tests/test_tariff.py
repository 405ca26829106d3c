import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.models.median_line import fit_lad_line
from fareloom.models.tariff import ABSOLUTE_GAP, RELATIVE_GAP, fit_tariffs
from fareloom.queries.evaluation import monthly_tariff_fit
from fareloom.queries.sql import CLEAN_SQL
from tests.compare import run_sql, to_tuples
from tests.samples import df_from_columns


def mean_absolute_error(points, base_fare, per_mile):
    x, y = np.transpose(points)
    return np.abs(y - (base_fare + per_mile * x)).mean()


def min_mean_absolute_error(points):
    """Return the minimum MAE of any line by brute force.

    At least one optimal line passes through two points, or is horizontal and passes through one.
    """
    unique_points = set(points)
    points_array = np.array(points, dtype=float)
    candidate_lines = [(y, 0.0) for _, y in unique_points]
    for (x1, y1), (x2, y2) in combinations(unique_points, 2):
        if x1 != x2:
            slope = (y2 - y1) / (x2 - x1)
            candidate_lines.append((y1 - slope * x1, slope))
    return min(mean_absolute_error(points_array, *line) for line in candidate_lines)


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(1, 90)), min_size=1, max_size=12)
)
def test_fit_lad_line_minimizes_mae(points):
    x, y = np.transpose(points).astype(float)
    base_fare, per_mile, mae = fit_lad_line(x, y, np.ones(len(points)))
    assert mae == pytest.approx(
        mean_absolute_error(points, base_fare, per_mile), abs=1e-9
    )
    assert mae == pytest.approx(min_mean_absolute_error(points), abs=1e-9)


def make_edge_case_datasets():
    rng = random.Random(4)
    distances = [rng.uniform(0.1, 20) for _ in range(100)]
    noisy_points = [(x, 3 + 2.5 * x + rng.gauss(0, 1)) for x in distances]
    return {
        "outliers": [*noisy_points, (600.0, 7.5), (0.2, 480.0)],
        "one ride in a third": [*noisy_points, *[(2.0, 30.0)] * 50],
        "perfect": [(x, 3 + 2.5 * x) for x in distances],
        "two tariffs": [(x, rng.choice([3 + 2 * x, 70 - x])) for x in distances],
        "unrelated": [(x, rng.paretovariate(1)) for x in distances],
        "far from zero": [(1e6 + x, 1e6 + y) for x, y in noisy_points],
        "one distance": [(0.3, y) for _, y in noisy_points],
        "one fare": [(x, 0.1) for x in distances],
        "one trip": [(1.5, 9.0)],
        "two trips": [(1.5, 9.0), (1.5001, 90.0)],
    }


def test_fit_tariffs_minimizes_mae_per_source_file(spark):
    points_by_file = make_edge_case_datasets()
    names, distances, fares = zip(
        *[(name, x, y) for name, points in points_by_file.items() for x, y in points]
    )
    trips_df = df_from_columns(
        spark, source_file=names, trip_distance=distances, fare_amount=fares
    )
    fits = {name: fit for name, *fit in to_tuples(fit_tariffs(trips_df))}
    assert fits.keys() == points_by_file.keys()
    for name, (n_trips, base_fare, per_mile, mae) in fits.items():
        min_mae = min_mean_absolute_error(points_by_file[name])
        assert n_trips == len(points_by_file[name])
        assert mae == pytest.approx(
            mean_absolute_error(points_by_file[name], base_fare, per_mile), abs=1e-9
        ), name
        assert mae <= min_mae + max(RELATIVE_GAP * min_mae, ABSOLUTE_GAP), name
    assert fits["one distance"][2] == fits["one trip"][2] == 0


def test_infinite_values_are_counted_but_not_fitted(spark):
    trips_df = df_from_columns(
        spark,
        source_file=["a", "a", "b"],
        trip_distance=[1.0, math.inf, 1.0],
        fare_amount=[9.0, 9.0, math.inf],
    )
    expected = [("a", 2, 9.0, 0.0, 0.0), ("b", 1, None, None, None)]
    assert sorted(to_tuples(fit_tariffs(trips_df))) == expected


@pytest.mark.parametrize("data", ["medium_data", "empty_data"])
def test_binned_fit_matches_full_data_fit_mae(spark, request, data):
    data_dir = request.getfixturevalue(data)
    points_expr = "list([trip_distance, fare_amount])"
    query = f"SELECT source_file, {points_expr} FROM ({CLEAN_SQL}) GROUP BY 1"
    points_by_file = dict(to_tuples(run_sql(query, data_dir)))
    fits = to_tuples(monthly_tariff_fit(spark, data_dir))
    assert len(fits) == len(points_by_file)
    for name, n_trips, base_fare, per_mile, mae in fits:
        *_, min_mae = fit_lad_line(
            *np.transpose(points_by_file[name]), np.ones(n_trips)
        )
        assert mae == pytest.approx(
            mean_absolute_error(points_by_file[name], base_fare, per_mile)
        )
        assert mae == pytest.approx(min_mae, rel=RELATIVE_GAP)
