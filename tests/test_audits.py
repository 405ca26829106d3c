from datetime import date, datetime

import numpy as np
import pytest

from fareloom.operators import audits
from fareloom.operators.stability import SMOOTHING, build_stability_report
from tests.compare import assert_same_rows, to_tuples
from tests.samples import NAN, df_from_rows, df_from_columns, make_clean_trips


def test_reissue_changes_match_duplicate_rows_one_to_one(spark):
    stored_df = df_from_columns(
        spark,
        trip_id=[1, 2, 3, 4, 5],
        source_file=["jan", "feb", "feb", "feb", "feb"],
        fare_amount=[9.0, 9.0, 9.0, NAN, 20.0],
    )
    incoming_df = df_from_columns(
        spark,
        trip_id=[5, 6, 7, 8, 9],
        source_file=["feb", "feb", "feb", "feb", "mar"],
        fare_amount=[9.0, NAN, None, 25.0, 9.0],
    )
    expected = [("feb", 2, 2, 2, -4.0), ("mar", 0, 0, 1, 9.0)]
    assert_same_rows(audits.compute_reissue_changes(stored_df, incoming_df), expected)


def test_each_reversal_cancels_one_charge_of_the_same_amount(spark):
    base_trip = make_clean_trips(1)[0] | {"pickup_ts": datetime(2025, 3, 31, 23, 59)}
    fares = [10.0, 10.0, 10.0, -10.0, -10.0, -7.0, 0.0, NAN, None]
    trips = df_from_rows(spark, [base_trip | {"fare_amount": fare} for fare in fares])
    assert to_tuples(audits.summarize_reversed_fares(trips)) == [
        (date(2025, 3, 1), 3, 3, 2, 20.0)
    ]


def test_reversed_fares_exclude_charges_dropped_by_cleaning(spark):
    base_trip = make_clean_trips(1)[0] | {
        "pickup_ts": datetime(2025, 3, 1),
        "passenger_count": None,
    }
    trips = df_from_rows(
        spark, [base_trip | {"fare_amount": fare} for fare in (10.0, -10.0)]
    )
    assert to_tuples(audits.summarize_reversed_fares(trips)) == [
        (date(2025, 3, 1), 0, 1, 0, 0.0)
    ]


def test_population_stability_index_matches_reference_formula(spark):
    fares_by_file = {
        "same": list(range(100)),
        "dearer": list(range(30, 230, 2)),
        "cheap": [-5] * 3,
    }
    names, fares = zip(
        *[(name, fare) for name, values in fares_by_file.items() for fare in values]
    )
    incoming_df = df_from_columns(spark, source_file=names, fare=fares)
    report = build_stability_report(
        df_from_columns(spark, fare=fares_by_file["same"]),
        incoming_df,
        ["fare"],
        bins=4,
    )
    rows = to_tuples(report)
    assert len(rows) == len(fares_by_file)
    for name, n_trips, _, psi, status in rows:
        counts = (
            np.bincount(np.digitize(fares_by_file[name], [25, 50, 75]), minlength=4)
            + SMOOTHING
        )
        proportions = counts / counts.sum()
        assert n_trips == len(fares_by_file[name])
        assert psi == pytest.approx(
            ((proportions - 0.25) * np.log(proportions / 0.25)).sum()
        )
        assert status == ("stable" if name == "same" else "changed")
