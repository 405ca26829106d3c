import pytest
from pyspark.errors import NumberFormatException, SparkRuntimeException

from fareloom.operators import cleaning, lookup
from fareloom.operators.means import compute_group_mean, compute_mean_state, merge_means
from fareloom.operators.profile import non_null_counts
from fareloom.operators.spread import sample_stddev
from tests.compare import assert_same_rows, to_tuples
from tests.samples import NAN, df_from_columns


@pytest.fixture(scope="module")
def trips(spark):
    """Return eleven trips, each covering one edge case, with the source data's column names."""
    return df_from_columns(
        spark,
        trip_id=list(range(1, 12)),
        trip_distance=[1.0, 3.0, 9.0, 11.0, 2.0, 2.0, 0.0, 4.0, 5.0, NAN, 6.0],
        passenger_count=[1, 2, 2, 1, None, 0, 1, 1, -1, 3, 3],
        PULocationID=[1, 2, 2, 99, 1, 3, 1, 1, 1, 2, None],
        DOLocationID=[2, 1, 3, 1, 1, 1, 1, 1, 1, 1, 1],
        payment_type=[1, 1, 2, 1, 0, 1, 1, 4, 1, 1, 1],
        fare_amount=[14.99, 15.0, 39.99, 40.0, 10.0, 8.0, 5.0, -20.0, 12.0, 20.0, 30.0],
        tip_amount=[1.01, 3.0, 0.01, None, 0.0, 2.0, 1.0, 0.0, 0.0, 4.0, 2.0],
    )


@pytest.fixture(scope="module")
def zones(spark):
    return df_from_columns(
        spark, LocationID=["1", "2", "3", "3", None], borough=list("ABCDE")
    )


def ids(df):
    return sorted(trip_id for (trip_id,) in to_tuples(df.select("trip_id")))


def test_each_cleaning_rule_drops_only_its_violations(trips):
    assert ids(cleaning.drop_missing(trips)) == [1, 2, 3, 4, 6, 7, 8, 9]
    assert ids(cleaning.keep_positive(trips)) == [1, 2, 3, 4, 11]


def test_cleaning_ignores_tip_and_is_idempotent(trips):
    cleaned_df = cleaning.clean(trips, keep=["trip_id"])
    assert ids(cleaned_df) == [1, 2, 3, 4]
    assert_same_rows(cleaning.clean(cleaned_df, keep=["trip_id"]), cleaned_df)


def test_invalid_trips_are_rejected_with_reasons(trips):
    assert dict(
        to_tuples(cleaning.get_rejected_trips(trips).select("trip_id", "reasons"))
    ) == {
        5: "missing:passenger_count",
        6: "not_positive:passenger_count",
        7: "not_positive:trip_distance",
        8: "not_positive:fare_amount",
        9: "not_positive:passenger_count",
        10: "missing:trip_distance",
        11: "missing:pulocationid",
    }


def test_cleaning_error_names_missing_column(trips):
    with pytest.raises(ValueError, match="payment_type"):
        cleaning.clean(trips.drop("payment_type"))


def test_counts_and_stddev_treat_nan_as_missing(trips):
    counts = dict(to_tuples(non_null_counts(trips).select("column_name", "n_non_null")))
    incomplete_columns = {
        "trip_distance",
        "passenger_count",
        "PULocationID",
        "tip_amount",
    }
    assert counts == {
        name: 10 if name in incomplete_columns else 11 for name in trips.columns
    }
    assert trips.agg(sample_stddev("trip_distance")).first()[0] == pytest.approx(
        3.529243
    )


def test_null_keys_form_a_group_unless_dropped(trips):
    non_null_groups = [(-1, 12.0), (0, 8.0), (1, 9.9975), (2, 27.495), (3, 25.0)]
    columns = ["passenger_count", "mean_fare_amount"]
    assert_same_rows(
        compute_group_mean(trips).select(columns), [*non_null_groups, (None, 10.0)]
    )
    assert_same_rows(
        compute_group_mean(trips, drop_null_keys=True).select(columns), non_null_groups
    )


@pytest.mark.parametrize("chunk", ["trip_id", "payment_type", "trip_distance"])
def test_merged_means_are_independent_of_chunking(trips, chunk):
    merged_df = merge_means(
        compute_mean_state(trips, [chunk, "passenger_count"]), ["passenger_count"]
    )
    assert_same_rows(merged_df.drop("n_parts", "fare_sum"), compute_group_mean(trips))


def test_join_drops_unmatched_trips_and_fans_out_on_duplicate_keys(trips, zones):
    joined_df = lookup.join_lookup(trips, zones)
    assert ids(joined_df) == [1, 2, 3, 5, 6, 6, 7, 8, 9, 10]
    assert dict(joined_df.dtypes)["locationid"] == "bigint"
    assert to_tuples(lookup.join_count(trips, zones)) == [(10,)]


def test_match_count_returns_one_row_per_trip(trips, zones):
    match_counts = dict(
        to_tuples(lookup.with_match_count(trips, zones).select("trip_id", "n_matches"))
    )
    assert match_counts == dict.fromkeys(range(1, 12), 1) | {4: 0, 6: 2, 11: 0}


def test_join_raises_on_malformed_lookup_key(spark, trips):
    with pytest.raises(NumberFormatException):
        lookup.join_lookup(
            trips, df_from_columns(spark, LocationID=["1", "one"])
        ).collect()


@pytest.mark.parametrize("limit", [1, 1000])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(
    spark, trips, monkeypatch, limit
):
    monkeypatch.setattr(lookup, "MAX_LISTED_KEYS", limit)
    assert ids(
        lookup.filter_by_keys(trips, df_from_columns(spark, payment_type=[0, 2, 7]))
    ) == [3, 5]


def test_join_accepts_integral_lookup_keys_and_rejects_fractional_keys(spark, trips):
    assert to_tuples(
        lookup.join_count(trips, df_from_columns(spark, locationid=[2.0, None]))
    ) == [(3,)]
    with pytest.raises(SparkRuntimeException, match="2.5"):
        lookup.join_count(
            trips, df_from_columns(spark, locationid=[2.0, 2.5])
        ).collect()
