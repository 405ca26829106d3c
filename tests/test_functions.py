from datetime import datetime

import pytest
from pyspark.sql.functions import col

from fareloom.functions.columns import column, column_type, require_columns
from fareloom.functions.fares import classify_fare, fare_formula
from fareloom.functions.hashing import fingerprint
from fareloom.functions.patterns import column_matches, name_matches
from fareloom.functions.times import hour_start, month_label
from tests.compare import to_tuples
from tests.samples import NAN, df_from_columns


def values(df, expression):
    return [value for (value,) in to_tuples(df.select(expression))]


def test_adjusted_fare_is_null_for_missing_inputs_or_zero_divisor(spark):
    trips = df_from_columns(
        spark,
        fare_amount=[14.0, -20.0, NAN, 10.0, 10.0, 10.0, 2.0],
        tip_amount=[2.0, 0.0, 1.0, None, 1.0, 1.0, 0.0],
        passenger_count=[1, 1, 1, 1, None, -1, 2**63 - 1],
    )
    assert values(trips, fare_formula()) == [
        12.0,
        -15.0,
        None,
        None,
        None,
        None,
        3 / 2**63,
    ]


def test_fare_on_boundary_belongs_to_higher_band(spark):
    fares = df_from_columns(
        spark, fare_amount=[-3.0, 14.99, 15.0, 39.99, 40.0, float("inf"), NAN, None]
    )
    assert values(fares, classify_fare()) == [0, 0, 1, 1, 2, 2, None, None]
    assert values(fares, classify_fare(cuts=[0])) == [0, 1, 1, 1, 1, 1, None, None]


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("yellow*.parquet", ["yellow.parquet", "yellow_1.parquet", "yellow\n.parquet"]),
        ("yellow_?.parquet", ["yellow_1.parquet"]),
        ("[a]%", ["[a]%"]),
        ("a\\*", ["a\\b"]),
    ],
)
def test_glob_patterns_match_file_names_and_column_values_consistently(
    spark, pattern, expected
):
    names = ["yellow.parquet", "yellow_1.parquet", "yellow\n.parquet", "Yellow.parquet"]
    names += [
        "yellow/1.parquet",
        "yellow.parquet.tmp",
        "yellow.parquet\n",
        "yellowxparquet",
    ]
    names += ["[a]%", "a%", "a\\b"]
    matched_df = df_from_columns(spark, name=names).filter(
        column_matches("name", pattern)
    )
    assert values(matched_df, "name") == expected
    assert [name for name in names if name_matches(name, pattern)] == expected


def test_timestamp_in_dst_gap_preserves_wall_clock_time(spark):
    df = df_from_columns(
        spark, text=["2025-03-09 02:59:59.999999", "1969-12-31 23:30:00", None]
    )
    timestamp = col("text").cast("timestamp_ntz")
    expected_hours = [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23), None]
    assert values(df, hour_start(timestamp)) == expected_hours
    assert values(df, month_label(timestamp)) == ["2025-03", "1969-12", None]


def test_fingerprint_distinguishes_null_nan_and_column_position(spark):
    df = df_from_columns(
        spark, a=[1.0, None, NAN, 0.0, -0.0], b=[None, 1.0, 1.0, 1.0, 1.0]
    )
    *other_hashes, zero_hash, negative_zero_hash = to_tuples(
        df.select(*fingerprint(["a", "b"]))
    )
    assert len({*other_hashes, zero_hash}) == 4
    assert zero_hash == negative_zero_hash


def test_column_resolution_ignores_case_and_handles_special_characters(spark):
    df = df_from_columns(spark, **{"PULocationID": [4], "a.`b": [2.5]})
    assert column_type(df, "pulocationid").simpleString() == "bigint"
    assert values(df, column("a.`b")) == [2.5]
    with pytest.raises(ValueError, match="absent: fare, tip"):
        require_columns(df, ["fare", "pulocationid", "tip"])
