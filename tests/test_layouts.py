import math

import pyarrow as pa
import pytest

from fareloom.operators.layouts import narrow_to_integers, union_all
from tests.compare import assert_same_rows
from tests.samples import NAN, df_from_columns


def test_union_matches_columns_by_name_widens_types_and_keeps_duplicates(spark):
    old_df = df_from_columns(spark, n=[1, 1], Fee=[NAN, NAN])
    new_df = df_from_columns(spark, extra=pa.array([3], pa.int32()), fee=[2.0], n=[2.5])
    union_df = union_all([old_df, new_df])
    assert union_df.dtypes == [("n", "double"), ("fee", "double"), ("extra", "int")]
    assert_same_rows(union_df, [(1.0, NAN, None), (1.0, NAN, None), (2.5, 2.0, 3)])


def test_union_rejects_mixed_string_and_numeric_types(spark):
    with pytest.raises(ValueError, match="zone cannot be both bigint and string"):
        union_all(
            [df_from_columns(spark, zone=[7]), df_from_columns(spark, Zone=["007"])]
        )


def test_narrowing_to_integers_is_lossless(spark):
    df = df_from_columns(
        spark,
        a=[2.0, NAN, -(2.0**63), 1.5, 2.0**63, 1.0, -math.inf],
        b=[-0.0, None, 2.0**62, 1.0, 1.0, 1e20, 0.25],
    )
    converted_df, rejected_df = narrow_to_integers(df, ["a", "b"])
    assert converted_df.dtypes == [("a", "bigint"), ("b", "bigint")]
    assert_same_rows(converted_df, [(2, 0), (None, None), (-(2**63), 2**62)])
    assert_same_rows(
        rejected_df,
        [
            (1.5, 1.0, "a"),
            (2.0**63, 1.0, "a"),
            (1.0, 1e20, "b"),
            (-math.inf, 0.25, "a,b"),
        ],
    )
