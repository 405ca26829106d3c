import hashlib
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from fareloom.operators import splits
from fareloom.operators.cleaning import clean
from fareloom.operators.keys import with_duplicate_index, with_trip_id
from fareloom.plans.splitting import save_split
from fareloom.queries.splits import split_keyless
from fareloom.sources.tables import load_table
from tests.compare import assert_same_rows, read_report, to_tuples
from tests.samples import NAN, df_from_columns


@pytest.fixture(scope="module")
def rows(spark):
    return df_from_columns(
        spark, trip_id=list(range(-50, 451)), fare_class=[0] * 400 + [1] * 100 + [2]
    )


def assert_test_fraction_near_one_fifth(split_labels: list[str]):
    assert abs(split_labels.count("test") - len(split_labels) / 5) <= 2.5 * math.sqrt(
        len(split_labels)
    )


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(0, 9), st.integers(1, 10**13), min_size=1))
def test_quotas_sum_to_total_and_are_proportional_to_class_sizes(sizes):
    n = sum(sizes.values())
    quotas = splits.allocate_quotas(sizes, 0.2)
    total = (n + 4) // 5
    assert sum(quotas.values()) == total
    assert all(
        abs(quotas[label] * n - total * size) < n for label, size in sizes.items()
    )


def test_equal_remainders_favour_lowest_class_label():
    assert splits.allocate_quotas({2: 3, 1: 3, 0: 3}, 0.2) == {0: 1, 1: 1, 2: 0}
    assert splits.allocate_quotas({0: 15}, 0.2) == {0: 3}


@pytest.mark.parametrize(
    "split",
    [
        splits.split_random,
        splits.split_exact,
        splits.split_stratified,
        splits.split_keyless,
    ],
)
def test_splits_preserve_rows_and_are_independent_of_partitioning(rows, split):
    split_rows = to_tuples(split(rows))
    assert_same_rows([row[:2] for row in split_rows], rows)
    assert_same_rows(
        split(rows.repartition(5).sortWithinPartitions(desc("trip_id"))), split_rows
    )
    assert_test_fraction_near_one_fifth([split_label for *_, split_label in split_rows])
    assert set(to_tuples(split(rows, seed=7))) != set(split_rows)


def test_stratified_split_preserves_class_proportions(rows):
    test_df = splits.filter_split(splits.split_stratified(rows), "test")
    assert Counter(band for _, band in to_tuples(test_df)) == {0: 81, 1: 20}


def test_validation_split_and_folds_are_assigned_by_hash(rows):
    split_df = splits.split_random(rows, validation=0.2).withColumn(
        "fold", splits.assign_fold(5)
    )
    for trip_id, _, split_label, fold in to_tuples(split_df):
        digest = hashlib.md5(f"42:{trip_id}".encode()).hexdigest()
        split_index = (digest >= "33333333") + (digest >= "66666666")
        assert split_label == ("test", "validation", "train")[split_index]
        assert fold == int(digest[:8], 16) % 5


def test_invalid_fractions_and_null_keys_are_rejected(spark, rows):
    with pytest.raises(ValueError, match="share"):
        splits.split_random(rows, test=0.6, validation=0.4)
    with pytest.raises(ValueError, match="null key"):
        splits.split_exact(df_from_columns(spark, trip_id=[1, None]))


@pytest.mark.parametrize("data", ["medium_data", "odd_data", "empty_data"])
def test_keyless_split_preserves_test_fraction_per_payment_type(spark, request, data):
    data_dir = request.getfixturevalue(data)
    split_rows = to_tuples(split_keyless(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in split_rows],
        clean(load_table(spark, data_dir, "trips_legacy")),
    )
    for payment_type in {row[4] for row in split_rows}:
        assert_test_fraction_near_one_fifth(
            [row[-1] for row in split_rows if row[4] == payment_type]
        )


def test_duplicate_index_is_contiguous_beyond_max_run(spark):
    counts = [(1.5, 25), (NAN, 10), (None, 11), (2.5, 1)]
    duplicates_df = df_from_columns(
        spark, x=[value for value, n in counts for _ in range(n)]
    )
    expected = [(value, index) for value, n in counts for index in range(n)]
    assert_same_rows(with_duplicate_index(duplicates_df, max_run=10), expected)


def test_surrogate_keys_are_unique_and_deterministic(spark):
    duplicates_df = df_from_columns(
        spark, x=[1, 1, 1, None, 2], y=[None, None, None, 1, 2]
    )
    keyed_rows = to_tuples(with_trip_id(duplicates_df))
    assert len({key for key, *_ in keyed_rows}) == 5
    assert_same_rows(with_trip_id(duplicates_df.repartition(3)), keyed_rows)


def test_permutation_uses_each_row_once_and_approximates_random_order(rows):
    permuted_df = splits.with_permuted(rows, ["trip_id"], ring_size=100)
    pairs = to_tuples(
        permuted_df.select("trip_id", col("permuted.trip_id").alias("giver"))
    )
    assert sorted(source_id for _, source_id in pairs) == list(range(-50, 451))
    assert all(target_id != source_id for target_id, source_id in pairs)
    mean_gap = sum(abs(target_id - source_id) for target_id, source_id in pairs) / len(
        pairs
    )
    assert mean_gap == pytest.approx(len(pairs) / 3, rel=0.15)


def test_save_split_writes_partitions_and_row_counts(rows, tmp_path):
    split_df = splits.split_exact(rows)
    assert_same_rows(save_split(split_df, str(tmp_path)), split_df)
    assert (tmp_path / "sides" / "split=test").is_dir()
    (sizes,) = read_report(tmp_path / "sizes")
    assert sizes == {"n_train": "400", "n_validation": "0", "n_test": "101"}
