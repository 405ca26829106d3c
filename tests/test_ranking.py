import random

import pytest
from pyspark.sql.functions import col, floor

from fareloom.operators.ranking import (
    build_quota_filter,
    head,
    get_head_tail_candidates,
    tail,
)
from tests.compare import to_tuples
from tests.samples import df_from_columns

ORDER_COLUMNS = ("score", "key")


def select_lowest_ranked_keys(df, quotas, **options):
    order_by = [col(name) for name in ORDER_COLUMNS]
    quota_filter = build_quota_filter(
        df, order_by, floor("score"), lambda sizes: quotas, **options
    )
    return sorted(key for (key,) in to_tuples(df.filter(quota_filter).select("key")))


@pytest.mark.parametrize("max_sorted", [10_000, 60])
def test_quotas_are_exact_when_many_scores_tie_at_cutoff(spark, max_sorted):
    rng = random.Random(1)
    rows = [
        (rng.choice([5.0, rng.uniform(0, 10)]), key, key % 2 or None)
        for key in range(900)
    ]
    rng.shuffle(rows)
    df = df_from_columns(spark, **dict(zip([*ORDER_COLUMNS, "kind"], zip(*rows))))
    quotas = {1: 200, None: 251}
    expected = [
        key
        for stratum, quota in quotas.items()
        for _, key, _ in sorted(row for row in rows if row[2] == stratum)[:quota]
    ]
    assert select_lowest_ranked_keys(
        df, quotas, stratum=col("kind"), max_sorted=max_sorted
    ) == sorted(expected)


@pytest.mark.parametrize(("quota", "expected"), [(0, []), (1, [3]), (3, [1, 2, 3])])
def test_quota_selects_zero_one_or_all_rows(spark, quota, expected):
    assert (
        select_lowest_ranked_keys(
            df_from_columns(spark, score=[2.5, 9.0, -1.0], key=[1, 2, 3]), {0: quota}
        )
        == expected
    )


def test_duplicate_keys_raise_instead_of_looping(spark):
    df = df_from_columns(spark, score=[1.0] * 50, key=[7] * 50)
    with pytest.raises(ValueError, match="unique"):
        select_lowest_ranked_keys(df, {0: 5}, max_sorted=20)


def test_head_and_tail_use_sort_order_not_input_order(spark):
    df = df_from_columns(spark, key=[4, 1, 5, 3, 2])
    assert to_tuples(head(df, 2, ["key"])) == [(1,), (2,)]
    assert sorted(to_tuples(tail(df, ["key"], 2))) == [(4,), (5,)]
    assert head(df, 9).count() == 5


@pytest.mark.parametrize("wanted", [range(1000), range(400, 600), range(500, 502)])
def test_candidates_include_head_and_tail_of_all_and_filtered_rows(spark, wanted):
    candidates_df = get_head_tail_candidates(
        spark.range(1000), "id", col("id").between(wanted[0], wanted[-1]), n=3
    )
    candidate_keys = {key for (key,) in to_tuples(candidates_df)}
    assert candidate_keys >= {0, 1, 2, *wanted[:3], *wanted[-3:], 997, 998, 999}
    assert len(candidate_keys & set(wanted)) < 20
    assert len(candidate_keys) < 40
