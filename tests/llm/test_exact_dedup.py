import hashlib
import re
from collections import Counter

import duckdb
import pytest

from fareloom.llm import exact_dedup, queries
from fareloom.llm.exact_dedup import (
    drop_exact_duplicates,
    ignoring_case_and_spacing,
    mark_exact_duplicates,
)
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

# Half of the rows have identical text; the rest share a common prefix.
SKEWED_ROWS = [
    (n, "the same" if n % 2 else f"a beginning that all share {n}") for n in range(800)
]


def brute_force(rows, select_id):
    expected, seen = [], set()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        is_kept = doc_id == keep_id and digest not in seen
        seen |= {digest} if is_kept else set()
        expected.append((doc_id, keep_id, len(group_ids), is_kept, digest))
    return expected


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{medium_data}/documents.parquet'")
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, medium_data), expected)


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
def test_deduplicates_edge_cases_and_groups_spanning_range_partitions(
    spark, configure, keep, best
):
    configure("spark.sql.shuffle.partitions", "8")
    rows = [
        *make_edge_case_rows(),
        *SKEWED_ROWS,
        (None, "the same"),
        (1, "the same"),
        (799, "the same"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    expected = brute_force(rows, best)
    assert_same_rows(mark_exact_duplicates(docs, keep=keep), expected)
    deduped = drop_exact_duplicates(docs, keep=keep)
    assert deduped.columns == docs.columns
    expected_deduped = [
        (*row, "mine") for row, marked_row in zip(rows, expected) if marked_row[3]
    ]
    assert_same_rows(deduped.select("doc_id", "text", "content"), expected_deduped)


def test_hot_key_is_evenly_partitioned_by_one_native_shuffle(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    docs = spark.range(4000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    runs = exact_dedup._sorted_runs(docs, exact_dedup.unchanged, "smallest")
    assert get_physical_plan(runs).count("Exchange") == 1
    assert not re.search("Python|Arrow", get_physical_plan(runs))
    assert max(Counter(to_tuples(runs.select("range"))).values()) < 2 * 4000 / 8


def test_drop_duplicates_scans_input_once(spark, small_data):
    deduped = drop_exact_duplicates(
        spark.read.parquet(f"{small_data}/documents.parquet")
    )
    deduped.collect()
    assert (
        get_physical_plan(deduped).partition("Initial Plan")[0].count("FileScan") == 1
    )


def test_keeps_long_texts_differing_only_in_last_character(spark):
    text = generate_text(20_000, 1)
    assert (
        drop_exact_duplicates(
            make_documents_df(spark, [(1, text + "a"), (2, text + "b")])
        ).count()
        == 2
    )


def test_normalizer_affects_matching_but_preserves_original_text(spark):
    docs = make_documents_df(
        spark, [(1, " Two\n\nWords"), (2, "two words "), (3, "twowords")]
    )
    deduped = drop_exact_duplicates(docs, ignoring_case_and_spacing).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped, [(1, " Two\n\nWords"), (3, "twowords")])


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )
