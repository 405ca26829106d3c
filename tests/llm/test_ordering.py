from collections import Counter

from fareloom.llm.frames import select_id_and_text
from fareloom.llm.ordering import MAX_ID, with_row_key
from tests.compare import to_tuples
from tests.llm.texts import make_documents_df


def collect_keyed_rows(spark, rows):
    return to_tuples(
        with_row_key(select_id_and_text(make_documents_df(spark, rows)), "key").orderBy(
            "key"
        )
    )


def test_unique_ids_are_used_as_row_keys(spark):
    actual = collect_keyed_rows(spark, [(None, "a"), (7, "b"), (-1, "c")])
    assert actual == [(-1, "c", -1), (7, "b", 7), (None, "a", MAX_ID)]
    assert collect_keyed_rows(spark, []) == []


def test_key_assignment_spreads_skewed_duplicates_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (1, "z"),
        (2, "a"),
        *[(2, "again")] * 800,
        (MAX_ID, "z"),
        (None, "a"),
        (None, "b"),
    ]
    actual = collect_keyed_rows(spark, rows[::-1])
    assert [(doc_id, text) for doc_id, text, _ in actual] == rows
    keys = {key for *_, key in actual}
    assert len(keys) == len(rows)
    # Spark stores the partition ID above the lowest 33 bits.
    assert max(Counter(key >> 33 for key in keys).values()) < len(rows) / 4
