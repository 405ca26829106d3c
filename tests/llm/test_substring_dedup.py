import hashlib
import random
from functools import partial

import pytest

from fareloom.llm import queries, substring_dedup
from fareloom.llm.parcels import Sharding
from fareloom.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)


def brute_force(rows, window):
    expected, seen = [], set()
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed_indices.update(range(start, start + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        expected.append((doc_id, len(words), len(removed_indices), deduped_text))
    return expected


def assert_matches_brute_force(docs_df, rows, window):
    actual = to_tuples(remove_repeated_passages(docs_df, window).drop("repeats"))
    normalized = [
        (*metadata, " ".join(split_words(text))) for *metadata, text in actual
    ]
    assert_same_rows(normalized, brute_force(rows, window))


def test_query_matches_brute_force(spark, medium_data):
    expected = [
        (*metadata, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *metadata, deduped_text in brute_force(
            stored(medium_data, "documents", "doc_id", "text"), 20
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_data), expected)


def test_handles_boundary_length_passages_at_every_offset_and_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (7000, "echo " * 100),
        (7001, "too short"),
        (7002, "too short"),
    ]
    for shift in range(11):
        for length in (19, 20):
            passage = generate_text(length, (shift, length))
            doc_id = 100 * shift + 2 * length
            rows.append((doc_id, f"{generate_text(shift, doc_id)} {passage} one"))
            rows.append((doc_id + 1, f"other {passage}"))
    assert_matches_brute_force(
        with_conflicting_columns(make_documents_df(spark, rows)), rows, 20
    )


@pytest.mark.parametrize("window", [1, 7, 8])
def test_handles_three_word_vocabulary_with_multi_stage_sharding(
    spark, monkeypatch, configure, window
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(substring_dedup, "SHARD_TEXT_BYTES", 400)
    monkeypatch.setattr(substring_dedup, "Sharding", partial(Sharding, fan_out=4))
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(60)))) for n in range(60)]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, window)


def test_handles_mostly_duplicate_or_null_ids(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [f"{generate_text(15, n)} {generate_text(25, -(n % 7))}" for n in range(90)]
    rows = [((None, 40, n)[n % 3], text) for n, text in enumerate(texts + texts[:12])]
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 20)


def test_repeated_spans_are_maximal_and_surrounding_whitespace_is_preserved(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c d\ne f"), (2, "é\n\nb c\td e\nx  y a b c")]
    )
    first, second = sorted(to_tuples(remove_repeated_passages(docs_df, window=3)))
    assert first == (1, 6, 0, [], "a b c d\ne f")
    assert second == (
        2,
        10,
        7,
        [{"start": 1, "stop": 5}, {"start": 7, "stop": 10}],
        "é\n\n\nx  y ",
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_with_no_complete_windows(spark, rows):
    assert_matches_brute_force(make_documents_df(spark, rows), rows, 20)
