import math
import os
import random
import string
import time
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fareloom.llm import queries, recipe, tokens
from fareloom.llm.packing import assemble_sequences, best_two_fit, pack_documents
from fareloom.llm.tokens import Encoder, Vocabulary
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "It's ΟΔΟΣ İz é ́a 's x y z\x1c\x85w",
    "a<|endoftext|>b <|startoftext|> 12,5% 🚕🚕\r\n\x0c한 ᄒ ᅡ",
    "",
]


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def reference_chunks(rows, capacity):
    chunks = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(recipe.load_vocabulary(), [text for _, text in rows])
    ):
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    np.array(chunk, "<u4").tobytes(),
                )
            )
    return chunks


def count_gapless_sequences(chunks, capacity):
    sequences = defaultdict(list)
    placements = to_tuples(chunks.select(["sequence_id", "offset", "length"]))
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        *offsets, end = accumulate((length for _, length in spans), initial=0)
        assert offsets == [offset for offset, _ in spans]
        assert end <= capacity
    return len(sequences)


def test_query_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, medium_data
):
    expected = reference_chunks(
        stored(medium_data, "documents", "doc_id", "text"), 4096
    )
    chunks = queries.packed_sequences(spark, medium_data).toArrow()
    checksums = [(*metadata, zlib.crc32(ids)) for *metadata, ids in expected]
    assert_same_rows(chunks.drop_columns(["sequence_id", "offset"]), checksums)
    min_sequences = math.ceil(sum(chunk[3] for chunk in expected) / 4096)
    assert count_gapless_sequences(chunks, 4096) <= min_sequences + 1


def test_packs_and_assembles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(EDGE_CASE_TEXTS),
        (5, "a " * 255),
        (6, "a " * 256),
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, rows)),
        recipe.load_vocabulary(),
        256,
    )
    actual = chunks_df.toArrow()
    assert_same_rows(actual.select(range(5)), reference_chunks(rows, 256))
    sequences = dict(
        to_tuples(assemble_sequences(chunks_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == count_gapless_sequences(actual, 256)
    for sequence_id, offset, ids in to_tuples(
        actual.select(["sequence_id", "offset", "ids"])
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_leftover_chunks_are_packed_across_partitions(spark):
    docs_df = make_documents_df(
        spark, [(n, "a " * 9) for n in range(6)], n_partitions=6
    )
    assert (
        count_gapless_sequences(
            pack_documents(docs_df, recipe.load_vocabulary(), 60).toArrow(), 60
        )
        == 1
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(make_documents_df(spark, []), recipe.load_vocabulary()).count()
        == 0
    )


def test_two_chunks_replace_the_smallest_if_they_fit_more_tightly():
    lengths = [60, 35, 22, 18, 33, 32]
    packed = [[lengths[i] for i in sequence] for sequence in best_two_fit(lengths, 100)]
    assert packed == [[60, 22, 18], [35, 33, 32]]
    assert list(best_two_fit([60, 35, 20], 100)) == [[0, 1], [2]]


@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_chunk_is_packed_once_and_no_sequence_overflows(lengths):
    sequences = list(best_two_fit(lengths, 30))
    assert sorted(i for sequence in sequences for i in sequence) == list(
        range(len(lengths))
    )
    sequence_lengths = sorted(
        sum(lengths[i] for i in sequence) for sequence in sequences
    )
    assert all(length <= 30 for length in sequence_lengths)
    assert all(length > 15 for length in sequence_lengths[1:])


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_encoder_matches_tokenizer_regardless_of_cache_state(
    monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 15_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    vocabulary = Vocabulary.from_file(path, 1, by_word)
    encoder = Encoder(vocabulary)
    batches = [[*EDGE_CASE_TEXTS, generate_text(200, n)] for n in range(5)] + [[""]]
    actual = []
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts))
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(
        vocabulary, [text for texts in batches for text in texts]
    )


def test_word_cache_matches_tokenizer_on_mixed_case_and_punctuation():
    rng = random.Random(0)
    vocabulary = recipe.load_vocabulary()
    fragments = [
        *"aBsTÉßİΣK7한ᄒ ᅡ  \n\u0301\u0338",
        *string.punctuation,
        "'ll",
        "<|endoftext|>",
        "Re",
    ]
    fragments += ["<|ENDOFTEXT|>", *"abcdef" * 5, *" " * 10]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    ids, _ = Encoder(vocabulary).encode(pa.array(texts))
    assert ids.tolist() == [
        token_id
        for token_ids in reference_token_ids(vocabulary, texts)
        for token_id in token_ids
    ]


def test_worker_reuses_encoder_across_tasks_until_idle_timeout(monkeypatch):
    vocabulary = recipe.load_vocabulary()

    def get_encoder():
        with tokens.borrowed_encoder(vocabulary) as encoder:
            return encoder

    first_encoder = get_encoder()
    monkeypatch.setattr(tokens, "IDLE_SECONDS", 0)
    assert get_encoder() is first_encoder
    time.sleep(1)
    assert get_encoder() is not first_encoder
