"""Pack tokenized documents into fixed-length sequences using best-two-fit bin packing.

A sequence is filled greedily with the largest pieces that fit. Its smallest piece is then swapped
for two unpacked pieces if that leaves less unused space (Friesen and Langston, 1991).

Each task packs its own documents, about a thousand sequences at a time, so most tokens are never
shuffled and curriculum order is roughly preserved. The few underfilled sequences are pooled across
tasks and repacked in a second pass.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from fareloom.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    concat_ranges,
    shrink_executor_heaps,
    slice_text_batches,
)
from fareloom.llm.frames import select_id_and_text
from fareloom.llm.tokens import Encoder, Vocabulary, borrowed_encoder
from fareloom.session import with_settings
from fareloom.workspace import materialize_as_parquet

POOL_TOKENS = 1 << 22
TOKENISED_BYTES = 4 << 20
# Keep Arrow batches small, since each worker also holds the tokenizer and a pool in memory.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "3840k"}
# Sequences with more than this fraction of their capacity unused are repacked.
LOOSE_SHARE = 0.005

PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, "
    "sequence_id long, offset long, sequence_length long"
)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Tokenize each document, split it into pieces, and assign each piece to a sequence.

    Only documents longer than ``capacity`` tokens are split, into full pieces and a remainder.
    Each output row has the ``doc_id``, the ``piece`` index, its ``start`` and ``length`` in the
    document, its token ``ids`` as little-endian 32-bit integers, its ``sequence_id``, its
    ``offset`` in that sequence, and the ``sequence_length``. Pieces in a sequence are contiguous.
    Which pieces share a sequence depends on the input order.

    A null or empty text yields only the end token. Every row is packed, including duplicates and
    rows with a null id. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize_and_pack(batches: Batches) -> Batches:
        with borrowed_encoder(broadcast_vocab.value) as encoder:
            split_docs = partial(_pieces, encoder=encoder, capacity=capacity)
            yield from _pack_pools(
                map(split_docs, slice_text_batches(batches, TOKENISED_BYTES)),
                capacity,
                0,
            )

    shrink_executor_heaps(docs.sparkSession)
    texts_df = with_settings(select_id_and_text(docs), SMALL_BATCH_CONF)
    packed_df = materialize_as_parquet(
        map_batches(texts_df, tokenize_and_pack, PIECES_SCHEMA), "packed-pieces"
    )
    is_underfilled = col("sequence_length") < math.ceil(capacity * (1 - LOOSE_SHARE))
    underfilled_df = packed_df.filter(is_underfilled)
    n_pools = (underfilled_df.agg(F.sum("length")).first()[0] or 0) // POOL_TOKENS + 1
    pooled_df = (
        underfilled_df.repartitionById(n_pools, F.hash("sequence_id"))
        .sortWithinPartitions("sequence_id", "offset")
        .drop("sequence_id", "offset", "sequence_length")
    )
    repacked_df = map_batches(
        pooled_df, lambda batches: _pack_pools(batches, capacity, 1), PIECES_SCHEMA
    )
    return packed_df.filter(~is_underfilled).union(repacked_df)


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return a row per sequence with concatenated ``ids`` and piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece indices of each sequence. Lengths must be between 1 and ``capacity``."""
    unpacked = _LengthBuckets(capacity)
    for piece in reversed(range(len(lengths))):
        unpacked.put(lengths[piece], piece)
    while unpacked:
        sequence, remaining = [], capacity
        while length := unpacked.largest_up_to(remaining):
            sequence.append(unpacked.take(length))
            remaining -= length
        smallest = lengths[sequence[-1]]
        if len(sequence) > 1 and (
            pair := unpacked.tightest_pair(smallest + 1, smallest + remaining)
        ):
            unpacked.put(smallest, sequence.pop())
            sequence.extend(unpacked.take(length) for length in pair)
        yield sequence


class _LengthBuckets:
    """Unpacked pieces bucketed by length. A bitset and its reverse track the available lengths."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._pieces: dict[int, list[int]] = defaultdict(list)
        self._stocked = self._mirrored = 0

    def __bool__(self) -> bool:
        return self._stocked != 0

    def put(self, length: int, piece: int) -> None:
        if not self._pieces[length]:
            self._toggle(length)
        self._pieces[length].append(piece)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            self._toggle(length)
        return self._pieces[length].pop()

    def largest_up_to(self, limit: int) -> int:
        """Return the largest available length that is at most ``limit``, or 0 if there is none."""
        return _highest_bit(self._stocked, limit)

    def tightest_pair(self, min_total: int, max_total: int) -> tuple[int, int] | None:
        """Return the two available lengths with the largest sum in the inclusive range, if any.

        Ties go to the most balanced pair, which saves small pieces for later sequences.
        """
        for total in range(max_total, min_total - 1, -1):
            pair_mask = self._stocked & self._mirrored >> self._capacity - total
            smaller = _highest_bit(pair_mask, total // 2)
            if 2 * smaller == total and len(self._pieces[smaller]) < 2:
                smaller = _highest_bit(pair_mask, smaller - 1)
            if smaller:
                return total - smaller, smaller
        return None

    def _toggle(self, length: int) -> None:
        self._stocked ^= 1 << length
        self._mirrored ^= 1 << self._capacity - length


def _highest_bit(bits: int, limit: int) -> int:
    return max((bits & (2 << limit) - 1).bit_length() - 1, 0)


def _pieces(docs: pa.RecordBatch, encoder: Encoder, capacity: int) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(docs["text"])
    n_pieces = -(-np.diff(doc_offsets) // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_offsets = np.append(
        doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids, piece_offsets),
        }
    )


def _pack_pools(batches: Batches, capacity: int, pass_index: int) -> Batches:
    """Pack a task's pieces one pool at a time.

    Sequence ids combine ``pass_index``, the partition id and a counter, so they are unique.
    """
    next_id = pass_index << 62 | TaskContext.get().partitionId() << 32
    for pool in _iter_pools(batches):
        lengths = pool["length"].to_numpy()
        assignments = np.empty((3, len(pool)), np.int64)
        for piece_indices in best_two_fit(lengths.tolist(), capacity):
            ends = np.cumsum(lengths[piece_indices])
            assignments[0, piece_indices] = next_id
            assignments[1, piece_indices] = ends - lengths[piece_indices]
            assignments[2, piece_indices] = ends[-1]
            next_id += 1
        for name, column in zip(
            ("sequence_id", "offset", "sequence_length"), assignments
        ):
            pool = pool.append_column(name, pa.array(column))
        yield from pool.to_batches()
        del pool


def _iter_pools(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        n_tokens += batch["length"].to_numpy().sum()
        if n_tokens >= POOL_TOKENS:
            yield pa.Table.from_batches(buffer)
            buffer, n_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
