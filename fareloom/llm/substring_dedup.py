"""Remove passages that duplicate earlier text, using fixed-size blocks as anchors.

Every text is split into non-overlapping blocks of half a window, so any window contains a full one.

1. *Anchor.* The blocks are indexed by hash, and the block-length n-gram at every word position
   probes that index. Text that occurs only once is filtered out here.
2. *Extend.* Both sides of each hit are extended left and right, to every window that contains the
   anchor. Identical windows are grouped by fingerprint, so a passage shared by n documents costs
   n records rather than n * n pairs. All but the first occurrence are duplicates.
3. *Remove.* Overlapping duplicates are merged into maximal passages and removed from the texts.

Before each shuffle, a task resolves duplicates within its own batch (a map-side combine), so even
the most frequent passage sends only one record per batch to its shard. The texts are shuffled once,
by row key, and all three steps reuse that shuffle. Fingerprints have at least 96 bits.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, octet_length, sha2, struct, unhex

from fareloom.llm.batches import (
    to_binary_array,
    map_text_batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    reduce_segments,
    run_offsets,
)
from fareloom.llm.frames import select_id_and_text
from fareloom.llm.ordering import with_row_key
from fareloom.llm.parcels import Sharding
from fareloom.llm.words import GOLDEN_RATIO_64, Words, rolling_hashes, mix64
from fareloom.session import get_shuffle_partitions
from fareloom.workspace import materialize_as_parquet

SHARD_TEXT_BYTES = 8 << 20

# "doc" is the row key, and "place" is the word's index within its text.
# A "settled" record was resolved map-side and needs no lookup, so any shard can pass it through.
LOCATION = [
    ("shard", "<u4"),
    ("doc", "<i8"),
    ("place", "<i4"),
    ("settled", "?"),
    ("hash", "<u4"),
]
ANCHOR = np.dtype([*LOCATION, ("is_block", "?")])
EXTENSION = np.dtype([*LOCATION, ("check", "<u8")])

RUNS = "doc long, start int, stop int"
RESULT = (
    "doc_id long, n_words long, n_removed long, "
    "repeats array<struct<start: long, stop: long>>, text string"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or starting at a lower position in the same text.
    Windows are matched against the original input. Each row returns ``doc_id``, ``n_words``,
    ``n_removed``, the maximal ``repeats`` as word index ranges, and the remaining ``text``.
    Whitespace inside a passage is removed with it.

    Null text is treated as empty. Texts shorter than a window are unchanged, and long texts are not
    truncated. Null ids sort last and rows with the same id are ordered by text, so the second of
    two identical rows counts as the duplicate. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    keyed_docs = with_row_key(select_id_and_text(docs), "doc")
    originals = materialize_as_parquet(_first_occurrences(keyed_docs), "original-texts")
    original_flags = originals.select("doc", lit(True).alias("is_original"))
    texts = keyed_docs.repartition("doc").join(original_flags, "doc", "left")

    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_bytes = originals.agg(F.sum("n_bytes")).first()[0] or 1
    n_shards = n_partitions * math.ceil(n_bytes / SHARD_TEXT_BYTES / n_partitions)
    index = Sharding(ANCHOR, n_shards, _resolve_local_hits)
    matching = Sharding(EXTENSION, n_shards, _resolve_local_repeats)
    anchor_mapper = partial(_build_anchors, index, window)
    window_mapper = partial(_expand_hits_to_windows, matching, window)
    hits = index.map_and_reduce(
        texts.filter("is_original"), anchor_mapper, _find_hits, RUNS
    )
    with_hits = texts.join(_group_runs_by_document(hits), "doc")
    repeats = matching.map_and_reduce(
        with_hits, window_mapper, _find_repeated_runs, RUNS
    )
    with_repeats = texts.join(_group_runs_by_document(repeats), "doc", "left")
    return map_text_batches(with_repeats, partial(_remove_word_ranges, window), RESULT)


def _first_occurrences(keyed_docs: DataFrame) -> DataFrame:
    """Return the first row for each distinct text. All windows in other rows are duplicates."""
    aggregations = F.min("doc").alias("doc"), F.min(octet_length("text")).alias(
        "n_bytes"
    )
    distinct_texts = keyed_docs.groupBy(unhex(sha2("text", 256))).agg(*aggregations)
    return distinct_texts.select("doc", "n_bytes")


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc").agg(collect_list(struct("start", "stop")).alias("runs"))


def _block_words(window: int) -> int:
    return (window + 1) // 2


def _build_anchors(index: Sharding, window: int, docs: pa.RecordBatch) -> np.ndarray:
    """Build a probe record for every block-length n-gram, flagging the aligned ones as blocks."""
    words = Words.of(docs["text"])
    block_size = _block_words(window)
    starts, _ = words.window_starts(block_size)
    records = _build_position_records(
        index, docs, words, starts, rolling_hashes(words.hashes(), block_size)[starts]
    )
    records["is_block"] = records["place"] % block_size == 0
    return records


def _group_equal_anchors(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group unresolved records by hash.

    Returns the sorted record indices, the group offsets, and whether each group contains a block.
    """
    order = np.flatnonzero(~records["settled"])
    hashes = (records["shard"].astype(np.uint64) << 32 | records["hash"])[order]
    hash_order = np.argsort(hashes)
    order = order[hash_order]
    group_offsets = run_offsets(hashes[hash_order])
    return (
        order,
        group_offsets,
        reduce_segments(
            np.logical_or, records["is_block"].copy()[order], group_offsets
        ),
    )


def _resolve_local_hits(index: Sharding, records: np.ndarray) -> np.ndarray:
    """Mark duplicate anchors within a batch as hits, and send one record per hash for lookup."""
    order, group_offsets, has_block = _group_equal_anchors(records)
    needs_lookup, is_duplicate = np.zeros((2, len(records)), bool)
    needs_lookup[order[group_offsets[:-1]]] = True
    is_duplicate[order] = np.repeat(np.diff(group_offsets) > 1, np.diff(group_offsets))
    records["is_block"][order[group_offsets[:-1][has_block]]] = True
    return _route_to_shards(
        index, records, needs_lookup, is_duplicate | records["settled"]
    )


def _find_hits(records: np.ndarray) -> dict:
    """Return the position ranges of a shard's matching blocks and probes, plus map-side hits."""
    order, group_offsets, has_block = _group_equal_anchors(records)
    is_hit = records["settled"].copy()
    is_hit[order] = np.repeat(
        has_block & (np.diff(group_offsets) > 1), np.diff(group_offsets)
    )
    return _merge_into_runs(records.compress(is_hit))


def _expand_hits_to_windows(
    matching: Sharding, window: int, docs: pa.RecordBatch
) -> np.ndarray:
    """Build a record for each window that starts at a hit or less than one block before it."""
    words = Words.of(docs["text"])
    starts, _ = words.window_starts(window)
    hit_starts, hit_stops = _word_ranges(docs, words)
    extended_starts = np.maximum(hit_starts - _block_words(window) + 1, 0)
    starts = starts[
        _coverage_mask(extended_starts, hit_stops, len(words.starts))[starts]
    ]

    hashes = words.hashes()
    records = _build_position_records(
        matching, docs, words, starts, rolling_hashes(hashes, window)[starts]
    )
    records["check"] = rolling_hashes(mix64(hashes + GOLDEN_RATIO_64), window)[starts]
    return records


def _is_repeat(records: np.ndarray) -> np.ndarray:
    """Return a mask of windows that are known duplicates or match an earlier one in ``records``."""
    is_duplicate = np.ones(len(records), bool)
    unresolved_indices = np.flatnonzero(~records["settled"])
    windows = records.take(unresolved_indices)
    order = np.lexsort([windows[name] for name in ("place", "doc", "hash", "check")])
    first_indices = order[
        run_offsets(windows["check"][order], windows["hash"][order])[:-1]
    ]
    is_duplicate[unresolved_indices[first_indices]] = False
    return is_duplicate


def _resolve_local_repeats(matching: Sharding, records: np.ndarray) -> np.ndarray:
    is_duplicate = _is_repeat(records)
    return _route_to_shards(matching, records, ~is_duplicate, is_duplicate)


def _find_repeated_runs(records: np.ndarray) -> dict:
    return _merge_into_runs(records.compress(_is_repeat(records)))


def _remove_word_ranges(window: int, docs: pa.RecordBatch) -> dict:
    words = Words.of(docs["text"])
    row_ids = offsets_to_segment_ids(words.offsets)
    starts, stops = _word_ranges(docs, words)
    is_duplicate_doc = docs["is_original"].is_null().to_numpy(zero_copy_only=False)
    is_removed = _coverage_mask(starts, stops + window - 1, len(row_ids))
    is_removed |= (is_duplicate_doc & (words.counts >= window))[row_ids]

    boundaries = run_offsets(row_ids, is_removed)
    is_removed_run = is_removed[boundaries[:-1]]
    span_starts = boundaries[:-1][is_removed_run]
    span_stops = boundaries[1:][is_removed_run]
    span_offsets = np.searchsorted(span_starts, words.offsets)
    row_starts = words.offsets[row_ids[span_starts]]
    repeats = pa.StructArray.from_arrays(
        [span_starts - row_starts, span_stops - row_starts], ["start", "stop"]
    )

    data, offsets = to_bytes_and_offsets(docs["text"])
    byte_sizes = (
        words.starts[span_stops - 1]
        + words.sizes[span_stops - 1]
        - words.starts[span_starts]
    )
    byte_starts = words.starts[span_starts] - row_ids[span_starts] - 1
    remaining_bytes = data[
        ~_coverage_mask(byte_starts, byte_starts + byte_sizes, len(data))
    ]
    return {
        "doc_id": docs["doc_id"],
        "n_words": words.counts,
        "n_removed": reduce_segments(np.add, span_stops - span_starts, span_offsets),
        "repeats": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), repeats
        ),
        "text": to_binary_array(
            remaining_bytes, offsets - sizes_to_offsets(byte_sizes)[span_offsets]
        ).cast(pa.string()),
    }


def _build_position_records(
    sharding: Sharding,
    docs: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Build records for the n-grams at ``starts``, which must be sorted batch-wide word indices."""
    counts = np.diff(np.searchsorted(starts, words.offsets))
    records = np.zeros(len(starts), sharding.dtype)
    records["shard"], records["hash"] = sharding.shard_of(hashes), hashes
    records["doc"] = np.repeat(docs["doc"].to_numpy(), counts)
    records["place"] = starts - np.repeat(words.offsets[:-1], counts)
    return records


def _route_to_shards(
    sharding: Sharding,
    records: np.ndarray,
    needs_lookup: np.ndarray,
    is_resolved: np.ndarray,
) -> np.ndarray:
    """Route records that need a lookup by hash, and distribute resolved records by document."""
    outgoing = records.take(
        np.append(np.flatnonzero(needs_lookup), np.flatnonzero(is_resolved))
    )
    passthrough = outgoing[np.count_nonzero(needs_lookup) :]
    for name in set(sharding.dtype.names) - {"doc", "place"}:
        passthrough[name] = name == "settled"
    passthrough["shard"] = sharding.shard_of(
        mix64(passthrough["doc"].astype(np.uint64))
    )
    return outgoing


def _merge_into_runs(records: np.ndarray) -> dict:
    """Merge consecutive word positions within each document into ranges."""
    order = np.lexsort([records["place"], records["doc"]])
    doc_keys = records["doc"][order]
    positions = records["place"][order]
    boundaries = run_offsets(doc_keys, positions - np.arange(len(positions)))
    return {
        "doc": doc_keys[boundaries[:-1]],
        "start": positions[boundaries[:-1]],
        "stop": positions[boundaries[1:] - 1] + 1,
    }


def _word_ranges(docs: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Convert each row's ``runs`` to ranges of batch-wide word indices."""
    row_ids = offsets_to_segment_ids(
        sizes_to_offsets(docs["runs"].value_lengths().fill_null(0).to_numpy())
    )
    starts, stops = (column.to_numpy() for column in docs["runs"].flatten().flatten())
    return starts + words.offsets[row_ids], stops + words.offsets[row_ids]


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
