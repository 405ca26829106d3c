"""Language-agnostic text features based on character, word and repetition statistics."""

import string

import numpy as np
import pyarrow as pa

from fareloom.llm.batches import (
    offsets_to_segment_ids,
    to_bytes_and_offsets,
    reduce_segments,
    run_offsets,
)
from fareloom.llm.words import Words, rolling_hashes

BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    bytes(range(128, 256)),
    b" ",
    b"\n",
    string.punctuation.encode(),
    *(char.encode() for char in string.punctuation),
)
BYTE_CLASS_MEMBERSHIP = np.array(
    [[byte in group for group in BYTE_CLASSES] for byte in range(256)], float
)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
REPETITION_NGRAM_SIZES = (1, 2, 5)
N_TEXT_FEATURES = len(BYTE_CLASSES) + 6 + 2 * len(REPETITION_NGRAM_SIZES)
ROW_BITS = 20


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Compute ``N_TEXT_FEATURES`` finite values per text. Ratios with a zero denominator are 0."""
    data, offsets = to_bytes_and_offsets(texts)
    byte_arrays = [data[start:stop] for start, stop in zip(offsets, offsets[1:])]
    class_counts = (
        np.array([np.bincount(text_bytes, minlength=256) for text_bytes in byte_arrays])
        @ BYTE_CLASS_MEMBERSHIP
    )
    words = Words.of(texts)
    hashes = words.hashes()

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        sums = reduce_segments(np.add, values.astype(float), words.offsets)
        return sums / np.maximum(words.counts, 1)

    return np.column_stack(
        [
            np.sqrt(class_counts / np.maximum(np.diff(offsets), 1)[:, None]),
            np.log1p(words.counts),
            1 / np.sqrt(1 + words.counts),
            np.log1p(mean_over_words(words.sizes)),
            mean_over_words(words.sizes <= SHORT_WORD_BYTES),
            mean_over_words(words.sizes >= LONG_WORD_BYTES),
            [
                _duplicate_line_fraction(text_bytes.tobytes())
                for text_bytes in byte_arrays
            ],
            *(
                _ngram_repetition_fractions(words, hashes, ngram_size)
                for ngram_size in REPETITION_NGRAM_SIZES
            ),
        ]
    ).astype(np.float32)


def _duplicate_line_fraction(text: bytes) -> float:
    lines = text.split(b"\n")
    return (sum(map(len, lines)) - sum(map(len, set(lines)))) / max(len(text), 1)


def _ngram_repetition_fractions(
    words: Words, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return each text's duplicate n-gram fraction, overall and for its most frequent n-gram."""
    starts, offsets = words.window_starts(ngram_size)
    row_prefixes = offsets_to_segment_ids(offsets).astype(np.uint64) << 64 - ROW_BITS
    group_offsets = run_offsets(
        np.sort(row_prefixes | rolling_hashes(hashes, ngram_size)[starts] >> ROW_BITS)
    )
    duplicate_counts = np.diff(group_offsets) - 1
    row_offsets = np.searchsorted(group_offsets, offsets)
    aggregates = [
        reduce_segments(ufunc, duplicate_counts, row_offsets)
        for ufunc in (np.add, np.maximum)
    ]
    return np.column_stack(aggregates) / np.maximum(np.diff(offsets), 1)[:, None]
