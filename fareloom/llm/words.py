"""Tokenize a batch of texts and compute 64-bit hashes of its words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fareloom.llm.batches import sizes_to_offsets, concat_ranges, to_bytes_and_offsets

# The multipliers of the SplitMix64 finaliser, and 2^64 divided by the golden ratio.
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

LONG_WORD_BYTES = 32
PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each input bit affects all output bits."""
    values = (values ^ values >> 30) * MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in ``data``. Text ``n`` has words ``offsets[n]:offsets[n + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, text_offsets = to_bytes_and_offsets(texts)
        data = np.insert(data, text_offsets, ord(" "))
        is_space = (data == ord(" ")) | (
            data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts = boundaries[::2].copy()
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(data, starts, boundaries[1::2] - starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks, falling back to xxHash for long words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        first_chunk = (
            uint64_view[self.starts] & PREFIX_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        hashes = mix64(first_chunk + self.sizes.astype(np.uint64) * GOLDEN_RATIO_64)
        pending = np.flatnonzero(self.sizes > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = self.sizes[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] + chunk)
            pending = pending[remaining > 8]
        for index, start, size in zip(
            pending, self.starts[pending], self.sizes[pending]
        ):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + size])
        return hashes

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        boundaries = np.column_stack([self.starts, self.starts + self.sizes]).ravel()
        buffers = [
            None,
            pa.py_buffer(np.append(boundaries, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_string(), len(boundaries), buffers
        )
        return words_and_separators.take(np.arange(0, len(boundaries), 2))

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), sizes_to_offsets(counts)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by recursively combining half-width windows."""
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = rolling_hashes(hashes, width - half)
    return mix64(half_hashes[:-half] * GOLDEN_RATIO_64 + half_hashes[half:])
