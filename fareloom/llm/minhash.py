"""Shingling, MinHash signatures, and Bayesian pruning of LSH candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from fareloom.config import SEED
from fareloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    reduce_segments,
    run_offsets,
)
from fareloom.llm.words import Words, rolling_hashes, mix64

N_HASHES = 200
VALUE = np.dtype("<u2")
VALUES_PER_STEP = 20
COLUMNS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``n_words``-gram sets is at least
    ``threshold``. ``tolerance`` is the acceptable false-negative probability. It bounds both the
    probability that a pair at the threshold shares no LSH band and the posterior probability that
    a pruned pair is a true match.
    """

    n_words: int = 5
    threshold: float = 0.8
    tolerance: float = 2e-7

    def __post_init__(self) -> None:
        if (
            self.n_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "n_words must be positive, threshold and tolerance between 0 and 1"
            )
        if self._chance_of_no_band(1) > self.tolerance:
            raise ValueError(
                f"{N_HASHES} hashes cannot reach this tolerance at this threshold"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest band size within the tolerance, which yields the fewest candidate pairs."""
        sizes = range(1, VALUES_PER_STEP + 1)
        return max(
            size for size in sizes if self._chance_of_no_band(size) <= self.tolerance
        )

    @property
    def n_bands(self) -> int:
        return N_HASHES // self.band_size

    @cached_property
    def steps(self) -> list[tuple[int, int, int]]:
        """The start band, exclusive end band and minimum cumulative matches per pruning step."""
        stride = VALUES_PER_STEP // self.band_size
        bounds = [
            (i, min(i + stride, self.n_bands)) for i in range(0, self.n_bands, stride)
        ]
        return [
            (start, end, self.matches_needed(end * self.band_size))
            for start, end in bounds
        ]

    def matches_needed(self, n_compared: int) -> int:
        """Return the minimum match count for which P(similarity >= threshold) >= tolerance.

        Under a uniform prior, m matches in n give a Beta(m + 1, n - m + 1) posterior. Its tail
        above t equals the probability of at most m successes in n + 1 trials of probability t.
        """
        n, t = n_compared + 1, self.threshold
        tails = accumulate(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n)
        )
        return next(
            (m for m, tail in enumerate(tails) if tail >= self.tolerance), n_compared
        )

    def _chance_of_no_band(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** (N_HASHES // band_size)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct word n-grams.

    A text with fewer than ``n_words`` words is treated as a single shingle.
    """
    words = Words.of(texts)
    word_hashes = words.hashes()
    ngram_hashes = rolling_hashes(word_hashes, n_words)
    sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count < n_words:
            sets.append(
                rolling_hashes(word_hashes[start : start + count], max(count, 1))
            )
        else:
            shingles = np.sort(ngram_hashes[start : start + count - n_words + 1])
            sets.append(shingles[run_offsets(shingles)[:-1]])
    return sets


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute each set's MinHash signature: a 16-bit value for each of ``N_HASHES`` permutations."""
    offsets = sizes_to_offsets([len(shingles) for shingles in sets])
    odd_hashes = np.concatenate(sets).astype(np.uint32) | 1
    factors = (
        mix64(np.arange(SEED, SEED + N_HASHES, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.column_stack(
        [
            reduce_segments(np.minimum, odd_hashes * factor, offsets)
            for factor in factors
        ]
    )
    return mix64(min_hashes.astype(np.uint64)).astype(VALUE)


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    band: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return the indices of the candidate pairs that pass every pruning step.

    A pair found through ``band`` is also dropped if it matches on an earlier band, so that each
    pair is verified only once.
    """
    active = np.arange(len(left))
    matches = np.zeros(len(left), np.int16)
    for start, end, min_matches in config.steps:
        chunk = np.ascontiguousarray(
            signatures[:, start * config.band_size : end * config.band_size]
        )
        equal = chunk.take(left[active], axis=0) == chunk.take(right[active], axis=0)
        matches += np.einsum("ij->i", equal.view(np.uint8))
        keep_mask = matches >= min_matches
        to_check = np.flatnonzero(keep_mask & (band[active] > start))
        band_matches = (
            equal[to_check]
            .reshape(len(to_check), end - start, config.band_size)
            .all(axis=2)
        )
        keep_mask[to_check] = ~(
            band_matches & (np.arange(start, end) < band[active[to_check], None])
        ).any(axis=1)
        active = active[keep_mask]
        matches = matches[keep_mask]
    return active


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact Jaccard similarities. At least one set in each pair must be non-empty."""
    sizes = np.array([len(shingles) for shingles in sets])
    if len(left) > max(32, len(sets) ** 2 / 32):
        overlaps = _overlap_matrix(sets, sizes)[left, right]
    else:
        pairs = zip(left.tolist(), right.tolist())
        overlaps = np.array(
            [len(np.intersect1d(sets[a], sets[b], True)) for a, b in pairs]
        )
    return overlaps / (sizes[left] + sizes[right] - overlaps)


def _overlap_matrix(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from blockwise products of the incidence matrix."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_offsets(shingles[order]))
    rows = offsets_to_segment_ids(sizes_to_offsets(sizes))[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    offsets = sizes_to_offsets(doc_freqs[doc_freqs > 1])
    overlaps = np.zeros((len(sets), len(sets)))
    for start in range(0, len(offsets) - 1, COLUMNS_PER_PRODUCT):
        block_offsets = offsets[start : start + COLUMNS_PER_PRODUCT + 1]
        incidence = np.zeros((len(sets), len(block_offsets) - 1), np.float32)
        incidence[
            rows[block_offsets[0] : block_offsets[-1]],
            offsets_to_segment_ids(block_offsets),
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps
