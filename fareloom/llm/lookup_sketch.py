"""Invertible Bloom lookup tables of 64-bit digests (Goodrich and Mitzenmacher, 2011).

A sketch has three rows of cells, and a digest is added to one cell in each. A cell holds the sum of
its digests and a packed counter: their count in the low 32 bits and the sum of their checksums in
the high 32 bits. Subtracting two sketches cancels their common digests. Decoding works by peeling:
a digest is read from a pure cell (one holding a single digest) and removed, which can make other
cells pure. Peeling fails only if the difference is too large for the sketch width.

Widths are powers of two, so a sketch can be folded to any smaller width without its digests. All
operations are vectorised over the sketches of a slice.
"""

from typing import NamedTuple

import numpy as np

from fareloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
)
from fareloom.llm.words import GOLDEN_RATIO_64, mix64

N_ROWS = 3
MIN_WIDTH = 4
COLUMN = np.dtype(("<u8", (N_ROWS, 2)))
MAX_PEELING_PASSES = 1000


class Entries(NamedTuple):
    """Digests, each with the index of its ``sketch`` and a ``sign`` of 1 or -1."""

    sketch: np.ndarray
    digest: np.ndarray
    sign: np.ndarray

    @classmethod
    def joined(cls, parts: list["Entries"]) -> "Entries":
        empty = cls(
            np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
        )
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, indexer: np.ndarray) -> "Entries":
        return Entries(*(column[indexer] for column in self))

    def among(self, sketch_ids: np.ndarray) -> "Entries":
        """Select the entries of ``sketch_ids``, which must be sorted, and reindex by position."""
        selected = self.take(np.isin(self.sketch, sketch_ids))
        return selected._replace(sketch=np.searchsorted(sketch_ids, selected.sketch))

    def net(self) -> "Entries":
        """Sort and deduplicate the digests of each sketch, dropping those whose signs cancel."""
        sorted_entries = self.take(np.lexsort([self.digest, self.sketch]))
        runs = run_offsets(sorted_entries.sketch, sorted_entries.digest)
        sign = np.sign(reduce_segments(np.add, sorted_entries.sign, runs))
        return sorted_entries.take(runs[:-1])._replace(sign=sign).take(sign != 0)


class Sketches(NamedTuple):
    """Concatenated sketches. Sketch ``n`` spans ``widths[n]`` columns, each with a cell per row."""

    columns: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, entries: Entries, widths: np.ndarray) -> "Sketches":
        sketches = cls(np.zeros(widths.sum(), COLUMN), widths)
        sketches.add(entries)
        return sketches

    @classmethod
    def wide_enough_for(cls, entries: Entries, n_sketches: int) -> "Sketches":
        """Build sketches, doubling the width of each until it can be fully decoded."""
        min_widths = np.maximum(
            np.bincount(entries.sketch, minlength=n_sketches) / N_ROWS, MIN_WIDTH
        )
        widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
        pending_ids = np.arange(n_sketches)
        while len(pending_ids):
            _, is_decoded = cls.of(
                entries.among(pending_ids), widths[pending_ids]
            ).peel()
            pending_ids = pending_ids[~is_decoded]
            widths[pending_ids] *= 2
        return cls.of(entries, widths)

    @property
    def sizes(self) -> np.ndarray:
        """The number of digests in each sketch."""
        counts = self.columns[:, 0, 1].astype(np.int32).astype(np.int64)
        return reduce_segments(np.add, counts, sizes_to_offsets(self.widths))

    def add(self, entries: Entries) -> np.ndarray:
        """Insert or delete entries according to their sign, and return the updated cell indices."""
        row = np.arange(N_ROWS)
        hashes = mix64(
            entries.digest[:, None] + (row + 1).astype(np.uint64) * GOLDEN_RATIO_64
        )
        column = hashes.astype(np.int64) % self.widths[entries.sketch, None]
        column += sizes_to_offsets(self.widths)[entries.sketch, None]
        delta = (
            _singleton_cells(entries.digest) * entries.sign.astype(np.uint64)[:, None]
        )
        np.add.at(self.columns, (column, row), delta[:, None])
        return (column * N_ROWS + row).ravel()

    def folded(self, indexer: np.ndarray, widths: np.ndarray) -> "Sketches":
        """Return the selected sketches as if they had been built with the given smaller widths."""
        source_widths = self.widths[indexer]
        sketch_ids = offsets_to_segment_ids(sizes_to_offsets(source_widths))
        column = concat_ranges(np.zeros_like(source_widths), source_widths)
        folded = np.zeros(widths.sum(), COLUMN)
        source = self.columns[
            sizes_to_offsets(self.widths)[indexer][sketch_ids] + column
        ]
        np.add.at(
            folded,
            sizes_to_offsets(widths)[sketch_ids] + column % widths[sketch_ids],
            source,
        )
        return Sketches(folded, widths)

    def peel(self) -> tuple[Entries, np.ndarray]:
        """Decode in place. Return the entries of fully decoded sketches and a success mask."""
        offsets = sizes_to_offsets(self.widths * N_ROWS)
        cells = self.columns.reshape(-1, 2)
        sketch_ids = offsets_to_segment_ids(offsets)
        dirty_indices = np.arange(len(cells))
        peeled = []
        while len(dirty_indices) and len(peeled) < MAX_PEELING_PASSES:
            counts = cells[dirty_indices, 1].astype(np.int32).astype(np.int64)
            sign_corrected = cells[dirty_indices] * counts.astype(np.uint64)[:, None]
            is_pure = (np.abs(counts) == 1) & (
                _singleton_cells(sign_corrected[:, 0])[:, 1] == sign_corrected[:, 1]
            )
            peeled.append(
                Entries(sketch_ids[dirty_indices], sign_corrected[:, 0], counts)
                .take(is_pure)
                .net()
            )
            dirty_indices = self.add(peeled[-1]._replace(sign=-peeled[-1].sign))
        is_decoded = ~reduce_segments(np.logical_or, cells.any(axis=1), offsets)
        entries = Entries.joined(peeled)
        return entries.take(is_decoded[entries.sketch]), is_decoded


def diff_sketches(old: Sketches, new: Sketches) -> Entries:
    """Return the symmetric difference of each sketch pair, with sign 1 for digests only in ``old``.

    Sketches are first subtracted at a small width, which is enough for similar sets, and the width
    doubles on failure. If the narrower sketch's full width also fails, each is decoded separately.
    """
    diffs = []
    pending_ids = np.arange(len(old.widths))
    common_widths = np.minimum(old.widths, new.widths)
    width = MIN_WIDTH
    while len(active_ids := pending_ids[common_widths[pending_ids] >= width]):
        widths = np.full(len(active_ids), width)
        diff_columns = (
            old.folded(active_ids, widths).columns
            - new.folded(active_ids, widths).columns
        )
        entries, is_decoded = Sketches(diff_columns, widths).peel()
        diffs.append(entries._replace(sketch=active_ids[entries.sketch]))
        pending_ids = np.setdiff1d(pending_ids, active_ids[is_decoded])
        width = 2 * width
    for sketches, sign in ((old, 1), (new, -1)):
        entries, is_decoded = sketches.folded(
            pending_ids, sketches.widths[pending_ids]
        ).peel()
        if not is_decoded.all():
            raise ValueError("a fingerprint is damaged: its digests cannot be listed")
        diffs.append(
            Entries(pending_ids[entries.sketch], entries.digest, sign * entries.sign)
        )
    return Entries.joined(diffs).net()


def _singleton_cells(digests: np.ndarray) -> np.ndarray:
    """Build a pure cell for each digest, holding the digest, its checksum and a count of 1."""
    return np.column_stack([digests, mix64(digests) << 32 | 1])
