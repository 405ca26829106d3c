"""Text fingerprints that support paragraph-level diffs.

A fingerprint is a base64-encoded invertible sketch of a text's paragraph digests. Two stored
fingerprints can be compared exactly without the original texts. A paragraph is a non-empty line.
Repeated paragraphs count once per occurrence, and paragraph order is ignored.

The column functions need no shuffle, process every row independently, including duplicates, and
return no rows for empty input. Null texts are treated as empty. Fingerprints grow with the text.
"""

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from fareloom.llm.batches import (
    ROW_BYTES,
    to_binary_array,
    expose_package,
    sizes_to_offsets,
    offsets_to_segment_ids,
    chunk_bounds,
)
from fareloom.llm.lookup_sketch import (
    COLUMN,
    MIN_WIDTH,
    Entries,
    Sketches,
    diff_sketches,
)

SLICE_BYTES = 4 << 20
CHANGES = "likeness double, removed array<long>, added array<long>"


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a whole text. Equal texts have equal fingerprints."""
    return _apply_sliced_udf(
        lambda texts: _encode_sketches(_build_sketches(texts)), "string", text
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Return the ``removed`` and ``added`` paragraph digests and the ``likeness`` of the texts.

    ``likeness`` is the Jaccard similarity of their paragraphs, or 1 if neither has any. A null
    fingerprint represents the empty text, and a corrupt one raises an error.
    """
    return _apply_sliced_udf(
        lambda *arrays: _to_struct_array(
            _compare_sketches(*map(_decode_sketches, arrays))
        ),
        CHANGES,
        old,
        new,
    )


def compare_texts(old: Column | str, new: Column | str) -> Column:
    """Compute ``old_fingerprint``, ``new_fingerprint`` and their diff in a single pass."""

    def fingerprint_and_compare(*texts: pa.Array) -> pa.Array:
        old_sketches, new_sketches = map(_build_sketches, texts)
        fingerprints = {
            "old_fingerprint": _encode_sketches(old_sketches),
            "new_fingerprint": _encode_sketches(new_sketches),
        }
        return _to_struct_array(
            fingerprints | _compare_sketches(old_sketches, new_sketches)
        )

    return _apply_sliced_udf(
        fingerprint_and_compare,
        f"old_fingerprint string, new_fingerprint string, {CHANGES}",
        old,
        new,
    )


def paragraph_digests(text: str) -> dict[int, str]:
    """Map each digest to its paragraph, for looking up the digests that a comparison returns."""
    paragraphs, occurrences = {}, {}
    for paragraph in filter(None, text.split("\n")):
        occurrence = occurrences[paragraph] = occurrences.get(paragraph, 0) + 1
        paragraphs[xxhash.xxh64_intdigest(paragraph.encode(), occurrence) >> 1] = (
            paragraph
        )
    return paragraphs


def _apply_sliced_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    expose_package(SparkSession.active())

    @arrow_udf(return_type)
    def fingerprints_udf(*arrays: pa.Array) -> pa.Array:
        row_sizes = sum(
            pc.binary_length(array).to_numpy() + ROW_BYTES for array in arrays
        )
        bounds = chunk_bounds(row_sizes, SLICE_BYTES)
        return pa.concat_arrays(
            [func(*(array[start:stop] for array in arrays)) for start, stop in bounds]
        )

    return fingerprints_udf(*(coalesce(column, lit("")) for column in columns))


def _build_sketches(texts: pa.Array) -> Sketches:
    digests = [
        np.fromiter(paragraph_digests(text), np.uint64) for text in texts.to_pylist()
    ]
    sketch_ids = offsets_to_segment_ids(
        sizes_to_offsets([len(text_digests) for text_digests in digests])
    )
    entries = Entries(sketch_ids, np.concatenate(digests), np.ones_like(sketch_ids))
    return Sketches.wide_enough_for(entries, len(texts))


def _encode_sketches(sketches: Sketches) -> pa.Array:
    offsets = sizes_to_offsets(sketches.widths * COLUMN.itemsize)
    rows = to_binary_array(sketches.columns.view(np.uint8), offsets).to_pylist()
    return pa.array([base64.b64encode(row) for row in rows], pa.string())


def _decode_sketches(fingerprints: pa.Array) -> Sketches:
    empty_sketch = bytes(MIN_WIDTH * COLUMN.itemsize)
    rows = [
        base64.b64decode(encoded) or empty_sketch
        for encoded in fingerprints.to_pylist()
    ]
    widths, remainders = np.divmod([len(row) for row in rows], COLUMN.itemsize)
    if remainders.any() or (np.bitwise_count(widths) != 1).any():
        raise ValueError("a fingerprint is damaged: its length fits no sketch")
    return Sketches(np.frombuffer(b"".join(rows), COLUMN), widths)


def _compare_sketches(old: Sketches, new: Sketches) -> dict:
    diff, changes = diff_sketches(old, new), {}
    for name, sign in (("removed", 1), ("added", -1)):
        entries = diff.take(diff.sign == sign)
        offsets = np.searchsorted(
            entries.sketch, np.arange(len(old.widths) + 1)
        ).astype(np.int32)
        changes[name] = pa.ListArray.from_arrays(
            offsets, entries.digest.astype(np.int64)
        )
    intersection_sizes = old.sizes - changes["removed"].value_lengths().to_numpy()
    union_sizes = old.sizes + new.sizes - intersection_sizes
    return {
        "likeness": np.where(
            union_sizes > 0, intersection_sizes / np.maximum(union_sizes, 1), 1.0
        )
    } | changes


def _to_struct_array(columns: dict) -> pa.Array:
    return pa.record_batch(columns).to_struct_array()
