"""Turn texts into token ids with a ready-made vocabulary."""

import os
import string
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fareloom.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
    release_memory,
    chunk_bounds,
)
from fareloom.llm.words import Words

CALL_BYTES = 1 << 12
MAX_REMEMBERED_BYTES = 64 << 20
IDLE_SECONDS = 3

IdsAndOffsets = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition, and the id that ends a document.

    Set ``by_word`` if the tokenizer ignores case, drops white space, and never joins letters with
    the punctuation after them. Each distinct word is then encoded only once, which gives the same
    ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Vocabulary":
        """Read the definition here, so that executors need no copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Encodes slices of texts, and remembers a bounded number of the words that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # A task owns one core, on which the tokenizer's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def encode(self, texts: pa.Array) -> IdsAndOffsets:
        """The ids of all texts end to end, each followed by the end id, and their offsets."""
        ids, offsets = (
            self._by_word(texts) if self._vocabulary.by_word else self._whole(texts)
        )
        ended = np.insert(ids, offsets[1:], self._vocabulary.end_id)
        return ended, offsets + np.arange(len(offsets))

    def _whole(self, texts: pa.Array) -> IdsAndOffsets:
        ids, sizes = [np.empty(0, "<u4")], []
        for start, stop in chunk_bounds(pc.binary_length(texts).to_numpy(), CALL_BYTES):
            strings = texts[start:stop].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(lists), "<u4"))
            sizes.extend(map(len, lists))
        return np.concatenate(ids), sizes_to_offsets(sizes)

    def _by_word(self, texts: pa.Array) -> IdsAndOffsets:
        words = Words.of(texts)
        coded = words.strings().dictionary_encode()
        parts = _split_trailing_punctuation(coded.dictionary).dictionary_encode()
        places = self._remember(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _gather(
            self._ids, self._offsets, places.reshape(2, -1).T.ravel()
        )
        ids, offsets = _gather(ids, offsets[::2], coded.indices.to_numpy())
        return ids, offsets[words.offsets]

    def _remember(self, distinct: pa.Array) -> np.ndarray:
        """Encode those of the words that are new, and give the places of all in memory."""
        if (
            self._words.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MAX_REMEMBERED_BYTES
        ):
            self._forget()
        wanted_at = (
            pc.index_in(self._words, value_set=distinct).fill_null(-1).to_numpy()
        )
        known = np.flatnonzero(wanted_at >= 0)
        places = np.full(len(distinct), -1)
        places[wanted_at[known]] = known
        new = np.flatnonzero(places < 0)
        places[new] = len(self._words) + np.arange(len(new))
        ids, offsets = self._whole(distinct.take(new))
        self._words, self._ids, self._offsets = (
            pa.concat_arrays([self._words, distinct.take(new)]),
            np.concatenate([self._ids, ids]),
            np.concatenate([self._offsets, offsets[1:] + len(self._ids)]),
        )
        return places

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, "<u4"), np.zeros(1, np.int64)


_RESTING: dict[Vocabulary, tuple[Encoder, threading.Timer]] = {}


@contextmanager
def borrowed_encoder(vocabulary: Vocabulary) -> Iterator[Encoder]:
    """The Python worker's encoder, which lasts from task to task and goes when none follows."""

    def dismiss() -> None:
        _RESTING.pop(vocabulary, None)
        release_memory()

    encoder, timer = _RESTING.pop(vocabulary, None) or (Encoder(vocabulary), None)
    if timer:
        timer.cancel()
    yield encoder
    timer = threading.Timer(IDLE_SECONDS, dismiss)
    timer.daemon = True
    _RESTING[vocabulary] = encoder, timer
    timer.start()


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """The lower-cased letters of all words, then the marks after them. Other words stay whole."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    # Some other last letters, such as a dotted capital I, turn into a letter and a mark.
    is_plain = pc.match_substring_regex(stems, r"^\pL*[\p{Ll}A-Z]$")
    data, offsets = to_bytes_and_offsets(words)
    cuts = (
        offsets[:-1] + pc.binary_length(pc.if_else(is_plain, stems, words)).to_numpy()
    )
    endings = to_binary_array(
        data[concat_ranges(cuts, offsets[1:] - cuts)],
        sizes_to_offsets(offsets[1:] - cuts),
    )
    stems = pc.if_else(is_plain, pc.ascii_lower(stems), words)
    return pa.concat_arrays([stems, endings.cast(stems.type)])


def _gather(ids: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> IdsAndOffsets:
    """The chosen stretches of ``ids`` end to end, and their new offsets."""
    sizes = np.diff(offsets)[rows]
    return ids[concat_ranges(offsets[rows], sizes)], sizes_to_offsets(sizes)
