"""Words, hashes and per-word tables shared by the text operators.

A word is a run of characters other than ASCII white space.  Words are handled
as UTF-8 bytes, so lower-casing them changes the letters A to Z only.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\x0b\x0c\r"
PUNCTUATION = string.punctuation.encode()


class WordTable(dict):
    """Bytes that ``make`` computes once per distinct key, kept until they fill about ``room`` bytes of memory.

    Python workers serve many tasks, so frequent words are computed once per
    worker; keys that come when the table is full are computed again each time they occur.
    """

    def __init__(self, make: Callable[[object], bytes], room: int = 64_000_000):
        super().__init__()
        self.make = make
        self.room = room

    def __missing__(self, key):
        value = self.make(key)
        if self.room > 0:
            self.room -= sys.getsizeof(key) + sys.getsizeof(value) + 80  # with its share of the table
            self[key] = value
        return value

    def join(self, keys: Iterable) -> bytes:
        """The values of ``keys``, one after the other."""
        return b"".join(map(self.__getitem__, keys))


@lru_cache(maxsize=1)
def held(make: Callable, *given):
    """``make(*given)``, kept by the worker until another operator asks for something else.

    A worker thus holds the tables of one operator at a time, however many it serves in its life.  Operators that
    need room and have no tables clear it.
    """
    return make(*given)


def lower_words(text: str | None) -> list[bytes]:
    """Words of ``text`` with A to Z in lower case; none for a null text."""
    return text.encode().lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


_ODD = np.random.default_rng(20).integers(1, 2**63, 16, np.uint64) | np.uint64(1)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, given the words' hashes."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed += hashes[i:i + n] * _ODD[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD[-1]
    return mixed ^ (mixed >> np.uint64(29))


def ngram_set(text: str | None, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word n-grams of ``text``; a text of fewer words is one n-gram."""
    hashes = word_hashes(lower_words(text))
    if 0 < len(hashes) < size:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    return np.unique(shingle_hashes(hashes, size))


def set_id(ngrams: np.ndarray) -> int | None:
    """A number for a set of n-grams; null for an empty one."""
    return xxhash.xxh3_64_intdigest(ngrams.tobytes()) - (1 << 63) if len(ngrams) else None


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """An Arrow list of 32-bit integers for each element of ``encoded``."""
    offsets = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts in ``column`` hold about ``max_bytes`` together, or one longer text."""
    for batch in batches:
        sizes = batch.column(column).cast(pa.binary()).fill_null(b"")
        ends = np.cumsum(pc.binary_length(sizes).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop
