"""Byte-level byte-pair encoding of whole texts, and decoding back to bytes.

A split pattern cuts a text into pieces.  Each distinct piece is encoded once
per worker by merging its adjacent parts in the order of a rank file, and a text's
ids are the ids of its pieces in order.  Decoding concatenates the bytes that
the ids stand for.
"""

from __future__ import annotations

import re
import string
from array import array
from base64 import b64decode
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hubcast.llm.text import WordTable, held, id_lists

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space before a space: only there can a piece reach across a space that
# does not follow a visible character.
_SPACE_RUN = re.compile(r"\s ")


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks by byte string from a rank file: a base64 string and its rank on each line."""
    return {b64decode(piece): int(rank) for piece, rank in map(bytes.split, data.splitlines()) }


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``piece``: of all adjacent parts, the pair of lowest rank (the leftmost on ties) merges first.

    Takes n log n steps for n bytes, so a piece of millions of bytes is no special case.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    stop = list(range(1, size + 1))  # end of the part that starts here; 0 inside a part
    start = list(range(-1, size))  # start of the part that ends here
    pairs = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, left, end = heappop(pairs)
        middle = stop[left]
        if not middle or middle >= size or stop[middle] != end:
            continue  # one of the two parts has merged with another since
        stop[left], stop[middle], start[end] = end, 0, left
        if end < size and (rank := ranks.get(piece[left:stop[end]])) is not None:
            heappush(pairs, (rank, left, stop[end]))
        if left and (rank := ranks.get(piece[start[left]:end])) is not None:
            heappush(pairs, (rank, start[left], end))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:stop[at]]])
        at = stop[at]
    return ids


class BytePairEncoder:
    """Encodes texts by the ranks of a rank file; remembers frequent pieces."""

    def __init__(self, rank_file: bytes):
        self.ranks = read_ranks(rank_file)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces = WordTable(self._piece, 32_000_000)
        self.after_space = WordTable(self._after_space, 96_000_000)

    def _piece(self, piece: str) -> bytes:
        return array("i", merge_by_rank(piece.encode(), self.ranks)).tobytes()

    def _after_space(self, rest: str) -> bytes:
        if rest.isascii() and rest.isalpha():  # one piece in any case
            return self._piece(" " + rest)
        stem = rest.rstrip(string.punctuation)
        if len(stem) < len(rest) and stem.isalpha():
            return self.after_space[stem] + self.pieces[rest[len(stem):]]
        return self.pieces.join(self.split(" " + rest))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        if _SPACE_RUN.search(text):
            return self.pieces.join(self.split(text))
        first, *rest = text.split(" ")
        return self.pieces.join(self.split(first)) + self.after_space.join(rest)

    @cached_property
    def bytes_by_id(self) -> pa.LargeBinaryArray:
        """What each id stands for; null for one that the rank file lacks."""
        by_id = {rank: piece for piece, rank in self.ranks.items()}
        return pa.array([by_id.get(i) for i in range(max(by_id, default=-1) + 1)], pa.large_binary())


def join_pieces(lists: pa.ListArray, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
    """The pieces that each list of ids names, one after the other; null for a null list."""
    if not len(lists):
        return pa.array([], pa.large_binary())
    # Taken pieces lie next to each other, so only the borders between lists are left to find.
    taken = pieces.take(lists.flatten())
    if taken.null_count:
        raise ValueError("an id without a piece")
    ends = np.cumsum(np.append(0, lists.value_lengths().fill_null(0).to_numpy()))
    _, borders, data = taken.buffers()
    borders = np.frombuffer(borders, np.int64, len(taken) + 1, taken.offset * 8)[ends] if len(taken) else np.zeros(len(ends), np.int64)
    joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(borders.tobytes()), data])
    return pc.if_else(lists.is_valid(), joined, None) if lists.null_count else joined


def token_ids(spark: SparkSession, text: str | Column, rank_file: bytes) -> Column:
    """Ids of each text as an array of integers; an empty array for a null or empty text."""
    shared = spark.sparkContext.broadcast(rank_file)  # a vocabulary file: a few MB at most

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = held(BytePairEncoder, shared.value)
        return id_lists([encoder.encode(text.as_py()) for text in texts])

    return encode(text)


def decoded_bytes(spark: SparkSession, ids: str | Column, rank_file: bytes) -> Column:
    """The bytes that each array of ids stands for; null for a null array."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return join_pieces(lists, held(BytePairEncoder, shared.value).bytes_by_id).cast(pa.binary())

    return decode(ids)
