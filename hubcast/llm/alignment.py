"""How the tokens of two tokenizers overlap, text by text.

Both tokenizers cut the same bytes, so their tokens end at two ascending lists of offsets.  Merging the two lists gives every
overlap: between two neighbouring ends lies one token of either side.  The merge is divided along diagonals: a binary search on each
finds how many ends of either list come first, so all pieces take the same number of steps and none needs another's result.  A group of tokens that
reaches over the border of two pieces is stitched together by its number.

Neither tokenizer has a token across a space that follows a visible character, so texts are cut there and each distinct stretch of a block of texts is
aligned once.  How often two ids overlap is counted over the corpus and comes back to each block.

A null or empty text has no tokens, nor has one that either tokenizer does not reproduce, such as a text with U+2581.  Repeated rows
count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from hubcast.llm.blocks import block_id, stored, with_known
from hubcast.llm.byte_bpe import BytePairEncoder, join_pieces
from hubcast.llm.text import WordTable, held, id_lists, in_pieces

_STRETCH = re.compile(r"(?<=\S)(?= )")
_ODD_SPACE = re.compile(r"\s ")


def split_merge(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut ascending ``a`` and ``b`` so that every piece of their merge takes ``steps`` steps; of equal ends, that of ``a`` comes first."""
    diagonals = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        first = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    return low, diagonals - low


def align(a: np.ndarray, b: np.ndarray, steps: int = 1 << 16) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Given where the tokens of two sides end: the pairs of tokens that overlap, and the group of each token of either side.

    Both sides cover the same bytes.  A group ends where both have an end.
    """
    links_a, links_b, groups_a, groups_b = [], [], [], []
    closed = 0
    cuts_a, cuts_b = split_merge(a, b, steps) if len(a) else (np.zeros(1, int), np.zeros(1, int))
    for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
        ours, theirs = a[a0:a1], b[b0:b1]
        at_a = np.arange(len(ours)) + np.searchsorted(theirs, ours, "left")
        at_b = np.arange(len(theirs)) + np.searchsorted(ours, theirs, "right")
        ends, from_b = np.empty(len(ours) + len(theirs), np.int64), np.zeros(len(ours) + len(theirs), bool)
        ends[at_a], ends[at_b], from_b[at_b] = ours, theirs, True
        before = np.append(max(a[a0 - 1] if a0 else 0, b[b0 - 1] if b0 else 0), ends[:-1])
        new = ends > before  # an end that both sides have closes a group at its second step, which spans nothing
        group = closed + np.cumsum(~new) - ~new
        passed_b = np.cumsum(from_b) - from_b
        links_a.append((a0 + np.arange(len(ends)) - passed_b)[new])
        links_b.append((b0 + passed_b)[new])
        groups_a.append(group[at_a])
        groups_b.append(group[at_b])
        closed += int((~new).sum())
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return joined(links_a), joined(links_b), joined(groups_a), joined(groups_b)


class _Tokenizers:
    """Both tokenizers, with what their ids stand for."""

    def __init__(self, rank_file: bytes, vocabulary: bytes):
        self.first = BytePairEncoder(rank_file)
        self.second = SentencePieceProcessor(model_proto=vocabulary)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the vocabulary has pieces that reach across a space")
        self.pieces = pa.array([bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)], pa.large_binary())
        space = [self.second.piece_to_id("▁")]
        # It adds the first space itself, except to nothing.
        self.stretches = WordTable(lambda stretch: np.array(self.second.encode(stretch[1:]) or space, np.int32).tobytes())

    @cached_property
    def names(self) -> tuple[pa.LargeBinaryArray, int]:
        """Each id as decimal text and what follows it: those of the first side before ``,`` and ``|``, then those of the second before ``,`` and ``;``."""
        sides = ((len(self.first.bytes_by_id), b",|"), (len(self.pieces), b",;"))
        return pa.array([b"%d%c" % (i, mark) for size, marks in sides for mark in marks for i in range(size)], pa.large_binary()), 2 * sides[0][0]

    def aligned(self, stretches: list[str]) -> dict[str, np.ndarray | list[bytes]]:
        """For each stretch: whether both sides reproduce it, its numbers of tokens, groups and links, its groups as text, and the pairs of ids of its links."""
        ids = [[encode(x) for x in stretches] for encode in (self.first.encode, self.stretches.__getitem__)]
        lists = [id_lists(side) for side in ids]
        whole = pa.array(stretches, pa.string()).cast(pa.large_binary())
        same = [pc.equal(join_pieces(side, pieces), whole).to_numpy(zero_copy_only=False) for side, pieces in zip(lists, (self.first.bytes_by_id, self.pieces))]
        good = same[0] & same[1]
        lists = [side.filter(pa.array(good)) for side in lists]
        counts = [side.value_lengths().to_numpy().astype(np.int64) for side in lists]
        a, b = (side.flatten().to_numpy().astype(np.int64) for side in lists)
        lengths = [pc.binary_length(pieces).fill_null(0).to_numpy() for pieces in (self.first.bytes_by_id, self.pieces)]
        link_a, link_b, group_a, group_b = align(np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b]))
        owner = np.repeat(np.arange(good.sum()), counts[0])
        groups = np.bincount(owner, np.diff(group_a, append=group_a[-1:] + 1), good.sum()).astype(np.int64)
        links = np.bincount(owner[link_a], minlength=good.sum())

        # Groups as text: the tokens of the first side, then those of the second.
        names, second = self.names
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a, "left")] = a + last_a * (second // 2)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = second + b + last_b * len(self.pieces)
        offsets = pa.array(np.append(0, np.cumsum(counts[0] + counts[1])), pa.int32())
        texts = join_pieces(pa.ListArray.from_arrays(offsets, pa.array(order)), names).to_pylist()

        def spread(values: np.ndarray) -> np.ndarray:
            out = np.zeros(len(stretches), np.int64)
            out[good] = values
            return out

        written = iter(texts)
        return {"good": good, "n_a": spread(counts[0]), "n_b": spread(counts[1]), "n_groups": spread(groups), "n_links": spread(links),
                "groups": [next(written) if ok else b"" for ok in good], "pairs": a[link_a] << 32 | b[link_b]}


class _Numbers(dict):
    """Numbers keys from 0 on as they come."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _stretches(text: str) -> list[str]:
    """``text`` behind a space, cut at every space that follows a visible character."""
    if _ODD_SPACE.search(text) or text[0] == " ":
        return _STRETCH.split(" " + text)
    return [" " + word for word in text.split(" ")]


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _blocks(docs: DataFrame, key: str, text: str, rank_file: bytes, vocabulary: bytes, block_bytes: int) -> DataFrame:
    """Blocks of texts: a row for each text, one with the links of all stretches (``links``), and one for each distinct pair of ids."""
    shared = docs.sparkSession.sparkContext.broadcast((rank_file, vocabulary))  # vocabulary files: a few MB at most
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("key", docs.schema[key].dataType), *(T.StructField(name, T.LongType()) for name in _COUNTS),
        T.StructField("groups_sha256", T.StringType()), T.StructField("stretches", T.BinaryType()), T.StructField("sizes", T.BinaryType()), T.StructField("links", T.BinaryType()),
        T.StructField("number", T.IntegerType()), T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()), T.StructField("n", T.LongType())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, kinds = held(_Tokenizers, *shared.value), None
        for number, piece in enumerate(in_pieces(batches, "text", block_bytes)):
            kinds = kinds or pa.schema([("block", pa.int64()), ("key", piece.schema.field("key").type), *((name, pa.int64()) for name in _COUNTS), ("groups_sha256", pa.string()),
                                        ("stretches", pa.binary()), ("sizes", pa.binary()), ("links", pa.binary()), ("number", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])

            def batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
                columns["block"] = pa.array([block_id(number)] * size)
                return pa.RecordBatch.from_arrays([columns.get(field.name, pa.nulls(size, field.type)) for field in kinds], schema=kinds)

            numbers = _Numbers()
            texts = [np.fromiter(map(numbers.__getitem__, _stretches(body)), np.int32) if (body := x.as_py()) else np.zeros(0, np.int32) for x in piece.column("text")]
            found = tokenizers.aligned(list(numbers)) if numbers else None
            texts = [x if len(x) and found["good"][x].all() else np.zeros(0, np.int32) for x in texts]
            counts = {name: pa.array([int(found[name][x].sum()) if len(x) else 0 for x in texts], pa.int64()) for name in _COUNTS}
            written = lambda x: hashlib.sha256(b"".join(map(found["groups"].__getitem__, x.tolist()))[:-1]).hexdigest() if len(x) else ""
            yield batch(piece.num_rows, key=piece.column("key"), groups_sha256=pa.array(map(written, texts), pa.string()), stretches=pa.array([x.tobytes() for x in texts], pa.binary()), **counts)
            if found:
                times = np.bincount(np.concatenate(texts), minlength=len(numbers))
                pairs, links = np.unique(found["pairs"], return_inverse=True)
                seen = np.bincount(links, np.repeat(times, found["n_links"]), len(pairs)).astype(np.int64)
                yield batch(1, sizes=pa.array([found["n_links"].astype(np.int32).tobytes()], pa.binary()), links=pa.array([links.astype(np.int32).tobytes()], pa.binary()))
                yield batch(len(pairs), number=pa.array(np.arange(len(pairs)), pa.int32()), a=pa.array(pairs >> 32).cast(pa.int32()), b=pa.array(pairs & 0xFFFFFFFF).cast(pa.int32()), n=pa.array(seen))

    return stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(rows, schema), "alignment")


def alignments(docs: DataFrame, rank_file: bytes, vocabulary: bytes, key: str = "doc_id", text: str = "text", block_bytes: int = 12_000_000) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256``.

    The first tokenizer works on bytes by ``rank_file``, the second by the pieces of ``vocabulary``; both see the text behind a space.  The count of a pair of ids is the
    number of overlaps that it has in all of ``docs``.  ``count_sum`` adds up these counts over the overlaps of a text, and ``n_best``
    says for how many of them no other id of the first side overlaps that of the second more often.
    """
    blocks = _blocks(docs, key, text, rank_file, vocabulary, block_bytes)
    entries = blocks.where("number is not null").select("block", "number", "a", "b", "n")
    pairs = entries.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = pairs.groupBy("b").agg(F.max("count").alias("best"))  # one row per id of the second vocabulary
    known = entries.join(pairs.join(F.broadcast(best), "b"), ["a", "b"]).select("block", "number", "count", (F.col("count") == F.col("best")).alias("best"))
    names = ["key", *_COUNTS, "n_best", "count_sum", "groups_sha256"]
    schema = T.StructType([blocks.schema["key"], *(T.StructField(name, T.LongType()) for name in names[1:-1]), T.StructField("groups_sha256", T.StringType())])

    def add(rows: pa.Table, known: pa.Table) -> pa.Table:
        stretches = rows.column("stretches")
        texts = rows.filter(pc.is_valid(stretches))
        tables = rows.filter(pc.is_valid(rows.column("links")))
        totals = {"n_best": np.zeros(1, np.int64), "count_sum": np.zeros(1, np.int64)}
        if tables.num_rows:
            sizes, links = (np.frombuffer(tables.column(name)[0].as_py(), np.int32) for name in ("sizes", "links"))
            at, owner = known.column("number").to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            for name, column in (("n_best", "best"), ("count_sum", "count")):
                values = np.zeros(len(at), np.int64)
                values[at] = known.column(column).to_numpy()
                sums = np.append(0, np.cumsum(values[links]))
                ends = np.cumsum(sizes)
                totals[name] = sums[ends] - sums[ends - sizes]
        found = [np.frombuffer(x.as_py(), np.int32) for x in texts.column("stretches")]
        sums = {name: pa.array([int(values[x].sum()) for x in found], pa.int64()) for name, values in totals.items()}
        return pa.table({name: sums.get(name, texts.column(name) if name in texts.column_names else None) for name in names})

    rows = blocks.where("number is null").drop("number", "a", "b", "n")
    return with_known(rows, known, add, schema).withColumnRenamed("key", key)
