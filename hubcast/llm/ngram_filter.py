"""Scores of texts under a bigram model whose counts live in a log-frequency Bloom filter.

Exact counts of all training words give a plain add-one score.  The model itself keeps
counts of word pairs in bit arrays: a pair seen c times is entered with the levels 1 to 1 + log2(c), and
a reader asks for level after level until one is missing, which gives the count to within a
factor of two.  Every pair is entered, those seen once too.  The filter is split into
segments by hash, and each is as long as its own pairs need to fill half of it, so the
filter grows with the corpus and its error rate stays: one in 16 pairs that were never seen passes for
seen.

No task and no executor holds the whole filter.  Texts are read in blocks, and a block sends its distinct words and
pairs to the segments that own them.  Each segment is filled and asked in one task, and its answers go back to the
blocks.  Segments become more as the corpus grows, so their size is bounded.

Words are told apart by 64-bit hashes.  Each text ends with one end token, which is all
that a null or empty text has.  A text longer than a block is a block of its own.  Repeated rows and keys count and are
scored each time; other columns than key and text are not read; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubcast.llm.blocks import block_id, stored, with_known
from hubcast.llm.text import held, in_pieces, lower_words, shingle_hashes, word_hashes

PROBES = 4
LEAST_SEGMENT_BITS = 11
_END = np.array([xxhash.xxh3_64_intdigest(b"\n")], np.uint64)  # no word holds white space
_LEVEL, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text`` and of its end."""
    return np.concatenate([word_hashes(lower_words(text)), _END])


class CountFilter:
    """Counts of n-grams, to within a factor of two, in as many bits as they fill by half.

    ``grams`` are hashes and ``counts`` how often each was seen; one that is named several times counts as the sum.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        grams, at = np.unique(grams, return_inverse=True)
        levels = 1 + np.log2(np.bincount(at, counts, len(grams))).astype(np.int64)
        self.bits = np.zeros(max(8, math.ceil(levels.sum() * PROBES / math.log(2))), bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            self.bits[self._positions(grams[levels >= level], level)] = True

    def _positions(self, grams: np.ndarray, level: int) -> np.ndarray:
        """Bits of each n-gram (columns) for one level."""
        mixed = (grams ^ np.array([level], np.uint64) * _LEVEL) * _SPREAD
        mixed ^= mixed >> np.uint64(32)
        step = (mixed * _LEVEL) >> np.uint64(33) | np.uint64(1)
        return ((mixed >> np.uint64(7)) + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(len(self.bits))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """The highest level of each n-gram; 0 for one that was never entered."""
        levels = np.zeros(len(grams), np.uint8)
        left, level = np.arange(len(grams)), 1
        while len(left):
            left = left[self.bits[self._positions(grams[left], level)].all(0)]
            levels[left] = level
            level += 1
        return levels


def counts_of_levels(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts 2^(level-1) to 2^level - 1 that each level stands for."""
    return np.where(levels > 0, 0.75 * 2.0**levels - 0.5, 0.0)


def _pairs(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct pairs of adjacent words in texts that begin at ``starts``, the place of each pair among them, and which words end a pair."""
    ends = np.ones(len(words), bool)
    ends[starts] = False
    return *np.unique(shingle_hashes(words, 2)[ends[1:]], return_inverse=True), ends


def _slices(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring ``cuts``."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


# A segment has a bounded number of pairs, so 32 bits of a hash tell them apart well enough for a filter that errs once in 16 times.
_SENT = {"words": np.uint64, "word_n": np.int32, "pairs": np.uint32, "pair_n": np.int32}


def _blocks(docs: DataFrame, learn: Column, key: str, text: str, segment_bits: int, block_bytes: int) -> DataFrame:
    """Blocks of texts: a row for each text (``tokens``: places in the block's vocabulary), one with the ``vocabulary``, and one for each segment.

    The latter hold the distinct words and pairs that the segment owns, in order of their hashes, and how often each occurs in texts to learn from.
    """
    binary = ["tokens", "vocabulary", *_SENT]
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("key", docs.schema[key].dataType), T.StructField("segment", T.IntegerType()),
                           *(T.StructField(name, T.BinaryType()) for name in binary)])
    edges = np.arange(1 << segment_bits, dtype=np.uint64) << np.uint64(64 - segment_bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held.cache_clear()
        for number, piece in enumerate(in_pieces(batches, "text", block_bytes)):
            kinds = pa.schema([("block", pa.int64()), ("key", piece.schema.field("key").type), ("segment", pa.int32()), *((name, pa.binary()) for name in binary)])

            def batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
                columns["block"] = pa.array([block_id(number)] * size)
                return pa.RecordBatch.from_arrays([columns.get(field.name, pa.nulls(size, field.type)) for field in kinds], schema=kinds)

            each = [tokens(body.as_py()) for body in piece.column("text")]
            ends = np.cumsum([0, *map(len, each)])
            found = np.concatenate(each)
            vocabulary, places = np.unique(found, return_inverse=True)
            yield batch(piece.num_rows, key=piece.column("key"), tokens=_slices(places.astype(np.int32), ends))
            yield batch(1, vocabulary=pa.array([vocabulary.tobytes()], pa.binary()))

            learns = np.repeat(piece.column("learn").to_numpy(zero_copy_only=False), np.diff(ends))
            pairs, pair_places, second = _pairs(found, ends[:-1])
            count = lambda at, mine, size: np.bincount(at[mine], minlength=size).astype(np.int32)
            cuts = [np.append(np.searchsorted(grams, edges), len(grams)) for grams in (vocabulary, pairs)]
            used = np.flatnonzero(np.diff(cuts[0]) + np.diff(cuts[1]))
            short = (pairs << np.uint64(segment_bits) >> np.uint64(32)).astype(np.uint32)
            values = (vocabulary, count(places, learns, len(vocabulary)), short, count(pair_places, learns[second], len(pairs)))
            # Segments without an entry span nothing, so their cuts can be left out.
            of_used = [np.append(cut[used], cut[-1]) for cut in cuts]
            yield batch(len(used), segment=pa.array(used, pa.int32()), **{name: _slices(x, of_used["pair" in name]) for name, x in zip(_SENT, values)})

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    return stored(texts.mapInArrow(rows, schema), "ngram_filter")


def _answered(rows: pa.Table) -> pa.Table:
    """Fills one segment and asks it for what each block sent: exact counts of words and levels of pairs.  The first row has the segment's totals."""
    words, word_n, pairs, pair_n = (_joined(rows.column(name), kind) for name, kind in _SENT.items())
    distinct, at = np.unique(words, return_inverse=True)
    totals = np.bincount(at, word_n, len(distinct)).astype(np.int64)
    pairs = pairs.astype(np.uint64)
    levels = CountFilter(pairs[pair_n > 0], pair_n[pair_n > 0]).levels(pairs)
    cuts = [np.append(0, np.cumsum(pc.binary_length(rows.column(name)).to_numpy(), dtype=np.int64)) // 4 for name in ("word_n", "pair_n")]
    once = lambda value: pa.array([int(value)] + [0] * (rows.num_rows - 1), pa.int64())
    return pa.table({"block": rows.column("block"), "segment": rows.column("segment"), "counts": _slices(totals[at], cuts[0]), "levels": _slices(levels, cuts[1]),
                     "total": once(totals.sum()), "n_distinct": once(np.count_nonzero(totals))})


def score(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", prior: float = 3000.0, block_bytes: int = 12_000_000,
          segment_bytes: int = 1 << 24) -> DataFrame:
    """Key of each row of ``docs`` with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``; rows where ``learn`` holds train the model.

    Both scores are log10 probabilities of the whole text.  ``base_score`` takes each
    token by its exact count in the training texts, plus one.  ``score`` mixes the pair
    counts of the filter with that, which weighs as much as ``prior`` sightings.  A segment answers for about ``segment_bytes`` of text.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    segment_bits = max(LEAST_SEGMENT_BITS, (size // segment_bytes).bit_length())
    blocks = _blocks(docs, learn, key, text, segment_bits, block_bytes)
    asked = blocks.where("segment is not null").select("block", "segment", *_SENT)
    answers = stored(asked.groupBy("segment").applyInArrow(_answered, "block long, segment int, counts binary, levels binary, total long, n_distinct long"), "ngram_answers")
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("n_distinct"), F.lit(0))).first()
    floor = total + distinct + 1

    def scored(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("segment")
        counts, levels = _joined(known.column("counts"), np.int64), _joined(known.column("levels"), np.uint8)
        texts = rows.filter(pc.is_valid(rows.column("tokens")))
        vocabulary = _joined(rows.column("vocabulary").drop_null(), np.uint64)
        places = _joined(texts.column("tokens"), np.int32)
        sizes = pc.binary_length(texts.column("tokens")).to_numpy().astype(np.int64) // 4
        starts = np.cumsum(sizes) - sizes
        seen = counts[places]
        chance = (seen + 1) / floor
        _, pair_places, second = _pairs(vocabulary[places], starts)
        context = seen[:-1][second[1:]]
        pairs = np.minimum(counts_of_levels(levels)[pair_places], context)
        chance[second] = (pairs + prior * chance[second]) / (context + prior)
        summed = lambda values: np.add.reduceat(values, starts)
        return pa.table({"key": texts.column("key"), "n_tokens": sizes, "n_known": summed((seen > 0).astype(np.int64)),
                         "base_score": summed(np.log10(seen + 1.0)) - sizes * math.log10(floor), "score": summed(np.log10(chance))})

    schema = T.StructType([blocks.schema["key"], T.StructField("n_tokens", T.LongType()), T.StructField("n_known", T.LongType()),
                           T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())])
    texts = blocks.where("segment is null").select("block", "key", "tokens", "vocabulary")
    return with_known(texts, answers.select("block", "segment", "counts", "levels"), scored, schema).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
