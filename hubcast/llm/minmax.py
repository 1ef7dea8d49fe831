"""Near-duplicate documents by min-max hashing.

Under each permutation of all hashes, both the lowest and the highest hash of a text's shingles are kept, so half as many
permutations give a signature of the same length.  Signatures are cut into bands; texts that agree on a whole band are compared on
their full sets of shingles.  With 40 bands of 6 values, two texts that share 80 % of their shingles miss all bands once in 200,000 times.

Texts are grouped, so links inside a known group are not needed.  First each band compares its texts with one of them, the one that
agrees with most others; after that only texts of different groups are compared, one of the two must have few shingles that
none of these texts share, and a sketch of either must not tell them apart.  Texts with equal sets form one group without being compared.

A text of fewer words than a shingle is one shingle.  A null text, or one without a word, has an empty set and is
linked with nothing.  Repeated rows stay, each in the group of its text.  Very long texts are hashed in slices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubcast.llm.blocks import stored
from hubcast.llm.components import connected_components
from hubcast.llm.ngram_join import grouped_keys, verified
from hubcast.llm.text import held, in_pieces, ngram_set, set_id
from hubcast.session import cut_lineage
from hubcast.sources.hub_tables import small

_SLICE = 512
_SKETCH_BITS = 1024
_WEIGHTS = np.random.default_rng(21).integers(1, 2**63, 66, np.uint64) | np.uint64(1)


def signatures(ngrams: np.ndarray, permutations: np.ndarray) -> np.ndarray:
    """Lowest and highest value of a set under each permutation (a row with an odd factor and a mask): one row of two per permutation."""
    values = (ngrams >> np.uint64(32)).astype(np.uint32)
    factors, masks = np.ascontiguousarray(permutations[:, :1]), np.ascontiguousarray(permutations[:, 1:])
    low, high = np.full(len(permutations), 2**32 - 1, np.uint32), np.zeros(len(permutations), np.uint32)
    room = np.empty((len(permutations), min(_SLICE, len(values))), np.uint32)
    for start in range(0, len(values), _SLICE):
        part = values[start:start + _SLICE]
        mixed = np.bitwise_xor(part, masks, out=room[:, :len(part)])
        np.multiply(mixed, factors, out=mixed)
        np.minimum(low, mixed.min(1), out=low)
        np.maximum(high, mixed.max(1), out=high)
    return np.stack([low, high], 1)


def band_values(values: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit hash of every ``rows`` values and of the number of their band, so equal values of two bands do not meet."""
    bands = values.reshape(-1, rows).astype(np.uint64)
    mixed = (bands * _WEIGHTS[2:rows + 2]).sum(1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64) * _WEIGHTS[0]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _WEIGHTS[1]
    return (mixed ^ mixed >> np.uint64(29)).view(np.int64)


def sketch(ngrams: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each of 1024 bits: two sets differ in at least as many shingles as bits."""
    return np.packbits((np.bincount((ngrams % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def _sets(docs: DataFrame, key: str, text: str, size: int, bands: int, rows: int) -> DataFrame:
    """``key``, ``n`` and ``set_id`` of each row; the first row of each set in a task also has ``bands``."""
    drawn = np.random.default_rng(12).integers(0, 2**32, (bands * rows // 2, 2), np.uint32) | np.array([1, 0], np.uint32)
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n", T.LongType()), T.StructField("set_id", T.LongType()),
                           T.StructField("bands", T.ArrayType(T.LongType()))])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held.cache_clear()
        seen = set()
        for batch in in_pieces(batches, "text"):
            found = [ngram_set(body.as_py(), size) for body in batch.column("text")]
            names = [set_id(ngrams) for ngrams in found]
            agreed = [None] * len(found)
            for i, name in enumerate(names):
                if name is not None and name not in seen:
                    seen.add(name)
                    agreed[i] = band_values(signatures(found[i], drawn), rows)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(map(len, found), pa.int64()), pa.array(names, pa.int64()), pa.array(agreed, pa.list_(pa.int64()))],
                                             ["key", "n", "set_id", "bands"])

    return stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(sets, schema), "minmax")


def _whole_sets(docs: DataFrame, text: str, size: int, known: DataFrame) -> DataFrame:
    """``set_id``, ``n``, ``sketch`` and ``ngrams`` of the ``known`` sets.

    They are hashed anew rather than kept from the first pass: most texts resemble no other, and their sets take more room than the texts.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held.cache_clear()
        seen = set()
        for batch in in_pieces(batches, "text", 2_000_000):
            found = {}
            for body in batch.column("text"):
                ngrams = ngram_set(body.as_py(), size)
                if len(ngrams) and (name := set_id(ngrams)) not in seen:
                    seen.add(name)
                    found[name] = ngrams.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(map(len, found.values()), pa.int64()),
                                              pa.array([sketch(x.view(np.uint64)) for x in found.values()], pa.list_(pa.int64())), pa.array(found.values(), pa.list_(pa.int64()))],
                                             ["set_id", "n", "sketch", "ngrams"])

    every = docs.select(F.col(text).alias("text")).mapInArrow(sets, "set_id long, n long, sketch array<long>, ngrams array<long>")
    return cut_lineage(every.join(small(known, 1_000_000), "set_id", "left_semi").groupBy("set_id").agg(*[F.first(name).alias(name) for name in ("n", "sketch", "ngrams")]))


def _similar_sets(docs: DataFrame, rows: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of every set that is similar to a different one."""
    banded = rows.where("bands is not null").select("set_id", "n", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count("*").alias("size")).where("low < high").select("band", "size")
    members = cut_lineage(banded.join(shared, "band").distinct())
    # A text that many others were made from agrees with more of them than they do with each other.
    known = members.groupBy("set_id").agg(F.sum("size").alias("met"))
    sets = _whole_sets(docs, text, size, known.select("set_id"))
    centres = members.join(known, "set_id").groupBy("band").agg(F.max(F.struct("met", "set_id", "n")).alias("centre"))
    near = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    pairs = (members.join(centres, "band").where("centre.set_id != set_id").where(near(F.col("n"), F.col("centre.n")))
             .select(F.col("centre.set_id").alias("a"), F.col("set_id").alias("b")).distinct())
    links = cut_lineage(verified(pairs, sets, percent))

    groups = connected_components(links)
    grouped = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    open_bands = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    left = cut_lineage(grouped.join(open_bands, "band").select("band", "set_id", "component", "n"))
    # Shingles that only one of these sets has are shared with none.  Sets that share ``percent`` have at most (100 - percent) in
    # (100 + percent) of all their shingles to themselves, so at least one of the two has no larger part of its own.
    in_both = sets.join(left.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "n", F.explode("ngrams").alias("ngram"))
    common = in_both.groupBy("ngram").agg(F.count("*").alias("seen"), F.min("set_id").alias("set_id")).where("seen = 1").groupBy("set_id").agg(F.count("*").alias("own"))
    left = left.join(common, "set_id", "left").withColumn("own", F.coalesce("own", F.lit(0))).withColumn("open", (100 + percent) * F.col("own") <= (100 - percent) * F.col("n"))
    words = [F.element_at("sketch", i + 1).alias(f"s{i}") for i in range(_SKETCH_BITS // 64)]
    left = left.join(sets.select("set_id", *words), "set_id")
    a, b = left.where("open").alias("a"), left.alias("b")
    differ = sum(F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(_SKETCH_BITS // 64))
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.component") != F.col("b.component")) & (~F.col("b.open") | (F.col("a.component") < F.col("b.component"))) & near(F.col("a.n"), F.col("b.n"))
                   & ((100 + percent) * (F.col("a.own") + F.col("b.own")) <= (100 - percent) * (F.col("a.n") + F.col("b.n")))
                   & ((100 + percent) * differ <= (100 - percent) * (F.col("a.n") + F.col("b.n"))))
    more = verified(pairs.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct(), sets, percent)
    return connected_components(links.union(more))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 2, percent: int = 80, bands: int = 40, rows: int = 6) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles`` and ``component_id``, the smallest key in its group.

    Two texts link if they share ``percent`` per cent of the ``words``-word shingles that either has.  ``rows`` is even and at most 64; more rows
    per band mean fewer vain comparisons, and need more bands to find the same pairs.
    """
    found = _sets(docs, key, text, words, bands, rows)
    return grouped_keys(found.select("key", "n", "set_id"), _similar_sets(docs, found, text, words, percent), key)
