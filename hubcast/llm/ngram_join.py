"""Groups of documents whose sets of word n-grams are similar.

A similar pair must share one of its rarest n-grams, so only documents that have a
shared n-gram in the rare-first prefix of their sets become candidates.  Pairs then pass
a length, a positional and a suffix filter, and what is left is verified once per pair.

Documents are grouped, so links inside a known group are not needed.  Each prefix
n-gram first compares its documents with one of them, the one with the fewest n-grams
of its own; after that only documents of different groups are compared.  A thousand copies of a
text thus cost a thousand comparisons rather than half a million.

Documents without a word have an empty set and are linked with nothing; a text of
fewer words than an n-gram is one n-gram.  Rows with the same set form one group without
being compared.  Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubcast.llm.components import connected_components
from hubcast.llm.text import held, in_pieces, ngram_set, set_id
from hubcast.session import cut_lineage

_SIGNATURE_WORDS = 8


def _documents(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Key, ``n`` (size of the set) and ``set_id`` (null for an empty set) of each row."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held.cache_clear()
        for batch in batches:
            sizes, names = [], []
            for body in batch.column(1):
                ngrams = ngram_set(body.as_py(), size)
                sizes.append(len(ngrams))
                names.append(set_id(ngrams))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["key", "n", "set_id"])

    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("n", T.LongType()), T.StructField("set_id", T.LongType())])
    return docs.select(key, text).mapInArrow(sets, schema)


def _ngrams(docs: DataFrame, text: str, size: int) -> DataFrame:
    """A row per n-gram of each set; a task leaves out sets that it has seen."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held.cache_clear()
        seen = set()
        for batch in in_pieces(batches, "text", 2_000_000):
            found = {}
            for body in batch.column("text"):
                ngrams = ngram_set(body.as_py(), size)
                if len(ngrams) and (name := set_id(ngrams)) not in seen:
                    seen.add(name)
                    found[name] = ngrams
            if found:
                sizes = np.array([len(x) for x in found.values()])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(list(found.values())).view(np.int64)), pa.array(np.repeat(np.array(list(found), np.int64), sizes))], ["ngram", "set_id"])

    return docs.select(F.col(text).alias("text")).mapInArrow(rows, "ngram long, set_id long")


@F.arrow_udf(T.ArrayType(T.LongType()))
def _signature(ngrams: pa.Array) -> pa.Array:
    """Parity of the n-grams that fall on each of 512 bits: sets differ in at least as many n-grams as bits."""
    bits = [np.bincount(x.values.to_numpy(zero_copy_only=False).view(np.uint64) % np.uint64(64 * _SIGNATURE_WORDS), minlength=64 * _SIGNATURE_WORDS) & 1
            for x in ngrams]
    return pa.array([np.packbits(x.astype(np.uint8)).view(np.int64) for x in bits], pa.list_(pa.int64()))


def _needed(percent: int, a: Column, b: Column) -> Column:
    """Shared n-grams that sets of ``a`` and ``b`` n-grams need."""
    return F.ceil(percent * (a + b) / F.lit(100 + percent))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that are similar enough."""
    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("n").alias(f"{name}_n"), F.col("ngrams").alias(f"{name}_ngrams"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").withColumn("shared", F.size(F.array_intersect("a_ngrams", "b_ngrams")))
    return both.where(100 * F.col("shared") >= percent * (F.col("a_n") + F.col("b_n") - F.col("shared"))).select("a", "b")


def _similar_sets(docs: DataFrame, rows: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of every set that is similar to a different one."""
    same = Window.partitionBy("ngram")
    shared = (_ngrams(docs, text, size)
              .select("*", F.count("*").over(same).alias("seen"), F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high"))
              .where("low < high"))
    # N-grams of one set only come first in its order and match nothing, so a set
    # is a candidate if its prefix reaches beyond them.
    # One number holds both: how often an n-gram was seen, to a power of two, and then 58 bits of its hash.
    rarity = F.shiftleft(F.ceil(F.log2("seen")), 58).bitwiseOR(F.shiftrightunsigned("ngram", 6))
    sizes = rows.where("set_id is not null").groupBy("set_id").agg(F.first("n").alias("n"))
    sets = (shared.groupBy("set_id").agg(F.sort_array(F.collect_set(rarity)).alias("ranked")).join(sizes, "set_id")
            .withColumn("own", F.col("n") - F.size("ranked"))
            .withColumn("prefix", F.col("n") - F.ceil(percent * F.col("n") / F.lit(100)) + 1 - F.col("own"))
            .where("prefix > 0")
            .select("set_id", "n", "own", "prefix", F.col("ranked").alias("ngrams")))
    sets = cut_lineage(sets.withColumn("signature", _signature("ngrams")))

    prefixes = sets.select("set_id", "n", "own", "signature", F.posexplode(F.slice("ngrams", F.lit(1), F.col("prefix").cast("int"))).alias("at", "ngram"))
    # First pass: all sets of a prefix n-gram against the one with the smallest share of its own n-grams.
    centre = F.min(F.struct(F.col("own") / F.col("n"), F.col("set_id").alias("id"), F.col("n").alias("size"))).over(same)
    pairs = (prefixes.withColumn("centre", centre).where("centre.id != set_id")
             .where(100 * F.least("n", "centre.size") >= percent * F.greatest("n", "centre.size"))
             .select(F.col("centre.id").alias("a"), F.col("set_id").alias("b")).distinct())
    links = cut_lineage(verified(pairs, sets, percent))

    # Second pass: sets of different groups under the same prefix n-gram.
    groups = connected_components(links)
    grouped = (prefixes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
               .select("*", F.min("component").over(same).alias("low"), F.max("component").over(same).alias("high")).where("low < high")
               .select("ngram", "set_id", "component", "n", "own", "at",
                       *[F.element_at("signature", i + 1).alias(f"s{i}") for i in range(_SIGNATURE_WORDS)]))
    # Of two similar sets, at least one has few n-grams of its own; texts that only share a template have many each, and are not compared at all.
    grouped = grouped.withColumn("open", (100 + percent) * F.col("own") <= (100 - percent) * F.col("n"))
    a, b = grouped.where("open").alias("a"), grouped.alias("b")
    n_a, n_b = F.col("a.n"), F.col("b.n")
    needed = _needed(percent, n_a, n_b)
    differ = F.col("a.own") + F.col("b.own") + sum(F.bit_count(F.col(f"a.s{i}").bitwiseXOR(F.col(f"b.s{i}"))) for i in range(_SIGNATURE_WORDS))
    pairs = a.join(b, (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.component") != F.col("b.component")) & (~F.col("b.open") | (F.col("a.component") < F.col("b.component")))
                   & (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))  # length
                   & (F.least("a.at", "b.at") + F.least(n_a - F.col("a.own") - F.col("a.at"), n_b - F.col("b.own") - F.col("b.at")) >= needed)  # position
                   & (n_a + n_b - differ >= 2 * needed))  # suffix
    more = verified(pairs.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct(), sets, percent)
    return connected_components(links.union(more))


def grouped_keys(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` (the smallest key of its group) of ``rows`` (``key``, ``n``, ``set_id``), given the component of each set.

    A row of an empty set, or one that is similar to no other, is a group of its own or of its copies.
    """
    by_set = rows.where("set_id is not null").groupBy("set_id").agg(F.min("key").alias("first"))
    named = by_set.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("first").alias("first"))
    firsts = named.select("set_id", "component").join(first, "component").select("set_id", "first")
    return rows.join(firsts, "set_id", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("first", "key").alias("component_id"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_shingles`` and ``component_id``, the smallest key in its group.

    Two rows link when their sets of ``words``-word n-grams share at least ``percent`` per
    cent of the n-grams that either has.
    """
    rows = cut_lineage(_documents(docs, key, text, words))
    groups = _similar_sets(docs, rows, text, words, percent)
    return grouped_keys(rows, groups, key)
