"""Passages of benchmark items in documents, found by winnowing.

Of every 13 words in a row, the lowest of their 6-word hashes is a fingerprint.  A passage of 13 words
that a document shares with an item has the same lowest hash on both sides, so joining the fingerprints
misses none; each match is then extended word by word to see whether it spans a whole window.  Items shorter than a
window are looked up by their longest word and compared whole.

Words are runs of the letters a to z (after lower-casing A to Z), digits and characters outside ASCII.  A null
text has no words.  Words are compared by 64-bit hashes.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubcast.session import cut_lineage

WINDOW, GRAM = 13, 6
_BESIDE = WINDOW - GRAM  # 6-word hashes of a window, less one
_LOWEST = -(1 << 63)


def words(text: Column) -> Column:
    """Words of ``text``, not yet in lower case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def _word_hash(word: Column) -> Column:
    # lower() also changes letters outside ASCII, which only words with such letters have.
    plain = F.octet_length(word) == F.length(word)
    return F.xxhash64(F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase)))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _with_later(values: Column, later: Column, by: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of each element of ``values`` and the one ``by`` places on in ``later``."""
    size = F.greatest(F.size(later) - by, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), size), F.slice(later, F.lit(by + 1), size), combine)


def _of_eight(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` of every eight elements in a row."""
    def doubled(reach: int) -> Callable[[Column], Column]:
        return lambda x: _with_later(x, x, reach, combine)

    return _named(_named(_named(values, doubled(1)), doubled(2)), doubled(4))


def _lower(a: Column, b: Column) -> Column:
    return F.least(a, b)


def _higher(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def _both(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _grams(words: Column) -> Column:
    """A hash of every six words in a row."""
    pairs = _with_later(words, words, 1, _both)
    return _named(pairs, lambda two: _named(_with_later(two, two, 2, _both), lambda four: _with_later(four, two, 4, _both)))


def _marks(text: Column) -> Column:
    """For each word of ``text``: its hash, and the fingerprint that starts there, if any."""
    edge = F.array_repeat(F.lit(_LOWEST), _BESIDE)

    def fingerprints(grams: Column) -> Column:
        # A hash is the lowest of a window if it equals the highest of the lows of the windows around it.
        lows = F.concat(edge, _of_eight(grams, _lower), edge)
        return F.zip_with(grams, _of_eight(lows, _higher), lambda gram, low: F.when(gram == low, gram))

    def marked(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, _named(_grams(hashes), fingerprints), lambda word, mark: F.struct(word.alias("word"), mark.alias("mark")))
        return F.slice(pairs, F.lit(1), F.size(hashes))  # the edges reach beyond a text of a few words

    return _named(F.transform(words(text), _word_hash), marked)


def _same(a: Column, b: Column) -> Column:
    """How many elements ``a`` and ``b`` have in common from their start."""
    equal = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    differ = F.array_position(equal, False).cast("int")
    return F.when(differ == 0, F.size(equal)).otherwise(differ - 1)


def _beside(words: Column, at: Column) -> tuple[Column, Column]:
    """The words before (nearest first) and after the six that start at ``at``, as far as a window reaches."""
    before = F.least(at, F.lit(_BESIDE))
    return F.reverse(F.slice(words, at - before + 1, before)), F.slice(words, at + GRAM + 1, F.lit(_BESIDE))


def _span(item: str | Column, first: Column, size: Column) -> Column:
    return F.struct(F.col(item).alias("item"), first.alias("first"), (first + size - 1).alias("last"))


def _matches(rows: DataFrame, items: DataFrame, short: DataFrame | None) -> DataFrame:
    """``row``, ``key``, ``n_words`` and the ``hits`` of each match: item and span of words.  One row at least per document."""
    found = rows.select("*", F.posexplode_outer("marks").alias("at", "here")).select("row", "key", "marks", "at", F.col("here.word"), F.col("here.mark"))
    found = found.join(F.broadcast(items), "mark", "left")
    matched = F.col("item").isNotNull()
    if short is not None:
        found = found.join(F.broadcast(short), "word", "left")
        matched |= F.col("short_item").isNotNull()
    found = found.where(matched | (F.coalesce("at", F.lit(0)) == 0))
    before, after = _beside(F.col("marks.word"), F.col("at"))
    found = found.withColumn("left", _same(before, F.col("before"))).withColumn("right", _same(after, F.col("after")))
    size = F.col("left") + GRAM + F.col("right")
    hits = [F.when(size >= WINDOW, _span("item", F.col("at") - F.col("left"), size))]
    if short is not None:
        first, size = F.col("at") - F.col("anchor"), F.size("short_words")
        same = (first >= 0) & (F.slice("marks.word", F.greatest(first, F.lit(0)) + 1, size) == F.col("short_words"))
        hits.append(F.when(same, _span("short_item", first, size)))
    return found.select("row", "key", F.size("marks").alias("n_words"), F.array_compact(F.array(*hits)).alias("hits"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                   block_words: int = 2_000_000) -> DataFrame:
    """One row per row of ``docs``: its key, ``n_words``, ``n_hit`` (words inside a shared window) and ``items``, the ids of the items hit.

    The fingerprints of a benchmark are broadcast.  One of more than ``block_words``
    words is compared in blocks of about that size.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), _marks(F.col(text)).alias("marks"))
    items = benchmark.select(F.col(item).alias("item"), words(F.col(item_text)).alias("plain"), _marks(F.col(item_text)).alias("marks")).where("size(marks) > 0")
    items = cut_lineage(items)
    total, shortest = items.agg(F.coalesce(F.sum(F.size("marks")), F.lit(0)), F.min(F.size("marks"))).first()
    blocks = -(-total // block_words) or 1
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        before, after = _beside(F.col("marks.word"), F.col("at"))
        long = (part.where(F.size("marks") >= WINDOW).select("item", "marks", F.posexplode("marks").alias("at", "here")).where("here.mark is not null")
                .select(F.col("here.mark").alias("mark"), "item", before.alias("before"), after.alias("after")).distinct())
        longest = F.array_max(F.transform("plain", lambda word, i: F.struct(F.length(word).alias("length"), i.alias("at"))))
        short = part.where(F.size("marks") < WINDOW).withColumn("anchor", longest["at"]).select(
            F.element_at("marks.word", F.col("anchor") + 1).alias("word"), F.col("item").alias("short_item"), "anchor", F.col("marks.word").alias("short_words"))
        found.append(_matches(rows, long, short if shortest is not None and shortest < WINDOW else None))
    covered = F.flatten(F.transform("hits", lambda hit: F.sequence(hit["first"], hit["last"])))
    return (reduce(DataFrame.union, found).groupBy("row").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.flatten(F.collect_set("hits")).alias("hits"))
            .select(F.col("key").alias(key), F.greatest("n_words", F.lit(0)).alias("n_words"), F.size(F.array_distinct(covered)).alias("n_hit"), F.array_distinct("hits.item").alias("items")))
