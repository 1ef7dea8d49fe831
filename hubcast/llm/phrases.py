"""Phrases of two to four words that occur together far more often than their parts do.

Counts are exact and come from counting quotient filters.  Frequent words get numbers, and the numbers of a
phrase, side by side, form one long number.  An invertible permutation spreads these evenly; the
leading bits of the result name a segment, the next ones (the quotient) are written as run lengths, and only the rest
(the full remainder) is stored beside each count.  Nothing is lost, so a filter lists its phrases again.  Each block of texts fills
filters of its own, and the sorted filters of a segment are merged into totals.

Words are runs of characters other than spaces and tabs, with A to Z in lower case.  Phrases do not reach across
``. , ; : ! ?`` or line ends.  Everything is counted per language; a null language is ``und``.  A null or empty
text has no words, repeated rows count each time, and a very long text forms a block of its own.  An empty table has no phrases.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubcast.llm.blocks import block_id, numbered, stored, with_known
from hubcast.llm.text import in_pieces
from hubcast.session import cut_lineage

LONGEST = 4
SEGMENT_ENTRIES = 1_000_000
_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
_MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)


def words_and_ends(text: str | None) -> list[bytes]:
    """Words of ``text`` in lower case, with a full stop wherever no phrase may pass."""
    return text.encode().lower().translate(_ENDS).replace(b".", b" . ").split() if text else []


def _low_bits(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _mixed(values: np.ndarray, bits: int) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX[0]
    values = (values ^ values >> np.uint64(29)) * _MIX[1]
    return (values ^ values >> np.uint64(32)) & _low_bits(bits)


class Layout:
    """How phrases of ``size`` words, numbered in ``bits`` bits each, become a high and a low number, and which bits name the segment."""

    def __init__(self, size: int, bits: int, segment_bits: int):
        self.size, self.bits = size, bits
        self.high, self.low = bits * (size - size // 2), bits * (size // 2)
        self.inner = self.high - segment_bits  # high bits that a segment leaves

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Permuted numbers of phrases, given their first, second, ... words."""
        half = self.size - self.size // 2
        high, low = (self._joined(part) for part in (words[:half], words[half:]))
        low = low ^ _mixed(high, self.low)
        return high ^ _mixed(low, self.high), low

    def unpack(self, high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
        """The words behind permuted numbers."""
        high = high ^ _mixed(low, self.high)
        low = low ^ _mixed(high, self.low)
        half = self.size - self.size // 2
        part = lambda value, n: [value >> np.uint64(self.bits * (n - 1 - i)) & _low_bits(self.bits) for i in range(n)]
        return part(high, half) + part(low, self.size - half)

    def _joined(self, words: list[np.ndarray]) -> np.ndarray:
        joined = words[0]
        for word in words[1:]:
            joined = joined << np.uint64(self.bits) | word
        return joined


def summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in order, each with the sum of its counts."""
    if not len(high):
        return high, low, counts
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    new = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    return high[new], low[new], np.add.reduceat(counts[order], new)


def _cut(values: np.ndarray, bits: int) -> bytes:
    """Values of ``bits`` bits in as few whole bytes each as hold them."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _uncut(data: memoryview, bits: int, count: int) -> np.ndarray:
    values = np.zeros((count, 8), np.uint8)
    values[:, :-(-bits // 8)] = np.frombuffer(data, np.uint8, count * -(-bits // 8)).reshape(count, -(-bits // 8))
    return values.view("<u8").reshape(-1)


def write_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, layout: Layout) -> bytes:
    """A counting quotient filter of sorted entries: run lengths of quotients, remainders, one byte per count, and counts too large for that."""
    quotient_bits = min(layout.inner, len(high).bit_length())
    rest = layout.inner - quotient_bits
    runs = np.zeros(len(high) + (1 << quotient_bits), bool)  # a one for each entry, and a zero behind each quotient
    runs[(high >> np.uint64(rest)).astype(np.int64) + np.arange(len(high))] = True
    large = counts[counts > 254]
    return b"".join([struct.pack("<qqq", len(high), quotient_bits, len(large)), np.packbits(runs).tobytes(), _cut(high & _low_bits(rest), rest), _cut(low, layout.low),
                     np.minimum(counts, 255).astype(np.uint8).tobytes(), large.astype("<i8").tobytes()])


def read_filter(data: bytes, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of a filter, in order."""
    size, quotient_bits, n_large = struct.unpack_from("<qqq", data)
    rest, at, view = layout.inner - quotient_bits, 24, memoryview(data)
    width = -(-(size + (1 << quotient_bits)) // 8)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(view[at:at + width], np.uint8))) - np.arange(size)
    at += width
    high = quotients.astype(np.uint64) << np.uint64(rest) | _uncut(view[at:], rest, size)
    at += size * -(-rest // 8)
    low = _uncut(view[at:], layout.low, size)
    at += size * -(-layout.low // 8)
    counts = np.frombuffer(view[at:], np.uint8, size).astype(np.int64)
    counts[counts == 255] = np.frombuffer(view[at + size:], "<i8", n_large)
    return high, low, counts


class _Numbers(dict):
    """Numbers words from 1 on as they come, and adds them to ``words``; 0 stands for an end."""

    def __init__(self, words: list[bytes]):
        super().__init__({b".": 0})
        self.words = words

    def __missing__(self, word: bytes) -> int:
        self.words.append(word)
        self[word] = len(self.words)
        return len(self.words)


def _blocks(docs: DataFrame, text: str, lang: str, block_words: int) -> DataFrame:
    """Blocks of texts: a row with the ``words`` of all texts as numbers, and a row with language, ``word`` and count ``n`` of each number."""
    names = ["block", "number", "lang", "word", "n", "words"]
    kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(size, kind)) for name, kind in zip(names, kinds)], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, parts, words, langs, by_lang = 0, 0, [], [], [], {}

        def block() -> Iterator[pa.RecordBatch]:
            found, entries = np.concatenate(parts), len(words)
            name = block_id(number)
            yield batch(1, block=pa.array([name]), words=pa.array([found.tobytes()], pa.binary()))
            for start in range(0, entries, 50_000):
                stop = min(entries, start + 50_000)
                yield batch(stop - start, block=pa.array([name] * (stop - start)), number=pa.array(np.arange(start + 1, stop + 1, dtype=np.int32)), lang=pa.array(langs[start:stop]),
                            word=pa.array(words[start:stop], pa.binary()).cast(pa.string()), n=pa.array(np.bincount(found, minlength=entries + 1)[start + 1:stop + 1]))

        for piece in in_pieces(batches, "text"):
            for body, lang in zip(piece.column("text"), piece.column("lang").to_pylist()):
                found = words_and_ends(body.as_py())
                if not found:
                    continue
                numbers = by_lang.setdefault(lang, _Numbers(words))
                parts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                parts.append(np.zeros(1, np.int32))
                langs += [lang] * (len(words) - len(langs))
                size += len(found)
                if size >= block_words:
                    yield from block()
                    number, size, parts, words, langs, by_lang = number + 1, 0, [], [], [], {}
        if parts:
            yield from block()

    rows_of = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang), F.lit("und")).alias("lang"))
    return stored(rows_of.mapInArrow(rows, "block long, number int, lang string, word string, n long, words binary"), "phrases")


def _phrase_counts(blocks: DataFrame, ids: DataFrame, n_ids: int, n_words: int, min_count: int) -> DataFrame:
    """``ids`` (numbers of its words) and ``f`` of every phrase that occurs at least ``min_count`` times."""
    bits = max(1, n_ids.bit_length())
    # Segments hold a bounded number of entries, so their number grows with the corpus.
    segment_bits = min(bits, max(1, (n_words // SEGMENT_ENTRIES).bit_length()))
    layouts = [Layout(size, bits, segment_bits) for size in range(2, LONGEST + 1)]
    columns = [f"filter{layout.size}" for layout in layouts]

    def fill(texts: pa.Table, known: pa.Table) -> pa.Table:
        found = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in texts.column("words")])
        table = np.zeros(int(found.max(initial=0)) + 1, np.uint64)
        table[known.column("number").to_numpy()] = known.column("id").to_numpy()
        words = table[found]
        there, filters = words > 0, {}
        whole = there
        for layout in layouts:
            whole = whole[:-1] & there[layout.size - 1:]  # all words of the phrase that starts here are frequent
            starts = np.flatnonzero(whole)
            high, low, counts = summed(*layout.pack([words[starts + i] for i in range(layout.size)]), np.ones(len(starts), np.int64))
            cuts = np.searchsorted(high >> np.uint64(layout.inner), np.arange((1 << segment_bits) + 1))
            high = high & _low_bits(layout.inner)
            for segment in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[segment], cuts[segment + 1])
                filters.setdefault(int(segment), {})[f"filter{layout.size}"] = write_filter(high[part], low[part], counts[part], layout)
        return pa.table({"segment": pa.array(list(filters), pa.int32())} | {name: pa.array([x.get(name) for x in filters.values()], pa.binary()) for name in columns})

    def merge(filters: pa.Table) -> pa.Table:
        phrases, counts = [], []
        for layout, name in zip(layouts, columns):
            parts = [read_filter(x.as_py(), layout) for x in filters.column(name) if x.is_valid]
            if not parts:
                continue
            high, low, n = summed(*map(np.concatenate, zip(*parts)))
            often = n >= min_count
            high = high[often] | np.uint64(filters.column("segment")[0].as_py()) << np.uint64(layout.inner)
            words = np.stack(layout.unpack(high, low[often]), 1).astype(np.int32)
            phrases.append(pa.ListArray.from_arrays(np.arange(0, words.size + 1, layout.size, dtype=np.int32), words.reshape(-1)))
            counts.append(n[often])
        return pa.table({"ids": pa.chunked_array(phrases, pa.list_(pa.int32())), "f": np.concatenate(counts)})

    texts = blocks.where("words is not null").select("block", "words")
    known = blocks.where("word is not null").join(ids, ["lang", "word"]).select("block", "number", "id")
    filters = with_known(texts, known, fill, "segment int, " + ", ".join(f"{name} binary" for name in columns))
    return cut_lineage(filters.groupBy("segment").applyInArrow(merge, "ids array<int>, f long"))


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 30, covered_percent: int = 80, text: str = "text", lang: str = "lang",
                 block_words: int = 2_000_000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase counts if it occurs ``a >= min_count`` times.  Cut in two, its parts occur ``l`` and ``r`` times, and it scores 2,000,000 a / (l + r),
    rounded down; the cut with the lowest score holds, the first of equal ones.  Phrases that lie inside a longer one in ``covered_percent`` of their
    occurrences are left out.  Equal scores are ranked by ``a``, then by phrase.
    """
    blocks = _blocks(docs, text, lang, block_words)
    words = blocks.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("f"))
    # A phrase is no more frequent than its rarest word, so only words that are frequent enough need a number.
    ids = numbered(words.where(F.col("f") >= min_count), "id")
    n_ids = ids.count()
    totals = cut_lineage(blocks.where("word is not null").groupBy("lang").agg(F.sum("n").alias("n")))
    n_words = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    phrases = _phrase_counts(blocks, ids, n_ids, n_words, min_count)

    size = F.size("ids")
    parts = ids.select(F.array(F.col("id").cast("int")).alias("ids"), "f").union(phrases)
    part = lambda name, count: parts.select(F.col("ids").alias(name), F.col("f").alias(count))
    cuts = phrases.select("ids", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("left"), F.slice("ids", F.col("k") + 1, size - F.col("k")).alias("right"))
    score = F.expr("cast((2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0))) as long)")
    scored = (cuts.join(part("left", "l"), "left").join(part("right", "r"), "right").groupBy("ids")
              .agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("ids", at, n))))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("ids"), "f").groupBy("ids").agg(F.max("f").alias("longer"))
    covered = 100 * _exact("longer") >= covered_percent * _exact("a")
    kept = scored.join(longer, "ids", "left").where(~F.coalesce(covered, F.lit(False)))

    spelt = (kept.select("ids", "a", "cut", F.posexplode("ids").alias("at", "id")).join(ids.select(F.col("id").cast("int"), "lang", "word"), "id")
             .groupBy("ids").agg(F.first("lang").alias("lang"), F.first("a").alias("a"), F.first("cut").alias("cut"),
                                 F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase")))
    ranked = spelt.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
