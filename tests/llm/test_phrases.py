"""Phrase counts and scores against brute force, and exact round trips of the filters."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hubcast.llm import phrases

RANDOM = random.Random(5)


def brute(rows, min_count, top):
    found, words = {}, Counter()
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        raw = (text or "").encode().translate(lower)
        for mark in b",;:!?\n\x0b\x0c\r":
            raw = raw.replace(bytes([mark]), b".")
        for piece in raw.split(b"."):
            piece = [word for word in piece.replace(b"\t", b" ").split(b" ") if word]
            words[lang or "und"] += len(piece)
            counts.update(tuple(piece[i:i + n]) for n in range(1, 5) for i in range(len(piece) - n + 1))
    out = []
    for lang, counts in found.items():
        often = {phrase: a for phrase, a in counts.items() if len(phrase) > 1 and a >= min_count}
        ranked = []
        for phrase, a in often.items():
            inside = lambda other: any(other[i:i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
            if any(len(other) > len(phrase) and 100 * f >= 80 * a and inside(other) for other, f in often.items()):
                continue
            score, k = min((2_000_000 * a // (counts[phrase[:k]] + counts[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, b" ".join(phrase), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, l, r, words[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def said(words, n):
    return "".join(RANDOM.choice(words) + RANDOM.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(n))


@pytest.mark.parametrize("block_words, segment_entries", [(2_000_000, 1_000_000), (300, 100)])
def test_phrases_equal_brute_force(spark, monkeypatch, block_words, segment_entries):
    monkeypatch.setattr(phrases, "SEGMENT_ENTRIES", segment_entries)
    words = ["Ab", "ab", "c", "dé", "É", "e\x1cf", "g-h", " ", "new york", "new york city hall"]
    rows = [(said(words, 60), lang) for lang in ("en", "en", None, "und", "fr") for _ in range(20)] + [(None, "en"), ("", None), (" \t.\n", "xx"), ("rare words here", "en")]
    rows += [("same text, same text " * 20, "fr")] * 3
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("word", F.lit(1)).withColumn("block", F.lit(2))
    for top, least in ((2000, 5), (7, 30)):
        got = phrases.collocations(docs, top=top, min_count=least, block_words=block_words).collect()
        assert sorted(map(tuple, got)) == brute(rows, least, top)


def test_no_phrases(spark):
    docs = spark.createDataFrame([(None, "en"), ("a b", "en")], "text string, lang string")
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.integers(2, 4), st.integers(1, 31), st.data())
def test_filters_list_what_was_entered(size, bits, data):
    segment_bits = data.draw(st.integers(1, bits))
    layout = phrases.Layout(size, bits, segment_bits)
    word = st.integers(0, (1 << bits) - 1)
    entered = data.draw(st.dictionaries(st.tuples(*[word] * size), st.integers(1, 2**40), min_size=1, max_size=50))
    columns = [np.array(column, np.uint64) for column in zip(*entered)]
    high, low, counts = phrases.summed(*layout.pack(columns), np.array(list(entered.values())))
    found = {}
    for segment, same in groupby(range(len(high)), lambda i: int(high[i]) >> layout.inner):
        part = list(same)
        inner = high[part] & np.uint64((1 << layout.inner) - 1)
        h, l, n = phrases.read_filter(phrases.write_filter(inner, low[part], counts[part], layout), layout)
        words = layout.unpack(h | np.uint64(segment << layout.inner), l)
        found |= {tuple(map(int, phrase)): int(count) for *phrase, count in zip(*words, n)}
    assert found == entered
