"""Models that learn from the texts: languages, n-gram counts, personal data; and the quality rules."""

import math
import os
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubcast.llm import fertility, languages, ngram_filter, personal_data

RANDOM = random.Random(3)
# A few everyday words per language are enough for texts that the models can tell apart.
ENGLISH = "the house and garden with what they would have thought through there which".split()
GERMAN = "das haus und der garten mit ich nicht auch schön zwischen über durch welche".split()
RUSSIAN = "дом и сад который они думали через было сказал ничего".split()


def said(words, n=80):
    return " ".join(RANDOM.choices(words, k=n))


def test_languages_and_their_spans(spark, documents):
    rows = [(i, said(words), lang) for i in range(60) for words, lang in [((ENGLISH, GERMAN, RUSSIAN)[i % 3], ("en", "de", "ru")[i % 3])]]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = said(ENGLISH) + ". " + said(GERMAN, 30)
    texts = [said(ENGLISH), said(GERMAN), said(RUSSIAN), mixed, None, "", "12 -- 34", "漢字"]
    got = [row.x for row in documents(texts).select("doc_id", languages.language(spark, "text", model).alias("x")).orderBy("doc_id").collect()]
    assert [x.lang for x in got[:7]] == ["en", "de", "ru", "en", "und", "und", "und"]
    assert all(0 <= x.score <= 1 for x in got)
    assert got[7].lang in ("en", "de", "ru") and got[7].score == 0 and got[7].fit is None
    assert [span.lang for span in got[3].spans] == ["en", "de"]
    assert abs(got[3].spans[1].start - mixed.index(". ") - 2) < 12


def test_best_labels_equal_the_best_of_all_sequences():
    drawn = np.random.default_rng(5).normal(0, 4, (6, 3))
    # Each half has a label that gains 20 over the third, which is the best single one.
    halves = np.array([[20.0, -40.0, 0.0]] + [[0.0, 0.0, 0.0]] * 4 + [[-40.0, 20.0, 0.0]])
    value = lambda scores, labels, penalty: scores[np.arange(6), labels].sum() - penalty * np.count_nonzero(np.diff(labels))
    for scores, penalty in ((drawn, 0.5), (drawn, 3.0), (drawn, 20.0), (halves, 25.0)):
        best = max(value(scores, np.array(np.unravel_index(i, (3,) * 6)), penalty) for i in range(3**6))
        assert math.isclose(value(scores, languages.best_labels(scores, penalty), penalty), best)


def test_scores_are_exact_but_for_the_levels_of_pairs(spark, documents):
    texts = [None, "", "a b a b", *[said(ENGLISH) for _ in range(30)], "B A", "word " * 30_000 + "end", "unseen words only", None]
    learns = lambda i: 0 < i < len(texts) - 2
    tokens = lambda text: (text or "").encode().lower().split() + [None]
    counts = Counter(token for i, text in enumerate(texts) if learns(i) for token in tokens(text))
    pairs = Counter(pair for i, text in enumerate(texts) if learns(i) for pair in zip(tokens(text), tokens(text)[1:]))
    total, floor = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    seen = lambda pair: 0.75 * 2 ** pairs[pair].bit_length() - 0.5 if pairs[pair] else 0

    def model(text):
        words = tokens(text)
        single = [(counts[word] + 1) / floor for word in words]
        chances = [(min(seen(pair), counts[pair[0]]) + 10 * alone) / (counts[pair[0]] + 10) for pair, alone in zip(zip(words, words[1:]), single[1:])]
        return sum(map(math.log10, [single[0], *chances]))

    # An extra column may have any name, and one that is null where a text is to be held out counts as false.
    docs = documents(texts).withColumn("key", F.lit("x")).withColumn("block", F.when(F.col("doc_id").between(1, len(texts) - 3), True))
    for block_bytes in (1 << 20, 1000):
        got = {row.doc_id: row for row in ngram_filter.score(docs, F.col("block"), prior=10.0, block_bytes=block_bytes).collect()}
        assert len(got) == len(texts)
        excess = []
        for i, text in enumerate(texts):
            assert (got[i].n_tokens, got[i].train_tokens) == (len(tokens(text)), total)
            assert got[i].n_known == sum(counts[token] > 0 for token in tokens(text))
            assert math.isclose(got[i].base_score, sum(math.log10((counts[token] + 1) / floor) for token in tokens(text)), rel_tol=1e-9)
            excess.append((got[i].score - model(text)) / len(tokens(text)))
        # The filter never counts a pair too low, and about one in 16 a level too high.
        assert min(excess) > -1e-9 and sum(excess) / len(excess) < 0.03
    assert ngram_filter.score(docs.limit(0), F.lit(True)).count() == 0
    nothing_learned = ngram_filter.score(docs, F.lit(False)).agg(F.max("n_known"), F.max("train_tokens")).first()
    assert tuple(nothing_learned) == (0, 0)


def test_filter_grows_with_its_ngrams_and_holds_all():
    drawn = np.random.default_rng(7).integers(0, 2**63, 60_000, np.uint64)
    grams, fresh = drawn[:40_000], drawn[40_000:]
    counts = np.where(np.arange(len(grams)) < 5000, 9, 1)
    whole = ngram_filter.CountFilter(np.append(grams, grams[:5000]), np.append(counts, counts[:5000]))
    levels = whole.levels(grams)
    assert (levels[:5000] >= 5).all() and (levels[5000:] >= 1).all()  # 18 lies between 16 and 31
    assert (levels[:5000] == 5).mean() > 0.9 and (levels[5000:] == 1).mean() > 0.9
    assert (whole.levels(fresh) > 0).mean() < 0.08
    assert 1.9 < len(ngram_filter.CountFilter(grams, np.ones(40_000)).bits) / len(ngram_filter.CountFilter(grams[:20_000], np.ones(20_000)).bits) < 2.1


# All addresses and numbers below are made up for the test.
def test_personal_data(spark, documents):
    texts = [None, "", "mail a.b@c-d.example.org, @x.y or a@b", "ip 1.2.3.4 and 1.2.3.256 and 10.0.0.1.5", "card 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (212) 555-0100 now. Later call 212 555-0100 again, never 887 555 0000 12", "0" * 50_000 + "@"]
    field = personal_data.Field({})
    rows = documents(texts).select("doc_id", "text", personal_data.personal_data(spark, "text", field).alias("x"))
    rows = rows.withColumn("masked", personal_data.masked(F.col("text"), F.col("x.spans"))).orderBy("doc_id").collect()
    found = [[(span.kind, row.text[span.start:span.end]) for span in row.x.found] for row in rows]
    assert found == [[], [], [("email", "a.b@c-d.example.org")], [("ip", "1.2.3.4"), ("ip", "10.0.0.1")], [("card", "4111 1111 1111 1111")], [("phone", "+1 (212) 555-0100")], []]
    assert rows[5].masked == "call [PHONE] now. Later call [PHONE] again, never 887 555 0000 12"
    assert rows[0].masked is None and rows[4].masked == "card [CARD] or 4111111111111112"


@pytest.mark.parametrize("repeats", [1, 2, 10, 100, 400])
@pytest.mark.parametrize("clue", [0.0, -1.5, 3.0])
def test_every_repeat_of_a_number_is_found(repeats, clue):
    clues = {(1, "call"): np.array([0.0, 0.0, 0.0, clue, 0.0])}
    for before in {0, repeats // 2, repeats}:
        text = "call 212 555-0100 or 887 555 0000 12, " * before + "call +1 (212) 555-0100, " + "call 212 555-0100, " * (repeats - before)
        added = personal_data.Field(clues).added(text, personal_data.well_formed(text))
        assert [text[start:end] for _, start, end in added] == ["212 555-0100"] * repeats


def test_long_lines_of_numbers_take_time_in_proportion():
    # A number that ends in a letter is no candidate; it must not be tried again from each of its digits.
    line = "1 2 3 4 5 6 7 8 9 0 " * 50_000 + "12x 5550 100 200 and mail a@b.example"
    started = time.perf_counter()
    found = personal_data.candidates(line, [])
    assert time.perf_counter() - started < 2
    assert [line[node.start:node.end] for node in found] == ["5550 100 200", "a@b.example"]


def test_a_text_is_judged_alike_however_many_there_are(spark, documents):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    texts = [" ".join(RANDOM.choice(ENGLISH) + RANDOM.choice("abcdefgh") for _ in range(150)) for _ in range(40)]
    measured = documents(texts).select("doc_id", fertility.measures(spark, "text", vocabulary).alias("x")).select("doc_id", "x.*").cache()
    edges = [fertility.bands(measured.where(F.col("doc_id") < n)).first() for n in (18, 19, 20, 21)]
    steps = [max(abs(a[name] - b[name]) for name in edges[0].asDict() if name != "script") for a, b in zip(edges, edges[1:])]
    assert max(steps) < 0.3  # no jump at any number of texts


def test_quality_rules(spark, documents):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    junk = "".join(chr(RANDOM.randint(0x13000, 0x13400)) + " " * (i % 5 == 0) for i in range(600))
    texts = [None, "", "a b c\na b c\n \n \nx #|", "too few", "same words " * 40, junk, *[" ".join(str(RANDOM.choice(ENGLISH)) + RANDOM.choice("abcdefgh") for _ in range(150)) for _ in range(40)]]
    measured = documents(texts).select("doc_id", fertility.measures(spark, "text", vocabulary).alias("x")).select("doc_id", "x.*")
    got = {row.doc_id: row for row in fertility.verdicts(measured).collect()}
    assert [got[2][name] for name in fertility.COUNTS] == [8, 9, 2, 1, 6]
    assert [got[i].base_failed for i in range(6)] == [True] * 5 + [False]
    assert all(got[i].kept for i in range(6, len(texts)))
    assert not got[5].kept
    assert len(got) == len(texts)


@pytest.mark.parametrize("copies", [True, False])
def test_junk_is_rejected_when_a_third_of_the_texts_is_junk(spark, documents, copies):
    vocabulary = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    sound = lambda: " ".join(RANDOM.choice(ENGLISH) + RANDOM.choice("abcdefgh") for _ in range(150))
    # Corrupted on purpose: a character that no vocabulary has after every other word.
    junk = lambda: " ".join(word + chr(RANDOM.randint(0x13000, 0x13400)) * (i % 2) for i, word in enumerate(sound().split()))
    spoilt = [junk()] * 30 if copies else [junk() for _ in range(30)]
    measured = documents([sound() for _ in range(60)] + spoilt).select("doc_id", fertility.measures(spark, "text", vocabulary).alias("x")).select("doc_id", "x.*")
    assert {row.doc_id for row in fertility.verdicts(measured).where("kept").collect()} == set(range(60))
