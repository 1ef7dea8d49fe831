"""Languages of whole texts, with the spans of each language in mixed ones.

The script of a word narrows its candidate languages to those that were seen in
that script.  Letter trigrams then score the word for each candidate, and the best
sequence of labels over all words of the text, where each switch of language costs
a fixed penalty, gives the spans.  A text's language is that of most of its letters.

Each text also has a fit: how probable its letters are in the languages found, compared with the
texts that these were learned from.  A text in a language that was not learned gets the nearest one, with a low fit.

A text that is null or has no letter is ``und`` with score 0 and no fit.  One with letters only of scripts that no learned language uses gets
the nearest language, also with score 0 and no fit.  Very long texts are scored in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubcast.llm.scripts import NAMES, code_points, letters, scripts
from hubcast.llm.text import held, in_pieces

UNKNOWN = "und"
BUCKETS = 1 << 16
_RULED_OUT = -1e6
_SLICE = 20_000  # words
_DOUBT = 10  # letters that each text is taken to have besides, with the usual probability: a few odd letters prove little
_STEP = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log probability of each trigram bucket (rows) in each language; ``allowed``: script by language; ``usual``: mean score in the texts learned from."""

    names: list[str]
    scores: np.ndarray
    allowed: np.ndarray
    usual: np.ndarray


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of ``text``, with one more boundary at its end: trigram buckets, starts and ends of words, and their scripts."""
    codes = np.append(code_points(text), np.uint32(0))
    last = np.where(letters()[codes], codes, np.uint32(0))
    edges = np.flatnonzero(np.diff(last != 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    middle = np.concatenate([[np.uint32(0)], last[:-1]])
    first = np.where(middle == 0, np.uint32(0), np.concatenate([[np.uint32(0)], middle[:-1]]))
    mixed = first * _STEP[0] ^ middle * _STEP[1] ^ last * _STEP[2]
    return (mixed ^ mixed >> np.uint32(15)) & np.uint32(BUCKETS - 1), starts, ends, scripts()[codes[starts]]


def train(labelled: DataFrame, max_per_language: int = 2000, text: str = "text", lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from about ``max_per_language`` rows of each language, picked by a hash of their key.

    Rows without a text or language teach nothing.  What reaches the driver is bounded
    by the number of trigram buckets and scripts times that of languages.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(NAMES), 0), bool), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for name in names for x in (name, min(1.0, max_per_language / sizes[name]))]), F.col("lang"))
    picked = labelled.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20)).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in in_pieces(batches, "text"):
            for body, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                buckets, starts, ends, kinds = _words(body.lower())
                counts = seen.setdefault(name, np.zeros(BUCKETS + len(NAMES), np.int64))
                used = np.zeros(len(buckets) + 1, np.int8)
                used[starts] += 1
                used[ends + 1] -= 1
                counts[:BUCKETS] += np.bincount(buckets[np.cumsum(used[:-1]) > 0], minlength=BUCKETS)
                counts[BUCKETS:] += np.bincount(kinds, minlength=len(NAMES))
        for name, counts in seen.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int64()), pa.array(counts[at])], ["lang", "at", "n"])

    totals = picked.mapInArrow(count, "lang string, at long, n long").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((BUCKETS + len(NAMES), len(names)))
    counts[totals.column("at").to_numpy(), np.searchsorted(names, totals.column("lang").to_pylist())] = totals.column("n").to_numpy()
    grams, words = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    scores = np.log(grams / grams.sum(0))
    return LanguageModel(names, scores.astype(np.float32), words > 0.001 * words.sum(0), (grams * scores).sum(0) / grams.sum(0))


def best_labels(scores: np.ndarray, penalty: float) -> np.ndarray:
    """For rows of scores by label, the sequence of labels with the highest sum, less ``penalty`` per switch."""
    total = scores.sum(0)
    best = int(total.argmax())
    # A sequence has at least half as many switches as stretches away from the best single label, so
    # none beats that label if no stretch gains more than half the penalty.
    gains = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
    lowest = np.minimum.accumulate(np.concatenate([np.zeros((1, gains.shape[1])), gains[:-1]]), axis=0)
    if (gains - lowest).max() <= penalty / 2:
        return np.full(len(scores), best)
    came = np.empty(scores.shape, np.int32)
    stay, now = np.arange(scores.shape[1]), np.zeros(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(now.argmax())
        switch = now[top] - penalty > now
        came[i] = np.where(switch, top, stay)
        now = np.where(switch, now[top] - penalty, now) + row
    labels = np.empty(len(scores), np.int64)
    label = int(now.argmax())
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = label
        label = came[i, label]
    return labels


def _word_scores(scores: np.ndarray, buckets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Score of each word in each language; a slice of words at a time, as this takes a number per letter and language."""
    first = starts[0]
    return np.add.reduceat(scores[buckets[first:ends[-1] + 1]], np.stack([starts, ends + 1], 1).reshape(-1)[:-1] - first, axis=0)[::2]


def label_text(text: str | None, model: LanguageModel, penalty: float) -> tuple[str, float, float | None, list[dict]]:
    """Language, share of letters in that language, fit, and spans in code points."""
    if not text or not model.names:
        return UNKNOWN, 0.0, None, []
    lowered = text.lower()
    buckets, starts, ends, kinds = _words(lowered if len(lowered) == len(text) else "".join(c.lower()[0] for c in text))
    if not len(starts):
        return UNKNOWN, 0.0, None, []
    allowed = model.allowed[kinds]
    # A word's trigrams end at its letters and at the boundary after it.
    found = np.concatenate([_word_scores(model.scores, buckets, starts[i:i + _SLICE], ends[i:i + _SLICE]) for i in range(0, len(starts), _SLICE)])
    if not allowed.any():
        return model.names[int(found.sum(0).argmax())], 0.0, None, []
    scores = np.where(allowed, found, np.where(allowed.any(1, keepdims=True), np.float32(_RULED_OUT), np.float32(0)))
    labels = best_labels(scores, penalty)
    length = ends - starts + 1
    fit = (found[np.arange(len(labels)), labels] - length * model.usual[labels]).sum() / (length.sum() + _DOUBT)
    sizes = np.bincount(labels, ends - starts, len(model.names))
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
    spans = [{"lang": model.names[labels[a]], "start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(cuts, cuts[1:])]
    best = int(sizes.argmax())
    return model.names[best], float(sizes[best] / sizes.sum()), float(fit), spans


def language(spark: SparkSession, text: str | Column, model: LanguageModel, penalty: float = 25.0) -> Column:
    """A struct per text: ``lang``, ``score`` (share of its letters in that language), ``fit`` and ``spans`` by language.

    ``fit`` is the mean log probability per letter, less that of the texts learned from: about 0 for a text in a learned language.
    """
    shared = spark.sparkContext.broadcast(model)  # trigram buckets times languages: fixed by the model

    @F.arrow_udf("lang string, score double, fit double, spans array<struct<lang string, start int, end int>>")
    def label(texts: pa.Array) -> pa.Array:
        held.cache_clear()
        found = [label_text(body.as_py(), shared.value, penalty) for body in texts]
        span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        langs, scores, fits, spans = zip(*found) if found else ((), (), (), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(fits, pa.float64()), pa.array(spans, pa.list_(span))],
                                          ["lang", "score", "fit", "spans"])

    return label(text)
