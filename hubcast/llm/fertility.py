"""Quality rules from how a public tokenizer splits a text.

Texts in a language and spelling that the vocabulary knows need few tokens, hardly
fall back to single bytes, and use their tokens evenly.  Measures far outside the
band that most texts of the same script keep are signs of junk.  The bands come from
all distinct texts, and end at a fixed distance from the median, which junk moves little as long as
most texts are sound.  The fewer texts a script has, the nearer its band lies to fixed limits, which alone hold for scripts without a
name here; they reject texts that the vocabulary can mostly spell in bytes only.
Two plain rules come first: too few words, and too many words that repeat
in three-word windows.

A null text has no words and fails the first rule.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hubcast.llm.scripts import NAMES, code_points, letters, scripts
from hubcast.llm.text import WHITE_SPACE, WordTable, held, shingle_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
# Farthest that a band may reach below and above the median, and the limits of scripts without a band.
REACH = {"chars_per_token": (1.5, 3.0), "byte_share": (1.0, 0.2), "token_entropy": (0.3, 1.0)}
LIMITS = {"chars_per_token": (0.3, 12.0), "byte_share": (0.0, 0.5), "token_entropy": (0.3, 1.0)}


class _Pieces:
    """Pieces of words by a vocabulary with byte fallback."""

    def __init__(self, vocabulary: bytes):
        model = SentencePieceProcessor(model_proto=vocabulary)
        self.is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        self.words = WordTable(lambda word: np.array(model.encode(word.decode()), np.int32).tobytes())


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside a window of ``size`` words that occurs more than once."""
    windows = shingle_hashes(hashes, size)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    covered = np.zeros(len(hashes), bool)
    again = np.concatenate([order[1:][same], order[:-1][same]])
    for i in range(size):
        covered[again + i] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE.decode())]
    return len(lines) - len(set(lines))


def main_script(text: str) -> str:
    """Script of most letters; ``other`` without letters."""
    codes = code_points(text)
    kinds = scripts()[codes[letters()[codes]]]
    return NAMES[int(np.bincount(kinds).argmax())] if len(kinds) else NAMES[0]


def measure(text: str | None, pieces: _Pieces) -> dict:
    """Counts and tokenizer measures of one text; the measures of a text without words are null."""
    raw = (text or "").encode()
    words = raw.split()
    row = dict.fromkeys((*COUNTS, "n_tokens"), 0) | dict.fromkeys(MEASURES) | {"script": NAMES[0]}
    row["n_symbols"] = len(raw) - len(raw.translate(None, SYMBOLS))
    if not words:
        return row
    ids = np.frombuffer(pieces.words.join(words), np.int32)
    shares = np.unique(ids, return_counts=True)[1] / max(1, len(ids))
    chars = len(text) - len(raw) + len(raw.translate(None, WHITE_SPACE))
    return row | {
        "n_words": len(words), "word_chars": chars, "n_dup_lines": repeated_lines(text), "n_repeat_words": repeated_words(word_hashes(words)),
        "n_tokens": len(ids), "chars_per_token": chars / max(1, len(ids)), "byte_share": float(pieces.is_byte[ids].mean()) if len(ids) else 0.0,
        # In the unit of the highest entropy that so many tokens can have.
        "token_entropy": float(-(shares * np.log2(shares)).sum() / np.log2(max(2, min(len(ids), len(pieces.is_byte))))),
        "script": main_script(text),
    }


def measures(spark: SparkSession, text: str | Column, vocabulary: bytes) -> Column:
    """A struct of counts, tokenizer measures and script for each text."""
    shared = spark.sparkContext.broadcast(vocabulary)  # a vocabulary file: a few MB at most
    kinds = [(name, pa.int64()) for name in (*COUNTS, "n_tokens")] + [(name, pa.float64()) for name in MEASURES] + [("script", pa.string())]
    ddl = ", ".join(f"{name} {dict(int64='long', double='double', string='string')[str(kind)]}" for name, kind in kinds)

    @F.arrow_udf(ddl)
    def measured(texts: pa.Array) -> pa.Array:
        pieces = held(_Pieces, shared.value)
        return pa.array([measure(body.as_py(), pieces) for body in texts], pa.struct(kinds))

    return measured(text)


def bands(measured: DataFrame, width: float = 4.0, doubt: float = 5.0) -> DataFrame:
    """By script: the lowest and highest value of each measure that is still usual.

    A band reaches ``width`` times the distance from the median to the outer
    deciles beyond the median, on either side, but no farther than ``REACH``.  Texts with
    the same counts and measures are copies and count once.  ``LIMITS`` weigh as much as ``doubt`` texts, and are all that holds for ``other``.
    """
    distinct = measured.select("script", *COUNTS, "n_tokens", *MEASURES).distinct()
    middle = distinct.groupBy("script").agg(F.count("*").alias("texts"), *[F.percentile_approx(name, [0.1, 0.5, 0.9], 1000).alias(name) for name in MEASURES])
    low, mid, high = (lambda name, i=i: F.element_at(name, i) for i in (1, 2, 3))
    trust = F.when(F.col("script") == NAMES[0], 0.0).otherwise(F.col("texts") / (F.col("texts") + doubt))
    return middle.select("script", *[
        (trust * (mid(name) + sign * F.least(width * F.abs(edge(name) - mid(name)) + 0.02, F.lit(REACH[name][i]))) + (1 - trust) * F.lit(LIMITS[name][i])).alias(f"{name}_{side}")
        for name in MEASURES for i, (side, edge, sign) in enumerate((("low", low, -1), ("high", high, 1)))])


def verdicts(measured: DataFrame, width: float = 4.0, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    Only texts that pass the plain rules shape the bands.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    usual = F.broadcast(bands(measured.where("not base_failed"), width))  # one row per script, of which there are few
    inside = F.lit(True)
    for name in MEASURES:
        inside &= F.coalesce(F.col(name).between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    return (measured.join(usual, "script", "left").withColumn("kept", ~F.col("base_failed") & inside)
            .drop(*[f"{name}_{side}" for name in MEASURES for side in ("low", "high")]))
