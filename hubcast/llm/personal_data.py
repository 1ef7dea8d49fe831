"""Personal data in texts: email and IP addresses, card and phone numbers.

Patterns find the well-formed ones.  The same number or address often occurs again in a
form that no pattern accepts, such as a phone number without its country code.  A skip-chain
conditional random field finds those: the candidates of a text form a chain, distant
candidates with the same digits or letters are linked as well, and messages along all links settle on
consistent labels.  Labels found by pattern are fixed, and the field adds to them.  Each repeat is
also linked to an occurrence that a pattern found, so their number does not matter.

Offsets count code points.  A null text has no personal data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
_NONE = len(KINDS)  # label of a candidate that is no personal data

_HINT = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"(?<![^\s@])[^\s@]++@[^\s@]++")
_NUMBER = re.compile(r"(?<!\w)[0-9](?:[ ().-]*+[0-9])++")
_LETTER = re.compile(r"\w")
_WORD_BEFORE = re.compile(r"([^\W\d_]{1,20})[^\w\n]{0,3}\Z")

Span = tuple[int, int, int]  # kind, start, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def well_formed(text: str) -> list[Span]:
    """Spans that the patterns accept, by kind and start."""
    found, floor = [], 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            floor = domain.end()
            found.append((0, start, floor))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


@dataclass
class Candidate:
    """A stretch that may be personal data; ``label`` is its kind if a pattern found it."""

    start: int
    end: int
    same: str
    clues: tuple[str, str]
    label: int | None


def _stretches(text: str) -> Iterator[re.Match]:
    """Addresses and numbers in order; of two that overlap, the first.

    A number is matched once to its end and then dropped if a letter follows, so that no part of it is tried again.
    """
    numbers = (match for match in _NUMBER.finditer(text) if not _LETTER.match(text, match.end()))
    end = 0
    for match in merge(_ADDRESS.finditer(text), numbers, key=lambda match: match.start()):
        if match.start() >= end:
            end = match.end()
            yield match


def candidates(text: str, known: list[Span]) -> list[Candidate]:
    """Addresses and numbers of 7 to 19 digits in ``text``, in order."""
    known = sorted(known, key=lambda span: span[1])
    found, at = [], 0
    for match in _stretches(text):
        start, end = match.span()
        digits = _digits(match[0])
        if "@" not in match[0] and not 7 <= len(digits) <= 19:
            continue
        while at < len(known) and known[at][2] <= start:
            at += 1
        label = known[at][0] if at < len(known) and known[at][1] < end else None
        same = re.sub(r"\W+", "", match[0].lower()) if "@" in match[0] else digits[-8:]
        before = _WORD_BEFORE.search(text, max(0, start - 24), start)
        found.append(Candidate(start, end, same, ("@" if "@" in match[0] else str(len(digits)), before[1].lower() if before else ""), label))
    return found


def infer(chances: np.ndarray, fixed: np.ndarray, links: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """Labels by max-product messages: ``chances`` are log scores by label, ``fixed`` a known label or -1.

    A link adds its strength if both ends carry the same label.  Messages pass until they settle, or have had time to cross the whole text.
    """
    chances = np.where((fixed[:, None] >= 0) & (np.arange(chances.shape[1]) != fixed[:, None]), -1e3, chances)
    source, target = np.concatenate([links, links[:, ::-1]]).T
    strength = np.concatenate([strengths, strengths])[:, None]
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), chances.shape[1]))
    for _ in range(30 + len(chances)):
        beliefs = chances.copy()
        np.add.at(beliefs, target, messages)
        out = beliefs[source] - messages[back]
        new = np.maximum(out + strength, out.max(1, keepdims=True))
        new = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        if np.abs(new - messages).max(initial=0) < 1e-3:
            break
        messages = new
    beliefs = chances.copy()
    np.add.at(beliefs, target, messages)
    return beliefs.argmax(1)


@dataclass(frozen=True)
class Field:
    """``clues``: log chance of each clue by label; ``repeat`` and ``next``: strengths of skip and chain links.

    ``doubt`` speaks against a candidate that no pattern accepts.  Clues count for less
    than that, so only a link to the same number or address elsewhere can outweigh it.
    """

    clues: dict[tuple[int, str], np.ndarray]
    repeat: float = 6.0
    next: float = 0.2
    doubt: float = 4.0

    def added(self, text: str, known: list[Span]) -> list[Span]:
        """Spans that consistency with the ``known`` ones adds."""
        nodes = candidates(text, known)
        fixed = np.array([-1 if node.label is None else node.label for node in nodes])
        if not len(nodes) or (fixed >= 0).all() or (fixed < 0).all():
            return []
        chances = np.array([sum((self.clues.get(clue, np.zeros(_NONE + 1)) for clue in enumerate(node.clues)), np.zeros(_NONE + 1)) for node in nodes])
        chances = np.clip(chances - chances[:, _NONE:], -3.0, 3.0)
        chances[:, _NONE] = self.doubt
        sure = {node.same: i for i, node in reversed([*enumerate(nodes)]) if node.label is not None}
        last: dict[str, int] = {}
        links = []
        for i, node in enumerate(nodes):
            if i and nodes[i - 1].same != node.same:
                links.append((i - 1, i, self.next))
            if i == sure.get(node.same):
                continue
            if node.label is None and node.same in sure:
                # A link to a fixed label always says the same, so it needs no messages.
                chances[i, nodes[sure[node.same]].label] += self.repeat
            if node.same in last:
                links.append((last[node.same], i, self.repeat))
            last[node.same] = i
        ends = np.array([link[:2] for link in links], np.int64).reshape(-1, 2)
        labels = infer(chances, fixed, ends, np.array([link[2] for link in links]))
        return [(int(label), node.start, node.end) for node, label, seen in zip(nodes, labels, fixed) if seen < 0 and label != _NONE]


def train(docs: DataFrame, text: str = "text", max_rows: int = 20_000, min_count: int = 5) -> Field:
    """Learn how clues go with labels from about ``max_rows`` texts, picked by a hash.

    A clue is the length of a number or the word before it; a form such as a leading plus
    sign is none, because the field is to recognise numbers without it.  Clues seen less than
    ``min_count`` times are left out.
    """
    rows = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for body in batch.column(0):
                if (body := body.as_py()) and _HINT.search(body):
                    for node in candidates(body, well_formed(body)):
                        seen.update((i, clue, _NONE if node.label is None else node.label) for i, clue in enumerate(node.clues))
        if seen:
            place, clue, label = zip(*seen)
            yield pa.RecordBatch.from_arrays([pa.array(place, pa.int32()), pa.array(clue, pa.string()), pa.array(label, pa.int32()), pa.array(seen.values(), pa.int64())],
                                             ["place", "clue", "label", "n"])

    sample = docs.where(F.pmod(F.xxhash64(text), F.lit(1 << 20)) < (1 << 20) * min(1.0, max_rows / max(1, rows))).select(text)
    counts: dict[tuple[int, str], np.ndarray] = {}
    for row in sample.mapInArrow(count, "place int, clue string, label int, n long").groupBy("place", "clue", "label").agg(F.sum("n").alias("n")).collect():
        counts.setdefault((row.place, row.clue), np.zeros(_NONE + 1))[row.label] += row.n
    overall = sum(counts.values(), np.full(_NONE + 1, 1.0))
    prior = np.log(overall / overall.sum())
    # The first clue carries the prior, the second only what it adds to it.
    return Field({clue: np.log((n + overall / overall.sum()) / (n.sum() + 1)) - (prior if clue[0] else 0) for clue, n in counts.items() if n.sum() >= min_count})


_SPANS = "array<struct<kind string, start int, end int>>"


def personal_data(spark: SparkSession, text: str | Column, field: Field) -> Column:
    """A struct per text: ``found``, the well-formed spans, and ``spans``, all of them; by kind and start."""
    shared = spark.sparkContext.broadcast(field)  # clues of a bounded number of texts

    @F.arrow_udf(f"found {_SPANS}, spans {_SPANS}")
    def search(texts: pa.Array) -> pa.Array:
        named = lambda spans: [{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in sorted(spans)]
        rows = []
        for body in texts:
            known = well_formed(body) if (body := body.as_py()) and _HINT.search(body) else []
            rows.append({"found": named(known), "spans": named(known + (shared.value.added(body, known) if known else []))})
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array(rows, pa.struct([("found", spans), ("spans", spans)]))

    return search(text)


@F.arrow_udf(T.StringType())
def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text with its spans replaced by their kind in brackets; overlapping spans become one."""
    rows = []
    for body, found in zip(texts, spans.to_pylist()):
        body, parts, at = body.as_py(), [], 0
        for span in sorted(found or (), key=lambda x: (x["start"], -x["end"])):
            if span["start"] >= at:
                parts += [body[at:span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        rows.append(body if body is None or not parts else "".join(parts) + body[at:])
    return pa.array(rows, pa.string())
