"""Overlaps of the tokens of two tokenizers, against the libraries and a step-by-step merge."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hubcast.llm import alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS, PIECES = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes(), (FOLDER / "piece_bpe_32k.model").read_bytes()
FIRST, SECOND = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_proto=PIECES)
FIRST.encode_special_tokens = True
# The vocabulary file spells bytes as visible characters: those that are visible stand for themselves, the others follow from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*VISIBLE}))}

# Made up for the test: null and empty texts, odd white space, scripts, control strings and repeated rows.
ODD = [None, "", " ", "  ", "a", "a ", " a", "a  b \n\n c\t", "x\n y   z\x85 \x1c w", "It's 1234 o'clock!!", "naïve Ünïcode Σας 漢字 ☃ 🙂🙂", "already ▁ there", "</s> <s> <|endoftext|> <0x0A>",
       "unbelievable tokenization " * 300, "z" * 3000, "same text here", "same text here"]


def brute(texts):
    rows, counts = [], Counter()
    for text in texts:
        a, b = (FIRST.encode(" " + text, add_special_tokens=False).ids, SECOND.encode(text)) if text else ([], [])
        spelt_a = [bytes(BYTES[c] for c in FIRST.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(SECOND.id_to_piece(i)[3:5], 16)]) if SECOND.is_byte(i) else SECOND.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(spelt_a) != (" " + text).encode() or b"".join(spelt_b) != (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = np.cumsum(list(map(len, spelt_a))).tolist(), np.cumsum(list(map(len, spelt_b))).tolist()
        links, groups, i, j, start = [], [], 0, 0, (0, 0)
        while i < len(a):
            links.append((a[i], b[j]))
            end_a, end_b = ends_a[i], ends_b[j]
            i, j = i + (end_a <= end_b), j + (end_b <= end_a)
            if end_a == end_b:
                groups.append((a[start[0]:i], b[start[1]:j]))
                start = (i, j)
        counts.update(links)
        rows.append((a, b, links, groups))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, (a, b, links, groups) in enumerate(rows):
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (i, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("block_bytes", [12_000_000, 50])
def test_alignments_equal_brute_force(spark, documents, block_bytes):
    docs = documents(ODD).withColumnRenamed("lang", "block").withColumnRenamed("source", "links")
    got = alignment.alignments(docs, RANKS, PIECES, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got)) == list(brute(ODD))
    assert alignment.alignments(docs.limit(0), RANKS, PIECES).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.sets(st.integers(1, 60), max_size=40), st.sets(st.integers(1, 60), max_size=40), st.integers(1, 20))
def test_pieces_of_a_merge_give_the_same_overlaps(a, b, steps):
    a, b = (np.array(sorted(side | {61})) for side in (a, b))
    ends = sorted({*a.tolist(), *b.tolist()})
    links_a, links_b, groups_a, groups_b = alignment.align(a, b, steps)
    assert links_a.tolist() == [np.searchsorted(a, end) for end in ends]
    assert links_b.tolist() == [np.searchsorted(b, end) for end in ends]
    shared = np.intersect1d(a, b)
    assert groups_a.tolist() == np.searchsorted(shared, a).tolist()
    assert groups_b.tolist() == np.searchsorted(shared, b).tolist()


_texts = st.text(alphabet=st.one_of(st.sampled_from(" \n\tab1'!é▁"), st.characters(exclude_categories=["Cs"])), min_size=1, max_size=40)


@settings(max_examples=300, deadline=None)
@given(_texts)
def test_stretches_are_encoded_as_in_the_whole_text(text):
    tokenizers = alignment.held(alignment._Tokenizers, RANKS, PIECES)
    found = tokenizers.aligned(alignment._stretches(text))
    same = "".join(SECOND.id_to_piece(i).replace("▁", " ") for i in SECOND.encode(text) if not SECOND.is_byte(i)) and found["good"].all()
    if same:
        assert found["n_a"].sum() == len(FIRST.encode(" " + text, add_special_tokens=False).ids)
        assert found["n_b"].sum() == len(SECOND.encode(text))
