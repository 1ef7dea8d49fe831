"""Similar documents and benchmark passages against brute force on small rows."""

import random

import pytest

from hubcast.llm.components import connected_components
from hubcast.llm.decontamination import benchmark_hits
from hubcast.llm.minmax import near_duplicates
from hubcast.llm.ngram_join import similar_groups

RANDOM = random.Random(7)
VOCABULARY = [f"w{i}" for i in range(400)]


def text_of(n):
    return RANDOM.choices(VOCABULARY, k=n)


def edited(words, edits):
    words = list(words)
    for i in RANDOM.sample(range(len(words)), edits):
        words[i] = "edit" + str(RANDOM.random())
    return " ".join(words)


def brute_groups(texts, size=5, percent=75):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words)} if 0 < len(words) < size else {tuple(words[i:i + size]) for i in range(len(words) - size + 1)})
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if x == old else x for x in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def test_groups_equal_brute_force(spark, documents):
    base, other = text_of(120), text_of(60)
    texts = [None, "", " \n", "one two", "One  two", "one two three", *[edited(base, n % 7) for n in range(60)], *[edited(other, n % 3) for n in range(20)],
             " ".join(base[:90]), " ".join(base + text_of(25)), *[" ".join(text_of(50)) for _ in range(20)], "x " * 5000, "x " * 40]
    got = similar_groups(documents(texts).withColumnRenamed("lang", "component_id")).collect()
    assert sorted(map(tuple, got)) == brute_groups(texts)


def test_min_max_groups_equal_brute_force(documents):
    base, other = text_of(120), text_of(60)
    texts = [None, "", " \n", "one", "One", "one two", "one two three", *[edited(base, n % 12) for n in range(80)], *[edited(other, n % 7) for n in range(30)],
             " ".join(base[:98]), " ".join(base[:90]), *[" ".join(text_of(50)) for _ in range(20)], "x " * 50_000, "x " * 40, edited(base, 1), *[" ".join(other)] * 30]
    got = near_duplicates(documents(texts).withColumnRenamed("lang", "component_id").withColumnRenamed("source", "set_id")).collect()
    assert sorted(map(tuple, got)) == brute_groups(texts, 2, 80)


@pytest.mark.parametrize("groups", [similar_groups, near_duplicates])
def test_groups_of_an_empty_table(documents, groups):
    assert groups(documents([])).count() == 0


@pytest.mark.parametrize("groups, own", [(similar_groups, 12), (near_duplicates, 18)])
def test_texts_of_one_template_are_not_compared_with_each_other(spark, documents, groups, own):
    # Each text shares most of its words with all others, but too few to be similar to any.
    base = text_of(100)
    texts = [" ".join(base + [f"own{i}x{j}" for j in range(own + 8)]) for i in range(3000)]
    got = groups(documents(texts)).collect()
    assert all(row.component_id == row.doc_id for row in got)


@pytest.mark.parametrize("edges", [[], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)], [(5, 3), (3, 5), (9, 9), (8, 2), (2, 3)]])
def test_components(spark, edges):
    group = {x: x for edge in edges if edge[0] != edge[1] for x in edge}
    for _ in group:
        for a, b in edges:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect())) == group


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_passages_equal_brute_force(spark, documents, block_words):
    items = [text_of(40), text_of(13), ["née", "É1", "x"], ["lone"], text_of(12), [], ["r"] * 20]
    texts = [None, "", "lone", "Lone-née É1 x", "née é1 x", " ".join(items[0]), " ".join(text_of(30) + items[0][5:18] + text_of(9)), " ".join(items[0][5:17]),
             ", ".join(items[1]).upper(), " ".join(items[4] + items[1]), "r " * 500, " ".join(text_of(300)), " ".join(items[0][20:] + items[0][:20])]
    bench = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)] + [(99, None)], "item_id long, text string")
    # The same lower-casing as the operator's: A to Z only.
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = []
    for i, text in enumerate(texts):
        words = (text or "").translate(lower).replace(",", " ").replace("-", " ").split()
        hit, found = set(), set()
        for j, item in enumerate(items):
            item = [word.translate(lower) for word in item]
            for k in range(max(len(item) - 12, 1) if item else 0):
                window = item[k:k + 13]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(j)
        want.append((i, len(words), len(hit), sorted(found)))
    got = benchmark_hits(documents(texts), bench, block_words=block_words).collect()
    assert sorted((row.doc_id, row.n_words, row.n_hit, sorted(row["items"])) for row in got) == want
    assert benchmark_hits(documents([]), bench).count() == 0
    assert {row.n_hit for row in benchmark_hits(documents(texts), bench.limit(0)).collect()} == {0}
