"""Near copies against a comparison of all pairs.  All texts are invented for these tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from roadops.llm import near_copies

SCHEMA = "doc_id long, text string, node string, retained int, component_id int"


def shingles(text):
    lower = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = [w for w in lower.replace("\t", " ").replace("\n", " ").split(" ") if w]
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def components(texts, percent=85):
    sets = [shingles(t) for t in texts]
    of = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if of[a] != of[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            of = [min(of[a], of[b]) if x in (of[a], of[b]) else x for x in of]
    return sets, of


def invented(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return " ".join(words)


def corpus(rng):
    quoted = " ".join(invented(rng, 60))  # many documents quote this passage and are not alike otherwise
    texts = [f"{' '.join(invented(rng, rng.randint(5, 90)))} {quoted}" for _ in range(120)]
    for n in (4, 12, 30, 33, 80, 400):  # groups of copies with ever more changes, in chains too
        base = invented(rng, n)
        texts += [edited(rng, base, rng.randint(0, max(1, n // 12))) for _ in range(25)]
        for _ in range(8):
            base = edited(rng, base, max(1, n // 40)).split(" ")
            texts.append(" ".join(base))
    texts += [None, "", " \n\t", "one", "ONE", "one two", "É une chose", "é une chose", "a b c\n", "a  b\tC", "a\xa0b c", "long " * 5000]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("blocks", [False, True])
def test_components_equal_all_pairs(spark, monkeypatch, blocks):
    if blocks:
        monkeypatch.setattr(near_copies, "LIST_AT_ONCE", 10)
        monkeypatch.setattr(near_copies, "SHINGLES_AT_ONCE", 700)
    texts = corpus(random.Random(5))
    sets, want = components(texts)
    docs = spark.createDataFrame([(i, t, "mine", i, 0) for i, t in enumerate(texts)], SCHEMA).repartition(7)
    got = {r["doc_id"]: r for r in near_copies.near_copies(docs).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i]["component_id"] for i in range(len(texts))] == want
    assert all(r["kept"] == (r["component_id"] == i) and r["node"] == "mine" and r["retained"] == i for i, r in got.items())


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "same words in here"), (None, "same words in here"), (3, "other words in here"), (3, "other words in here"),
            (None, "other words in here"), (None, None), (4, "")]
    got = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["component_id"] or 0, r["n_shingles"], r["kept"]) for r in got)) == [
        (0, 0, True), (0, 2, True), (0, 2, True), (3, 2, False), (3, 2, True), (3, 2, True), (4, 0, True)]
    assert near_copies.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sketches_of_similar_sets_overlap():
    rng = np.random.default_rng(1)
    least = near_copies.least_overlap()
    assert 12 <= least <= 20
    for _ in range(300):
        union = np.sort(rng.integers(0, 2 ** 62, 1000))
        a, b = np.sort(union[75:]), np.sort(np.concatenate([union[:75], union[150:]]))
        a, b = (np.sort(x * 3 % (2 ** 61 - 1)) for x in (a, b))
        near = near_copies.SimilarSketches([a[:32], b[:32], union[:32] + 1], 85, least)
        assert near(0, np.array([1, 2])).tolist() == [True, False]
