"""Operators that change or measure texts, against plain versions over small rows.

All texts are invented for these tests.
"""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadops.llm import line_dedup, mixing, quality, repeated_bytes, repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _at int, kept int, n_words int"


def prose(rng: random.Random, n: int) -> str:
    words = ["amber", "river", "stone", "cloud", "lamp", "é", "漢字", "route", "winter", "gate", "pale", "iron"]
    return "".join(rng.choice(words) + str(rng.randint(0, 40)) + rng.choice([" ", " ", " ", "\n", ". "]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Plain, repeated, very long, empty and NULL texts; a third of all share one passage."""
    rng = random.Random(7)
    passage, notice = prose(rng, 60), "  All rights RESERVED \t"
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [prose(rng, 10) + passage + prose(rng, 10) for _ in range(20)]
    texts += [notice + "\n" + prose(rng, 15) for _ in range(12)] + [passage] * 3
    texts += [None, None, "", "\n", " ", "a" * 5000, "ab " * 3000, prose(rng, 6000), passage * 4]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", i, -i, 3) for i, t in enumerate(texts)]


def test_shared_lines(spark, rows):
    got = {r["doc_id"]: r for r in line_dedup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    assert any(n >= 10 for k, n in held.items() if k)
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if not key(x) or held[key(x)] < 10]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == (
            None if text is None else "\n".join(left), len(lines), len(lines) - len(left))
        assert got[i]["kept"] == -i


def test_repeated_passages(spark, rows):
    got = {r["doc_id"]: r for r in repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen, removed = set(), 0
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        removed += sum(gone)
        assert (got[i]["text"], got[i]["n_words"], got[i]["n_removed"]) == (
            " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone))
    assert removed > 1000


def test_repeated_bytes(spark, rows):
    got = {r["doc_id"]: r for r in repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen, removed = set(), 0
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + 50] = b"x" * 50
        seen.update(own)
        removed += len(data) - gone.count(0)
        assert (bytes(got[i]["kept"]), got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (
            bytes(b for b, g in zip(data, gone) if not g), len(data), len(data) - gone.count(0), len(re.findall(b"x+", gone)))
    assert removed > 5000


def test_repeated_bytes_leave_texts_in_place(spark, rows):
    plan = repeated_bytes.drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA))._jdf.queryExecution().executedPlan().toString()
    moved = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert sorted(moved) == ["asker", "asker", "share", "share"]


@pytest.mark.parametrize("operator", [
    line_dedup.drop_shared_lines, repeated_passages.drop_repeated_passages, repeated_bytes.drop_repeated_bytes,
    quality.judge_quality, lambda d: mixing.mix_sources(d, mixing.rotating_weights(d))])
def test_empty_table_and_repeated_rows(spark, rows, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    repeated = [rows[3], rows[3], (None, rows[35][1], None, None, 0, 0, 0), (None, None, None, None, 0, 0, 0), rows[36]]
    out = operator(spark.createDataFrame(repeated, SCHEMA)).collect()
    assert len(out) == 5
    same = [tuple(r) for r in out if r["doc_id"] == rows[3][0]]
    assert same[0] == same[1]


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 60), None, (None, "a", "b", "c")[min(3, i % 7)], 0, 0, 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, mixing.rotating_weights(docs))
    got = mixed.groupBy("source").agg(F.sum("size").alias("own"), F.first("source_size").alias("size"),
                                      F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(r[1].split())
    # Plain water-filling: clamp whatever exceeds its cap, and share the rest again.
    weight = {"a": 1, "b": 2, "c": 3, None: 1}
    free, left, want = set(weight), float(sum(sizes.values())), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > 3 * sizes[s]}
        for s in full or free:
            want[s] = 3 * sizes[s] if full else share * weight[s]
            left -= want[s]
        free -= full or free
    for r in got:
        assert r["own"] == r["size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert r["taken"] == pytest.approx(r["target"], rel=0.01)
    again = mixing.mix_sources(docs.repartition(7), mixing.rotating_weights(docs))
    assert sorted(r["doc_id"] for r in mixed.where("copies > 1").collect()) == sorted(
        r["doc_id"] for r in again.where("copies > 1").collect())
    assert mixed.where("taken > 3 * size").count() == 0


def test_mix_fills_up_around_a_very_long_document(spark):
    for seed in range(3):
        rows = [(i, "w " * (50_000 if i == 0 else 50), None, "a", 0, 0, 0) for i in range(1001)]
        docs = spark.createDataFrame(rows, SCHEMA)
        mixed = mixing.mix_sources(docs, mixing.rotating_weights(docs), total=45_000, seed=seed)
        assert mixed.agg(F.sum("taken")).first()[0] == pytest.approx(45_000, rel=0.01)


def test_targets_with_odd_sources(spark):
    sizes = spark.createDataFrame([("none", 0, 1.0), ("weightless", 50, 0.0), ("unknown", 50, None), ("a", 10, 1.0), ("b", 90, 1.0)],
                                  "source string, source_size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.capped_targets(sizes, total=150).collect()}
    assert got == {"none": 0, "weightless": 0, "unknown": 0, "a": 30, "b": 120}
    assert {r["target"] for r in mixing.capped_targets(sizes, total=10_000).collect()} == {0, 30, 270}


def test_quality_figures_and_garbled_text(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 150), "en", None, 0, 0, 0) for i in range(200)]
    repeats = " ".join(["one two three four five six seven eight nine ten"] * 5)
    rows += [(900, "".join(chr(rng.randint(33, 126)) for _ in range(4000)).replace("5", " "), "en", None, 0, 0, 0),
             (901, repeats, "en", None, 0, 0, 0), (902, "too short", None, None, 0, 0, 0), (903, None, None, None, 0, 0, 0)]
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i]["kept"] for i in (900, 901, 902, 903)] == [False] * 4
    assert not got[900]["base_failed"] and got[901]["n_repeat_words"] == got[901]["n_words"] == 50
    assert sum(got[i]["kept"] for i in range(200)) >= 198
    assert got[903]["n_words"] == 0


def test_quality_tells_garbled_text_in_any_script(spark):
    rng = random.Random(8)
    words = ["река", "город", "зима", "дорога", "камень", "лампа", "облако", "ворота", "железо", "янтарь"]
    rows = [(i, " ".join(rng.choices(words, k=150)), "ru", None, 0, 0, 0) for i in range(100)]
    # Made up for the test: every other letter, by chance, is replaced by the one 16 code points away.
    garbled = "".join(chr(ord(c) + rng.choice([0, 16 if ord(c) < 0x440 else -16])) if c != " " else c for c in rows[0][1])
    got = {r["doc_id"]: r["kept"] for r in quality.judge_quality(
        spark.createDataFrame([*rows, (900, garbled, "ru", None, 0, 0, 0)], SCHEMA)).collect()}
    assert not got[900] and sum(got[i] for i in range(100)) >= 98


def test_passages_come_to_texts(spark):
    rng = random.Random(11)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
    rows = []
    for i in range(60):  # made-up texts with parts of one another, in any order of ids
        start, size = rng.randrange(150), rng.randint(15, 50)
        own = [f"x{i}-{k}" for k in range(rng.randint(0, 9))]
        rows.append(((i * 37) % 61, " \n".join(own + base[start:start + size] + own)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = repeated_passages.drop_repeated_passages(docs)
    # Only requests and answers are shuffled, packed; texts and single windows never are.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 4 and "Generate" not in plan
    first = {}
    for doc, text in sorted(rows):
        words = text.split()
        for k in range(len(words) - 19):
            first.setdefault(tuple(words[k:k + 20]), (doc, k))
    for row in found.collect():
        words = dict(rows)[row["doc_id"]].split()
        gone = {k + j for k in range(len(words) - 19) if first[tuple(words[k:k + 20])] != (row["doc_id"], k) for j in range(20)}
        assert (row["text"], row["n_removed"]) == (" ".join(w for k, w in enumerate(words) if k not in gone), len(gone))
