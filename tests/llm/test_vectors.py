"""Clustering and compressing vectors, against plain versions in exact whole numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from roadops.llm import centroids, vector_codes
from roadops.llm.vectors import whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, row int"


def vectors(spark, n=400, size=8, seed=1):
    """Random vectors around a few middles, with ties, copies and rows that cannot be used."""
    rng = random.Random(seed)
    middles = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    rows = []
    for i in range(n):
        x = [float(np.float32(m + rng.gauss(0, 0.2))) for m in rng.choice(middles)]
        rows.append((i, x, rng.choice([1, 2, None]), "mine", i))
    rows += [(n + i, rows[7][1], 1, None, None) for i in range(60)]
    bad = [None, [], [1.0] * (size + 1), [None] + [0.0] * (size - 1), [math.nan] * size, [math.inf] + [0.0] * (size - 1)]
    rows += [(-1 - i, x, 1, None, None) for i, x in enumerate(bad)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)


def usable(rows, size, scale):
    return {r[0]: [math.floor(scale * x) for x in r[1]] for r in rows
            if r[1] and len(r[1]) == size and all(x is not None and math.isfinite(x) for x in r[1])}


def nearest(x, middles):
    return min((sum((a - b) ** 2 for a, b in zip(x, m)), j) for j, m in enumerate(middles))


def refined(points, middles):
    """The rounded-down mean of the points nearest to each middle."""
    near = [[] for _ in middles]
    for x in points:
        near[nearest(x, middles)[1]].append(x)
    return [[sum(c) // len(g) for c in zip(*g)] if g else m for g, m in zip(near, middles)]


@pytest.mark.parametrize("clusters, rounds", [(1, 2), (5, 8), (600, 1)])
def test_clusters(spark, clusters, rounds):
    rows, df = vectors(spark)
    kept = usable(rows, 8, 64)
    middles = [kept[i] for i in sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]]
    for _ in range(rounds):
        middles = refined(kept.values(), middles)
    want = {i: nearest(x, middles) for i, x in kept.items()}
    out = centroids.cluster_vectors(df, clusters=clusters, rounds=rounds, size=8)
    got = {r["vec_id"]: r for r in out.collect()}
    assert {i: (r["distance"], r["cluster"]) for i, r in got.items()} == want
    for i, r in got.items():
        assert r["cluster_inertia"] == sum(d for d, j in want.values() if j == r["cluster"])
        assert r["inertia"] == sum(d for d, _ in want.values()) and r["row"] == (i if i < 400 else None)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, middles[r["cluster"]])).encode()).hexdigest()


def test_bounds_spare_most_distances_and_never_mislead():
    rng = np.random.default_rng(3)
    x = rng.integers(-60, 60, (3000, 8))
    history = rng.integers(-60, 60, (1, 12, 8))
    cluster, own, other = centroids.nearest(x, history[0])
    seen = np.zeros(len(x), np.int64)
    for _ in range(4):  # out and back again: the way adds up, the displacement does not
        step = rng.integers(-4, 5, (12, 8))
        for now in (history[0] + step, history[0] + step // 4):
            history = np.concatenate([history, now[None]])
            sure = centroids.held(history, cluster, seen, own, other)
            assert (centroids.nearest(x, now)[0][sure] == cluster[sure]).all()
    assert sure.mean() > 0.5


def test_codes(spark):
    rows, df = vectors(spark)
    kept = usable(rows, 8, 4096)
    books = []
    for p in range(0, 8, 2):
        parts = {i: x[p:p + 2] for i, x in kept.items()}
        middles = [parts[i] for i in sorted(parts)[:5]]
        for _ in range(3):
            middles = refined(parts.values(), middles)
        books.append(middles)
    found = {i: [nearest(x[2 * p:2 * p + 2], m) for p, m in enumerate(books)] for i, x in kept.items()}
    out, codebooks = vector_codes.compress_vectors(df, parts=4, entries=5, rounds=3, size=8)
    assert codebooks.tolist() == books
    assert {r["vec_id"]: (r["code"], r["error"]) for r in out.collect()} == {
        i: (bytes(j for _, j in f).hex(), sum(d for d, _ in f)) for i, f in found.items()}
    assert out.columns == ["vec_id", "label", "cluster", "row", "code", "error"]


def test_blocks_have_a_dictionary_for_each_dimension(spark, monkeypatch):
    _, df = vectors(spark)
    monkeypatch.setattr(vector_codes, "BLOCK_VALUES", 100)
    blocks = list(vector_codes._blocks(8)(df.where("vec_id >= 0").selectExpr("struct(vec_id) AS row", "transform(embedding, x -> int(x * 64)) AS vector")
                          .toArrow().to_batches()))
    assert len(blocks) > 30 and sum(len(b.column("rows")[0]) for b in blocks) == 460
    block = vector_codes.Dictionaries(blocks[0], 0)
    assert all(len(v) == len(set(v)) and c.max() < len(v) for v, c in zip(block.values, block.codes))


def test_nothing_to_cluster_or_code(spark):
    _, df = vectors(spark)
    for none in (df.limit(0), df.where("vec_id < 0")):
        assert centroids.cluster_vectors(none, size=8).count() == 0
        out, _ = vector_codes.compress_vectors(none)
        assert out.count() == 0 and "code" in out.columns


def test_huge_components_and_missing_ids(spark):
    rows = [(None, [3e38, -3e38], 1), (None, [3e38, -3e38], 1), (1, [0.5, 0.5], 1), (2, [-3e38, 3e38], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert max(whole_numbers(df, "embedding", 64, 2, ()).first()["vector"]) < 2 ** 30
    assert centroids.cluster_vectors(df, clusters=2, size=2).count() == 4
    assert vector_codes.compress_vectors(df, parts=2, entries=2, size=2)[0].count() == 4
