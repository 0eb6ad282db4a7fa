"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The search is a chosen-path join.  In each run, sets split on a sampled token, the least one
under a random hash, which similar sets share with the probability of their similarity.  Buckets
that stay large split again on further tokens.  Within the small buckets all pairs are compared
by short sketches, and as many runs are made as the target recall asks for.

The search only tells which documents could be similar.  Exact similarities are then worked out
within those candidate groups.  Equal sets count as one throughout, so exact copies cost nothing
however many there are.  Groups larger than ``BLOCK`` are compared in pairs of blocks, spread over
tasks, and each document brings back the number of its links, never the links themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadops.llm.arrays import WordHashes, mixed, rolling_hash, text_hash
from roadops.llm.components import connected_components, local_roots
from roadops.llm.texts import WORD, keeps_names, row_key
from roadops.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
TOKENS = 64        # sampled tokens of each set; a sketch keeps one byte of each
DEPTH = 3          # times that a large bucket is split
BLOCK = 1000       # sets compared at once
SLACK = 0.18       # a sketch may fall so far below the true similarity

_word = re.compile(WORD)


def runs_for(recall: float, similarity: float, depth: int = DEPTH) -> int:
    """Runs after which a pair of this similarity has met, though every bucket was split to the last."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** depth))


def shingle_set(words: list[str], hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's shingles.  A shorter text is one shingle, and an empty one has none."""
    return np.unique(rolling_hash(hashes(words), min(SHINGLE, len(words)))) if words else np.empty(0, np.uint64)


def sampled_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set (a row) its least members under ``TOKENS`` random hashes, as 32 bits."""
    members = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    salts = mixed(np.arange(1, 2 * TOKENS + 1).astype(np.uint64))
    out = np.empty((len(sets), TOKENS), np.uint32)
    for i in range(TOKENS):
        hashed = (members ^ salts[2 * i]) * (salts[2 * i + 1] | np.uint64(1))
        out[:, i] = np.minimum.reduceat(hashed, starts) >> np.uint64(32)
    return out


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's set as a digest (``node``) with its sampled tokens and their sketch; texts without words lack both."""
    hashes = WordHashes()
    digest = lambda s: text_hash(s.tobytes().hex()).to_bytes(8, "big") + len(s).to_bytes(4, "big")
    for batch in batches:
        for i in range(0, len(batch), 200):
            part = batch.iloc[i:i + 200]
            sets = [shingle_set(_word.findall(t), hashes) for t in part["text"]]
            tokens: list = [None] * len(sets)
            sketch: list = [None] * len(sets)
            full = [k for k, s in enumerate(sets) if len(s)]
            for k, row in zip(full, sampled_tokens([sets[k] for k in full]) if full else ()):
                tokens[k], sketch[k] = row.view(np.int32), row.astype(np.uint8).tobytes()
            yield pd.DataFrame({"row_a": part["row_a"], "row_b": part["row_b"], "node": [digest(s) for s in sets],
                                "tokens": pd.Series(tokens, index=part.index, dtype=object),
                                "sketch": pd.Series(sketch, index=part.index, dtype=object)})


def split_large(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deal groups of over ``size`` rows into blocks, and send each row to every pair of its block.

    Adds ``own`` (the row's block), ``first`` and ``second`` (the pair).  A smaller group is one block.
    """
    large = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size).select(
        group, F.ceil(F.col("n") / size).cast("int").alias("blocks"))
    dealt = rows.join(large, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(member, F.lit("block")), F.col("blocks")).cast("int")
    paired = dealt.select(*rows.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return paired.select(*rows.columns, "own", F.least("own", "other").alias("first"),
                         F.greatest("own", "other").alias("second"))


def choose_paths(nodes: DataFrame, runs: int, depth: int = DEPTH, size: int = BLOCK) -> DataFrame:
    """(``node``, ``bucket``) for each run: sets split on sampled tokens until buckets are small.

    The keys of all levels are worked out first, so that tokens stay behind.  Sets that are alone
    in their bucket are done with that run.
    """
    def token(level: int) -> Column:
        return F.get("tokens", F.pmod(F.xxhash64("run", F.lit(level)), F.lit(TOKENS)).cast("int"))

    keys = [F.xxhash64("run", *[token(k) for k in range(1, level + 1)]).alias(f"key{level}") for level in range(1, depth + 1)]
    paths = nodes.select("node", "tokens", F.explode(F.sequence(F.lit(1), F.lit(runs))).alias("run")).select("node", *keys)
    paths = paths.withColumn("bucket", F.col("key1"))
    for level in range(1, depth + 1):
        shared = paths.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        paths = paths.join(shared, "bucket")
        if level < depth:
            paths = paths.withColumn("bucket", F.when(F.col("n") > size, F.col(f"key{level + 1}")).otherwise(F.col("bucket")))
        paths = paths.drop("n", f"key{level}").checkpoint()  # few rows are left, and each level reads them twice
    return paths


def _similar_by_sketch(least: float):
    """Within each bucket, link every set to the first of those that its sketch connects it with."""
    def link(bucket: pd.DataFrame) -> pd.DataFrame:
        sketch = np.frombuffer(b"".join(bucket["sketch"]), np.uint8).reshape(-1, TOKENS)
        keys = bucket[["bucket", "first", "second"]].to_numpy()
        a, b = [], []
        i, step = np.arange(len(bucket)), 1
        while True:  # compare each row with the next, the next but one, ... of its bucket
            i = i[i + step < len(bucket)]
            i = i[(keys[i] == keys[i + step]).all(axis=1)]
            if not len(i):
                break
            near = i[(sketch[i] == sketch[i + step]).mean(axis=1) >= least]
            a.append(near)
            b.append(near + step)
            step += 1
        if not a:
            return pd.DataFrame({"u": [], "v": []})
        root = local_roots(len(bucket), np.concatenate(a), np.concatenate(b))
        linked = np.flatnonzero(root != np.arange(len(root)))
        node = bucket["node"].to_numpy()
        return pd.DataFrame({"u": node[linked], "v": node[root[linked]]})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_bucket = pd.DataFrame()
        for batch in batches:  # sorted by bucket; the last one may go on in the next batch
            batch = pd.concat([open_bucket, batch], ignore_index=True)
            last = (batch[["bucket", "first", "second"]] == batch[["bucket", "first", "second"]].iloc[-1]).all(axis=1)
            open_bucket = batch[last]
            if not last.all():
                yield link(batch[~last].reset_index(drop=True))
        if len(open_bucket):
            yield link(open_bucket.reset_index(drop=True))

    return links


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the sets whose Jaccard similarity is at least ``least``."""
    sizes = [np.array(list(map(len, side))) for side in (left, right)]
    number, of = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    edge = sizes[0].sum()
    rows = [np.repeat(np.arange(len(s)), s) for s in sizes]
    members = [of[:edge], of[edge:]]
    shared = np.flatnonzero((np.bincount(members[0], minlength=len(number)) > 0)
                            & (np.bincount(members[1], minlength=len(number)) > 0))
    common = np.zeros((len(left), len(right)), np.float32)
    for k in range(0, len(shared), 4096):
        column = np.full(len(number), -1)
        column[shared[k:k + 4096]] = np.arange(len(shared[k:k + 4096]))
        held = []
        for side, row, member in zip((left, right), rows, members):
            m = np.zeros((len(side), min(4096, len(shared) - k)), np.float32)
            inside = column[member] >= 0
            m[row[inside], column[member][inside]] = 1
            held.append(m)
        common += held[0] @ held[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - common
    return np.nonzero(common >= least * union - 1e-3)


def _exact_links(least: float):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").reset_index(drop=True)
        hashes = WordHashes()
        sets = [shingle_set(_word.findall(t), hashes) for t in group["text"]]
        sides = [np.flatnonzero(group["own"] == group[k].iloc[0]) for k in ("first", "second")]
        a, b = similar_pairs(*[[sets[i] for i in side] for side in sides], least)
        a, b = sides[0][a], sides[1][b]
        a, b = (x[a != b] for x in (a, b))
        found = np.bincount(a, minlength=len(group))
        if group["first"].iloc[0] != group["second"].iloc[0]:
            found = found + np.bincount(b, minlength=len(group))
        root = local_roots(len(group), a, b)
        node = group["node"].to_numpy()
        return pd.DataFrame({"u": node, "v": node[root], "links": found})[found > 0]

    return links


@keeps_names
def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``docs`` with ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the least id among all documents that similar ones connect, ``n_links`` the
    number of different sets similar to the document's own, and ``n_copies`` the number of rows
    with an equal set, itself included.  Texts without a word, NULL too, are copies of each other;
    a text of fewer than five words is one shingle.  Repeated rows are copies.  Input columns
    with an output's name are replaced.
    """
    return _classed(docs, similarity, recall, id_col, text_col).drop("class")


def _classed(docs: DataFrame, similarity: float, recall: float, id_col: str, text_col: str) -> DataFrame:
    """The result of ``near_duplicates`` with ``class``, which also tells classes without any id apart."""
    checkpoint_root(docs.sparkSession)
    key = row_key(id_col, text_col)
    described = (docs.select(*key, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                 .mapInPandas(_described, "row_a long, row_b long, node binary, tokens array<int>, sketch binary").checkpoint())
    rows = described.select("row_a", "row_b", "node")
    nodes = described.where(F.col("tokens").isNotNull()).dropDuplicates(["node"])

    paths = split_large(choose_paths(nodes, runs_for(recall, similarity)), "bucket", "node", BLOCK).join(
        nodes.select("node", "sketch"), "node")
    bucket = ["bucket", "first", "second"]
    candidates = connected_components(
        paths.repartition(*bucket).sortWithinPartitions(*bucket)
        .mapInPandas(_similar_by_sketch(similarity - SLACK), "u binary, v binary"))
    groups = candidates.unionByName(candidates.select(F.col("root").alias("node"), "root").distinct())

    # One text stands for each set; only those of candidate groups are compared.
    chosen = (rows.join(groups, "node").groupBy("node", "root")
              .agg(F.min(F.struct("row_a", "row_b")).alias("row")).select("node", "root", "row.row_a", "row.row_b"))
    texts = docs.select(*key, F.col(text_col).alias("text")).join(chosen, ["row_a", "row_b"]).select("node", "root", "text")
    exact = (split_large(texts, "root", "node", BLOCK).groupBy("root", "first", "second")
             .applyInPandas(_exact_links(similarity), "u binary, v binary, links long").checkpoint())

    classes = connected_components(exact.select("u", "v"))
    links = exact.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    copies = rows.groupBy("node").agg(F.count(F.lit(1)).alias("copies"))
    told = (rows.distinct().join(copies, "node").join(links, "node", "left").join(classes, "node", "left")
            .select("row_a", "row_b", "copies", F.coalesce("links", F.lit(0)).alias("links"),
                    F.coalesce("root", "node").alias("class")))
    joined = docs.select("*", *key).join(told, ["row_a", "row_b"])
    first = docs.select(F.col(id_col).alias("id"), *key).join(told, ["row_a", "row_b"]).groupBy("class").agg(
        F.min("id").alias("class_id"))
    return joined.join(first, "class").select(
        *docs.columns, "class", "class_id", F.col("links").cast("long").alias("n_links"), F.col("copies").cast("long").alias("n_copies"))


@keeps_names
def keep_one(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``docs`` reduced to one document of each class: that with the least id, or any if none has an id."""
    told = _classed(docs, similarity, recall, id_col, text_col)
    first = told.where(F.col(id_col).eqNullSafe(F.col("class_id")))
    # Only classes of several rows can have several firsts, so only those are compared.
    alone = (F.col("n_copies") == 1) & (F.col("n_links") == 0)
    return first.where(alone).unionByName(first.where(~alone).dropDuplicates(["class"])).select(*docs.columns)
