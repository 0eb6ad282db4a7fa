"""Link documents whose three-word shingles are nearly the same, found by bottom-k sketches.

One hash function orders all shingles, and a document retains the least of its own.  Similar
documents retain nearly the same ones.  Inverted lists of the retained values bring them together.
As they have to share more than half of them, each document enters only the lists of its rarest
values: of two sets that share enough members, the first few in any common order always meet.  So
a passage that countless documents quote makes no list of its own.

Within a list, two documents' least values taken together are a sketch of their union, and the part
that both retain estimates their similarity.  Documents that may be similar form groups, and within
these the full sets decide.  Both steps look for links that join what is still apart, not for all
pairs: whatever a document is linked to is not compared again.  A group too large for one task is
dealt into blocks, and every two blocks meet in a task of their own.

Equal sets count as one throughout, so exact copies cost nothing however many there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from roadops.llm.arrays import WordHashes, rolling_hash
from roadops.llm.components import connected_components, local_roots
from roadops.llm.texts import row_key
from roadops.llm.vectors import column, written
from roadops.session import checkpoint_root

SHINGLE = 3
PERCENT = 85
RETAINED = 32
MISSED = 5e-6         # chance that two sets at the limit share fewer retained values than asked for
LIST_AT_ONCE = 5_000  # members of a list compared in one task
SHINGLES_AT_ONCE = 2_000_000

MADE = ("n_shingles", "component_id", "kept")
NOTHING = np.iinfo(np.int64).max


def least_overlap(retained: int = RETAINED, percent: int = PERCENT, missed: float = MISSED) -> int:
    """Values that similar sets have in common among the least ``retained`` ones of their union."""
    p, chance = percent / 100, 0.0
    for shared in range(retained + 1):
        chance += math.comb(retained, shared) * p ** shared * (1 - p) ** (retained - shared)
        if chance > missed:
            return shared
    return retained


def word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's shingles; fewer words are one shingle, and no words none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes know only ASCII letters and spaces
    if not words:
        return np.empty(0, np.int64)
    found = np.sort(rolling_hash(hashes(words), min(SHINGLE, len(words))) >> np.uint64(1)).view(np.int64)
    return found[np.append(True, found[1:] != found[:-1])]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set as a digest (``node``), its size, and the values it retains."""
    hashes = WordHashes(word_hash)
    for batch in batches:
        sets = [shingle_set(text.as_py(), hashes) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([
            *(batch.column(c) for c in ("row", "id", "row_a", "row_b")),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
            pa.array([len(s) for s in sets], pa.int64()), pa.array([s[:RETAINED] for s in sets], pa.list_(pa.int64())),
        ], ["row", "id", "row_a", "row_b", "node", "n", "retained"])


def spanning_links(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links among ``n`` items that connect whatever similar ones connect.

    ``similar`` tells which of the items in an ascending array one item is similar to.
    """
    rest, reached, a, b = np.arange(n), [], [], []
    while len(rest):
        if reached:
            i = reached.pop()
        else:
            i, rest = int(rest[0]), rest[1:]
        near = similar(i, rest) if len(rest) else np.empty(0, bool)
        found = rest[near].tolist()
        if found:
            reached += found
            a += found
            b += [i] * len(found)
            rest = rest[~near]
    return a, b


class SimilarSketches:
    """Estimates from the least values of two sets together."""

    def __init__(self, sketches: list[np.ndarray], percent: int, overlap: int):
        self.sizes = np.array(list(map(len, sketches)))
        self.values = np.full((len(sketches), RETAINED), NOTHING)
        self.values[np.arange(RETAINED) < self.sizes[:, None]] = np.concatenate(sketches)
        self.percent, self.overlap = percent, overlap

    def __call__(self, i: int, rest: np.ndarray) -> np.ndarray:
        own, others = self.values[i, :self.sizes[i]], self.values[rest]
        place = np.searchsorted(own, others)
        both = np.append(own, -1)[place] == others
        shared = both.cumsum(axis=1)
        rank = place + np.arange(1, RETAINED + 1) + 1 - shared  # of a shared value in the union
        union = self.sizes[i] + self.sizes[rest] - shared[:, -1]
        common = (both & (rank <= RETAINED)).sum(axis=1)
        # A union of so few values is complete, and the figures are exact.
        return np.where(union < RETAINED, 100 * common >= self.percent * union, common >= self.overlap)


class SimilarSets:
    """Exact similarities of full sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.sizes, self.percent = np.array(list(map(len, sets))), percent
        self.members = np.split(numbers, np.cumsum(self.sizes)[:-1])
        self.own = np.zeros(numbers.max() + 1, np.int32)
        self.kept = np.empty(0, np.int64)

    def __call__(self, i: int, rest: np.ndarray) -> np.ndarray:
        if not len(self.kept) or len(rest) < 0.7 * len(self.kept):  # what is left grows smaller all the time
            self.kept = rest
            self.flat = np.concatenate([self.members[k] for k in rest])
            self.starts = np.cumsum(np.append(0, self.sizes[rest[:-1]]))
        self.own[self.members[i]] = 1
        common = np.add.reduceat(self.own[self.flat], self.starts)[np.searchsorted(self.kept, rest)].astype(np.int64)
        self.own[self.members[i]] = 0
        return 100 * common >= self.percent * (self.sizes[i] + self.sizes[rest] - common)


def in_blocks(rows: DataFrame, group: str, member: str, weight: str, most: int) -> DataFrame:
    """Rows with the ``first`` and ``second`` block of a task that they go to, sorted by task.

    A group that weighs ``most`` or less is one task.  A heavier one is dealt into blocks, and each
    of its rows goes to every pair with its own block.
    """
    heavy = rows.groupBy(group).agg(F.sum(weight).alias("heft")).where(F.col("heft") > most).select(
        group, F.ceil(2 * F.col("heft") / most).cast("int").alias("blocks"))
    dealt = rows.join(heavy, group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64(member, F.lit("block")), F.col("blocks")).cast("int")
    paired = dealt.select(*rows.columns, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    task = [group, "first", "second"]
    return paired.select(*rows.columns, F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second")
                         ).repartition(*task).sortWithinPartitions(*task)


def _links(group: str, similarity: Callable[[pd.DataFrame], Callable]):
    """Links (``u``, ``v``) within each run of rows of one task, by the similarity made for them.

    They lead from each set to the least one that it is connected with, so many lists give equal links.
    """
    keys = [group, "first", "second"]

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        a, b = spanning_links(len(rows), similarity(rows)) if len(rows) > 1 else ([], [])
        root = local_roots(len(rows), np.array(a, np.int64), np.array(b, np.int64))
        led, node = np.flatnonzero(root != np.arange(len(root))), rows["node"].to_numpy()
        return pd.DataFrame({"u": node[led], "v": node[root[led]]})

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []  # of the task that is still open
        for batch in batches:
            values = batch[keys].to_numpy()
            cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1), len(batch)]
            if parts and len(batch) and (parts[-1][keys].iloc[-1].to_numpy() != values[0]).any():
                yield linked(pd.concat(parts))
                parts = []
            done = []
            for start, end in zip(cuts, cuts[1:]):
                parts.append(batch.iloc[start:end])
                if end < len(batch):
                    done.append(linked(pd.concat(parts) if len(parts) > 1 else parts[0]))
                    parts = []
            if done:
                yield pd.concat(done)
        if parts:
            yield linked(pd.concat(parts))
    return links


def candidate_groups(nodes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(``node``, ``root``) for the sets that similar sketches connect, roots included."""
    overlap = least_overlap(percent=percent)
    values = nodes.select("node", F.explode("retained").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # A value of one set comes before all others, so it takes a place among the rarest but needs no list.
    common = values.join(shared, "value").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("times", "value"))).alias("common"))
    asked = F.least(F.lit(overlap), F.ceil(F.size("retained") * percent / 100).cast("int"))
    lists = F.size("common") - asked + 1  # the values of this set alone are taken off already
    listed = nodes.join(common, "node").where(lists > 0).select(
        "node", "retained", F.explode(F.slice("common", 1, lists)).alias("by"), F.lit(1).alias("one")).select(
        F.col("by.value").alias("value"), "node", "retained", "one")
    links = in_blocks(listed, "value", "node", "one", LIST_AT_ONCE).select("value", "first", "second", "node", "retained").mapInPandas(
        _links("value", lambda rows: SimilarSketches(rows["retained"].tolist(), percent, overlap)), "u binary, v binary")
    groups = connected_components(links)
    return groups.unionByName(groups.select(F.col("root").alias("node"), "root").distinct())


def near_copies(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` for each document, with its columns other than the text.

    Words are lower-cased in ASCII.  Documents are linked if their sets of shingles have ``percent``
    hundredths of their union in common.  ``component_id`` is the least id that links lead to, the
    document's own included, and ``kept`` says whether it is the document's own.

    A text of fewer words than a shingle is one shingle.  Texts without words, NULL too, are linked
    with nothing and kept.  Repeated rows are copies of each other and are kept or not together.
    Among linked documents those without an id are not kept, unless none has one.  Input columns with
    an output's name are replaced.
    """
    checkpoint_root(docs.sparkSession)
    rest = [column(c).alias(c) for c in docs.columns if c.lower() not in (text_col.lower(), *MADE)]
    keyed = docs.select(F.struct(*rest).alias("row"), column(id_col).alias("id"), *row_key(id_col, text_col), column(text_col).alias("text"))
    schema = StructType(keyed.schema.fields[:4]).add("node", "binary").add("n", "long").add("retained", ArrayType(LongType()))
    described, _ = written(keyed.mapInArrow(_described, schema), "near-copies")
    rows = described.where("n > 0")
    groups = candidate_groups(rows.select("node", "retained").dropDuplicates(["node"]), percent)

    # One text stands for each set, and only those of candidate groups are compared.
    chosen = rows.join(groups, "node").groupBy("node", "root").agg(F.min(F.struct("row_a", "row_b", "n")).alias("one")).select(
        "node", "root", "one.*")
    texts = keyed.select("row_a", "row_b", "text").join(chosen, ["row_a", "row_b"]).select("root", "node", "n", "text")

    def sets(group: pd.DataFrame) -> SimilarSets:
        hashes = WordHashes(word_hash)
        return SimilarSets([shingle_set(text, hashes) for text in group["text"]], percent)

    links = in_blocks(texts, "root", "node", "n", SHINGLES_AT_ONCE).select("root", "first", "second", "node", "text").mapInPandas(
        _links("root", sets), "u binary, v binary")
    components = connected_components(links)
    told = described.join(components, "node", "left").select(
        "row", "id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.coalesce("root", "node")).alias("component"))
    least = told.where("component IS NOT NULL").groupBy("component").agg(F.min("id").alias("least"))
    own = F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("least"))
    return told.join(least, "component", "left").select(
        "row.*", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("id")).alias("kept"))
