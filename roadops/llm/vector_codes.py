"""Compress vectors to short codes: one byte for each part of a vector.

Vectors are cut into parts, and each part position has a codebook of typical parts.  A vector's
code names the nearest entry for each of its parts.  Codebooks are refined as k-means does.

Components are whole numbers, and a dimension has far fewer different ones than there are vectors.
So vectors are stored once as blocks with a dictionary of values for each dimension.  In each round,
the squared difference of every dictionary value to every codebook entry is worked out once for a
block.  A part's distances are then looked up by dictionary code and added, and the sums for the
next codebook come from counts of the dictionary codes.  Only these sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from roadops.llm.vectors import whole_numbers, written

MADE = ("code", "error")
BLOCK_VALUES = 1 << 20  # components in a block, 4 MB as codes


def _blocks(size: int):
    """Rows packed into blocks: their other columns, and for each dimension its values and codes."""
    def packed(rows: list[pa.Array], vectors: list[np.ndarray]) -> pa.RecordBatch:
        rows, x = pa.concat_arrays(rows), np.concatenate(vectors)
        values, codes = [], []
        for d in range(size):
            coded = pc.dictionary_encode(pa.array(x[:, d]))
            values.append(coded.dictionary.to_numpy())
            codes.append(coded.indices.to_numpy())
        ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([
            pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            pa.array([np.concatenate(values)]), pa.array([ends]),
            pa.array([np.concatenate(codes).astype(np.int32).tobytes()], pa.binary())], ["rows", "values", "ends", "codes"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(1, BLOCK_VALUES // size)
        rows, vectors, held = [], [], 0
        for batch in batches:
            for i in range(0, len(batch), most):
                part = batch.slice(i, most)
                if held + len(part) > most:
                    yield packed(rows, vectors)
                    rows, vectors, held = [], [], 0
                rows.append(part.column("row"))
                vectors.append(part.column("vector").flatten().to_numpy().reshape(-1, size))
                held += len(part)
        if held:
            yield packed(rows, vectors)
    return pack


class Dictionaries:
    """A block's dictionaries, by dimension."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        values, ends = batch.column("values")[i].values.to_numpy(), batch.column("ends")[i].values.to_numpy()
        self.values = [values[a:b] for a, b in zip(ends, ends[1:])]
        self.codes = np.frombuffer(batch.column("codes")[i].as_buffer(), np.int32).reshape(len(self.values), -1)

    def nearest(self, part: range, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry to each vector in these dimensions, the lower of equally near ones, and its squared distance."""
        apart = np.zeros((self.codes.shape[1], len(entries)), np.int64)
        for d, middle in zip(part, entries.T):
            squares = (self.values[d][:, None].astype(np.int64) - middle) ** 2
            apart += squares[self.codes[d]]
        best = apart.argmin(axis=1)
        return best, apart[np.arange(len(best)), best]

    def sums(self, part: range, labels: np.ndarray, entries: int) -> np.ndarray:
        """The vectors of each entry summed in these dimensions, and their number."""
        out = np.empty((entries, len(part) + 1), np.int64)
        for at, d in enumerate(part):
            n = len(self.values[d])
            counts = np.bincount(labels * n + self.codes[d], minlength=entries * n).reshape(entries, n)
            out[:, at] = counts @ self.values[d].astype(np.int64)
        out[:, -1] = np.bincount(labels, minlength=entries)
        return out


def _parts(size: int, parts: int) -> list[range]:
    return [range(p, p + size // parts) for p in range(0, size, size // parts)]


def _sums(codebooks: np.ndarray):
    """What the parts nearest to each entry add up to, for all blocks of a task."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for i in range(len(batch)):
                block = Dictionaries(batch, i)
                for p, part in enumerate(_parts(parts * width, parts)):
                    sums[p] += block.sums(part, block.nearest(part, codebooks[p])[0], entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel())], ["place", "total"])
    return total


def _coded(codebooks: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = codebooks.shape
        for batch in batches:
            for i in range(len(batch)):
                block = Dictionaries(batch, i)
                found = [block.nearest(part, codebooks[p]) for p, part in enumerate(_parts(parts * width, parts))]
                codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column("rows")[i].values, pa.array([c.tobytes().hex() for c in codes], pa.string()),
                    pa.array(sum(apart for _, apart in found))], ["row", "code", "error"])
    return code


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     size: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``code`` and ``error`` with its other columns, and the codebooks by part, entry and dimension.

    ``code`` has two hex digits for each part, the number of its entry; ``error`` is the squared
    distance to the named entries.  Components are taken as floor(scale * x).  The vectors with the
    least ids are the first entries, and each round replaces an entry by the rounded-down mean of
    its parts; an unused one stays.

    Vectors that are NULL, hold a NULL or non-finite component or have another length than ``size``
    are left out.  Repeated rows are coded each by itself; rows without an id are, too, but come last
    as first entries.  Input columns with an output's name are replaced.
    """
    if not 1 <= entries <= 256 or size % parts:
        raise ValueError("parts must divide size, and a part has 1 to 256 entries")
    kept = whole_numbers(vectors, vector_col, scale, size, MADE)
    starts = kept.select(F.col("row").getField(id_col).alias("id"), "vector").orderBy(
        F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in starts], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    coded = StructType([kept.schema["row"]]).add("code", "string").add("error", "long")
    if not starts:
        return vectors.sparkSession.createDataFrame([], coded).select("row.*", *MADE), codebooks

    packed = StructType().add("rows", ArrayType(kept.schema["row"].dataType)).add(
        "values", ArrayType(IntegerType())).add("ends", ArrayType(IntegerType())).add("codes", "binary")
    blocks, _ = written(kept.mapInArrow(_blocks(size), packed), "vector-blocks")
    for _ in range(rounds):
        total = blocks.select("values", "ends", "codes").mapInArrow(_sums(codebooks), "place int, total long").groupBy(
            "place").agg(F.sum("total").alias("total"))
        sums = np.zeros((*codebooks.shape[:2], size // parts + 1), np.int64)
        for r in total.collect():
            sums.ravel()[r["place"]] = r["total"]
        used = sums[..., -1] > 0
        codebooks = codebooks.copy()
        codebooks[used] = sums[used][:, :-1] // sums[used][:, -1:]
    return blocks.mapInArrow(_coded(codebooks), coded).select("row.*", *MADE), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256, in lower-case hex, of all components in order."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
