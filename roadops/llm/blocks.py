"""Tables of documents as compressed blocks that stay where they are.

Blocks ask for what they need to know of other texts and get answers, so texts themselves are
stored once and never shuffled.  Requests are dealt out by hash and packed as arrays of numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roadops.session import work_path

BLOCK_BYTES = 8_000_000  # text of a block, unless one document is longer
SHARES = 1024            # of all hashes, by their first ten bits
PACKED = pa.schema([("block", pa.int64()), ("docs", pa.binary())])


def _packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    docs, sink = pa.Table.from_batches(parts).combine_chunks(), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as stream:
        stream.write_table(docs)
    block = uuid.uuid4().int >> 65  # blocks are stored before they are read, so this never changes
    return pa.RecordBatch.from_arrays([pa.array([block]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], schema=PACKED)


def stored_blocks(docs: DataFrame, text_col: str) -> DataFrame:
    """All rows of ``docs`` in stored blocks, as (``block``, ``docs``), in buckets by ``block``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            start = 0
            for end, length in enumerate(pc.binary_length(batch[text_col]).to_pylist(), 1):
                size += length or 0
                if size >= BLOCK_BYTES:
                    yield _packed([*parts, batch.slice(start, end - start)])
                    parts, size, start = [], 0, end
            if start < len(batch):
                parts.append(batch.slice(start))
        if parts:
            yield _packed(parts)

    spark, path = docs.sparkSession, work_path(docs.sparkSession, "text-blocks")
    name = "text_blocks_" + path.rsplit("/", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs.mapInArrow(pack, "block long, docs binary").write.option("path", path).bucketBy(buckets, "block").saveAsTable(name)
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes; the files stay
    return blocks


def unpacked(docs: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(docs.as_buffer()).read_all().combine_chunks()


def shares(hashes: np.ndarray) -> list[slice]:
    """Where each share of some sorted hashes lies."""
    cuts = np.searchsorted(hashes, np.arange(1, SHARES, dtype=np.uint64) << np.uint64(54)).tolist()
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(hashes)])]


def numbers(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    """The arrays that a binary column holds."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def squeezed(data: bytes) -> bytes:
    """Some bytes compressed, behind their number."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def restored(data: pa.Scalar) -> bytes:
    data = memoryview(data.as_buffer())
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
