"""Judge documents by simple rules and by how predictable their text is for their language.

The language model counts sequences of four characters over all documents, with no limit on which
characters there are.  Documents are packed into compressed blocks where they are read, and each
block counts its own sequences.  The counts are added up and smoothed (modified Kneser-Ney) as
tables, and each block gets back the values of the sequences it holds.  So no process ever needs
the whole model, and texts move once, compressed.

Each document gets the mean surprise of its characters (the logarithm of its perplexity).
Documents far outside what is usual for their language, on either side, are rejected: garbled
text surprises too much, endless repetition too little.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadops.llm.arrays import mixed, rolling_hash
from roadops.llm.texts import WORD
from roadops.llm.vectors import drop_written
from roadops.session import checkpoint_root, work_path

ORDER = 4
BLOCK_BYTES = 48_000_000   # text of one block of documents
BLOCK_CHARS = 2_000_000  # characters looked up at once
WIDTH = 5.0              # half the band in standard deviations, which the quartiles tell
LEAST_DEVIATION = 0.02   # for corpora whose texts are much alike

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_word = re.compile(WORD)


CHARACTERS = [f"c{i}" for i in range(ORDER)]
PACKED = pa.schema([("block", pa.int64()), ("docs", pa.binary()), ("lang", pa.string()),
                    *((c, pa.int32()) for c in CHARACTERS), ("n", pa.int64())])


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The last four code points at each character of the texts (a column each), and each text's length.

    A text begins as if spaces came before it.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    lead = " " * (ORDER - 1)
    codes = np.frombuffer((lead + lead.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    own = np.ones(len(codes) - len(lead), bool)
    ends = np.cumsum(lengths + len(lead)) - len(lead)
    for i in range(len(lead)):
        own[ends[:-1] + i] = False
    return np.stack([codes[i:i + len(own)][own] for i in range(ORDER)]), lengths


def sequence_hash(codes: np.ndarray) -> np.ndarray:
    out = np.zeros(codes.shape[1], np.uint64)
    for column in codes:
        out = out * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64)
    return mixed(out)


def blocks_of(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``BLOCK_CHARS`` characters together."""
    start = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text) > BLOCK_CHARS:
            yield start, i
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield start, len(texts)


def _counts(lang: list[str], texts: list[str]) -> pa.Table:
    """How often each sequence occurs in each language's texts of a block."""
    out = []
    for name, own in pd.Series(texts, dtype=object).groupby(np.array(lang, object)):
        own = own.tolist()
        codes, counts = [np.empty((ORDER, 0), np.uint32)], [np.empty(0, np.int64)]
        for a, b in blocks_of(own):
            part = sequences(own[a:b])[0]
            _, first, n = np.unique(sequence_hash(part), return_index=True, return_counts=True)
            codes.append(part[:, first])
            counts.append(n)
        codes = np.concatenate(codes, axis=1)
        _, first, of = np.unique(sequence_hash(codes), return_index=True, return_inverse=True)
        total = np.bincount(of, np.concatenate(counts), len(first)).astype(np.int64)
        out.append(pa.table([pa.array([name] * len(first), pa.string()), *codes[:, first].astype(np.int32), total],
                            ["lang", *CHARACTERS, "n"]))
    return pa.concat_tables(out)


def _packed(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A block as one row with all its documents, compressed, and a row for each of its sequences."""
    docs, sink = pa.Table.from_batches(parts).combine_chunks(), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))) as stream:
        stream.write_table(docs)
    block = uuid.uuid4().int >> 65  # the result is stored before it is read, so it never changes
    whole = {"block": pa.array([block]), "docs": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
    yield pa.RecordBatch.from_arrays([whole.get(f.name, pa.nulls(1, f.type)) for f in PACKED], schema=PACKED)
    counts = _counts(docs["lang"].to_pylist(), docs["text"].to_pylist())
    counts = counts.append_column("block", pa.array(np.full(len(counts), block))).append_column(
        "docs", pa.nulls(len(counts), pa.binary()))
    yield from counts.select(PACKED.names).cast(PACKED).to_batches(max_chunksize=100_000)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, size = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_pylist()
        start = 0
        for end, length in enumerate(lengths, 1):
            size += length
            if size >= BLOCK_BYTES:
                yield from _packed([*parts, batch.slice(start, end - start)])
                parts, size, start = [], 0, end
        if start < len(lengths):
            parts.append(batch.slice(start))
    if parts:
        yield from _packed(parts)


def _stored(blocks: DataFrame) -> tuple[str, str]:
    """Store ``blocks`` in buckets, so that documents stay where they are when values come to them.  Gives table and path."""
    spark, path = blocks.sparkSession, work_path(blocks.sparkSession, "quality-blocks")
    name = "quality_blocks_" + path.rsplit("/", 1)[1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.option("path", path).bucketBy(buckets, "block").saveAsTable(name)
    return name, path


def _discounts(n: Column) -> list[Column]:
    """What is taken off counts of 1, 2, and 3 or more, from all counts of a language."""
    of = [F.greatest(F.lit(1.0), F.count_if(n == i).cast("double")) for i in range(1, 5)]
    y = of[0] / (of[0] + 2 * of[1])
    return [F.greatest(F.lit(0.1), F.least(F.lit(most), i - (i + 1) * y * of[i] / of[i - 1])).alias(f"cut{i}")
            for i, most in ((1, 0.9), (2, 1.8), (3, 2.7))]


def sequence_surprises(counts: DataFrame) -> DataFrame:
    """(``lang``, the characters, ``surprise``): minus the log probability of the last character after the others."""
    levels = [counts.groupBy("lang", *CHARACTERS).agg(F.sum("n").alias("n")).checkpoint()]
    for k in range(1, ORDER):  # lower orders count the distinct characters seen before a sequence
        levels.append(levels[-1].groupBy("lang", *CHARACTERS[k:]).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    shorter = None
    for k in range(ORDER - 1, -1, -1):
        own = CHARACTERS[k:]
        after = Window.partitionBy("lang", *own[:-1])
        cuts = levels[k].groupBy("lang").agg(*_discounts(F.col("n")))
        rows = levels[k].join(F.broadcast(cuts), "lang").withColumn(
            "cut", F.when(F.col("n") == 1, F.col("cut1")).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3")))
        rows = rows.select("lang", *own, "n", "cut", F.sum("n").over(after).alias("total"), F.sum("cut").over(after).alias("left"),
                           F.count(F.lit(1)).over(after).alias("kinds"))
        rows = rows.withColumn("p_shorter", 1 / F.col("kinds")) if shorter is None else rows.join(shorter, ["lang", *own[1:]])
        p = (F.col("n") - F.col("cut") + F.col("left") * F.col("p_shorter")) / F.col("total")
        shorter = rows.select("lang", *own, p.alias("p_shorter"))
    return shorter.select("lang", *CHARACTERS, (-F.log("p_shorter")).alias("surprise"))


def text_figures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows of a text."""
    words = _word.findall(text)
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif _word.search(line):
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines, _repeated_words(words))


def _repeated_words(words: list[str]) -> int:
    windows = len(words) - REPEAT_WORDS + 1
    if windows < 2:
        return 0
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number) + 1) for w in words), np.uint64, len(words))
    key = rolling_hash(mixed(ids), REPEAT_WORDS)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(windows, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + REPEAT_WORDS, -1)
    return int((np.cumsum(change) > 0).sum())


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  width: float = WIDTH) -> DataFrame:
    """(``id_col``, the five figures, ``surprise``, ``base_failed``, ``kept``) for each row of ``docs``.

    ``base_failed`` says that a text has under 20 words, or that over 30 % of them stand in windows
    of eight words that the text repeats.  Others are kept if their surprise lies in the band of
    their language.  Rows without a language form one of their own.  A NULL text is empty.
    Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    codes = ", ".join(f"{c} int" for c in CHARACTERS)
    name, path = _stored(texts.mapInArrow(_pack, f"block long, docs binary, lang string, {codes}, n long"))
    blocks = spark.table(name)
    counts = blocks.where("n IS NOT NULL").drop("docs")
    known = counts.drop("n").join(sequence_surprises(counts), ["lang", *CHARACTERS])

    def judge(packs: pa.Table, known: pa.Table) -> pa.Table:
        batch = pa.ipc.open_stream(packs["docs"][0].as_buffer()).read_all()
        texts, model = batch["text"].to_pylist(), known.to_pandas()
        figures = np.array([text_figures(t) for t in texts], np.int64).reshape(-1, len(FIGURES))
        surprise = np.zeros(len(batch))
        for name, own in pd.Series(texts, dtype=object).groupby(batch["lang"].to_numpy()):
            rows, own, values = own.index.to_numpy(), own.tolist(), model[model["lang"] == name]
            hashes, values = sequence_hash(values[CHARACTERS].to_numpy().T), values["surprise"].to_numpy()
            order = np.argsort(hashes)
            hashes, values = hashes[order], values[order]
            for a, b in blocks_of(own):
                codes, lengths = sequences(own[a:b])
                full = np.flatnonzero(lengths)  # each text is added up by itself, so equal ones get equal sums
                if len(full):
                    found = values[np.searchsorted(hashes, sequence_hash(codes))]
                    begins = np.cumsum(lengths) - lengths
                    surprise[rows[a:b][full]] = np.add.reduceat(found, begins[full]) / lengths[full]
        return pa.table([batch["id"], batch["lang"], *figures.T, surprise], ["id", "lang", *FIGURES, "surprise"])

    id_type = docs.schema[id_col].dataType.simpleString()
    judged = blocks.where("n IS NULL").select("block", "docs").groupBy("block").cogroup(
        known.withColumnRenamed("block", "held_by").groupBy("held_by")).applyInArrow(
        judge, f"id {id_type}, lang string, {', '.join(f'{c} long' for c in FIGURES)}, surprise double") \
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                    | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).checkpoint()
    spark.sql(f"DROP TABLE {name}")
    drop_written(spark, path)

    # Short and repetitive texts would widen the band, so only the others define it.
    quartiles = F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10_000))
    bands = judged.where(~F.col("base_failed")).groupBy("lang").agg(quartiles.alias("q"))
    deviation = F.greatest(F.lit(LEAST_DEVIATION), (F.col("q")[2] - F.col("q")[0]) / 1.349)
    half = width * deviation + 1 / F.sqrt("word_chars")  # the mean of a short text varies more
    return judged.join(F.broadcast(bands), "lang", "left").select(
        F.col("id").alias(id_col), *FIGURES, "surprise", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.abs(F.col("surprise") - F.col("q")[1]) <= half, F.lit(True))).alias("kept"))
