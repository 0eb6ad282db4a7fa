"""Remove every byte of a document that a 50-byte string of an earlier document covers.

All 50-byte strings of a corpus are too many to send about, so they travel as pieces.  The least
hash among the 16-byte strings within a 50-byte string is its anchor.  Equal strings have equal
anchors, and neighbouring strings mostly share one: together they form a piece of text.  Texts stay
in stored blocks.  These first send their anchors, as packed hashes, and learn which ones other
blocks have too.  Then only pieces with shared anchors are sent, equal ones of a block once, and all
pieces with an anchor meet in one shard.

A shard sorts the suffixes of its pieces.  Strings that are equal then stand side by side, which
tells for each the first document that has it, and so what is to go from the later ones.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadops.llm.arrays import mixed
from roadops.llm.blocks import numbers, restored, shares, squeezed, stored_blocks, unpacked
from roadops.llm.suffix_sort import eight_characters, sorted_suffixes
from roadops.llm.texts import keeps_names

LENGTH = 50
ANCHOR = 16
STRETCH = 1 << 18        # places hashed at once
SORTED_BYTES = 1 << 20   # text sorted at once, unless one share has more
KNOWN_PIECES = 1 << 20   # pieces that a shard remembers, to sort equal ones once


class Texts:
    """The texts of a block end to end, with their documents; a NULL text is empty."""

    def __init__(self, rows: pa.Table, text_col: str):
        texts = pc.fill_null(rows[text_col].combine_chunks().cast(pa.large_binary()), b"")
        self.bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.bounds = self.bounds if len(texts) else np.zeros(1, np.int64)
        self.bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[self.bounds[0]:self.bounds[-1]]
        self.bounds = self.bounds - self.bounds[0]
        self.doc = pc.fill_null(rows["doc"], 0).to_numpy()
        self.known = pc.is_valid(rows["doc"]).to_numpy()

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(Text number, first byte in the block, number of 50-byte strings, anchor) of texts that have an id."""
        lengths = np.diff(self.bounds)
        strings = np.where(self.known, np.maximum(lengths - LENGTH + 1, 0), 0)
        begins_one = np.repeat(np.tile([True, False], len(lengths)), np.column_stack([strings, lengths - strings]).ravel())
        found = [np.empty((3, 0), np.uint64)]
        for begin in range(0, len(self.bytes) - LENGTH + 1, STRETCH):
            anchor = _anchors(self.bytes[begin:begin + STRETCH + LENGTH - 1])
            own = begins_one[begin:begin + len(anchor)]
            new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (own[1:] != own[:-1])))
            size = np.diff(new, append=len(anchor))
            new, size = new[own[new]], size[own[new]]
            found.append(np.stack([(new + begin).astype(np.uint64), size.astype(np.uint64), mixed(anchor[new])]))
        at, size, anchor = np.concatenate(found, axis=1)
        at = at.astype(np.int64)
        return np.searchsorted(self.bounds, at, "right") - 1, at, size.astype(np.int64), anchor


def _anchors(data: np.ndarray) -> np.ndarray:
    """The least hash of 16 bytes within each 50."""
    eight = eight_characters(data).astype(np.uint64)
    low = mixed(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:len(low) - (span - width)], low[span - width:])


def _asked(packs: pa.RecordBatch, text_col: str) -> pa.Table:
    """For each share of hashes: the different anchors of a block, by 32 bits; chance matches only have more pieces sorted."""
    rows = []
    for block, docs in zip(packs["block"].to_pylist(), packs["docs"]):
        anchors = np.unique(Texts(unpacked(docs), text_col).pieces()[3])
        rows += [(block, share, (anchors[part] >> np.uint64(22)).astype(np.uint32).tobytes())
                 for share, part in enumerate(shares(anchors)) if part.start < part.stop]
    return pa.table(list(zip(*rows)) or [[]] * 3, pa.schema([("block", pa.int64()), ("share", pa.int32()), ("anchors", pa.binary())]))


def _met(asked: pa.Table) -> pa.Table:
    """The anchors of each block that another one has, too."""
    own = numbers(asked["anchors"], np.uint32)
    every = np.concatenate(own)
    _, which, n = np.unique(every, return_inverse=True, return_counts=True)
    met = np.split(n[which] > 1, np.cumsum([len(a) for a in own])[:-1])
    return pa.table([asked["block"], asked["share"], pa.array([a[m].tobytes() for a, m in zip(own, met)], pa.binary())],
                    ["asker", "share", "met"])


def _shared_pieces(packs: pa.Table, met: pa.Table, text_col: str) -> pa.Table:
    """The different pieces of a block that have a shared anchor, and where they lie.

    ``pieces`` are their bytes, ``docs`` their lengths, first and last documents, and ``places`` the
    number of the piece and the first byte for each time that one occurs.
    """
    texts = Texts(unpacked(packs["docs"][0]), text_col)
    text, at, strings, anchor = texts.pieces()
    order = np.argsort(anchor, kind="stable")
    at, strings, anchor, doc = at[order], strings[order], anchor[order], texts.doc[text[order]]
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])[:len(anchor)])
    shared = np.isin(anchor[new] >> np.uint64(22), np.concatenate([np.empty(0, np.uint64), *[
        np.uint64(share << 32) | values.astype(np.uint64) for share, values in zip(met["share"].to_pylist(), numbers(met["met"], np.uint32))]]))
    if len(new):
        shared |= np.minimum.reduceat(doc, new) < np.maximum.reduceat(doc, new)
    shared = np.repeat(shared, np.diff(new, append=len(anchor)))
    at, strings, anchor, doc = at[shared], strings[shared], anchor[shared], doc[shared]
    data, rows = texts.bytes.tobytes(), []
    for share, part in enumerate(shares(anchor)):
        if part.start < part.stop:
            pieces = np.empty(part.stop - part.start, object)
            pieces[:] = [data[a:b] for a, b in zip(at[part].tolist(), (at[part] + strings[part] + LENGTH - 1).tolist())]
            which, pieces = pd.factorize(pieces)
            first, last = np.full(len(pieces), np.iinfo(np.int64).max), np.full(len(pieces), np.iinfo(np.int64).min)
            np.minimum.at(first, which, doc[part])
            np.maximum.at(last, which, doc[part])
            docs = np.stack([np.fromiter(map(len, pieces), np.int64, len(pieces)), first, last])
            rows.append((packs["block"][0].as_py(), share, squeezed(b"".join(pieces)), squeezed(docs.tobytes()),
                         squeezed(np.stack([which, at[part]]).tobytes())))
    return pa.table(list(zip(*rows)) or [[]] * 5, pa.schema(
        [("block", pa.int64()), ("share", pa.int32()), *((c, pa.binary()) for c in ("pieces", "docs", "places"))]))


def first_documents(pieces: np.ndarray, begins: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each byte of a shard that begins a 50-byte string of a piece: the least document having that string.

    ``pieces`` is the text of all pieces, each followed by a 0, with their places and documents.
    The result is mapped from a file, which goes with it.
    """
    eight = eight_characters(pieces)
    with tempfile.TemporaryFile() as file:
        out = np.memmap(file, np.int64, "w+", shape=len(pieces))
        open_group = np.empty(0, np.int64)
        for suffixes, last in _with_last(sorted_suffixes(pieces)):
            piece = np.searchsorted(begins, suffixes, "right") - 1
            suffixes = np.concatenate([open_group, suffixes[(piece >= 0) & (suffixes + LENGTH <= ends[piece])]])
            a, b = suffixes[:-1], suffixes[1:]
            same = np.ones(len(a), bool)
            for k in (0, 8, 16, 24, 32, 40, LENGTH - 8):
                same[same] = eight[a[same] + k] == eight[b[same] + k]
            starts = np.concatenate([[0], np.flatnonzero(~same) + 1]).astype(np.int64)
            if not len(suffixes):
                continue
            if not last:  # the last group may go on
                open_group, suffixes, starts = suffixes[starts[-1]:], suffixes[:starts[-1]], starts[:-1]
                if not len(starts):
                    continue
            own = docs[np.searchsorted(begins, suffixes, "right") - 1]
            out[suffixes] = np.repeat(np.minimum.reduceat(own, starts), np.diff(starts, append=len(suffixes)))
        return out


def _with_last(items: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, bool]]:
    held = None
    for item in items:
        if held is not None:
            yield held, False
        held = item
    if held is not None:
        yield held, True


class Shard:
    """Pieces of whole shares, written to a file until they are sorted."""

    def __init__(self):
        self.file, self.size = tempfile.TemporaryFile(), 0
        self.known, self.lengths, self.firsts, self.askers = {}, [], [], []

    def add(self, block: int, pieces: bytes, docs: np.ndarray, places: bytes) -> None:
        lengths, first, last = docs
        ends, number = np.cumsum(lengths), np.empty(len(lengths), np.int64)
        for i, (a, b) in enumerate(zip((ends - lengths).tolist(), ends.tolist())):
            piece = pieces[a:b]
            if piece not in self.known:
                if len(self.known) >= KNOWN_PIECES:
                    self.known.clear()
                self.known[piece] = len(self.lengths)
                self.lengths.append(b - a)
                # No byte of UTF-8 exceeds 0xF4, so adding one leaves 0 for the ends.
                self.file.write(piece + b"\xff")
                self.size += b - a + 1
            number[i] = self.known[piece]
        self.firsts.append((number, first))
        self.askers.append((block, number, last, places))

    def answers(self) -> pa.RecordBatch:
        """For each block its ``places`` again, with runs of strings that begin in an earlier document.

        A run is (number of the piece, first byte, end, first document).
        """
        self.known.clear()
        self.file.write(b"\xff" * 8)
        self.file.flush()
        text = np.memmap(self.file, np.uint8, "r+")
        for k in range(0, len(text), STRETCH):
            text[k:k + STRETCH] += np.uint8(1)
        lengths = np.array(self.lengths)
        begins = np.cumsum(lengths + 1) - lengths - 1
        least = np.full(len(lengths), np.iinfo(np.int64).max)
        for number, first in self.firsts:
            np.minimum.at(least, number, first)
        first = first_documents(text, begins, begins + lengths, least)
        runs = [self._runs(first, begins, lengths - LENGTH + 1, slice(k, k + 200_000)) for k in range(0, len(lengths), 200_000)]
        piece, start, end, doc = np.concatenate(runs, axis=1)
        counts = np.bincount(piece, minlength=len(lengths))
        rows = []
        for block, number, last, places in self.askers:
            which, run = _each(number, counts)
            later = doc[run] < last[which]
            which, run = which[later], run[later]
            if len(run):
                rows.append((block, squeezed(np.stack([which, start[run], end[run], doc[run]]).tobytes()), places))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, ANSWER.types)], schema=ANSWER)

    @staticmethod
    def _runs(first: np.ndarray, begins: np.ndarray, strings: np.ndarray, part: slice) -> np.ndarray:
        strings = strings[part]
        piece = np.repeat(np.arange(len(strings)), strings)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
        doc = first[begins[part][piece] + at]
        new = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(doc, prepend=doc[:1]) != 0))
        return np.stack([piece[new] + part.start, at[new], at[np.append(new[1:], len(piece)) - 1] + LENGTH, doc[new]])


ANSWER = pa.schema([("asker", pa.int64()), ("runs", pa.binary()), ("places", pa.binary())])


def _each(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of a key's index and an item of it; items lie in order of keys, ``counts`` of them for each."""
    n = counts[keys]
    index = np.repeat(np.arange(len(keys)), n)
    return index, np.arange(len(index)) + np.repeat((np.cumsum(counts) - counts)[keys] - (np.cumsum(n) - n), n)


def _sorted_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, share = Shard(), None
    for batch in batches:
        for block, own, pieces, docs, places in zip(*[batch[c] for c in ("block", "share", "pieces", "docs", "places")]):
            if own != share and shard.size >= SORTED_BYTES:
                yield shard.answers()
                shard = Shard()
            share = own
            shard.add(block.as_py(), restored(pieces), np.frombuffer(restored(docs), np.int64).reshape(3, -1), places.as_py())
    if shard.size:
        yield shard.answers()


def _gone(texts: Texts, answers: pa.Table) -> np.ndarray:
    """Which bytes of a block are covered by a string of an earlier document."""
    change = np.zeros(len(texts.bytes) + 1, np.int32)
    for runs, places in zip(answers["runs"], answers["places"]):
        piece, start, end, first = np.frombuffer(restored(runs), np.int64).reshape(4, -1)
        which, at = np.frombuffer(restored(places), np.int64).reshape(2, -1)
        place, run = _each(which, np.bincount(piece, minlength=which.max() + 1))
        at = at[place]
        later = first[run] < texts.doc[np.searchsorted(texts.bounds, at, "right") - 1]
        at, run = at[later], run[later]
        np.add.at(change, at + start[run], 1)
        np.add.at(change, at + end[run], -1)
    return np.cumsum(change)[:-1] > 0


@keeps_names
def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are taken as UTF-8, a NULL one as empty, and all is judged on the texts as they came.
    ``n_spans`` counts the runs of removed bytes.  What remains may begin or end within a
    character, so it is binary.

    Ids are integers and tell documents apart.  A row with a NULL id stays whole and is no other
    row's first document; rows that share an id count as one document.  Input columns with an
    output's name are replaced.
    """
    kept = docs.columns
    blocks = stored_blocks(docs.withColumn("doc", F.col(id_col).cast("long")), text_col)

    def reduced(packs: pa.Table, answers: pa.Table) -> pa.Table:
        rows = unpacked(packs["docs"][0])
        texts = Texts(rows, text_col)
        gone = _gone(texts, answers)
        before = np.append(0, np.cumsum(gone))[texts.bounds]  # bytes gone before each text
        begins = gone & ~np.append(False, gone[:-1])[:len(gone)]
        first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        begins[first] = gone[first]
        spans = np.diff(np.append(0, np.cumsum(begins))[texts.bounds])
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [
            None, pa.py_buffer((texts.bounds - before).astype(np.int64)), pa.py_buffer(texts.bytes[~gone])])
        return pa.table([*[rows[c] for c in kept], left.cast(pa.binary()), np.diff(texts.bounds), np.diff(before), spans],
                        [*kept, "kept", "n_bytes", "n_removed", "n_spans"])

    asked = blocks.mapInArrow(lambda packs: (b for p in packs for b in _asked(p, text_col).to_batches()),
                              "block long, share int, anchors binary")
    met = asked.groupBy("share").applyInArrow(_met, "asker long, share int, met binary")
    pieces = blocks.groupBy("block").cogroup(met.groupBy("asker")).applyInArrow(
        lambda packs, met: _shared_pieces(packs, met, text_col), "block long, share int, pieces binary, docs binary, places binary")
    answers = pieces.repartition("share").sortWithinPartitions("share").mapInArrow(
        _sorted_shards, "asker long, runs binary, places binary")
    result = StructType(list(docs.schema)).add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return blocks.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(reduced, result)
