"""Remove passages of 20 or more words that an earlier document, or an earlier place, already has.

Fixed blocks of five words, one after the other, index every document.  Rolling windows of five
words probe the index, and where one hits, the windows of 20 words around it are compared by hash
over the whole corpus.  Neighbouring repeated windows join into maximal exact repeats.

Any 20 consecutive words hold 16 rolling windows.  Among them the places of five successive probes
out of every 15 always meet a block of the other document, wherever its blocks begin, so the rest
need not be sent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadops.llm.arrays import mixed
from roadops.llm.blocks import numbers, shares, stored_blocks, unpacked
from roadops.llm.texts import SPACES, keeps_names

BLOCK = 5
PROBE_CYCLE = 15
LENGTH = 20

BASE = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), list(SPACES.encode()))
VALUE = mixed(np.arange(1, 257))  # of each byte in a hash


def _powers(base: int, places: np.ndarray) -> np.ndarray:
    """``base`` to the power of each place, modulo 2 ** 64."""
    def first(base: int, count: int) -> np.ndarray:
        factors = np.full(count, base, np.uint64)
        factors[:1] = 1
        return np.cumprod(factors)

    low, high = first(base, 4096), first(pow(base, 4096, 2 ** 64), (int(places[-1]) >> 12) + 1 if len(places) else 1)
    return low[places & 4095] * high[places >> 12]


class Words:
    """The words of some texts, as bytes with one space after each word."""

    def __init__(self, texts: pa.Array):
        large = pa.large_string()
        texts = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(large), pa.scalar("", large), pa.scalar(" ", large))
        ends = np.frombuffer(texts.buffers()[1], np.int64)[1:len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:ends[-1] if len(ends) else 0]
        space = SPACE[data]
        closes = space & ~np.append(True, space[:-1])[:len(space)]
        self.bytes = data[~space | closes]
        self.bytes[SPACE[self.bytes]] = ord(" ")
        self.begins = np.append(0, np.flatnonzero(self.bytes == ord(" ")) + 1)  # of each word, and the end
        self.counts = np.diff(np.searchsorted(np.flatnonzero(closes), ends), prepend=0)  # words of each text
        self.firsts = np.cumsum(self.counts) - self.counts
        value = VALUE[self.bytes]
        value *= _powers(BASE, np.arange(len(value)))
        self.sums = np.append(np.uint64(0), np.cumsum(value, dtype=np.uint64))[self.begins]
        self.shift = _powers(pow(BASE, -1, 2 ** 64), self.begins)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every run of ``size`` words of a text: (number of the text, place in it, hash)."""
        counts = np.maximum(self.counts - size + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        word = self.firsts[text] + at
        return text, at, mixed((self.sums[word + size] - self.sums[word]) * self.shift[word])

    def without(self, gone: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The texts without some of their words, the others joined by one space, and how many words went from each."""
        lengths = np.diff(self.begins)
        stay = np.repeat(~gone, lengths)
        bounds = np.append(self.firsts, len(gone))
        sizes = np.diff(np.append(0, np.cumsum(np.where(gone, 0, lengths)))[bounds])
        data = self.bytes[stay]
        data = np.delete(data, np.cumsum(sizes)[sizes > 0] - 1)  # the space after the last word
        offsets = np.append(0, np.cumsum(np.maximum(sizes - 1, 0)))
        texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
        return texts, np.diff(np.append(0, np.cumsum(gone))[bounds])


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of hashes of one share; chance matches only have more windows compared."""
    return (hashes >> np.uint64(22)).astype(np.uint32)


def _index_and_probes(packs: pa.RecordBatch) -> pa.Table:
    """For each share of hashes: the fixed blocks of a block of documents, those it has twice, and its probes."""
    rows = []
    for block, docs in zip(packs["block"].to_pylist(), packs["docs"]):
        docs = unpacked(docs)
        _, at, hashes = Words(docs.filter(pc.is_valid(docs["doc"]))["text"].combine_chunks()).windows(BLOCK)
        once, n = np.unique(hashes[at % BLOCK == 0], return_counts=True)
        phase = at % PROBE_CYCLE
        # A probe at a fixed block always meets that one, so it needs a second.
        sent = [once, once[n > 1], np.unique(hashes[phase == 0]), np.unique(hashes[(phase > 0) & (phase < BLOCK)])]
        for share, parts in enumerate(zip(*map(shares, sent))):
            rows.append((block, share, *[_short(values[part]).tobytes() for values, part in zip(sent, parts)]))
    return pa.table(list(zip(*rows)) or [[]] * 6, pa.schema(
        [("block", pa.int64()), ("share", pa.int32()), *((c, pa.binary()) for c in ("once", "twice", "fixed", "free"))]))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in some sorted ones, at a cost that follows the values."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _hits(asked: pa.Table) -> pa.Table:
    """The probes of each block of documents that meet a fixed block elsewhere."""
    seen, n = np.unique(np.concatenate(numbers(asked["once"], np.uint32)), return_counts=True)
    again = np.unique(np.concatenate([seen[n > 1], *numbers(asked["twice"], np.uint32)]))
    hits = [np.concatenate([a[_among(a, again)], b[_among(b, seen)]]).tobytes()
            for a, b in zip(numbers(asked["fixed"], np.uint32), numbers(asked["free"], np.uint32))]
    return pa.table([asked["block"], asked["share"], pa.array(hits, pa.binary())], ["asker", "share", "hits"])


def _windows_near(packs: pa.Table, hits: pa.Table) -> pa.Table:
    """The distinct windows of a block of documents that hold a hit, each with the least document having it."""
    docs = unpacked(packs["docs"][0])
    docs = docs.filter(pc.is_valid(docs["doc"]))
    words = Words(docs["text"].combine_chunks())
    text, at, hashes = words.windows(BLOCK)
    probed = at % PROBE_CYCLE < BLOCK
    text, at, hashes = text[probed], at[probed], hashes[probed]
    met = [np.uint64(share << 32) | values.astype(np.uint64)
           for share, values in zip(hits["share"].to_pylist(), numbers(hits["hits"], np.uint32))]
    hit = np.isin(hashes >> np.uint64(22), np.concatenate([np.empty(0, np.uint64), *met]))
    marks = np.zeros(len(words.begins) + LENGTH, np.int64)
    marks[words.firsts[text[hit]] + at[hit] + 1] = 1
    marks = np.cumsum(marks)  # hits before each word
    text, at, hashes = words.windows(LENGTH)
    word = words.firsts[text] + at
    near = marks[word + LENGTH - BLOCK + 1] > marks[word]
    doc, hashes = docs["doc"].to_numpy()[text[near]], hashes[near]
    order = np.lexsort((doc, hashes))
    doc, hashes = doc[order], hashes[order]
    first = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    doc, hashes = doc[first], hashes[first]
    rows = []
    for share, part in enumerate(shares(hashes)):
        if part.start < part.stop:
            least = doc[part].min()
            after = (doc[part] - least).view(np.uint64)
            kind = np.min_scalar_type(after.max())  # ids of a block are mostly close to each other
            rows.append((packs["block"][0].as_py(), share, hashes[part].tobytes(), int(least), after.astype(kind).tobytes()))
    return pa.table(list(zip(*rows)) or [[]] * 5, pa.schema(
        [("block", pa.int64()), ("share", pa.int32()), ("windows", pa.binary()), ("least", pa.int64()), ("after", pa.binary())]))


def _known_earlier(asked: pa.Table) -> pa.Table:
    """The windows of each block of documents that a smaller document of another one has."""
    windows = numbers(asked["windows"], np.uint64)
    docs = [least + np.frombuffer(after.as_buffer(), f"u{len(after.as_buffer()) // len(own)}").astype(np.int64)
            for own, least, after in zip(windows, asked["least"].to_pylist(), asked["after"])]
    every, doc = np.concatenate(windows), np.concatenate(docs)
    order = np.lexsort((doc, every))
    every, doc = every[order], doc[order]
    first = np.append(True, every[1:] != every[:-1])
    every, doc = every[first], doc[first]
    known = [own[doc[np.searchsorted(every, own)] < least].tobytes() for own, least in zip(windows, docs)]
    return pa.table([asked["block"], pa.array(known, pa.binary())], ["asker", "known"])


def repeated_windows(text: np.ndarray, doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows a smaller document, or an earlier place of the same text, has too.  They come in order of texts."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    some = order[np.append(same, False)[:len(order)] | np.append(False, same)[:len(order)]]
    some = some[np.lexsort((some, doc[some], hashes[some]))]
    new = np.append(True, hashes[some[1:]] != hashes[some[:-1]])[:len(some)]
    least = doc[some[new]][np.cumsum(new) - 1]
    gone = np.zeros(len(hashes), bool)
    gone[some] = (doc[some] != least) | ~(new | np.append(True, text[some[1:]] != text[some[:-1]])[:len(some)])
    return gone


@keeps_names
def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``text_col`` reduced to the words that stay, plus ``n_words`` and ``n_removed``.

    A word goes if a window of 20 words over it also begins in a document with a smaller id, or
    earlier in the same one.  All is judged on the texts as they came.  The words that stay are
    joined by one space.  A NULL text counts as empty and becomes empty.

    Ids are integers and tell documents apart.  Rows with a NULL id are only compared with
    themselves; rows that share an id count as one document and don't remove each other's words,
    so exact repeats of a row are treated alike.  Input columns with an output's name are replaced.
    """
    kept = docs.columns
    blocks = stored_blocks(docs.withColumns({"doc": docs[id_col].cast("long"), "text": docs[text_col]}).drop(text_col), "text")

    def reduced(packs: pa.Table, known: pa.Table) -> pa.Table:
        rows = unpacked(packs["docs"][0])
        words = Words(rows["text"].combine_chunks())
        text, at, hashes = words.windows(LENGTH)
        doc = pc.fill_null(rows["doc"], 0).to_numpy()[text]
        alone = pc.is_null(rows["doc"]).to_numpy()[text]
        hashes[alone] = mixed(hashes[alone] + text[alone].astype(np.uint64) + np.uint64(1))  # equal within a text only
        gone = repeated_windows(text, doc, hashes)
        gone |= np.isin(hashes, np.concatenate([np.empty(0, np.uint64), *numbers(known["known"], np.uint64)])) & ~alone
        covered = np.zeros(len(words.begins), np.int64)
        word = words.firsts[text[gone]] + at[gone]
        covered += np.bincount(word, minlength=len(covered)) - np.bincount(word + LENGTH, minlength=len(covered))
        texts, removed = words.without(np.cumsum(covered)[:-1] > 0)
        columns = {text_col: texts.cast(rows["text"].type)}
        return pa.table([*[columns[c] if c in columns else rows[c] for c in kept], words.counts, removed], [*kept, "n_words", "n_removed"])

    asked = blocks.mapInArrow(lambda packs: (b for p in packs for b in _index_and_probes(p).to_batches()),
                              "block long, share int, once binary, twice binary, fixed binary, free binary")
    hits = asked.groupBy("share").applyInArrow(_hits, "asker long, share int, hits binary")
    near = blocks.groupBy("block").cogroup(hits.groupBy("asker")).applyInArrow(
        _windows_near, "block long, share int, windows binary, least long, after binary")
    known = near.groupBy("share").applyInArrow(_known_earlier, "asker long, known binary")
    return blocks.groupBy("block").cogroup(known.groupBy("asker")).applyInArrow(
        reduced, StructType(list(docs.schema)).add("n_words", "long").add("n_removed", "long"))
