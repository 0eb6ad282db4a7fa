"""Sort the suffixes of a large text by induction, with queues on disk.

A suffix is of type S if it is smaller than the next one, else of type L.  Suffixes of type S that
follow one of type L are the seeds.  They are sorted directly; two passes over the characters
then induce the order of all others: whatever precedes a suffix in the text joins the queue of its
own character in the order in which the suffixes are taken out.  Each step handles a whole stretch
of a queue.  Queues keep their first entries in memory and the rest in temporary files, which go
with them.  Types lie in such a file too, and seeds are dealt out by their next characters until few
enough to sort.  So memory does not grow with the text, if that is mapped from a file.

Order is exact for the first ``DEPTH`` characters, which is what repeats of up to that length need.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

DEPTH = 56
IN_MEMORY = 1 << 18   # bytes of a queue before it goes to disk
STRETCH = 1 << 20     # suffixes taken out at once


class SuffixQueue:
    """Positions of suffixes, first in first out; what was taken out can be read again backwards.

    They take four bytes each if the text is short enough for that.
    """

    def __init__(self, text: np.ndarray):
        self.kind = np.dtype(np.uint32 if len(text) < 1 << 32 else np.int64)
        self.stretch = STRETCH * self.kind.itemsize
        self.file = tempfile.SpooledTemporaryFile(max_size=IN_MEMORY)
        self.taken = self.size = 0

    def put(self, suffixes: np.ndarray) -> None:
        self.file.seek(self.size)
        self.size += self.file.write(suffixes.astype(self.kind).tobytes())

    def take(self) -> Iterator[np.ndarray]:
        """Everything, also what is put in meanwhile."""
        while self.taken < self.size:
            self.file.seek(self.taken)
            data = self.file.read(min(self.stretch, self.size - self.taken))
            self.taken += len(data)
            yield np.frombuffer(data, self.kind).astype(np.int64)

    def backwards(self) -> Iterator[np.ndarray]:
        end = self.size
        while end:
            begin = max(0, end - self.stretch)
            self.file.seek(begin)
            yield np.frombuffer(self.file.read(end - begin), self.kind)[::-1].astype(np.int64)
            end = begin


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S, mapped from a file.  The last character counts as the smallest."""
    with tempfile.TemporaryFile() as file:
        is_s = np.memmap(file, bool, "w+", shape=len(text))
    is_s[-1] = True
    for end in range(len(text) - 1, 0, -STRETCH):  # a run of equal characters takes the type of its last one
        begin = max(0, end - STRETCH)
        part = np.asarray(text[begin:end + 1])
        ends = np.append(np.flatnonzero(part[:-1] != part[1:]), len(part) - 1)
        rises = np.append(part[ends[:-1]] < part[ends[:-1] + 1], is_s[end])
        is_s[begin:end + 1] = np.repeat(rises, np.diff(ends, prepend=-1))
    return is_s


def eight_characters(text: np.ndarray) -> np.ndarray:
    """The eight characters from each place on as one number that sorts like them; a view, not a copy."""
    return np.ndarray(len(text) - 7, ">u8", text, strides=(1,))


def _sorted_seeds(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Seeds by their first ``DEPTH`` characters: those still equal are sorted by the next eight."""
    if not len(seeds):
        return seeds
    eight = eight_characters(text)
    first = eight[seeds].astype(np.uint64)
    order = np.argsort(first, kind="stable")
    seeds, key = seeds[order], first[order]
    place = np.arange(len(seeds))
    group = np.cumsum(np.diff(key, prepend=key[:1]) != 0)
    for k in range(8, DEPTH, 8):
        same = np.diff(group) == 0
        open_ = np.append(same, False) | np.append(False, same)
        place, group = place[open_], group[open_]
        if not len(place):
            break
        key = eight[np.minimum(seeds[place] + k, len(eight) - 1)].astype(np.uint64)
        order = np.lexsort((key, group))
        seeds[place] = seeds[place][order]
        group, key = group[order], key[order]
        group = np.cumsum((np.diff(group, prepend=group[:1]) != 0) | (np.diff(key, prepend=key[:1]) != 0))
    return seeds


def _deal(text: np.ndarray, parts: Iterator[np.ndarray], depth: int) -> dict[int, SuffixQueue]:
    """Suffixes in queues by their character at ``depth``, in order of the characters."""
    queues: dict[int, SuffixQueue] = {}
    for part in parts:
        char = text[np.minimum(part + depth, len(text) - 1)]
        order = np.argsort(char, kind="stable")
        part, char = part[order], char[order]
        for own in np.split(np.arange(len(part)), np.flatnonzero(np.diff(char)) + 1) if len(part) else ():
            queues.setdefault(int(char[own[0]]), SuffixQueue(text)).put(part[own])
    return dict(sorted(queues.items()))


def _seeds_in_order(text: np.ndarray, seeds: SuffixQueue, depth: int = 1) -> Iterator[np.ndarray]:
    """Seeds that share their first ``depth`` characters, sorted, in stretches."""
    if seeds.size <= seeds.stretch:
        for few in seeds.take():
            yield _sorted_seeds(text, few)
    elif depth >= DEPTH:
        yield from seeds.take()
    else:
        queues = _deal(text, seeds.take(), depth)
        for char in list(queues):
            yield from _seeds_in_order(text, queues.pop(char), depth + 1)


def sorted_suffixes(text: np.ndarray) -> Iterator[np.ndarray]:
    """Positions of all suffixes in order, in stretches.  ``text`` is of bytes and ends with eight 0s."""
    is_s = smaller_than_next(text)
    begins = range(0, len(text), STRETCH)
    own = _deal(text, (np.flatnonzero(is_s[i + 1:i + 1 + STRETCH] & ~is_s[i:i + STRETCH][:len(text) - 1 - i]) + i + 1
                       for i in begins), 0)
    present = np.flatnonzero(sum(np.bincount(text[i:i + STRETCH], minlength=256) for i in begins))
    large = {c: SuffixQueue(text) for c in present}
    small = {c: SuffixQueue(text) for c in present}

    def send(suffixes: np.ndarray, queues: dict[int, SuffixQueue], of_type_s: bool) -> None:
        """Queue what stands before the suffixes, if it is of the wanted type."""
        before = suffixes[suffixes > 0] - 1
        before = before[is_s[before] == of_type_s]
        char = text[before]
        order = np.argsort(char, kind="stable")
        before, char = before[order], char[order]
        cuts = np.flatnonzero(np.diff(char)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            queues[text[part[0]]].put(part)

    for c in present:
        for taken in large[c].take():
            send(taken, large, False)
        for seeds in _seeds_in_order(text, own.pop(c, SuffixQueue(text))):
            send(seeds, large, False)
    small[text[-1]].put(np.array([len(text) - 1]))
    for c in present[::-1]:
        for taken in small[c].take():
            send(taken, small, True)
        for taken in large[c].backwards():
            send(taken, small, True)
    for c in present:
        large[c].taken = 0
        yield from large[c].take()
        yield from small[c].backwards()
