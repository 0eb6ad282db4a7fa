"""Find benchmark questions in training documents, also with other numbers and names.

Texts become templates: numbers, units and names turn into typed placeholders, other words are
lower-cased without outer punctuation.  Windows of a template's tokens are hashed and joined with
those of the benchmark.  Where an item's windows are found in a document, the placeholders'
values are compared: a question with new parameters replaces each value by one other value
throughout, while texts that merely look alike do not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadops.llm.arrays import WordHashes, rolling_hash, text_hash
from roadops.llm.texts import WORD, documents_of, keeps_names, row_key
from roadops.llm.vectors import written

WINDOW = 8         # template tokens
MIN_SHARE = 0.5    # of an item's windows
MIN_CONSISTENT = 0.8

# Units that stand for themselves after a number.
UNITS = frozenset("""
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons
    ml l liter liters litre litres gallon gallons cup cups
    s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years
    usd eur gbp dollar dollars cent cents euro euros percent % degree degrees mph kmh
""".split())

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
PUNCTUATION = ".,;:!?\"'()[]{}«»“”‘’…"
_word = re.compile(WORD)
_number = re.compile(r"[-+$€£]?\d[\d.,:/]*%?")


def template_token(word: str, begins: bool) -> str:
    """The placeholder of a word, or the word in lower case.  ``begins``: it opens a sentence."""
    core = word.strip(PUNCTUATION) or word
    if _number.fullmatch(core):
        return NUMBER
    if core.lower() in UNITS:
        return UNIT
    if not begins and core[:1].isupper() and core[1:].islower():
        return NAME
    return core.lower()


class Templates:
    """Token hashes of texts; the hash of each distinct word is worked out once."""

    def __init__(self):
        self.within = WordHashes(lambda w: text_hash(template_token(w, False)))
        self.first = WordHashes(lambda w: text_hash(template_token(w, True)))

    def __call__(self, words: list[str]) -> np.ndarray:
        hashes = self.within(words)
        begins = [0, *(i for i, w in enumerate(words[:-1], 1) if w[-1] in ".!?:\"")] if words else []
        if begins:
            hashes[begins] = self.first([words[i] for i in begins])
        return hashes


def _windows(size: int):
    @F.pandas_udf("array<long>")
    def windows(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        template = Templates()
        for texts in batches:
            yield pd.Series([rolling_hash(template(_word.findall(t)), size).view(np.int64) for t in texts], dtype=object)

    return windows


@dataclass
class Template:
    """A text's words without outer punctuation, and the hashes of its windows."""

    words: list[str]
    slots: np.ndarray  # which words are numbers, units or names
    windows: np.ndarray

    @classmethod
    def of(cls, text: str, template: Templates, size: int) -> Template:
        words = _word.findall(text)
        slots = np.array([template_token(w, False) in (NUMBER, UNIT, NAME) for w in words], bool)
        return cls([w.strip(PUNCTUATION) for w in words], slots, rolling_hash(template(words), size))


def slot_agreement(x: np.ndarray, y: np.ndarray) -> tuple[float, bool]:
    """How consistently values ``x`` are replaced by ``y``, and whether all are the same.

    Each value should meet one value only, in both directions; without values the answer is 1.
    """
    if not len(x):
        return 1.0, True
    pairs, n = np.unique(x << 32 | y, return_counts=True)
    steady = len(x)
    for side in (pairs >> 32, pairs & 0xFFFFFFFF):
        order = np.argsort(side, kind="stable")
        steady = min(steady, np.maximum.reduceat(n[order], np.flatnonzero(np.diff(side[order], prepend=-1))).sum())
    return float(steady / len(x)), bool((x == y).all())


def fullest_occurrence(doc: Template, item: Template, size: int, min_share: float,
                       min_consistent: float) -> tuple[float, bool, float] | None:
    """(share, whether all values are the same, consistency) of the fullest consistent occurrence, if any.

    A window may stand in many places of a document.  Each distance between equal windows of item
    and document is tried as the place of an occurrence, and every window of the item is taken
    where it stands nearest to that.  An occurrence is judged by itself and, as an item may be
    torn apart, with its missing windows from elsewhere.
    """
    order = np.argsort(doc.windows, kind="stable")
    first, end = (np.searchsorted(doc.windows[order], item.windows, side) for side in ("left", "right"))
    held = np.flatnonzero(end > first)
    counts = (end - first)[held]
    starts = np.cumsum(counts) - counts
    at = order[np.arange(counts.sum()) + np.repeat(first[held] - starts, counts)]
    distance = at - np.repeat(held, counts)
    span = 2 * (len(doc.words) + len(item.words))
    key = np.repeat(np.arange(len(held)), counts) * span + distance

    number: dict[str, int] = {}
    item_values, doc_values = (np.array([number.setdefault(w, len(number)) for w in t.words], np.int64) for t in (item, doc))
    best = None
    places, n = np.unique(distance, return_counts=True)
    for place in places[np.argsort(-n, kind="stable")]:
        after = np.searchsorted(key, np.arange(len(held)) * span + place)
        left, right = np.maximum(after - 1, starts), np.minimum(after, starts + counts - 1)
        nearest = np.where(np.abs(distance[left] - place) <= np.abs(distance[right] - place), left, right)
        close = np.abs(distance[nearest] - place) <= size
        for taken in (close,) if close.all() else (close, np.ones(len(held), bool)):
            share = float(taken.sum() / len(item.windows))
            if share < min_share:
                continue
            i, j = ((x[taken][:, None] + np.arange(size)).ravel() for x in (held, at[nearest]))
            i, j = np.divmod(np.unique(i * len(doc.words) + j), len(doc.words))
            consistent, same = slot_agreement(item_values[i[item.slots[i]]], doc_values[j[item.slots[i]]])
            if consistent >= min_consistent:
                best = max(best or (0.0, False, 0.0), (share, same, consistent))
        if best == (len(held) / len(item.windows), True, 1.0):
            break
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE,
               min_consistent: float = MIN_CONSISTENT, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item found in it.

    Columns: ``id_col``, ``item_col``, ``share`` of the item's windows, ``consistent`` share of
    placeholder values, and ``reworded`` if any value differs; they describe the fullest
    occurrence.  Items and texts of fewer than ``window`` words, NULL or empty ones too, have no
    window and match nothing.  Repeated rows of documents or items give one row.
    """
    leaks = _leaks(docs, benchmark, window, min_share, min_consistent, id_col, text_col, item_col, item_text_col)
    return leaks.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.share", "best.consistent",
                        (~F.col("best.same")).alias("reworded"))


@keeps_names
def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE,
               min_consistent: float = MIN_CONSISTENT, id_col: str = "doc_id", text_col: str = "text",
               item_names: tuple[str, str] = ("item_id", "text")) -> DataFrame:
    """``docs`` without the rows in which ``find_leaks`` finds an item, rows without an id included.

    ``item_names`` are the id and text columns of ``benchmark``.
    """
    leaks = _leaks(docs, benchmark, window, min_share, min_consistent, id_col, text_col, *item_names)
    a, b = row_key(id_col, text_col)
    return docs.join(leaks.select("row_a", "row_b").distinct(), (a == F.col("row_a")) & (b == F.col("row_b")), "left_anti")


def _leaks(docs: DataFrame, benchmark: DataFrame, window: int, min_share: float, min_consistent: float, id_col: str,
           text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """(``row_a``, ``row_b``, ``doc``, ``item``, ``best``) for each document and item found in it."""
    windows = _windows(window)
    hashed = docs.select(*row_key(id_col, text_col), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .select("row_a", "row_b", F.explode(windows("text")).alias("hash"))
    items = documents_of(benchmark, item_col, item_text_col).distinct()
    item_hashes = items.select("doc", F.xxhash64("text").alias("item_key"), windows("text").alias("hashes"))
    item_windows = (item_hashes.select(F.col("doc").alias("item"), "item_key", F.size("hashes").alias("of"),
                                       F.explode("hashes").alias("hash"))
                    .groupBy("item", "item_key", "of", "hash").agg(F.count(F.lit(1)).alias("n")))

    # Each window of an item counts once, however often a document repeats it.
    found = (hashed.join(item_windows, "hash").select("row_a", "row_b", "item", "item_key", "of", "hash", "n").distinct()
             .groupBy("row_a", "row_b", "item", "item_key", "of").agg(F.sum("n").alias("n"))
             .where(F.col("n") / F.col("of") >= min_share).drop("n", "of"))
    # Few documents match.  Once stored, their size is known, and Spark need not shuffle all texts to meet them.
    found, _ = written(found, "benchmark-matches")

    @F.pandas_udf("share double, same boolean, consistent double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        template, text, doc = Templates(), None, None
        for texts, item_texts in batches:
            rows = []
            for own, item in zip(texts, item_texts):
                if own != text:  # a document's items mostly follow each other
                    text, doc = own, Template.of(own, template, window)
                rows.append(fullest_occurrence(doc, Template.of(item, template, window), window, min_share, min_consistent)
                            or (None, None, None))
            yield pd.DataFrame(rows, columns=["share", "same", "consistent"])

    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"), *row_key(id_col, text_col))
    item_texts = items.select(F.col("doc").alias("item"), F.col("text").alias("item_text"),
                              F.xxhash64("text").alias("item_key"))
    one_each = found.join(texts, ["row_a", "row_b"]).dropDuplicates(["row_a", "row_b", "item", "item_key"])
    both = one_each.join(
        item_texts, one_each["item"].eqNullSafe(item_texts["item"]) & (one_each["item_key"] == item_texts["item_key"])).select(
        "row_a", "row_b", "doc", one_each["item"], compare.asNondeterministic()("text", "item_text").alias("best"))  # once, not again to filter
    return both.where(F.col("best.share").isNotNull())
