"""Count the tokens of whole texts under a piece vocabulary (byte-pair merges with byte fallback).

Texts are cut into pre-tokens before each run of spaces, which no piece crosses.  The pre-tokens
that a task has not met yet lie side by side in one ragged array of symbols.  Each step finds
the lowest-ranked adjacent pair of every sequence and merges it in all sequences at once; what
survives is counted, and a character outside the vocabulary counts as its UTF-8 bytes.

The vocabulary is read once where the job is started and travels with the task (about 2 MB).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # what the vocabulary writes for a space
PRE_TOKEN = re.compile(f"{SPACE}+[^{SPACE}]*")
NEVER = np.iinfo(np.int32).max
KNOWN_WORDS = 500_000   # pre-tokens whose counts a task remembers
REMEMBERED_CHARS = 64   # longer pre-tokens are counted anew
MERGED_CHARS = 2_000_000  # symbols merged at once, unless one pre-token is longer


@dataclass
class PieceRanks:
    """A vocabulary as arrays.

    Symbols are characters and pieces, numbered.  ``pairs`` holds ``left * len(cost) + right`` in
    order, ``joined`` the symbol that each pair becomes.  ``rank`` orders merges.  ``cost`` is the
    number of tokens of a symbol.  ``repeatable`` says that all places of a merge may be taken in one
    step, because no pair that it makes can come before it.
    """

    char_code: np.ndarray
    char_symbol: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray
    rank: np.ndarray
    cost: np.ndarray
    repeatable: np.ndarray

    @classmethod
    def from_pieces(cls, scores: dict[str, float]) -> PieceRanks:
        """``scores`` of the ordinary pieces; the highest merges first, equal ones from the left."""
        by_score = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        chars = sorted({c for piece in scores for c in piece} - scores.keys())
        symbol = {piece: i + 1 for i, piece in enumerate([*chars, *scores])}  # 0: any other character
        rank = np.full(len(symbol) + 1, NEVER, np.int32)
        cost = np.zeros(len(symbol) + 1, np.int64)
        for piece, i in symbol.items():
            if piece in scores:
                rank[i], cost[i] = by_score[scores[piece]], 1
            else:
                cost[i] = len(piece.encode())
        found = sorted((symbol[p[:k]] * len(rank) + symbol[p[k:]], symbol[p])
                       for p in scores for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol)
        pairs, joined = (np.array(x, np.int64) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2
        repeatable = np.bincount(rank[rank < NEVER], minlength=1)[np.minimum(rank, len(by_score) - 1)] == 1
        for part in (pairs // len(rank), pairs % len(rank)):
            repeatable[part[rank[joined] <= rank[part]]] = False
        single = sorted((ord(p), i) for p, i in symbol.items() if len(p) == 1)
        code, sym = (np.array(x, np.int64) for x in zip(*single)) if single else (np.empty(0, np.int64),) * 2
        return cls(code, sym, pairs, joined, rank, cost, repeatable)

    @classmethod
    def from_model(cls, path: str) -> PieceRanks:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return cls.from_pieces({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))})


def _find(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


def count_pieces(words: list[str], ranks: PieceRanks) -> np.ndarray:
    """Tokens of each pre-token; all are merged side by side."""
    total = np.zeros(len(words), np.int64)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    seq = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    at, known = _find(ranks.char_code, codes)
    sym = np.where(known, ranks.char_symbol[at] if len(ranks.char_symbol) else 0, 0)
    odd = codes[~known]
    np.add.at(total, seq[~known], 1 + (odd > 0x7F).astype(np.int64) + (odd > 0x7FF) + (odd > 0xFFFF))

    def joins(left: np.ndarray) -> np.ndarray:
        """What the symbols at ``left`` and after them become, or 0."""
        inside = left + 1 < len(sym)
        right = np.where(inside, left + 1, left)
        i, there = _find(ranks.pairs, sym[left] * len(ranks.cost) + sym[right])
        return np.where(there & inside & (seq[left] == seq[right]), ranks.joined[i] if len(ranks.joined) else 0, 0)

    made = joins(np.arange(len(sym)))
    while len(sym):
        order = ranks.rank[made]
        starts = np.flatnonzero(np.diff(seq, prepend=-1))
        lengths = np.diff(starts, append=len(seq))
        best = np.repeat(np.minimum.reduceat(order, starts), lengths)
        done = best == NEVER
        if done.any():
            np.add.at(total, seq[done], ranks.cost[sym[done]])
            sym, seq, made, order, best = (x[~done] for x in (sym, seq, made, order, best))
            if not len(sym):
                break
        here = np.flatnonzero(order == best)
        first = np.diff(seq[here], prepend=-1) != 0
        here = here[first | ranks.repeatable[made[here]]]
        # Of overlapping places (as in "aaa") every second one is taken, from the left.
        fresh = np.diff(here, prepend=-2) != 1
        since = np.arange(len(here)) - np.maximum.accumulate(np.where(fresh, np.arange(len(here)), 0))
        here = here[since % 2 == 0]
        sym[here] = made[here]
        kept = np.ones(len(sym), bool)
        kept[here + 1] = False
        here = here - np.searchsorted(here + 1, here, side="right")
        sym, seq, made = sym[kept], seq[kept], made[kept]
        changed = np.unique(np.concatenate([here, np.maximum(here - 1, 0)]))
        made[changed] = joins(changed)
    return total


def token_counter(ranks: PieceRanks):
    """A function from texts to token counts that remembers frequent pre-tokens."""
    known: dict[str, int] = {}

    def learn(words: Iterable[str]) -> dict[str, int]:
        counts, block, chars = {}, [], 0
        for word in [*words, None]:
            if block and (word is None or chars + len(word) > MERGED_CHARS):
                counts.update(zip(block, count_pieces(block, ranks).tolist()))
                block, chars = [], 0
            if word is not None:
                block.append(word)
                chars += len(word)
        return counts

    def count(texts: list[str]) -> list[int]:
        out = []
        for i in range(0, len(texts), 256):
            split = [PRE_TOKEN.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts[i:i + 256]]
            new = learn({w for words in split for w in words if w not in known})
            known.update(new)
            out += [sum(map(known.__getitem__, words)) for words in split]
            for word in new:
                if len(word) > REMEMBERED_CHARS:
                    del known[word]
            if len(known) > KNOWN_WORDS:
                known.clear()
        return out

    return count


def count_tokens(docs: DataFrame, ranks: PieceRanks, text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; 0 for a NULL or empty one.

    No begin, end or other special token is added, and their strings within a text are ordinary
    text.  An input column named ``out_col`` is replaced.
    """
    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(ranks)
        for texts in batches:
            yield pd.Series(count([t or "" for t in texts]), dtype="int64")

    return docs.withColumn(out_col, tokens(F.col(text_col)))
