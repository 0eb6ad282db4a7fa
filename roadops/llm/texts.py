"""What the corpus operators share: white space, words, and one text's identity.

White space is space, tab, line feed, vertical tab, form feed and carriage return; a word is
a maximal run of anything else.  Other Unicode spaces belong to words.
"""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it was."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def documents_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of each row, as ``doc`` and ``text``; a NULL text is empty."""
    return docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def row_key(id_col: str, text_col: str) -> list[Column]:
    """128 bits, as ``row_a`` and ``row_b``, that tell rows apart by id and text.

    Repeated rows share a key, and rows with a NULL or repeated id still have their own.
    """
    row, text = F.col(id_col), F.col(text_col)
    return [F.xxhash64(row, text).alias("row_a"), F.xxhash64(text, F.lit(1), row).alias("row_b")]


def keeps_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` see its first table's columns as ``input_0``, ``input_1``, ..., so none clashes with its own.

    Arguments named ``..._col`` follow.  The result has the names as they were.  Where the operator
    makes a column, an input column of that name is left out, whatever its case.
    """
    signature = inspect.signature(operator)

    @functools.wraps(operator)
    def renamed(*args, **settings) -> DataFrame:
        call = signature.bind(*args, **settings)
        call.apply_defaults()
        first, *others = call.arguments
        names = {f"input_{i}": name for i, name in enumerate(call.arguments[first].columns)}
        inner = {name.lower(): own for own, name in names.items()}
        for other in others:
            if other.endswith("_col"):
                value = call.arguments[other]
                call.arguments[other] = inner.get(value.lower(), value)
        call.arguments[first] = call.arguments[first].toDF(*names)
        out = operator(*call.args, **call.kwargs)
        made = {c.lower() for c in out.columns if c not in names}
        return out.select(*[F.col(c).alias(names.get(c, c)) for c in out.columns
                            if c not in names or names[c].lower() not in made])

    return renamed
