"""Drop lines that many documents share: menus, notices, footers.

Lines are compared by a key: the line without outer white space and with A-Z lower-cased.
Keys are counted once for each document by a 64-bit hash; a line whose key reaches the
threshold goes from every document, and the others stay in their order.

Each row counts as a document, so an exact repeat of a row counts again.  A NULL or empty text
is one empty line, whose key is shorter than ``min_chars`` and therefore stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadops.llm.texts import SPACES, ascii_lower, keeps_names, row_key


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


@keeps_names
def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines taken out of ``text_col``, plus ``n_lines`` and ``n_dropped``.

    Input columns of those two names are replaced.  A text that was NULL stays NULL.

    Only hashes and positions are exploded and joined; the texts move once, to meet the
    positions of their dropped lines.
    """
    text = F.col(text_col)
    row = row_key(id_col, text_col)
    # A key that a text repeats is counted once: where it comes first.
    counted = lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key))
    keys = docs.select(*row, F.split(F.coalesce(text, F.lit("")), "\n", -1).alias("lines")).select(
        "row_a", "row_b", F.transform(F.transform("lines", line_key), counted).alias("keys"))
    lines = keys.select("row_a", "row_b", F.posexplode("keys").alias("at", "key")).where(F.col("key").isNotNull())
    shared = (keys.select(F.explode(F.array_distinct("keys")).alias("key")).where(F.col("key").isNotNull())
              .groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_docs).select("key"))

    dropped = lines.join(shared, "key").groupBy("row_a", "row_b").agg(
        F.collect_set("at").alias("gone"))

    # Texts are split before the join, so that picking the kept lines is linear in their number.
    whole = docs.select(*[c for c in docs.columns if c != text_col], F.split(text, "\n", -1).alias("_lines"), *row)
    joined = whole.join(dropped, ["row_a", "row_b"], "left")
    places = F.array_except(F.sequence(F.lit(0), F.array_size("_lines") - 1), "gone")
    left = F.when(F.col("gone").isNull(), F.col("_lines")).otherwise(
        F.transform(places, lambda i: F.get("_lines", i)))
    return joined.select(
        *[F.array_join(left, "\n").alias(text_col) if c == text_col else F.col(c) for c in docs.columns],
        F.coalesce(F.array_size("_lines"), F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
