"""Equi-join helpers: lookups and first-match joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def merge_attributes(left: DataFrame, right: DataFrame, key: str | Sequence[str],
                     fields: Sequence[str], how: str = "inner") -> DataFrame:
    """Copy the named right columns over the left on an equi-join (inner by default)."""
    keys = [key] if isinstance(key, str) else list(key)
    return left.drop(*[f for f in fields if f not in keys]).join(right.select(*keys, *fields), keys, how)


def strict_lookup(rows: DataFrame, dim: DataFrame, row_key: str, dim_key: str, dim_id: str,
                  out_id: str = "record_id", status: str = "match_status") -> DataFrame:
    """Resolve a business key to a record id and say whether it matched once, never or more.

    The dimension is first reduced to one row per key (match count and smallest id), so
    duplicate keys never multiply the left rows.
    """
    per_key = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_matches"), F.min(dim_id).alias("_id"))
    joined = rows.join(per_key, rows[row_key] == per_key["_k"], "left")
    st = (F.when(F.col("_matches").isNull(), "missing")
          .when(F.col("_matches") == 1, "matched").otherwise("several"))
    return joined.select(
        *[rows[c] for c in rows.columns],
        F.when(F.col("_matches") == 1, F.col("_id")).alias(out_id),
        st.alias(status),
    )


def first_match_join(parents: DataFrame, children: DataFrame, key: str,
                     order: Sequence[Column | str], value_cols: Sequence[str]) -> DataFrame:
    """Per parent, the first child (in ``order``) with its ``value_cols``; parents without one drop.

    ``min_by`` is a partial aggregate, so a parent with very many children is reduced
    before the shuffle.
    """
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    first = children.groupBy(key).agg(F.min_by(F.struct(*value_cols), order_struct).alias("_first"))
    return parents.join(first, key, "inner").select(
        *[parents[c] for c in parents.columns],
        *[F.col(f"_first.{c}").alias(c) for c in value_cols if c not in parents.columns],
    )


def left_lookup(rows: DataFrame, dim: DataFrame, key: str, fields: Sequence[str], as_text: bool = False,
                last_wins_by: str | None = None) -> DataFrame:
    """Left equi-join that copies ``fields`` from ``dim``.

    Duplicate dimension keys multiply rows unless ``last_wins_by`` names the column whose
    greatest value wins.  ``as_text`` compares the keys as text.
    """
    d = dim.select(key, *fields)
    if last_wins_by is not None:
        d = dim.groupBy(key).agg(F.max_by(F.struct(*fields), F.col(last_wins_by)).alias("_w")) \
            .select(key, *[F.col(f"_w.{f}").alias(f) for f in fields])
    if as_text:
        d = d.withColumn(key, F.col(key).cast("string"))
        left = rows.withColumn("_k", F.col(key).cast("string"))
        return left.join(d.withColumnRenamed(key, "_k"), "_k", "left").drop("_k")
    return rows.join(d, key, "left")


def semi_join(rows: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose key exists on the other side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(other.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Rows whose key is absent on the other side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return rows.join(other.select(*keys), keys, "left_anti")


def merge_matches(pairs: DataFrame, key: str, label: str, mode: str = "use_first", order: str | None = None,
                  sep: str | None = None, out: str = "matches") -> DataFrame:
    """Reduce the matches of each key to one value.

    ``use_first`` keeps the label of the first match in ``order``; ``merge_all`` keeps
    every trimmed label as a sorted array, or as text joined by ``sep`` when given.
    """
    lab = F.trim(F.col(label))
    if mode == "use_first":
        return pairs.groupBy(key).agg(F.min_by(lab, F.col(order or label)).alias(out))
    if mode != "merge_all":
        raise ValueError(f"unknown match mode {mode!r}")
    merged = pairs.groupBy(key).agg(F.array_sort(F.collect_list(lab)).alias(out))
    return merged.withColumn(out, F.array_join(out, sep)) if sep is not None else merged
