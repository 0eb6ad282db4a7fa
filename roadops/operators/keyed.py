"""Keyed table maintenance: upserts, tombstones, partial patches and latest-row selection.

All of these are pure ``(target, changes) -> next target`` transforms.  The caller writes
the result to a new location; a path that is being read is never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def upsert_by_key(target: DataFrame, batch: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Batch rows replace whole target rows with the same key; other target rows stay.

    One anti join on the key: both sides shuffle on it once (or the batch is broadcast
    when the planner sees it is small).  Applying the same batch again gives the same table.
    """
    keys = _keys(keys)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def apply_tombstones(target: DataFrame, payload: DataFrame, keys: str | Sequence[str],
                     deleted_col: str = "deleted") -> DataFrame:
    """Apply a payload mixing upserts with rows flagged as deleted.

    Target rows whose key appears anywhere in the payload are dropped; unflagged payload
    rows are added.  A flagged row needs only its key.
    """
    keys = _keys(keys)
    kept = target.join(payload.select(*keys), keys, "left_anti")
    live = payload.where(~F.coalesce(F.col(deleted_col), F.lit(False)))
    return kept.unionByName(live.select(*target.columns))


def patch_by_id(target: DataFrame, patches: DataFrame, key: str = "id",
                op_col: str = "op", set_col: str = "set_columns") -> DataFrame:
    """Partial updates, deletes and creates by record id.

    ``patches`` holds ``key``, ``op`` (``update``, ``delete`` or ``create``), ``set_columns``
    (names of the columns the patch sets) and a value column for each settable column.
    A set column takes the patch value, empty text becoming NULL; omitted columns keep
    their values.  A ``create`` row adds a record with its set columns.
    """
    value_cols = [c for c in target.columns if c != key and c in patches.columns]
    p = patches.select(
        F.col(key), F.col(op_col).alias("_op"), F.col(set_col).alias("_set"),
        *[F.col(c).alias(f"_new_{c}") for c in value_cols],
    )
    joined = target.join(p, key, "left")
    patched = []
    types = dict(target.dtypes)
    for c in target.columns:
        if c == key:
            patched.append(F.col(key))
            continue
        if c not in value_cols:
            patched.append(F.col(c))
            continue
        new = F.col(f"_new_{c}")
        if types[c] == "string":
            new = F.nullif(new, F.lit(""))
        chosen = F.when(F.coalesce(F.array_contains("_set", c), F.lit(False)), new).otherwise(F.col(c))
        patched.append(chosen.cast(types[c]).alias(c))
    updated = joined.where(F.col("_op").isNull() | (F.col("_op") != "delete")).select(*patched)
    creates = p.where(F.col("_op") == "create").join(target.select(key), key, "left_anti")
    created = creates.select(*[
        F.col(key) if c == key else
        (F.when(F.array_contains("_set", c), F.nullif(F.col(f"_new_{c}"), F.lit("")) if types[c] == "string"
                else F.col(f"_new_{c}")).cast(types[c]) if c in value_cols
         else F.lit(None).cast(types[c])).alias(c)
        for c in target.columns
    ])
    return updated.unionByName(created)


def patch_rows(changes: DataFrame, key: str, columns: Sequence[str], op: str = "update") -> DataFrame:
    """Turn a change DataFrame into patch rows that set ``columns`` by ``key``."""
    return changes.select(
        F.col(key), F.lit(op).alias("op"),
        F.array(*[F.lit(c) for c in columns]).alias("set_columns"),
        *[F.col(c) for c in columns],
    )


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the greatest ``order`` per key.

    Written as ``max_by`` inside an aggregation rather than a ranking window: the
    aggregate is computed partially before the shuffle, so a key holding a large share of
    the rows never lands whole in one task.  ``order`` should end in a unique column so
    that ties are broken the same way on every run.
    """
    keys = _keys(keys)
    rest = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order_struct).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def apply_patches(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Patch ``columns`` of the changed records onto ``target`` by ``key``; other columns stay."""
    return patch_by_id(target, patch_rows(changes, key, columns), key)
