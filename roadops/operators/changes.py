"""Change detection between two snapshots of a keyed table.

Every diff is one full outer join on the key: both snapshots shuffle on it once, and the
change set is a single DataFrame with a ``change_type`` (or ``action``) column.  Sinks
take projections of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadops.functions.text import trim_whitespace

CHANGE_TYPES = ("new", "change", "no_change", "delete")


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _paired(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    o = old.select(*keys, F.struct(*old.columns).alias("_old"))
    n = new.select(*keys, F.struct(*new.columns).alias("_new"))
    return o.join(n, keys, "full_outer")


def _same(compare: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in compare:
        cond = cond & F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))
    return cond


def detect_changes(old: DataFrame, new: DataFrame, keys: str | Sequence[str],
                   compare: Sequence[str]) -> DataFrame:
    """Label every key ``new``, ``change``, ``no_change`` or ``delete``.

    Only the ``compare`` columns decide a change, NULL equal to NULL.  Deleted keys carry
    the old row, the others the new row.  The output has the new snapshot's columns.
    """
    keys = _keys(keys)
    j = _paired(old, new, keys)
    kind = (F.when(F.col("_old").isNull(), "new")
            .when(F.col("_new").isNull(), "delete")
            .when(_same(compare), "no_change")
            .otherwise("change"))
    labelled = j.select(F.when(kind == "delete", F.col("_old")).otherwise(F.col("_new")).alias("_row"),
                        kind.alias("change_type"))
    return labelled.select(*[F.col(f"_row.{c}").alias(c) for c in new.columns], "change_type")


def change_counts(changes: DataFrame, label: str = "change_type") -> DataFrame:
    """Rows per change class (0 when absent) and a ``total`` row, in one aggregation."""
    counts = changes.agg(
        *[F.count_if(F.col(label) == t).alias(t) for t in CHANGE_TYPES],
        F.count(F.lit(1)).alias("total"),
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("change_type"), F.col(t).cast("bigint").alias("rows"))
        for t in (*CHANGE_TYPES, "total")
    ])))


def reconcile_records(desired: DataFrame, current: DataFrame, keys: str | Sequence[str],
                      compare: Sequence[str], record_id: str = "record_id",
                      deletes: bool = False) -> DataFrame:
    """Create, update and (optionally) delete actions that carry the target record id.

    ``current`` holds the desired columns plus ``record_id``.  Updates inherit the current
    record id; unchanged keys give no row.
    """
    keys = _keys(keys)
    cur = current.select(*desired.columns, F.col(record_id).alias("_rid"))
    o = cur.select(*keys, F.struct(*desired.columns).alias("_old"), "_rid")
    n = desired.select(*keys, F.struct(*desired.columns).alias("_new"))
    j = o.join(n, keys, "full_outer")
    action = (F.when(F.col("_old").isNull(), "create")
              .when(F.col("_new").isNull(), "delete")
              .when(_same(compare), None)
              .otherwise("update"))
    acted = j.select(
        F.when(action == "delete", F.col("_old")).otherwise(F.col("_new")).alias("_row"),
        action.alias("action"),
        F.when(action != "create", F.col("_rid")).alias(record_id),
    ).where(F.col("action").isNotNull())
    if not deletes:
        acted = acted.where(F.col("action") != "delete")
    return acted.select(*[F.col(f"_row.{c}").alias(c) for c in desired.columns], "action", record_id)


def _text(c: Column) -> Column:
    return F.coalesce(trim_whitespace(c.cast("string")), F.lit(""))


def refresh_from_reference(local: DataFrame, authority: DataFrame, keys: str | Sequence[str],
                           shared: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Authority rows, trimmed, where the local copy differs on a shared column.

    Values compare as trimmed text with NULL equal to empty text, so padding alone is
    not a difference.
    """
    keys = _keys(keys)
    cols = list(columns) if columns else authority.columns
    a = authority.select(*keys, F.struct(*authority.columns).alias("_auth"))
    lo = local.select(*keys, F.struct(*local.columns).alias("_local"))
    j = a.join(lo, keys, "inner")
    differs = F.lit(False)
    for c in shared:
        differs = differs | (_text(F.col(f"_auth.{c}")) != _text(F.col(f"_local.{c}")))
    types = dict(authority.dtypes)
    out = []
    for c in cols:
        v = F.col(f"_auth.{c}")
        out.append((trim_whitespace(v) if types[c] == "string" else v).alias(c))
    return j.where(differs).select(*out)


def unmatched_keys(local: DataFrame, authority: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Local keys that have no authority row."""
    keys = _keys(keys)
    return local.select(*keys).join(authority.select(*keys), keys, "left_anti")


def diff_child_lists(derived: DataFrame, stored: DataFrame, key: str, children: str) -> DataFrame:
    """Parents whose derived child list differs from the stored one, compared as multisets.

    Both lists are sorted, so order is ignored while repeats count.  A parent present only
    in ``stored`` (it lost all its children) gets an empty list.
    """
    d = derived.select(key, F.sort_array(F.col(children)).alias("_d"))
    s = stored.select(key, F.sort_array(F.coalesce(F.col(children), F.array().cast("array<string>"))).alias("_s"))
    j = d.join(s, key, "full_outer")
    new_list = F.coalesce(F.col("_d"), F.array().cast("array<string>"))
    old_list = F.coalesce(F.col("_s"), F.array().cast("array<string>"))
    return j.where(new_list != old_list).select(key, new_list.alias(children))
