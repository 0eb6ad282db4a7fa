"""Gap-free numbering of whole tables, id allocation and batching.

A window ``row_number()`` without a partition would pull the whole table into one task.
Instead the table is range-partitioned on the ordering (Spark samples the keys, so one
hot key is spread over several partitions), written once to the checkpoint folder so the
sampled boundaries cannot change between passes, and each row is numbered from its
partition's offset (a tiny per-partition count table) plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadops.session import checkpoint_root


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def renumber(df: DataFrame, order: Sequence[Column | str], name: str = "row_no",
             start: int | Column = 1) -> DataFrame:
    """Number all rows ``start, start + 1, ...`` without gaps in ``order``.

    ``order`` should identify a row; ties are numbered in an arbitrary but fixed order
    because the sorted table is checkpointed before it is numbered.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*_order_cols(order)).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    # Within a partition the generated id counts up from partition_id << 33.
    local = tagged.select("*", (F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)).alias("_pos"))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted table: bounded by the partition count.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = local.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_off") + F.col("_pos") + start_col.cast("long")).alias(name),
    )
    return numbered


def allocate_ids(new_rows: DataFrame, existing: DataFrame, id_col: str, order: Sequence[Column | str],
                 name: str = "new_id") -> DataFrame:
    """New rows get ``m + 1, m + 2, ...`` in ``order``, with ``m`` the largest existing id (0 if none)."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("m")).first()["m"]
    return renumber(new_rows, order, name, start=int(top) + 1)


def batch_numbers(df: DataFrame, order: Sequence[Column | str], size: int,
                  name: str = "batch_no") -> DataFrame:
    """Assign each row ``floor((n - 1) / size) + 1`` for its position ``n`` in ``order``."""
    if size < 1:
        raise ValueError("batch size must be positive")
    numbered = renumber(df, order, "_n")
    return numbered.withColumn(name, F.floor((F.col("_n") - 1) / size).cast("long") + 1)
