"""Ordered per-key computations that stay balanced when one key holds most rows.

A window partitioned only by key sends every row of a key to one task.  The helpers here
partition by key *and* a time bucket (a calendar day by default), then stitch the bucket
edges together through a one-row-per-bucket summary, which is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str,
                   out_col: str = "prev", bucket: Column | None = None) -> DataFrame:
    """Add ``out_col``: a struct ``{v}`` holding the value of the previous row of the key.

    The struct itself is NULL for a key's first row, so "no earlier row" stays distinct
    from "earlier row with a NULL value".  Rows are ordered by ``order_col``, which must
    be unique within a key.
    """
    keys = list(keys)
    b = bucket if bucket is not None else F.to_date(F.col(order_col))
    with_bucket = df.withColumn("_bucket", b)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    with_lag = with_bucket.withColumn("_prev_in", F.lag(F.struct(F.col(value_col).alias("v"))).over(in_bucket))
    last = with_bucket.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(F.col(value_col).alias("v")), F.col(order_col)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.select(*keys, "_bucket", F.lag("_last").over(across).alias("_prev_bucket"))
    return (with_lag.join(carried, [*keys, "_bucket"], "left")
            .withColumn(out_col, F.coalesce("_prev_in", "_prev_bucket"))
            .drop("_bucket", "_prev_in", "_prev_bucket"))


def running_count(df: DataFrame, keys: Sequence[str], order_col: str, flag: Column, out_col: str,
                  bucket: Column | None = None) -> DataFrame:
    """Add ``out_col``: per key, how many rows up to and including this one have ``flag``.

    The running sum is taken per key and bucket (a day by default), and each bucket adds
    the total of the key's earlier buckets from a one-row-per-bucket summary, so no task
    holds a key's whole history.
    """
    keys = list(keys)
    b = bucket if bucket is not None else F.to_date(F.col(order_col))
    flagged = df.withColumn("_bucket", b).withColumn("_flag", F.when(flag, 1).otherwise(0))
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = flagged.groupBy(*keys, "_bucket").agg(F.sum("_flag").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (flagged.withColumn("_within", F.sum("_flag").over(within))
            .join(offsets, [*keys, "_bucket"], "left")
            .withColumn(out_col, (F.col("_before") + F.col("_within")).cast("long"))
            .drop("_bucket", "_flag", "_within", "_before"))
