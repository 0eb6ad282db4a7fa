"""Vectors as rows of whole numbers, for the operators that cluster and compress them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.session import work_path


def column(name: str) -> Column:
    """A column by its whole name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def finite(vector: Column) -> Column:
    """Whether every component is a number; NULL or false for anything else."""
    return F.forall(vector, lambda x: F.abs(x) < float("inf"))  # NaN counts as larger


def whole_numbers(vectors: DataFrame, vector_col: str, scale: int, size: int, made: tuple[str, ...]) -> DataFrame:
    """The finite vectors of ``size`` components as ``vector``, each component x as floor(scale * x).

    The other columns come along in ``row``, but for those named like one of ``made``.  Components
    too large for exact 64-bit distances, over 2 million for 64 components and a scale of 64, are
    held at that edge.
    """
    edge = float(math.isqrt(2 ** 62 // size) // 2)
    whole = F.transform(column(vector_col), lambda x: F.floor(
        F.greatest(F.lit(-edge), F.least(F.lit(edge), x.cast("double") * scale))).cast("int"))
    left = {vector_col.lower(), *made}
    rest = [column(c).alias(c) for c in vectors.columns if c.lower() not in left]
    return vectors.where((F.size(column(vector_col)) == size) & finite(column(vector_col))).select(
        F.struct(*rest).alias("row"), whole.alias("vector"))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """An Arrow list column as rows of 64-bit numbers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.int64)


def written(rows: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``rows`` stored in the shared work folder and read again, and where they are."""
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def drop_written(spark: SparkSession, path: str) -> None:
    """Delete a table that ``written`` made in this run and that nothing reads any more."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
