"""Readers of the raw road-operations tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Readers return lazy
DataFrames, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "radar_readings", "radar_detectors", "traffic_signals", "signal_detectors",
    "signal_states", "study_files", "incident_polls", "service_requests",
    "request_notes", "permits", "evaluations", "gis_features",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def table_schema(spark: SparkSession, base_dir: str, name: str):
    return read_table(spark, base_dir, name).schema


def files_in(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the files directly in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [f.getPath().toString() for f in found if f.isFile()]


def newest_stored(spark: SparkSession, path: str, column: str) -> int | float | None:
    """The greatest value of a numeric column of the Parquet table at ``path``, None if it has none.

    It comes from the statistics in the files' footers, so no rows are read: the newest published
    epoch or id of a table of any size, to go on from.
    """
    return newest_from_footers(spark, path, column).first()[0]


def newest_from_footers(spark: SparkSession, path: str, column: str) -> DataFrame:
    # Only the newer file reader hands aggregates to the footers; a session of its own leaves the others as they are.
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session.read.parquet(path).agg(F.max(column))
