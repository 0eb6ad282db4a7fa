"""Writers: delimited and JSON exports, dated snapshots and backups, the message outbox.

Writers never overwrite a path that a job is reading: full replacements go to a new
dated folder, and keyed tables are written as their next version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadops.functions import times
from roadops.operators.projections import stringify_columns

OUTBOX_SEP = "_-_"


def write_csv(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Delimited export with a header; nested columns are written as JSON text."""
    stringify_columns(df, [f.name for f in df.schema.fields
                           if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]) \
        .write.mode(mode).option("header", True).option("sep", sep).option("encoding", "UTF-8") \
        .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines, one part file per task, rather than one array through a single writer.

    NULL fields are written, so every line has all columns.
    """
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def millis_dates_as_text(df: DataFrame, suffix: str = "_DATE") -> DataFrame:
    """Epoch-ms columns whose names end in ``suffix`` as ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return df.withColumns({
        f.name: times.millis_to_iso_utc(F.col(f.name)) for f in df.schema.fields
        if f.name.endswith(suffix) and isinstance(f.dataType, (T.LongType, T.IntegerType))
    })


def snapshot_path(root: str, name: str, snapshot_date: str) -> str:
    return f"{root.rstrip('/')}/{name}/snapshot_date={snapshot_date}"


def replace_table(df: DataFrame, root: str, name: str, snapshot_date: str) -> str:
    """Full replacement: the new table goes to its own dated folder, which readers switch to."""
    path = snapshot_path(root, name, snapshot_date)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_new_version(df: DataFrame, root: str, version: int) -> str:
    """Write the next version of a table to its own folder and return the path.

    The previous version stays readable (and is typically what ``df`` was computed
    from), so nothing is overwritten while it is read.
    """
    path = f"{root.rstrip('/')}/v={version:012d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def backup_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, snapshot_date: str,
                  exclude: Sequence[str] = ()) -> DataFrame:
    """Write every non-empty table not excluded as UTF-8 CSV under its name and date.

    Returns the manifest: ``table_name``, ``rows``, ``snapshot_date`` per table written.
    """
    manifest = []
    for name, df in tables.items():
        if name in exclude or df.isEmpty():
            continue
        path = snapshot_path(root, name, snapshot_date)
        n = df.count()
        write_csv(millis_dates_as_text(df), path)
        manifest.append((name, n))
    schema = "table_name string, rows bigint"
    return spark.createDataFrame(manifest, schema).select(
        "table_name", "rows", F.to_date(F.lit(snapshot_date)).alias("snapshot_date"))


def outbox_key(app: Column | str, activity_id: Column | str, record_id: Column | str) -> Column:
    """Message name ``<app>_-_<activity id>_-_<record id>``; regenerating one replaces it."""
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.concat_ws(OUTBOX_SEP, c(app), c(activity_id).cast("string"), c(record_id))


def record_id_from_key(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.split_part(k, F.lit(OUTBOX_SEP), F.lit(3))


def activity_id_from_key(key: Column | str) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.split_part(k, F.lit(OUTBOX_SEP), F.lit(2)).try_cast("long")


def write_jdbc_changes(staged: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                       batch_size: int = 1000) -> None:
    """Write the staged change rows of several tables (each with an ``op`` column) to
    staging tables of a database, one JDBC write per table in batches.

    Spark's JDBC writer is not atomic across tables, so the changes land in staging
    tables that the database applies in one transaction.
    """
    for table, df in staged.items():
        df.write.mode("append").option("batchsize", batch_size).jdbc(url, f"{table}_staged", properties=dict(properties))
