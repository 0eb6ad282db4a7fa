"""Dated CSV backups of the record tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadops.session import work_path
from roadops.sinks.writers import backup_tables
from roadops.sources.tables import read_table

RECORD_TABLES = ("traffic_signals", "signal_detectors", "service_requests", "request_notes", "permits",
                 "evaluations")


def table_backup(spark: SparkSession, base_dir: str, snapshot_date: str = "2024-07-01",
                 exclude: Sequence[str] = (), target: str | None = None) -> DataFrame:
    """Back up every non-empty record table not excluded; returns the manifest of what was written."""
    root = target or work_path(spark, "backup")
    tables = {name: read_table(spark, base_dir, name) for name in RECORD_TABLES}
    return backup_tables(spark, tables, root, snapshot_date, exclude)


TABLE_BACKUP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, DATE '2024-07-01' AS snapshot_date FROM {t}"
    for t in RECORD_TABLES) + " "
