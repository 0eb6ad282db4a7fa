"""Field assets on the open-data portal: detectors, cameras and message signs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.functions import times
from roadops.operators.keyed import upsert_by_key
from roadops.operators.projections import fold_column_case
from roadops.operators.spatial import point_geometry
from roadops.plans.signals import DEFAULT_CURSOR_MS, portal_location
from roadops.sinks.writers import write_csv
from roadops.sources.tables import read_table

# Dataset: its key and its status column.
DATASETS = {
    "detectors": ("DETECTOR_ID", "DETECTOR_STATUS"),
    "cameras": ("KEY", "CAMERA_STATUS"),
    "message_signs": ("KEY", "SIGN_STATUS"),
}


def _modified_since(cursor: int) -> Column:
    """Records modified at or after the cursor; one without a date counts as modified at 0."""
    since = F.col("MODIFIED_DATE") >= F.lit(cursor)
    return since | F.col("MODIFIED_DATE").isNull() if cursor <= 0 else since


def located_detectors(detectors: DataFrame, signals: DataFrame) -> DataFrame:
    """Detectors with the coordinates of their signal, the one of the least ``id`` if several share the number."""
    places = signals.groupBy("SIGNAL_ID").agg(
        F.min(F.struct("id", "LOCATION_latitude", "LOCATION_longitude")).alias("_at"))
    return detectors.join(places, "SIGNAL_ID", "left").select(
        *[detectors[c] for c in detectors.columns], "_at.LOCATION_latitude", "_at.LOCATION_longitude")


def asset_records(spark: SparkSession, base_dir: str, cursor: int = DEFAULT_CURSOR_MS, replace: bool = False) -> dict[str, DataFrame]:
    """Each dataset's modified records with all their stored columns and coordinates."""
    since = _modified_since(0 if replace else cursor)
    records = read_table(spark, base_dir, "app_records").where(since)
    return {
        "detectors": located_detectors(read_table(spark, base_dir, "signal_detectors").where(since),
                                       read_table(spark, base_dir, "traffic_signals")),
        "cameras": records.where("kind = 'cameras'"),
        "message_signs": records.where("kind = 'message_signs'"),
    }


def portal_table(dataset: str, records: DataFrame, portal: DataFrame | None = None, replace: bool = False) -> DataFrame:
    """The dataset's next portal table: all columns under lower-case names, plus ``location``.

    Records are upserted by key into the present table, or make up the whole table in replace mode.
    """
    rows = fold_column_case(records.withColumn("location", portal_location("LOCATION_latitude", "LOCATION_longitude")))
    return rows if replace or portal is None else upsert_by_key(portal, rows, DATASETS[dataset][0].lower())


def assets_publish(spark: SparkSession, base_dir: str, cursor: int = DEFAULT_CURSOR_MS, replace: bool = False) -> DataFrame:
    """What all three datasets publish, in common columns."""
    out = None
    for dataset, records in asset_records(spark, base_dir, cursor, replace).items():
        key, status = DATASETS[dataset]
        rows = records.select(
            F.lit(dataset).alias("dataset"), F.col(key).cast("string").alias("asset_id"), F.col(status).alias("status"),
            times.millis_to_iso_utc("MODIFIED_DATE").alias("modified_date"),
            portal_location("LOCATION_latitude", "LOCATION_longitude").alias("location"))
        out = rows if out is None else out.unionByName(rows)
    return out


def asset_features(spark: SparkSession, base_dir: str, cursor: int = DEFAULT_CURSOR_MS, replace: bool = False) -> DataFrame:
    """The GIS feature of each modified asset, without a geometry if it has no place."""
    parts = [records.select(F.lit(dataset).alias("dataset"), F.col(DATASETS[dataset][0]).cast("string").alias("asset_id"),
                            F.col(DATASETS[dataset][1]).alias("status"),
                            point_geometry(F.col("LOCATION_longitude"), F.col("LOCATION_latitude")).alias("geometry"))
             for dataset, records in asset_records(spark, base_dir, cursor, replace).items()]
    return reduce(DataFrame.unionByName, parts)


def publish_layers(layers: DataFrame, features: DataFrame, replace: bool = False) -> DataFrame:
    """The layers after a run: each feature takes the place of the one with its dataset and id, or all do."""
    return features if replace else upsert_by_key(layers, features, ["dataset", "asset_id"])


def export_datasets(spark: SparkSession, base_dir: str, folder: str, sep: str = ",") -> None:
    """Every dataset whole as CSV, in a folder of its name."""
    for dataset, records in asset_records(spark, base_dir, replace=True).items():
        write_csv(records, f"{folder}/{dataset}", sep)


ASSETS_SQL = """
WITH s AS (
  SELECT SIGNAL_ID, arg_min(LOCATION_latitude, id) FILTER (first) AS lat, arg_min(LOCATION_longitude, id) FILTER (first) AS lon
  FROM (SELECT *, row_number() OVER (PARTITION BY SIGNAL_ID ORDER BY id) = 1 AS first FROM traffic_signals) GROUP BY SIGNAL_ID
), a AS (
  SELECT 'detectors' AS dataset, CAST(DETECTOR_ID AS VARCHAR) AS asset_id, DETECTOR_STATUS AS status, MODIFIED_DATE AS m, lat, lon
  FROM signal_detectors LEFT JOIN s USING (SIGNAL_ID)
  UNION ALL
  SELECT kind, KEY, CASE kind WHEN 'cameras' THEN CAMERA_STATUS ELSE SIGN_STATUS END, MODIFIED_DATE, LOCATION_latitude, LOCATION_longitude
  FROM app_records WHERE kind IN ('cameras', 'message_signs')
)
SELECT dataset, asset_id, status, strftime(make_timestamp(m * 1000), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS modified_date,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN {'latitude': lat, 'longitude': lon} END AS location
FROM a WHERE coalesce(m, 0) >= 1717200000000
"""
