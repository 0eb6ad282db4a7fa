"""Spatial enrichment of signal locations from GIS layers.

Layers are rows of ``gis_features``: polygons (``rings`` of ``[lon, lat]``) for council
districts, jurisdictions, a jurisdiction fallback and signal engineering areas, and points
(``x``, ``y``) for bus stops.  All matching runs through the grid-keyed joins of
:mod:`roadops.operators.spatial`; nothing is sent to a GIS server row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.operators.spatial import near_polygon_join, point_in_polygon_join, within_distance_geo
from roadops.sources.tables import read_table

DISTRICT_RADIUS_M = 33.0
BUS_STOP_RADIUS_M = 107.0


def located_signals(signals: DataFrame) -> DataFrame:
    return signals.where(F.col("LOCATION_latitude").isNotNull() & F.col("LOCATION_longitude").isNotNull()) \
        .select("id", "SIGNAL_ID", F.col("LOCATION_latitude").alias("lat"), F.col("LOCATION_longitude").alias("lon"))


def layer(features: DataFrame, name: str) -> DataFrame:
    return features.where(F.col("layer") == name)


def districts_of_signals(signals: DataFrame, features: DataFrame) -> DataFrame:
    """Signal and council-district pairs where the district polygon contains the signal."""
    pts = located_signals(signals)
    polys = layer(features, "council_district").select("feature_id", F.col("label").alias("district"), "rings")
    return point_in_polygon_join(pts, polys, "lon", "lat").select("SIGNAL_ID", "feature_id", "district")


def signals_in_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    return districts_of_signals(read_table(spark, base_dir, "traffic_signals"),
                                read_table(spark, base_dir, "gis_features"))


# Edges of every polygon ring as (feature, ring number, x1, y1, x2, y2); rings are closed or not.
_EDGES_SQL = """
edges AS (
  SELECT feature_id, label, ring_no, pt[1] AS x1, pt[2] AS y1, nxt[1] AS x2, nxt[2] AS y2 FROM (
    SELECT feature_id, label, ring_no, ring[j] AS pt, ring[(j % len(ring)) + 1] AS nxt FROM (
      SELECT feature_id, label, ring_no, ring, unnest(range(1, len(ring) + 1)) AS j FROM (
        SELECT feature_id, label, unnest(range(1, len(rings) + 1)) AS ring_no, unnest(rings) AS ring
        FROM gis_features WHERE layer = '{layer}')))
),
pts AS (
  SELECT id, SIGNAL_ID, LOCATION_longitude AS px, LOCATION_latitude AS py FROM traffic_signals
  WHERE LOCATION_latitude IS NOT NULL AND LOCATION_longitude IS NOT NULL
),
per_ring AS (
  SELECT p.id, p.SIGNAL_ID, e.feature_id, e.label, e.ring_no,
         sum(CASE WHEN (e.y1 > p.py) <> (e.y2 > p.py)
                   AND p.px < (e.x2 - e.x1) * (p.py - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) % 2 = 1 AS inside,
         bool_or(abs((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1)) <= 1e-12
                 AND p.px BETWEEN least(e.x1, e.x2) - 1e-12 AND greatest(e.x1, e.x2) + 1e-12
                 AND p.py BETWEEN least(e.y1, e.y2) - 1e-12 AND greatest(e.y1, e.y2) + 1e-12) AS edge
  FROM pts p, edges e GROUP BY ALL
),
contains AS (
  SELECT id, SIGNAL_ID, feature_id, label FROM per_ring GROUP BY id, SIGNAL_ID, feature_id, label
  HAVING bool_or(ring_no = 1 AND (inside OR edge)) AND NOT bool_or(ring_no > 1 AND inside AND NOT edge)
)
"""

SIGNALS_IN_DISTRICTS_SQL = f"""
WITH {_EDGES_SQL.format(layer='council_district')}
SELECT SIGNAL_ID, feature_id, label AS district FROM contains
"""


def stops_near_signals(signals: DataFrame, features: DataFrame, radius_m: float = BUS_STOP_RADIUS_M) -> DataFrame:
    """Signal and bus-stop pairs within ``radius_m`` great-circle metres."""
    pts = located_signals(signals)
    stops = layer(features, "bus_stop").where(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .select("feature_id", F.col("label").alias("stop"), F.col("y").alias("slat"), F.col("x").alias("slon"))
    pairs = within_distance_geo(pts, stops, "lat", "lon", "slat", "slon", radius_m)
    return pairs.select("SIGNAL_ID", "feature_id", "stop", "distance_m")


def signals_near_bus_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return stops_near_signals(read_table(spark, base_dir, "traffic_signals"),
                              read_table(spark, base_dir, "gis_features"))


SIGNALS_NEAR_BUS_STOPS_SQL = """
WITH d AS (
  SELECT t.SIGNAL_ID, g.feature_id, g.label AS stop,
         2 * 6371008.8 * asin(least(1, sqrt(
           power(sin(radians(g.y - t.LOCATION_latitude) / 2), 2)
           + cos(radians(t.LOCATION_latitude)) * cos(radians(g.y))
             * power(sin(radians(g.x - t.LOCATION_longitude) / 2), 2)))) AS distance_m
  FROM traffic_signals t, gis_features g
  WHERE g.layer = 'bus_stop' AND t.LOCATION_latitude IS NOT NULL AND t.LOCATION_longitude IS NOT NULL
    AND g.x IS NOT NULL AND g.y IS NOT NULL
)
SELECT * FROM d WHERE distance_m <= 107
"""


def enrich_locations(signals: DataFrame, features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Districts, jurisdiction, engineering area and nearby bus stops of each located signal.

    Returns (rows, rejects); locations with out-of-range coordinates are rejected.
    """
    pts_all = located_signals(signals)
    valid = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    rejects = pts_all.where(~valid)
    pts = pts_all.where(valid)
    polys = features.where(F.col("rings").isNotNull()).select("feature_id", "layer", "label", "rings")

    stops = layer(features, "bus_stop").where(F.col("x").isNotNull() & F.col("y").isNotNull()) \
        .select(F.col("label").alias("stop"), F.col("y").alias("slat"), F.col("x").alias("slon"))
    districts = near_polygon_join(pts, layer(polys, "council_district"), "lat", "lon", DISTRICT_RADIUS_M) \
        .groupBy("id").agg(F.collect_set("label").alias("_d"))
    district_list = F.transform(
        F.array_sort(F.transform(F.coalesce(F.col("_d"), F.array().cast("array<string>")),
                                 lambda s: F.struct(s.try_cast("double").alias("n"), s.alias("s")))),
        lambda t: t["s"])

    # Jurisdiction (with its fallback layer) and engineering area in one grid join: the
    # jurisdiction comes from the primary layer when it matches, else from the fallback.
    prio = {"jurisdiction": 0, "jurisdiction_fallback": 1}
    areas = polys.where(F.col("layer").isin("jurisdiction", "jurisdiction_fallback", "signal_eng_area"))
    inside = point_in_polygon_join(pts.select("id", "lon", "lat"), areas, "lon", "lat")
    rank = F.when(F.col("layer") == "jurisdiction", prio["jurisdiction"]).when(
        F.col("layer") == "jurisdiction_fallback", prio["jurisdiction_fallback"])
    per_point = inside.groupBy("id").agg(
        F.min_by(F.when(rank.isNotNull(), F.col("label")), F.struct(F.coalesce(rank, F.lit(9)), "feature_id")).alias("_j"),
        F.min_by(F.when(F.col("layer") == "signal_eng_area", F.col("label")),
                 F.struct((F.col("layer") != "signal_eng_area"), "feature_id")).alias("_a"))

    near_stops = within_distance_geo(pts, stops, "lat", "lon", "slat", "slon", BUS_STOP_RADIUS_M) \
        .groupBy("id").agg(F.array_sort(F.collect_list("stop")).alias("_s"))

    rows = (pts.join(districts, "id", "left").join(per_point, "id", "left").join(near_stops, "id", "left")
            .select("id", "SIGNAL_ID", district_list.alias("COUNCIL_DISTRICT"),
                    F.col("_j").alias("JURISDICTION_LABEL"),
                    F.col("_a").alias("SIGNAL_ENG_AREA"),
                    F.coalesce(F.col("_s"), F.array().cast("array<string>")).alias("BUS_STOPS"),
                    F.lit(True).alias("UPDATE_PROCESSED")))
    return rows, rejects


def location_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_locations(read_table(spark, base_dir, "traffic_signals"),
                            read_table(spark, base_dir, "gis_features"))[0]
