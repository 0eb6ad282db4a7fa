"""Traffic signal records: lookups, publishing, exports, paging and signal hierarchies.

Signals are record-app rows keyed by a 24-hex record ``id`` and a business ``SIGNAL_ID``.
A secondary signal links to its primary through ``PRIMARY_SIGNAL`` (the first link
counts); a primary stores its children in ``SECONDARY_SIGNALS``, which may be stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadops.functions import times
from roadops.functions.text import truncate_coordinate
from roadops.operators.changes import diff_child_lists
from roadops.operators.ids import batch_numbers
from roadops.operators.joins import strict_lookup
from roadops.operators.keyed import upsert_by_key
from roadops.sinks.writers import write_csv
from roadops.sources.tables import read_table

DEFAULT_CURSOR_MS = 1717200000000  # 2024-06-01 00:00 UTC


def detector_signal_lookup(detectors: DataFrame, signals: DataFrame) -> DataFrame:
    """Each detector's signal record id, with ``missing``, ``matched`` or ``several``."""
    out = strict_lookup(detectors.select("DETECTOR_ID", "SIGNAL_ID"), signals, "SIGNAL_ID", "SIGNAL_ID", "id",
                        out_id="signal_record_id")
    return out.select("DETECTOR_ID", "SIGNAL_ID", "signal_record_id", "match_status")


def strict_lookup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return detector_signal_lookup(read_table(spark, base_dir, "signal_detectors"),
                                  read_table(spark, base_dir, "traffic_signals"))


STRICT_LOOKUP_SQL = """
WITH k AS (SELECT SIGNAL_ID, count(*) AS n, min(id) AS rid FROM traffic_signals GROUP BY SIGNAL_ID)
SELECT d.DETECTOR_ID, d.SIGNAL_ID, CASE WHEN k.n = 1 THEN k.rid END AS signal_record_id,
       CASE WHEN k.n IS NULL THEN 'missing' WHEN k.n = 1 THEN 'matched' ELSE 'several' END AS match_status
FROM signal_detectors d LEFT JOIN k ON d.SIGNAL_ID = k.SIGNAL_ID
"""


def portal_location(lat: str, lon: str):
    """A portal location value: ``(latitude, longitude)`` when both are present, else NULL."""
    return F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(),
                  F.struct(F.col(lat).alias("latitude"), F.col(lon).alias("longitude")))


def signal_portal_rows(signals: DataFrame, cursor: int | None = DEFAULT_CURSOR_MS,
                       replace: bool = False) -> DataFrame:
    """Signals modified at or after the cursor (inclusive), shaped for the open-data portal."""
    start = 0 if replace or cursor is None else cursor
    return signals.where(F.col("MODIFIED_DATE") >= F.lit(start)).select(
        "SIGNAL_ID", "id", "SIGNAL_STATUS", "DETECTION_STATUS",
        times.millis_to_iso_utc("MODIFIED_DATE").alias("modified_date"),
        portal_location("LOCATION_latitude", "LOCATION_longitude").alias("location"),
    )


def publish_signals(signals: DataFrame, portal: DataFrame | None, cursor: int | None = DEFAULT_CURSOR_MS,
                    replace: bool = False) -> DataFrame:
    """Next portal table: replace mode overwrites it, otherwise modified rows upsert by SIGNAL_ID."""
    rows = signal_portal_rows(signals, cursor, replace)
    if replace or portal is None:
        return rows
    return upsert_by_key(portal, rows, "SIGNAL_ID")


def write_csv_export(signals: DataFrame, path: str) -> None:
    """A CSV destination always receives the full table, not an increment."""
    full = signal_portal_rows(signals, replace=True)
    flat = full.select(*[c for c in full.columns if c != "location"],
                       F.col("location.latitude").alias("location_latitude"),
                       F.col("location.longitude").alias("location_longitude"))
    write_csv(flat, path)


def signals_publish(spark: SparkSession, base_dir: str, cursor: int = DEFAULT_CURSOR_MS,
                    replace: bool = False) -> DataFrame:
    return signal_portal_rows(read_table(spark, base_dir, "traffic_signals"), cursor, replace)


SIGNALS_PUBLISH_SQL = """
SELECT SIGNAL_ID, id, SIGNAL_STATUS, DETECTION_STATUS,
       strftime(make_timestamp(MODIFIED_DATE * 1000), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS modified_date,
       CASE WHEN LOCATION_latitude IS NOT NULL AND LOCATION_longitude IS NOT NULL
            THEN {'latitude': LOCATION_latitude, 'longitude': LOCATION_longitude} END AS location
FROM traffic_signals WHERE MODIFIED_DATE >= 1717200000000
"""

JSON_EXPORT_COLUMNS = ("SIGNAL_ID", "SIGNAL_STATUS", "LOCATION_latitude", "LOCATION_longitude")


def json_export_rows(signals: DataFrame) -> DataFrame:
    return signals.select(*JSON_EXPORT_COLUMNS)


def signals_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return json_export_rows(read_table(spark, base_dir, "traffic_signals"))


SIGNALS_JSON_EXPORT_SQL = """
SELECT SIGNAL_ID, SIGNAL_STATUS, LOCATION_latitude, LOCATION_longitude FROM traffic_signals
"""

def ordered_page(spark: SparkSession, base_dir: str, offset: int = 1000, limit: int = 1000) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` in (MODIFIED_DATE, SIGNAL_ID) order, with position."""
    return page_of(read_table(spark, base_dir, "traffic_signals"), offset, limit)


def page_of(signals: DataFrame, offset: int, limit: int) -> DataFrame:
    """Spark finds the page itself; only its rows are numbered, on from ``offset``."""
    order = [F.col("MODIFIED_DATE").asc(), F.col("SIGNAL_ID").asc()]
    page = signals.select("SIGNAL_ID", "id", "MODIFIED_DATE").orderBy(*order).offset(offset).limit(limit)
    position = F.row_number().over(Window.orderBy(*order)).cast("bigint") + offset
    return page.select(position.alias("page_pos"), "SIGNAL_ID", "id", "MODIFIED_DATE")


ORDERED_PAGE_SQL = """
SELECT page_pos, SIGNAL_ID, id, MODIFIED_DATE FROM (
  SELECT row_number() OVER (ORDER BY MODIFIED_DATE, SIGNAL_ID) AS page_pos, SIGNAL_ID, id, MODIFIED_DATE
  FROM traffic_signals) WHERE page_pos > 1000 AND page_pos <= 2000
"""


def id_batches(signals: DataFrame, size: int) -> DataFrame:
    """Record ids in numbered batches of at most ``size``; each batch is one bounded group."""
    numbered = batch_numbers(signals.select("SIGNAL_ID"), ["SIGNAL_ID"], size)
    return numbered.groupBy("batch_no").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_n", "SIGNAL_ID"))), lambda s: s["SIGNAL_ID"]).alias("ids"),
        F.count(F.lit(1)).alias("rows"),
    )


def batch_payloads(spark: SparkSession, base_dir: str, size: int = 500) -> DataFrame:
    return id_batches(read_table(spark, base_dir, "traffic_signals"), size)


BATCH_PAYLOADS_SQL = """
SELECT CAST(b AS BIGINT) AS batch_no, list(SIGNAL_ID ORDER BY SIGNAL_ID) AS ids, count(*) AS rows FROM (
  SELECT SIGNAL_ID, (row_number() OVER (ORDER BY SIGNAL_ID) - 1) // 500 + 1 AS b FROM traffic_signals
) GROUP BY b
"""


def listed_secondaries(signals: DataFrame) -> DataFrame:
    """Distinct ids named in any stored secondary list, how many records list them, and
    whether each is a known record."""
    listed = signals.select(F.explode(F.array_distinct(F.transform("SECONDARY_SIGNALS", lambda s: s["id"])))
                            .alias("secondary_id")).where(F.col("secondary_id").isNotNull())
    counts = listed.groupBy("secondary_id").agg(F.count(F.lit(1)).alias("listed_by"))
    known = signals.select(F.col("id").alias("secondary_id"), F.lit(True).alias("known"))
    return counts.join(known, "secondary_id", "left").select(
        "secondary_id", "listed_by", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def distinct_array_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return listed_secondaries(read_table(spark, base_dir, "traffic_signals"))


DISTINCT_ARRAY_VALUES_SQL = """
WITH l AS (
  SELECT DISTINCT t.id AS rec, u.s.id AS secondary_id
  FROM traffic_signals t, unnest(t.SECONDARY_SIGNALS) AS u(s)
)
SELECT secondary_id, count(*) AS listed_by,
       secondary_id IN (SELECT id FROM traffic_signals) AS known
FROM l WHERE secondary_id IS NOT NULL GROUP BY secondary_id
"""


def truncated_coordinates(signals: DataFrame) -> DataFrame:
    return signals.select("SIGNAL_ID", truncate_coordinate("LOCATION_longitude").alias("x"),
                          truncate_coordinate("LOCATION_latitude").alias("y"))


def truncate_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return truncated_coordinates(read_table(spark, base_dir, "traffic_signals"))


TRUNCATE_COORDINATES_SQL = """
SELECT SIGNAL_ID, CAST(left(CAST(LOCATION_longitude AS VARCHAR), 10) AS DOUBLE) AS x,
       CAST(left(CAST(LOCATION_latitude AS VARCHAR), 10) AS DOUBLE) AS y
FROM traffic_signals
"""


def point_features(signals: DataFrame, spatial_reference: int = 4326) -> DataFrame:
    """Signals as GIS point features: attributes plus a longitude-first point."""
    lon, lat = F.col("LOCATION_longitude"), F.col("LOCATION_latitude")
    return signals.select(
        "SIGNAL_ID",
        F.struct("SIGNAL_ID", "SIGNAL_STATUS", "DETECTION_STATUS").alias("attributes"),
        F.when(lon.isNotNull() & lat.isNotNull(),
               F.struct(lon.alias("x"), lat.alias("y"), F.lit(spatial_reference).alias("spatial_reference")))
        .alias("geometry"),
    )


def feature_batches(features: DataFrame, size: int = 1000) -> DataFrame:
    """Features as JSON payloads of at most ``size`` features each, numbered by SIGNAL_ID order."""
    numbered = batch_numbers(features, ["SIGNAL_ID"], size)
    return numbered.groupBy("batch_no").agg(
        F.to_json(F.transform(F.sort_array(F.collect_list(F.struct("_n", F.struct("attributes", "geometry").alias("f")))),
                              lambda s: s["f"])).alias("features"),
        F.count(F.lit(1)).alias("rows"),
    )


def signal_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return point_features(read_table(spark, base_dir, "traffic_signals"))


SIGNAL_FEATURES_SQL = """
SELECT SIGNAL_ID, {'SIGNAL_ID': SIGNAL_ID, 'SIGNAL_STATUS': SIGNAL_STATUS, 'DETECTION_STATUS': DETECTION_STATUS} AS attributes,
       CASE WHEN LOCATION_longitude IS NOT NULL AND LOCATION_latitude IS NOT NULL
            THEN {'x': LOCATION_longitude, 'y': LOCATION_latitude, 'spatial_reference': 4326} END AS geometry
FROM traffic_signals
"""


def child_links(signals: DataFrame) -> DataFrame:
    """Secondary signals and their parent's record id (the first link of PRIMARY_SIGNAL)."""
    return signals.where(F.size("PRIMARY_SIGNAL") > 0).select(
        F.col("id").alias("child_id"), "SIGNAL_ID", F.get("PRIMARY_SIGNAL", 0)["id"].alias("parent_id"))


def secondary_list_updates(signals: DataFrame) -> DataFrame:
    """Primary records whose stored secondary list disagrees with their children's links."""
    derived = child_links(signals).groupBy(F.col("parent_id").alias("id")) \
        .agg(F.collect_list("child_id").alias("SECONDARY_SIGNALS"))
    derived = derived.join(signals.select("id"), "id", "left_semi")
    stored = signals.select("id", F.transform("SECONDARY_SIGNALS", lambda s: s["id"]).alias("SECONDARY_SIGNALS"))
    changed = diff_child_lists(derived, stored, "id", "SECONDARY_SIGNALS")
    return changed.join(signals.select("id", "SIGNAL_ID"), "id").select("id", "SIGNAL_ID", "SECONDARY_SIGNALS")


def secondary_signal_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return secondary_list_updates(read_table(spark, base_dir, "traffic_signals"))


SECONDARY_SIGNAL_LISTS_SQL = """
WITH d AS (
  SELECT PRIMARY_SIGNAL[1].id AS pid, list_sort(list(id)) AS kids
  FROM traffic_signals WHERE len(PRIMARY_SIGNAL) > 0 GROUP BY 1
), s AS (
  SELECT t.id, t.SIGNAL_ID, coalesce(d.kids, []::VARCHAR[]) AS derived,
         list_sort(coalesce(list_transform(t.SECONDARY_SIGNALS, lambda x: x.id), []::VARCHAR[])) AS stored
  FROM traffic_signals t LEFT JOIN d ON d.pid = t.id
)
SELECT id, SIGNAL_ID, derived AS SECONDARY_SIGNALS FROM s WHERE derived <> stored
"""


def fan_out(signals: DataFrame) -> DataFrame:
    """One copy of each primary's detection fields per secondary, with the source id."""
    parents = signals.select(F.col("id").alias("parent_id"), "DETECTION_STATUS", "DETECTION_STATUS_DATE")
    return child_links(signals).join(parents, "parent_id").select(
        "child_id", "SIGNAL_ID", "DETECTION_STATUS", "DETECTION_STATUS_DATE", F.col("parent_id").alias("source_id"))


def fan_out_to_secondaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return fan_out(read_table(spark, base_dir, "traffic_signals"))


FAN_OUT_SQL = """
SELECT c.id AS child_id, c.SIGNAL_ID, p.DETECTION_STATUS, p.DETECTION_STATUS_DATE, p.id AS source_id
FROM traffic_signals c JOIN traffic_signals p ON c.PRIMARY_SIGNAL[1].id = p.id
WHERE len(c.PRIMARY_SIGNAL) > 0
"""

DEFAULT_AS_OF_MS = 1719792000000  # 2024-07-01 00:00 UTC


def detection_rollup(signals: DataFrame, detectors: DataFrame, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Detection status and date of each TURNED_ON signal, for those whose stored status differs.

    Detectors without signal, date or a non-empty status are ignored.  Any ``BROKEN``
    detector makes the signal ``BROKEN``; otherwise any detector makes it ``OK``; none
    gives ``NO DETECTION``.  The date is the newest detector date, else ``as_of``.
    """
    usable = detectors.where(F.col("SIGNAL_ID").isNotNull() & F.col("MODIFIED_DATE").isNotNull()
                             & F.col("DETECTOR_STATUS").isNotNull() & (F.col("DETECTOR_STATUS") != ""))
    per_signal = usable.groupBy("SIGNAL_ID").agg(
        F.bool_or(F.col("DETECTOR_STATUS") == "BROKEN").alias("_broken"),
        F.max("MODIFIED_DATE").alias("_date"))
    on = signals.where(F.col("SIGNAL_STATUS") == "TURNED_ON") \
        .select("id", "SIGNAL_ID", F.col("DETECTION_STATUS").alias("_stored"))
    j = on.join(per_signal, "SIGNAL_ID", "left")
    status = (F.when(F.col("_broken"), "BROKEN").when(F.col("_broken").isNotNull(), "OK")
              .otherwise("NO DETECTION"))
    return j.where(~status.eqNullSafe(F.col("_stored"))).select(
        "id", "SIGNAL_ID", status.alias("DETECTION_STATUS"),
        F.coalesce(F.col("_date"), F.lit(as_of)).cast("bigint").alias("DETECTION_STATUS_DATE"))


def detection_status_rollup(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    return detection_rollup(read_table(spark, base_dir, "traffic_signals"),
                            read_table(spark, base_dir, "signal_detectors"), as_of)


DETECTION_STATUS_SQL = """
WITH d AS (
  SELECT SIGNAL_ID, bool_or(DETECTOR_STATUS = 'BROKEN') AS broken, max(MODIFIED_DATE) AS dt
  FROM signal_detectors
  WHERE SIGNAL_ID IS NOT NULL AND MODIFIED_DATE IS NOT NULL AND DETECTOR_STATUS IS NOT NULL AND DETECTOR_STATUS <> ''
  GROUP BY SIGNAL_ID
), s AS (
  SELECT t.id, t.SIGNAL_ID, t.DETECTION_STATUS AS stored,
         CASE WHEN d.broken THEN 'BROKEN' WHEN d.broken IS NOT NULL THEN 'OK' ELSE 'NO DETECTION' END AS st,
         coalesce(d.dt, 1719792000000) AS dt
  FROM traffic_signals t LEFT JOIN d ON t.SIGNAL_ID = d.SIGNAL_ID WHERE t.SIGNAL_STATUS = 'TURNED_ON'
)
SELECT id, SIGNAL_ID, st AS DETECTION_STATUS, dt AS DETECTION_STATUS_DATE FROM s WHERE st IS DISTINCT FROM stored
"""
