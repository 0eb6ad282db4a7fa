"""Operational jobs over record tables: maintenance copies, sign messages, activity
messages and their outbox, markings and sign layers, camera and segment reconciliation,
task orders, catalog metadata, purchase-request copies and study locations.

Each job takes its input tables as DataFrames and returns the DataFrames a caller writes
(results, change sets, patches and rejects).
"""

from __future__ import annotations

import html
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roadops.functions import times
from roadops.functions.text import clean_sign_message, escape_xml_ascii, join_nonempty, trim_whitespace, truncate_coordinate
from roadops.operators.changes import change_counts, detect_changes, reconcile_records, refresh_from_reference, unmatched_keys
from roadops.operators.ids import allocate_ids, renumber
from roadops.operators.joins import merge_attributes, strict_lookup
from roadops.operators.keyed import latest_per_key, upsert_by_key
from roadops.operators.projections import map_values
from roadops.sinks.writers import activity_id_from_key, outbox_key
from roadops.sources.tables import read_table

TEN_MINUTES_MS = 600_000


# Preventive maintenance -------------------------------------------------------------

class MaintenanceCopy(NamedTuple):
    copies: DataFrame        # new maintenance records, one per secondary signal
    sources: DataFrame       # patches flagging the source records as copied
    secondaries: DataFrame   # patches stamping the secondary signals


def copy_maintenance(records: DataFrame, signals: DataFrame, as_of_ms: int) -> MaintenanceCopy:
    """Copy completed, not yet copied maintenance records of a primary to each secondary.

    Copies keep the chosen fields, point at the secondary signal and carry the source
    record id; secondaries are stamped ten minutes ahead so the next publish sees them.
    """
    todo = records.where((F.col("STATUS") == "COMPLETED") & ~F.coalesce(F.col("COPIED"), F.lit(False)))
    children = signals.where(F.size("PRIMARY_SIGNAL") > 0).select(
        F.col("id").alias("SECONDARY_RECORD_ID"), F.col("SIGNAL_ID").alias("SECONDARY_SIGNAL_ID"),
        F.get("PRIMARY_SIGNAL", 0)["id"].alias("PRIMARY_RECORD_ID"))
    fanned = todo.join(children, todo["SIGNAL_RECORD_ID"] == children["PRIMARY_RECORD_ID"])
    copies = fanned.select(
        F.concat_ws("-", F.col("PM_ID"), F.col("SECONDARY_RECORD_ID")).alias("PM_ID"),
        F.col("SECONDARY_RECORD_ID").alias("SIGNAL_RECORD_ID"), F.col("SECONDARY_SIGNAL_ID").alias("SIGNAL_ID"),
        "STATUS", "WORK_DATE", F.col("PM_ID").alias("COPIED_FROM_ID"), F.lit(False).alias("COPIED"))
    sources = todo.join(children.select("PRIMARY_RECORD_ID").distinct(),
                        todo["SIGNAL_RECORD_ID"] == F.col("PRIMARY_RECORD_ID"), "left_semi") \
        .select("PM_ID", F.lit(True).alias("COPIED"))
    stamp = F.lit(as_of_ms + TEN_MINUTES_MS).cast("bigint")
    secondaries = fanned.select(F.col("SECONDARY_RECORD_ID").alias("id")).distinct() \
        .select("id", stamp.alias("MODIFIED_DATE"))
    return MaintenanceCopy(copies, sources, secondaries)


class MaintenanceSync(NamedTuple):
    inserts: DataFrame    # records new to the target
    updates: DataFrame    # records already in the target, with their target record id
    signals: DataFrame    # patches stamping the maintained signals ten minutes ahead
    rejects: DataFrame    # records whose signal or technician did not resolve to one record


def sync_field_maintenance(field_records: DataFrame, signals: DataFrame, technicians: DataFrame,
                           existing: DataFrame, cursor: int | None = None, replace: bool = False,
                           as_of_ms: int = 0) -> MaintenanceSync:
    """Load the latest field-app record per ``fulcrum_id`` as a COMPLETED maintenance record.

    Incremental runs take records updated at or after the cursor; replace mode takes all.
    Signal and technician names resolve strictly to one record id each (otherwise the
    record is rejected).  Records already in ``existing`` become updates carrying its
    record id, the others inserts, so an edited record is never created twice.
    """
    picked = field_records if replace or cursor is None else \
        field_records.where(F.col("updated_at") >= F.lit(cursor))
    latest = latest_per_key(picked, "fulcrum_id", ["updated_at", "SIGNAL_ID", "technician"])
    with_signal = strict_lookup(latest, signals, "SIGNAL_ID", "SIGNAL_ID", "id", "SIGNAL_RECORD_ID", "_sig_status")
    with_tech = strict_lookup(with_signal, technicians, "technician", "name", "id", "TECHNICIAN_ID", "_tech_status")
    ok = (F.col("_sig_status") == "matched") & (F.col("_tech_status") == "matched")
    rows = with_tech.where(ok).select("fulcrum_id", "SIGNAL_RECORD_ID", "TECHNICIAN_ID", "updated_at",
                                      F.lit("COMPLETED").alias("STATUS"))
    known = existing.select("fulcrum_id", F.col("id").alias("record_id"))
    updates = rows.join(known, "fulcrum_id", "inner")
    inserts = rows.join(known, "fulcrum_id", "left_anti")
    stamped = rows.select(F.col("SIGNAL_RECORD_ID").alias("id")).distinct() \
        .select("id", F.lit(as_of_ms + TEN_MINUTES_MS).cast("bigint").alias("MODIFIED_DATE"))
    return MaintenanceSync(inserts, updates, stamped, with_tech.where(~ok))


def maintenance_sync(spark: SparkSession, base_dir: str, cursor: int | None = None, as_of_ms: int = 0) -> DataFrame:
    """Maintenance rows to write for the field app's records; ``record_id`` is set on updates."""
    entries = read_table(spark, base_dir, "city_records").where("kind = 'field_maintenance'")
    # The technician is an email, or the first choice of a form field.
    who = F.coalesce(F.get_json_object("pm_completed_by", "$.choice_values[0]"), F.col("pm_completed_by"))
    field = entries.select(F.col("field_id").alias("fulcrum_id"), F.trim("signal_id").try_cast("long").alias("SIGNAL_ID"),
                           who.alias("technician"), times.wall_clock_to_epoch_millis("updated_at", "UTC").alias("updated_at"))
    app = read_table(spark, base_dir, "app_records")
    technicians = app.where("kind = 'technicians'").select("id", F.col("KEY").alias("name"))
    existing = app.where("kind = 'maintenance_records' AND FIELD_ID IS NOT NULL").groupBy(
        F.col("FIELD_ID").alias("fulcrum_id")).agg(F.min("id").alias("id"))
    sync = sync_field_maintenance(field, read_table(spark, base_dir, "traffic_signals").select("SIGNAL_ID", "id"),
                                  technicians, existing, cursor, as_of_ms=as_of_ms)
    return sync.inserts.withColumn("record_id", F.lit(None).cast("string")).unionByName(sync.updates)


# Message signs -----------------------------------------------------------------------

def sign_messages(signs: DataFrame, messages: DataFrame) -> DataFrame:
    """Each sign's cleaned current message and its time as local epoch ms, joined on KITS_ID."""
    current = messages.select("KITS_ID", clean_sign_message("MESSAGE").alias("DMS_MESSAGE"),
                              times.wall_clock_to_epoch_millis("MESSAGE_TIME", "UTC").alias("MESSAGE_TIME"))
    return merge_attributes(signs.select("id", "DMS_ID", "KITS_ID"), current, "KITS_ID",
                            ["DMS_MESSAGE", "MESSAGE_TIME"])


# Activity messages and the outbox ------------------------------------------------------

MESSAGE_TEMPLATE = (
    "<update><header><emi>%s</emi><source>RECORDS</source><target>CSR</target><sent>%s</sent></header>"
    "<activity><id>%s</id><sr_number>%s</sr_number><status>%s</status>"
    "<details>%s</details><date>%s</date></activity></update>"
)


def render_messages(activities: DataFrame, as_of_ms: int) -> DataFrame:
    """One XML update per activity, free text made ASCII and escaped in every slot."""
    details = join_nonempty("ACTIVITY_NAME", "ACTIVITY_DETAILS")
    body = F.format_string(
        MESSAGE_TEMPLATE, escape_xml_ascii(F.coalesce("EMI_ID", F.lit(""))), F.lit(str(as_of_ms)), escape_xml_ascii(F.col("ACTIVITY_ID").cast("string")),
        escape_xml_ascii(F.coalesce("SR_NUMBER", F.lit(""))), escape_xml_ascii(F.coalesce("STATUS", F.lit(""))), escape_xml_ascii(details),
        F.coalesce(times.millis_to_iso("ACTIVITY_DATE"), F.lit("")))
    return activities.select(outbox_key("APP", "ACTIVITY_ID", "RECORD_ID").alias("message_key"), "APP",
                             "ACTIVITY_ID", "RECORD_ID", body.alias("xml"), F.lit("PENDING").alias("status"))


def queue_messages(outbox: DataFrame | None, rendered: DataFrame) -> DataFrame:
    """The outbox with new or regenerated messages; a message is keyed by its name."""
    return rendered if outbox is None else upsert_by_key(outbox, rendered, "message_key")


def mark_sent(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Messages with a delivery receipt become SENT."""
    delivered = receipts.select("message_key", F.lit(True).alias("_sent"))
    return outbox.join(delivered, "message_key", "left").withColumn(
        "status", F.when(F.col("_sent"), F.lit("SENT")).otherwise(F.col("status"))).drop("_sent")


def delivery_order(outbox: DataFrame) -> DataFrame:
    """Pending messages numbered per app by numeric activity id (10 after 9)."""
    pending = outbox.where(F.col("status") == "PENDING").select(
        "APP", "message_key", activity_id_from_key("message_key").alias("activity_id"))
    # Numbered over the whole outbox in (app, activity) order, then offset per app, so a
    # busy app is spread over many tasks instead of one window partition.
    glob = renumber(pending, ["APP", "activity_id", "message_key"], "_g")
    first = glob.groupBy("APP").agg(F.min("_g").alias("_first"))
    return glob.join(first, "APP").select(
        "APP", "message_key", "activity_id", (F.col("_g") - F.col("_first") + 1).alias("delivery_no"))


# Markings and sign layers ---------------------------------------------------------------

def attach_paths(orders: DataFrame, segments: DataFrame, list_col: str, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Each order's polyline: the paths of its listed segments concatenated in list order.

    ``list_col`` may also hold a single segment id as text.  Returns (orders with ``paths``, orders
    that list segments but get no path).
    """
    ids = F.col(list_col)
    if dict(orders.dtypes)[list_col] == "string":
        ids = F.when(ids != "", F.array(ids))
    listed = orders.select(key, F.posexplode_outer(ids).alias("_pos", "_seg"))
    segs = segments.select(F.col("SEGMENT_ID").alias("_seg"), F.col("paths").alias("_paths"))
    joined = listed.join(segs, "_seg", "left")
    per_order = joined.groupBy(key).agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.when(F.col("_paths").isNotNull(),
                                                                 F.struct("_pos", "_paths")))),
                              lambda s: s["_paths"])).alias("paths"))
    out = orders.join(per_order, key, "left")
    missing = out.where((F.size(ids) > 0) & (F.coalesce(F.size("paths"), F.lit(0)) == 0)).select(key, list_col)
    return out, missing


def inherit_paths(jobs: DataFrame, orders_with_paths: DataFrame, job_key: str, order_key: str) -> DataFrame:
    """Jobs take the polyline of their work order (left join on the order key)."""
    return jobs.join(orders_with_paths.select(F.col(order_key).alias(job_key), "paths"), job_key, "left")


def collect_points(specs: DataFrame, group: str, order: str, x: str, y: str) -> DataFrame:
    """A multipoint per group in ``order``; duplicates kept, missing or zero coordinates skipped."""
    usable = specs.where(F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != 0) & (F.col(y) != 0))
    return usable.groupBy(group).agg(F.transform(
        F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(x).alias("x"), F.col(y).alias("y")))),
        lambda p: F.array(p["x"], p["y"])).alias("points"))


def sign_layers(specs: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sign specifications with the point and work order of their location, and each work
    order's multipoint of its specifications; rows without geometry are dropped.

    ``specs`` holds ``SPEC_ID`` and ``LOCATION_ID``; ``locations`` holds ``LOCATION_ID``,
    ``WORK_ORDER_ID``, ``X`` and ``Y``.
    """
    located = merge_attributes(specs, locations, "LOCATION_ID", ["WORK_ORDER_ID", "X", "Y"])
    with_point = located.where(F.col("X").isNotNull() & F.col("Y").isNotNull() & (F.col("X") != 0) & (F.col("Y") != 0))
    spec_features = with_point.select("SPEC_ID", "WORK_ORDER_ID", F.struct(F.col("X").alias("x"), F.col("Y").alias("y"))
                                      .alias("geometry"))
    orders = collect_points(with_point, "WORK_ORDER_ID", "SPEC_ID", "X", "Y").where(F.size("points") > 0)
    return spec_features, orders


# Cameras ------------------------------------------------------------------------------------

CAMERA_MAKES = ("Advidia", "Axis", "Sarix", "Spectra")
CAMERA_COMPARE = ("CAMERA_NAME", "TECHNOLOGY", "IP_ADDRESS", "SKIP")


class CameraSync(NamedTuple):
    changes: DataFrame     # desired rows labelled new / change / delete, with CAMERA_ID
    cameras: DataFrame     # staged rows of the camera table with an ``op``
    geometry: DataFrame    # staged rows of the geometry table
    web: DataFrame         # staged rows of the web table
    counts: DataFrame      # rows per change class


def sync_cameras(cameras: DataFrame, target: DataFrame) -> CameraSync:
    """Reconcile active cameras of known makes with the traffic database's camera table.

    New cameras get ids after the largest existing one; the three tables' changes are
    projections of one change set, and deletes cascade to geometry and web rows.
    """
    desired = cameras.where((F.col("STATUS") == "TURNED_ON") & F.col("MAKE").isin(*CAMERA_MAKES)).select(
        "CAMERA_NUMBER", "CAMERA_NAME", map_values("MAKE", {"Advidia": 16}).alias("TECHNOLOGY"),
        "IP_ADDRESS", F.coalesce(F.col("SKIP"), F.lit(0)).cast("int").alias("SKIP"), "LATITUDE", "LONGITUDE")
    current = target.select("CAMERA_NUMBER", "CAMERA_NAME", "TECHNOLOGY", "IP_ADDRESS", "SKIP",
                            "LATITUDE", "LONGITUDE")
    changes = detect_changes(current, desired, "CAMERA_NUMBER", list(CAMERA_COMPARE)) \
        .where(F.col("change_type") != "no_change")
    fresh = allocate_ids(changes.where(F.col("change_type") == "new").select("CAMERA_NUMBER"),
                         target, "CAMERA_ID", ["CAMERA_NUMBER"], "CAMERA_ID")
    ids = target.select("CAMERA_NUMBER", "CAMERA_ID").unionByName(fresh)
    keyed = changes.join(ids, "CAMERA_NUMBER", "left").withColumn(
        "op", F.when(F.col("change_type") == "new", "insert").when(F.col("change_type") == "change", "update")
        .otherwise("delete"))
    cams = keyed.select("op", "CAMERA_ID", "CAMERA_NUMBER", "CAMERA_NAME", "TECHNOLOGY", "IP_ADDRESS", "SKIP")
    geom = keyed.select("op", "CAMERA_ID", F.when(
        F.col("LONGITUDE").isNotNull() & F.col("LATITUDE").isNotNull(),
        F.format_string("POINT(%s %s)", F.col("LONGITUDE").cast("string"), F.col("LATITUDE").cast("string"))).alias("GEOMETRY"))
    web = keyed.select("op", "CAMERA_ID", F.lit(2).alias("WEB_TYPE"),
                       F.concat(F.lit("http://"), F.col("IP_ADDRESS")).alias("WEB_URL"))
    return CameraSync(keyed, cams, geom, web, change_counts(changes))


# Street segments ------------------------------------------------------------------------

def refresh_segments(local: DataFrame, authority: DataFrame, cursor: int, shared: list[str], as_of_ms: int) -> tuple[DataFrame, DataFrame]:
    """Recently modified local segments refreshed from the authority; returns (patches, unmatched ids).

    Patches carry the local record's ``id``, and ``as_of_ms`` as its new modification date, so that
    the next incremental run publishes it.
    """
    recent = local.where(F.col("MODIFIED_DATE") >= F.lit(cursor))
    patches = refresh_from_reference(recent, authority, "SEGMENT_ID", shared,
                                     columns=["SEGMENT_ID", *shared])
    patches = recent.select("SEGMENT_ID", "id").join(patches, "SEGMENT_ID").withColumn("MODIFIED_DATE", F.lit(as_of_ms).cast("long"))
    return patches, unmatched_keys(recent, authority, "SEGMENT_ID")


# Task orders -----------------------------------------------------------------------------

@F.pandas_udf(StringType())
def _decoded(texts: pd.Series) -> pd.Series:
    """Character references as the characters they stand for."""
    return texts.map(html.unescape, na_action="ignore")


def parse_html_rows(pages: DataFrame, body: str = "html", cells: int = 4, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed text of the ``td`` cells of each ``tr``; only rows with exactly ``cells`` survive."""
    rows = pages.select(*keep, F.posexplode(F.regexp_extract_all(F.col(body), F.lit(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"), 1))
                        .alias("row_no", "_tr"))
    tds = rows.select(*keep, "row_no", F.regexp_extract_all("_tr", F.lit(r"(?is)<td\b[^>]*>(.*?)</td\s*>"), 1).alias("_tds")) \
        .where(F.size("_tds") == cells)
    text = lambda i: _decoded(F.regexp_replace(F.get("_tds", i), r"<[^>]+>", ""))
    return tds.select(*keep, "row_no", *[trim_whitespace(F.translate(text(i), "\u00a0", " ")).alias(f"c{i + 1}") for i in range(cells)])


def sync_task_orders(page_rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Create or update task orders; blank keys are skipped and nothing is deleted.

    The cells are department, task order, name and active.  Of an order listed several times the
    row of the page that landed last counts.
    """
    landed = [c for c in ("landed_at", "KEY", "row_no") if c in page_rows.columns]
    desired = latest_per_key(page_rows.where(F.col("c2") != "").select(
        F.col("c2").alias("TASK_ORDER"), F.col("c1").alias("DEPT"), F.col("c3").alias("NAME"),
        (F.lower("c4") != "no").alias("ACTIVE"), *landed), "TASK_ORDER", landed).drop(*landed)
    current = existing.select("TASK_ORDER", "DEPT", "NAME", "ACTIVE", F.col("id").alias("record_id"))
    return reconcile_records(desired, current, "TASK_ORDER", ["DEPT", "NAME", "ACTIVE"], deletes=False)


# App catalog ---------------------------------------------------------------------------------

def sync_catalog(objects: DataFrame, fields: DataFrame, catalog_objects: DataFrame,
                 catalog_fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to change in the catalog's objects, and in all their fields.

    Every field carries the record id of its object, ``OBJECT_RECORD_ID``.  An object that the catalog
    lacks gets its id here, so that its fields can name it in the same run.  Fields that are gone, or
    whose object is, are deleted; one that moved to another object is updated.
    """
    obj_actions = reconcile_records(objects, catalog_objects, "OBJECT_KEY", ["NAME"], deletes=True).withColumn(
        "record_id", F.coalesce("record_id", F.left(F.sha2(F.concat(F.lit("object "), "OBJECT_KEY"), 256), F.lit(24))))
    created = obj_actions.where("action = 'create'").select("OBJECT_KEY", F.col("record_id").alias("OBJECT_RECORD_ID"))
    obj_ids = catalog_objects.select("OBJECT_KEY", F.col("record_id").alias("OBJECT_RECORD_ID")).unionByName(created)
    field_actions = reconcile_records(
        fields.join(objects.select("OBJECT_KEY"), "OBJECT_KEY", "left_semi"), catalog_fields, "FIELD_KEY",
        [c for c in ("NAME", "TYPE", "REQUIRED", "OBJECT_KEY") if c in fields.columns], deletes=True)
    return obj_actions, field_actions.join(obj_ids, "OBJECT_KEY", "left")


# Purchase requests ------------------------------------------------------------------------

class PurchaseCopy(NamedTuple):
    requests: DataFrame    # cloned requests
    items: DataFrame       # cloned items pointing at the clones
    cleared: DataFrame     # patches clearing the copy flag on the originals


def copy_purchase_requests(requests: DataFrame, items: DataFrame, copier: Column) -> PurchaseCopy:
    """Clone flagged requests and their items; the copier becomes requester and the flag
    is cleared on both versions."""
    flagged = requests.where(F.coalesce(F.col("COPY_FLAG"), F.lit(False)))
    clones = allocate_ids(flagged, requests, "REQUEST_NUMBER", ["REQUEST_NUMBER"], "NEW_REQUEST_NUMBER")
    id_map = clones.select(F.col("REQUEST_NUMBER").alias("OLD"), "NEW_REQUEST_NUMBER")
    new_requests = clones.select(
        *[F.col(c) for c in requests.columns if c not in ("REQUEST_NUMBER", "REQUESTER", "COPY_FLAG")],
        F.col("NEW_REQUEST_NUMBER").alias("REQUEST_NUMBER"), copier.alias("REQUESTER"),
        F.lit(False).alias("COPY_FLAG"), F.col("REQUEST_NUMBER").alias("COPIED_FROM"))
    new_items = items.join(id_map, items["REQUEST_NUMBER"] == id_map["OLD"]).select(
        *[F.col(c) for c in items.columns if c != "REQUEST_NUMBER"], F.col("NEW_REQUEST_NUMBER").alias("REQUEST_NUMBER"))
    cleared = flagged.select("REQUEST_NUMBER", F.lit(False).alias("COPY_FLAG"))
    return PurchaseCopy(new_requests, new_items, cleared)


# Study locations ---------------------------------------------------------------------------

STUDY_LOCATION_COLUMNS = ("GLOBALID", "DATA_FILE", "SITE_CODE", "COMMENT_FIELD1", "COMMENT_FIELD2", "COMMENT_FIELD3",
                          "COMMENT_FIELD4")


def study_locations(features: DataFrame) -> DataFrame:
    """Study sites of the GIS layer as the published table.

    Names are upper-cased and coordinates cut to ten characters.  The layer stores start dates as
    Central wall-clock time counted as if it were UTC; they are published as true UTC text.
    """
    upper = {n.upper(): n for n in features.columns}
    if len(upper) != len(features.columns):
        raise ValueError(f"upper-casing makes duplicate attribute names: {features.columns}")
    started = times.wall_clock_to_instant(times.millis_to_utc_wall_clock(upper["START_DATE"]))
    return features.select(
        *[F.col(upper[c]).alias(c) for c in STUDY_LOCATION_COLUMNS], times.instant_to_iso_utc(started).alias("START_DATE"),
        truncate_coordinate(upper["Y"]).alias("LATITUDE"), truncate_coordinate(upper["X"]).alias("LONGITUDE"))
