"""The operational jobs applied to the tables of the record app, the work orders, the traffic
database and landed files.

Each of those tables holds records of many kinds.  A job picks the kinds it needs, gives their
columns the names that the functions of ``roadops.plans.operations`` take, and returns all of its
outputs in one table; where there are several, a first column tells them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.functions.text import blank_to_null, clean_sign_message as plain_message, flag_exact, strip_markup
from roadops.operators.projections import blank_to_null as blanks_to_null, filter_modified_since, union_sources
from roadops.plans import operations as ops
from roadops.plans.signals import DEFAULT_AS_OF_MS, DEFAULT_CURSOR_MS
from roadops.sources.tables import read_table


def records(spark: SparkSession, base_dir: str, table: str, kind: str) -> DataFrame:
    return read_table(spark, base_dir, table).where(F.col("kind") == kind)


def labelled(**parts: DataFrame) -> DataFrame:
    """The parts below each other, each under its name in ``output``; columns that a part lacks are NULL."""
    return union_sources([df.select(F.lit(name).alias("output"), "*") for name, df in parts.items()])


# Maintenance and signs ------------------------------------------------------------------------

def maintenance_copy_to_secondaries(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Copies of completed maintenance for secondary signals, and patches for its sources and those signals."""
    maintenance = records(spark, base_dir, "app_records", "maintenance_records").select(
        F.col("KEY").alias("PM_ID"), F.get("SIGNAL", 0)["id"].alias("SIGNAL_RECORD_ID"), F.upper("PM_STATUS").alias("STATUS"),
        F.col("PM_COMPLETED_DATE").alias("WORK_DATE"), F.col("COPIED_TO_SECONDARY").alias("COPIED"))
    done = ops.copy_maintenance(maintenance, read_table(spark, base_dir, "traffic_signals"), as_of)
    return labelled(copy=done.copies, source=done.sources, secondary=done.secondaries)


def sign_message_publish(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Each message sign with the text its controller shows, modified ``as_of``."""
    signs = records(spark, base_dir, "app_records", "message_signs").select(
        "id", F.col("KEY").alias("DMS_ID"), F.col("CONTROLLER_ID").alias("KITS_ID"))
    messages = records(spark, base_dir, "city_records", "sign_messages").select(
        F.col("KEY").alias("KITS_ID"), F.col("multistring").alias("MESSAGE"), F.col("updated_at").alias("MESSAGE_TIME"))
    return ops.sign_messages(signs, messages).withColumn("MODIFIED_DATE", F.lit(as_of).cast("long"))


def clean_sign_message(spark: SparkSession, base_dir: str) -> DataFrame:
    return records(spark, base_dir, "city_records", "sign_messages").select(
        F.col("KEY").alias("controller_id"), "multistring", plain_message("multistring").alias("message"))


# Messages about requests ------------------------------------------------------------------------

def activity_messages(spark: SparkSession, base_dir: str, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """A message for each activity that is ready to send; SENT once a receipt confirms it."""
    ready = records(spark, base_dir, "app_records", "activities").where(F.upper("MESSAGE_STATUS") == "READY_TO_SEND")
    activities = ready.select(
        "APP", F.regexp_extract("KEY", r"(\d+)$", 1).try_cast("long").alias("ACTIVITY_ID"), F.col("id").alias("RECORD_ID"),
        "EMI_ID", "SR_NUMBER", F.col("ISSUE_STATUS_CODE").alias("STATUS"), F.col("ACTIVITY").alias("ACTIVITY_NAME"),
        "ACTIVITY_DETAILS", F.col("ACTIVITY_DATETIME").alias("ACTIVITY_DATE"))
    outbox = ops.queue_messages(None, ops.render_messages(activities, as_of))
    accepted = records(spark, base_dir, "landed_messages", "message_receipts").where("http_status BETWEEN 200 AND 299") \
        .select(F.col("record_id").alias("RECORD_ID")).distinct()
    return ops.mark_sent(outbox, outbox.join(accepted, "RECORD_ID", "left_semi"))


MESSAGE_FILE = r"^(.+)_-_(\d+)_-_(.+)\.xml$"  # application, number and id of an activity


def queued_messages(landed: DataFrame) -> DataFrame:
    """The message files among landed rows; other files of the folder are left out."""
    return landed.where((F.col("kind") == "pending_messages") & F.col("KEY").rlike(MESSAGE_FILE)).select(
        F.regexp_extract("KEY", MESSAGE_FILE, 1).alias("app"), F.col("KEY").alias("file_name"),
        F.regexp_extract("KEY", MESSAGE_FILE, 3).alias("record_id"), "landed_at")


def outbox_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending message files in the order of delivery."""
    files = queued_messages(read_table(spark, base_dir, "landed_messages"))
    return ops.delivery_order(files.select(F.col("app").alias("APP"), F.col("file_name").alias("message_key"),
                                           F.lit("PENDING").alias("status")))


# Work order layers ------------------------------------------------------------------------------

def _work(spark: SparkSession, base_dir: str, kind: str, cursor: int | None, *columns: str, program: str | None = None) -> DataFrame:
    """Work records of a kind modified since the cursor; empty texts are NULL, as map layers want them."""
    rows = filter_modified_since(records(spark, base_dir, "work_records", kind), "MODIFIED_DATE", cursor)
    rows = rows.where(F.col("PROGRAM") == program) if program else rows
    return blanks_to_null(rows.select("KEY", "MODIFIED_DATE", *columns))


def _plain_layers(spark: SparkSession, base_dir: str, cursor: int | None, program: str) -> dict[str, DataFrame]:
    return {
        "attachments": _work(spark, base_dir, "work_order_attachments", cursor, "WORK_ORDER_ID", "ATTACHMENT", program=program)
        .withColumnRenamed("ATTACHMENT", "ATTACHMENT_URL"),
        "materials": _work(spark, base_dir, "work_order_materials", cursor, "WORK_ORDER_ID", "MATERIAL", "QUANTITY", program=program),
    }


def _markings_orders(spark: SparkSession, base_dir: str, cursor: int | None) -> tuple[DataFrame, DataFrame]:
    orders = _work(spark, base_dir, "work_orders", cursor, "WORK_ORDER_STATUS", "INSTRUCTIONS", "SEGMENT_IDS", program="MARKINGS")
    segments = records(spark, base_dir, "city_records", "segment_layer").select(F.col("KEY").alias("SEGMENT_ID"), "paths")
    return ops.attach_paths(orders, segments, "SEGMENT_IDS", "KEY")


def attach_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markings work orders with their polylines; ``unmatched`` marks those that list segments but get none."""
    orders, _ = _markings_orders(spark, base_dir, None)
    unmatched = (F.coalesce(F.size("SEGMENT_IDS"), F.lit(0)) > 0) & (F.coalesce(F.size("paths"), F.lit(0)) == 0)
    return orders.select("KEY", "SEGMENT_IDS", "paths", unmatched.alias("unmatched"))


def markings_layers(spark: SparkSession, base_dir: str, cursor: int | None = None) -> DataFrame:
    """All layers of markings work modified since the cursor; jobs take the polyline of their order."""
    orders, _ = _markings_orders(spark, base_dir, cursor)
    # A job may have changed when its order has not, so it looks among all orders.
    every_order = orders if cursor is None else _markings_orders(spark, base_dir, None)[0]
    jobs = _work(spark, base_dir, "markings_jobs", cursor, "WORK_ORDER_ID", "JOB_TYPE")
    specifications = _work(spark, base_dir, "work_order_specifications", cursor, "WORK_ORDER_ID", "DESCRIPTION", program="MARKINGS")
    return labelled(work_orders=orders, jobs=ops.inherit_paths(jobs, every_order, "WORK_ORDER_ID", "KEY"),
                    specifications=specifications, **_plain_layers(spark, base_dir, cursor, "MARKINGS"))


def signs_layers(spark: SparkSession, base_dir: str, cursor: int | None = None) -> DataFrame:
    """All layers of sign work: specifications at their location, and orders with the points of theirs."""
    details = _work(spark, base_dir, "work_order_specifications", cursor, "LOCATION_ID", "DESCRIPTION", program="SIGNS")
    locations = records(spark, base_dir, "work_records", "sign_locations").select(
        F.col("KEY").alias("LOCATION_ID"), F.col("WORK_ORDER_ID"), F.col("SIGNS_LOCATION_longitude").alias("X"),
        F.col("SIGNS_LOCATION_latitude").alias("Y"))
    placed, points = ops.sign_layers(details.select(F.col("KEY").alias("SPEC_ID"), "LOCATION_ID"), locations)
    specifications = details.join(placed.withColumnRenamed("SPEC_ID", "KEY"), "KEY").withColumn("DESCRIPTION", strip_markup("DESCRIPTION"))
    orders = _work(spark, base_dir, "work_orders", cursor, "WORK_ORDER_STATUS", "INSTRUCTIONS", program="SIGNS") \
        .withColumn("INSTRUCTIONS", strip_markup("INSTRUCTIONS")).join(points.withColumnRenamed("WORK_ORDER_ID", "KEY"), "KEY")
    return labelled(specifications=specifications, work_orders=orders, **_plain_layers(spark, base_dir, cursor, "SIGNS"))


# Copies kept in step ----------------------------------------------------------------------------

def camera_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to write to the traffic database's camera, point and web tables."""
    cameras = records(spark, base_dir, "app_records", "cameras").select(
        F.col("KEY").alias("CAMERA_NUMBER"), F.col("CAMNAME").alias("CAMERA_NAME"), F.col("CAMERA_MFG").alias("MAKE"),
        F.upper("CAMERA_STATUS").alias("STATUS"), F.col("CAMERA_IP").alias("IP_ADDRESS"),
        F.col("DISABLE_IMAGE_PUBLISH").cast("int").alias("SKIP"), F.col("LOCATION_latitude").alias("LATITUDE"),
        F.col("LOCATION_longitude").alias("LONGITUDE"))
    points = records(spark, base_dir, "city_records", "tms_camera_points").select(F.col("KEY").alias("_point"), "LATITUDE", "LONGITUDE")
    stored = records(spark, base_dir, "city_records", "tms_cameras").select(
        F.col("KEY").alias("CAMERA_NUMBER"), F.col("CAMNAME").alias("CAMERA_NAME"), "TECHNOLOGY", F.col("VIDEOIP").alias("IP_ADDRESS"),
        F.col("SKIPDOWNLOAD").alias("SKIP"), F.col("CAMID").alias("CAMERA_ID"), F.concat(F.lit("GEO-"), "CAMID").alias("_point"))
    sync = ops.sync_cameras(cameras, stored.join(points, "_point", "left").drop("_point"))
    return labelled(cameras=sync.cameras, points=sync.geometry, web=sync.web)


SEGMENT_COLUMNS = ["STREET_NAME", "SPEED_LIMIT", "ROAD_CLASS"]


def segment_refresh(spark: SparkSession, base_dir: str, cursor: int = DEFAULT_CURSOR_MS, as_of: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """New values for street segments modified since the cursor, and the segments that the layer lacks."""
    local = records(spark, base_dir, "app_records", "street_segments").select(
        "id", F.col("KEY").alias("SEGMENT_ID"), "MODIFIED_DATE", *SEGMENT_COLUMNS)
    layer = records(spark, base_dir, "city_records", "segment_layer").select(F.col("KEY").alias("SEGMENT_ID"), *SEGMENT_COLUMNS)
    patches, unmatched = ops.refresh_segments(local, layer, cursor, SEGMENT_COLUMNS, as_of)
    return labelled(update=patches, unmatched=unmatched)


def task_order_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Task orders to create or update, read from the finance office's pages."""
    pages = records(spark, base_dir, "landed_messages", "task_order_pages")
    stored = records(spark, base_dir, "app_records", "task_orders").select(
        "id", F.col("KEY").alias("TASK_ORDER"), "DEPT", "NAME", "ACTIVE")
    return ops.sync_task_orders(ops.parse_html_rows(pages, "body", keep=("landed_at", "KEY")), stored)


def catalog_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to change in the catalog of the app's objects and of their fields."""
    objects = records(spark, base_dir, "city_records", "app_objects").select(F.col("KEY").alias("OBJECT_KEY"), "NAME")
    fields = records(spark, base_dir, "city_records", "app_fields").select(
        "OBJECT_KEY", F.col("KEY").alias("FIELD_KEY"), "NAME", "TYPE", "REQUIRED")
    known = records(spark, base_dir, "app_records", "catalog_objects").select(
        F.col("KEY").alias("OBJECT_KEY"), "NAME", F.col("id").alias("record_id"))
    known_fields = records(spark, base_dir, "app_records", "catalog_fields").select(
        F.get("OBJECT", 0)["id"].alias("_object"), F.col("KEY").alias("FIELD_KEY"), "NAME", "TYPE",
        flag_exact("REQUIRED").alias("REQUIRED"), F.col("id").alias("record_id")) \
        .join(known.select(F.col("record_id").alias("_object"), "OBJECT_KEY"), "_object", "left").drop("_object")
    object_actions, field_actions = ops.sync_catalog(objects, fields, known, known_fields)
    return labelled(objects=object_actions, fields=field_actions)


def purchase_request_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clones of the flagged purchase requests and of their items, and the originals whose flag is cleared."""
    number = lambda c: F.regexp_extract(c, r"(\d+)$", 1).try_cast("long").alias("REQUEST_NUMBER")
    requests = records(spark, base_dir, "app_records", "purchase_requests").select(
        number("KEY"), "DESCRIPTION", "REQUESTER", "COPIED_BY", F.col("NEED_TO_COPY").alias("COPY_FLAG"))
    items = records(spark, base_dir, "app_records", "purchase_items").select(
        number("REQUEST_NUMBER"), blank_to_null("DESCRIPTION").alias("DESCRIPTION"), "QUANTITY", "UNIT_PRICE")
    done = ops.copy_purchase_requests(requests, items, F.col("COPIED_BY"))
    return labelled(request=done.requests, item=done.items, cleared=done.cleared)


def study_locations_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.study_locations(records(spark, base_dir, "city_records", "study_locations"))
