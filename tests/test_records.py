"""Operational jobs over the record tables, compared with plain Python over the same rows."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest

from roadops.functions.text import SIGN_FORMAT_TAGS
from roadops.plans import records as jobs


@pytest.fixture(scope="module")
def of(spark, mid_dir):
    """Rows of a kind, by table."""
    known = {}

    def rows(table, kind):
        if (table, kind) not in known:
            known[table, kind] = jobs.records(spark, mid_dir, table, kind).collect()
        return known[table, kind]
    return rows


def outputs(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.output, []).append(r)
    return out


def number(key):
    return int(re.search(r"\d+$", key)[0])


def test_maintenance_copies(spark, mid_dir, of):
    signals = spark.read.parquet(f"{mid_dir}/traffic_signals.parquet").collect()
    children = {}
    for s in signals:
        if s.PRIMARY_SIGNAL:
            children.setdefault(s.PRIMARY_SIGNAL[0].id, []).append(s.id)
    todo = [(r.KEY, r.SIGNAL[0].id) for r in of("app_records", "maintenance_records")
            if (r.PM_STATUS or "").upper() == "COMPLETED" and not r.COPIED_TO_SECONDARY and r.SIGNAL]
    got = outputs(jobs.maintenance_copy_to_secondaries(spark, mid_dir))
    assert sorted((r.COPIED_FROM_ID, r.SIGNAL_RECORD_ID) for r in got["copy"]) == sorted((k, c) for k, s in todo for c in children.get(s, ()))
    assert sorted(r.PM_ID for r in got["source"]) == sorted(k for k, s in todo if s in children)
    assert {r.id for r in got["secondary"]} == {c for _, s in todo for c in children.get(s, ())}


def test_sign_messages_are_plain(spark, mid_dir, of):
    rows = {r.controller_id: r.message for r in jobs.clean_sign_message(spark, mid_dir).collect()}
    assert rows and not any(tag in m for m in rows.values() if m for tag in ("[np]", "[nl]", *SIGN_FORMAT_TAGS))
    signs = {r.KEY: r.CONTROLLER_ID for r in of("app_records", "message_signs") if r.CONTROLLER_ID in rows}
    assert {r.DMS_ID: r.DMS_MESSAGE for r in jobs.sign_message_publish(spark, mid_dir).collect()} == {k: rows[c] for k, c in signs.items()}


def test_messages_are_sent_once_confirmed(spark, mid_dir, of):
    ready = {r.id for r in of("app_records", "activities") if (r.MESSAGE_STATUS or "").upper() == "READY_TO_SEND"}
    confirmed = {r.record_id for r in of("landed_messages", "message_receipts") if r.http_status and 200 <= r.http_status < 300}
    got = {r.RECORD_ID: r for r in jobs.activity_messages(spark, mid_dir).collect()}
    assert got.keys() == ready
    assert {k for k, r in got.items() if r.status == "SENT"} == ready & confirmed != set()
    assert all(r.xml and r.xml.isascii() for r in got.values())


def test_outbox_order_by_number(spark, mid_dir, of):
    queues = {}
    for r in of("landed_messages", "pending_messages"):
        parts = re.fullmatch(r"(.+)_-_(\d+)_-_(.+)\.xml", r.KEY)
        if parts:
            queues.setdefault(parts[1], []).append((int(parts[2]), r.KEY))
    got = {}
    for r in sorted(jobs.outbox_order(spark, mid_dir).collect(), key=lambda r: r.delivery_no):
        got.setdefault(r.APP, []).append((r.activity_id, r.message_key))
    assert got == {app: sorted(q) for app, q in queues.items()}


def test_markings_layers(spark, mid_dir, of):
    paths = {r.KEY: r.paths or [] for r in of("city_records", "segment_layer")}
    orders = {r.KEY: [p for s in r.SEGMENT_IDS or [] for p in paths.get(s, [])]
              for r in of("work_records", "work_orders") if r.PROGRAM == "MARKINGS"}
    got = outputs(jobs.markings_layers(spark, mid_dir))
    assert {r.KEY: r.paths or [] for r in got["work_orders"]} == orders
    assert {r.KEY: r.paths or [] for r in got["jobs"]} == {r.KEY: orders.get(r.WORK_ORDER_ID, []) for r in of("work_records", "markings_jobs")}
    for layer in ("attachments", "materials", "specifications"):
        want = [r.KEY for r in of("work_records", f"work_order_{layer}") if r.PROGRAM == "MARKINGS"]
        assert sorted(r.KEY for r in got[layer]) == sorted(want) and want
    unmatched = {r.KEY for r in jobs.attach_paths(spark, mid_dir).where("unmatched").collect()}
    assert unmatched == {r.KEY for r in of("work_records", "work_orders") if r.PROGRAM == "MARKINGS" and r.SEGMENT_IDS and not orders[r.KEY]}


def test_signs_layers(spark, mid_dir, of):
    places = {r.KEY: r for r in of("work_records", "sign_locations") if r.SIGNS_LOCATION_longitude and r.SIGNS_LOCATION_latitude}
    specs = {r.KEY: places[r.LOCATION_ID] for r in of("work_records", "work_order_specifications") if r.PROGRAM == "SIGNS" and r.LOCATION_ID in places}
    got = outputs(jobs.signs_layers(spark, mid_dir))
    assert {r.KEY: (r.geometry.x, r.geometry.y) for r in got["specifications"]} == {
        k: (p.SIGNS_LOCATION_longitude, p.SIGNS_LOCATION_latitude) for k, p in specs.items()}
    orders = {r.KEY for r in of("work_records", "work_orders") if r.PROGRAM == "SIGNS"}
    points = {}
    for _, p in sorted(specs.items()):
        if p.WORK_ORDER_ID in orders:
            points.setdefault(p.WORK_ORDER_ID, []).append([p.SIGNS_LOCATION_longitude, p.SIGNS_LOCATION_latitude])
    assert {r.KEY: r.points for r in got["work_orders"]} == points


def test_camera_changes_cascade(spark, mid_dir, of):
    got = outputs(jobs.camera_sync(spark, mid_dir))
    ops_of = {name: Counter((r.op, r.CAMERA_ID) for r in rows) for name, rows in got.items()}
    assert ops_of["cameras"] == ops_of["points"] == ops_of["web"]
    stored = {r.KEY: r for r in of("city_records", "tms_cameras")}
    active = {r.KEY for r in of("app_records", "cameras") if (r.CAMERA_STATUS or "").upper() == "TURNED_ON"
              and r.CAMERA_MFG in ("Advidia", "Axis", "Sarix", "Spectra")}
    by_op = {op: {r.CAMERA_NUMBER for r in got["cameras"] if r.op == op} for op in ("insert", "update", "delete")}
    assert by_op["insert"] == active - stored.keys() and by_op["delete"] == stored.keys() - active
    assert by_op["update"] <= active & stored.keys()
    assert all("null" not in (r.GEOMETRY or "") for r in got["points"])


def test_segments_take_the_layers_values(spark, mid_dir, of):
    text = lambda r: [str(v if v is not None else "").strip() for v in (r.STREET_NAME, r.SPEED_LIMIT, r.ROAD_CLASS)]
    layer = {r.KEY: text(r) for r in of("city_records", "segment_layer")}
    recent = {r.KEY: text(r) for r in of("app_records", "street_segments") if r.MODIFIED_DATE >= jobs.DEFAULT_CURSOR_MS}
    got = outputs(jobs.segment_refresh(spark, mid_dir))
    assert {r.SEGMENT_ID: text(r) for r in got["update"]} == {k: layer[k] for k, v in recent.items() if k in layer and layer[k] != v}
    assert {r.SEGMENT_ID for r in got.get("unmatched", ())} == recent.keys() - layer.keys()
    ids = {r.KEY: r.id for r in of("app_records", "street_segments")}
    assert all(r.id == ids[r.SEGMENT_ID] and r.MODIFIED_DATE == jobs.DEFAULT_AS_OF_MS for r in got["update"])


def test_task_orders_of_the_latest_page(spark, mid_dir, of):
    want = {}
    for page in sorted(of("landed_messages", "task_order_pages"), key=lambda r: (r.landed_at, r.KEY)):
        for row in re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr", page.body):
            cells = [html.unescape(re.sub("<[^>]+>", "", c)).strip() for c in re.findall(r"(?is)<td\b[^>]*>(.*?)</td", row)]
            if len(cells) == 4 and cells[1]:
                want[cells[1]] = (cells[0], cells[2], cells[3].lower() != "no")
    stored = {r.KEY: (r.DEPT, r.NAME, r.ACTIVE) for r in of("app_records", "task_orders")}
    got = {r.TASK_ORDER: (r.action, (r.DEPT, r.NAME, r.ACTIVE)) for r in jobs.task_order_sync(spark, mid_dir).collect()}
    assert got == {k: ("update" if k in stored else "create", v) for k, v in want.items() if stored.get(k) != v} != {}


def test_catalog_actions(spark, mid_dir, of):
    now = {r.KEY: r.NAME for r in of("city_records", "app_objects")}
    known = {r.KEY: r.NAME for r in of("app_records", "catalog_objects")}
    got = outputs(jobs.catalog_sync(spark, mid_dir))
    want = {k: "create" if k not in known else "delete" if k not in now else "update"
            for k in now.keys() | known.keys() if now.get(k) != known.get(k)}
    assert {r.OBJECT_KEY: r.action for r in got.get("objects", ())} == want
    flag = {"Yes": True, "No": False}
    object_of = {r.id: r.KEY for r in of("app_records", "catalog_objects")}
    now_fields = {r.KEY: (r.OBJECT_KEY, r.NAME, r.TYPE, r.REQUIRED) for r in of("city_records", "app_fields") if r.OBJECT_KEY in now}
    known_fields = {r.KEY: (object_of.get(r.OBJECT[0].id) if r.OBJECT else None, r.NAME, r.TYPE, flag.get(r.REQUIRED))
                    for r in of("app_records", "catalog_fields")}
    assert {r.FIELD_KEY: r.action for r in got.get("fields", ())} == {
        k: "create" if k not in known_fields else "delete" if k not in now_fields else "update"
        for k in now_fields.keys() | known_fields.keys() if now_fields.get(k) != known_fields.get(k)}


def test_purchase_requests_and_items_are_cloned(spark, mid_dir, of):
    flagged = {number(r.KEY): r for r in of("app_records", "purchase_requests") if r.NEED_TO_COPY}
    got = outputs(jobs.purchase_request_copy(spark, mid_dir))
    clones = {r.COPIED_FROM: r for r in got["request"]}
    assert clones.keys() == flagged.keys() == {r.REQUEST_NUMBER for r in got["cleared"]}
    assert all(c.REQUESTER == flagged[k].COPIED_BY and not c.COPY_FLAG for k, c in clones.items())
    items = Counter(clones[number(r.REQUEST_NUMBER)].REQUEST_NUMBER for r in of("app_records", "purchase_items")
                    if r.REQUEST_NUMBER and number(r.REQUEST_NUMBER) in flagged)
    assert Counter(r.REQUEST_NUMBER for r in got["item"]) == items


def test_every_study_location_is_published(spark, mid_dir, of):
    got = {r.GLOBALID: r for r in jobs.study_locations_publish(spark, mid_dir).collect()}
    assert got.keys() == {r.GlobalID for r in of("city_records", "study_locations")}
