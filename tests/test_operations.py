"""Operational jobs on small rows built here (all values are made up for the tests)."""

from pyspark.sql import functions as F

from roadops.plans import operations as ops


def test_attach_paths_in_list_order_and_reports_missing(spark):
    orders = spark.createDataFrame([("w1", ["s2", "s1"]), ("w2", ["zz"]), ("w3", [])], "id string, SEGMENT_IDS array<string>")
    segs = spark.createDataFrame([("s1", [[[1.0, 1.0], [2.0, 2.0]]]), ("s2", [[[5.0, 5.0], [6.0, 6.0]]])],
                                 "SEGMENT_ID string, paths array<array<array<double>>>")
    out, missing = ops.attach_paths(orders, segs, "SEGMENT_IDS")
    got = {r.id: r.paths for r in out.collect()}
    assert got["w1"] == [[[5.0, 5.0], [6.0, 6.0]], [[1.0, 1.0], [2.0, 2.0]]]
    assert [r.id for r in missing.collect()] == ["w2"]


def test_collect_points_keeps_duplicates_and_skips_zero(spark):
    specs = spark.createDataFrame([("a", 2, 1.0, 1.0), ("a", 1, 3.0, 3.0), ("a", 3, 0.0, 5.0), ("a", 4, 3.0, 3.0)],
                                  "wo string, n int, x double, y double")
    assert ops.collect_points(specs, "wo", "n", "x", "y").first().points == [[3.0, 3.0], [1.0, 1.0], [3.0, 3.0]]


def test_html_rows_need_four_cells(spark):
    page = spark.createDataFrame([("<table><TR><TD> D1&nbsp;</TD><td> A1 </td><td>x &amp; <b>y&#241;</b></td><td>No</td></TR>"
                                   "<tr><td>bad</td><td>row</td></tr><tr><td>D2</td><td> </td><td>s</td><td>yes</td></tr></table>",)],
                                 "html string")
    rows = ops.parse_html_rows(page).orderBy("row_no").collect()
    assert [(r.c1, r.c2, r.c3, r.c4) for r in rows] == [("D1", "A1", "x & yñ", "No"), ("D2", "", "s", "yes")]
    existing = spark.createDataFrame([("r9", "A1", "D1", "x", False), ("r8", "B2", "D1", "q", True)],
                                     "id string, TASK_ORDER string, DEPT string, NAME string, ACTIVE boolean")
    actions = ops.sync_task_orders(ops.parse_html_rows(page), existing).collect()
    assert [(a.TASK_ORDER, a.action, a.record_id) for a in actions] == [("A1", "update", "r9")]


def test_camera_sync_allocates_ids_and_cascades(spark):
    cams = spark.createDataFrame([
        (1, "one", "Advidia", "TURNED_ON", "10.0.0.1", 0, 30.0, -97.0),
        (2, "two", "Axis", "TURNED_ON", "10.0.0.2", 0, 30.1, -97.1),
        (4, "four", "Other", "TURNED_ON", "10.0.0.4", 0, 30.1, -97.1)],
        "CAMERA_NUMBER long, CAMERA_NAME string, MAKE string, STATUS string, IP_ADDRESS string, SKIP int, "
        "LATITUDE double, LONGITUDE double")
    target = spark.createDataFrame([(1, "one", 16, "10.0.0.1", 0, 30.0, -97.0, 7), (3, "gone", None, "x", 0, 1.0, 1.0, 9)],
                                   "CAMERA_NUMBER long, CAMERA_NAME string, TECHNOLOGY int, IP_ADDRESS string, SKIP int, "
                                   "LATITUDE double, LONGITUDE double, CAMERA_ID long")
    sync = ops.sync_cameras(cams, target)
    got = {r.CAMERA_NUMBER: (r.op, r.CAMERA_ID) for r in sync.cameras.collect()}
    assert got == {2: ("insert", 10), 3: ("delete", 9)}
    assert {r.WEB_URL for r in sync.web.collect()} == {"http://10.0.0.2", "http://x"}
    counts = {r.change_type: r.rows for r in sync.counts.collect()}
    assert counts["new"] == 1 and counts["delete"] == 1 and counts["total"] == 2


def test_purchase_copy_points_items_at_clone(spark):
    req = spark.createDataFrame([(5, "ann", True), (6, "bob", False)], "REQUEST_NUMBER long, REQUESTER string, COPY_FLAG boolean")
    items = spark.createDataFrame([(1, 5), (2, 5), (3, 6)], "item long, REQUEST_NUMBER long")
    out = ops.copy_purchase_requests(req, items, F.lit("cy"))
    r = out.requests.first()
    assert (r.REQUEST_NUMBER, r.REQUESTER, r.COPY_FLAG, r.COPIED_FROM) == (7, "cy", False, 5)
    assert sorted((i.item, i.REQUEST_NUMBER) for i in out.items.collect()) == [(1, 7), (2, 7)]
    assert [c.REQUEST_NUMBER for c in out.cleared.collect()] == [5]


def test_messages_escape_every_slot(spark):
    acts = spark.createDataFrame([("signals", 10, "r1", "", "SR<1>", "OPEN", "Visit", "café & co", 0)],
                                 "APP string, ACTIVITY_ID long, RECORD_ID string, EMI_ID string, SR_NUMBER string, STATUS string, "
                                 "ACTIVITY_NAME string, ACTIVITY_DETAILS string, ACTIVITY_DATE long")
    m = ops.render_messages(acts, 1).first()
    assert "<sr_number>SR&lt;1&gt;</sr_number>" in m.xml and "<details>Visit - caf &amp; co</details>" in m.xml
    assert m.message_key == "signals_-_10_-_r1"


def test_patches_and_versions(spark, mid_dir):
    import tempfile
    from roadops.operators.keyed import apply_patches
    from roadops.plans.signals import detection_rollup
    from roadops.sinks.writers import write_new_version
    from roadops.sources.tables import read_table
    sig = read_table(spark, mid_dir, "traffic_signals")
    det = read_table(spark, mid_dir, "signal_detectors")
    changes = detection_rollup(sig, det)
    patched = apply_patches(sig.select("id", "SIGNAL_ID", "SIGNAL_STATUS", "DETECTION_STATUS", "DETECTION_STATUS_DATE"),
                            changes, "id", ["DETECTION_STATUS", "DETECTION_STATUS_DATE"])
    assert patched.count() == sig.count()
    # after the patch, the roll-up has nothing left to change
    again = detection_rollup(patched.join(sig.select("id", "SIGNAL_STATUS"), ["id", "SIGNAL_STATUS"]), det)
    assert again.count() == 0
    root = tempfile.mkdtemp(prefix="versions-")
    p1 = write_new_version(patched, root, 1)
    assert spark.read.parquet(p1).count() == sig.count()


def test_sign_layers_drop_rows_without_geometry(spark):
    specs = spark.createDataFrame([("s1", "L1"), ("s2", "L2"), ("s3", "L3"), ("s4", "L9")], "SPEC_ID string, LOCATION_ID string")
    locs = spark.createDataFrame([("L1", "W1", 1.0, 2.0), ("L2", "W1", 0.0, 2.0), ("L3", "W2", None, None)],
                                 "LOCATION_ID string, WORK_ORDER_ID string, X double, Y double")
    features, orders = ops.sign_layers(specs, locs)
    assert [r.SPEC_ID for r in features.collect()] == ["s1"]
    assert [(r.WORK_ORDER_ID, r.points) for r in orders.collect()] == [("W1", [[1.0, 2.0]])]


def test_field_maintenance_splits_inserts_and_updates(spark):
    field = spark.createDataFrame([("f1", 1, "ann", 10), ("f1", 1, "ann", 20), ("f2", 2, "bob", 5), ("f3", 9, "ann", 7)],
                                  "fulcrum_id string, SIGNAL_ID long, technician string, updated_at long")
    signals = spark.createDataFrame([("s1", 1), ("s2", 2)], "id string, SIGNAL_ID long")
    techs = spark.createDataFrame([("t1", "ann"), ("t2", "bob")], "id string, name string")
    existing = spark.createDataFrame([("r1", "f1")], "id string, fulcrum_id string")
    out = ops.sync_field_maintenance(field, signals, techs, existing, cursor=6, as_of_ms=0)
    assert [(r.fulcrum_id, r.updated_at, r.record_id) for r in out.updates.collect()] == [("f1", 20, "r1")]
    assert out.inserts.count() == 0            # f2 is older than the cursor
    assert [r.fulcrum_id for r in out.rejects.collect()] == ["f3"]
    assert [(r.id, r.MODIFIED_DATE) for r in out.signals.collect()] == [("s1", 600000)]


def test_attach_a_path_by_one_key(spark):
    segs = spark.createDataFrame([("s1", [[[1.0, 2.0], [3.0, 4.0]]])], "SEGMENT_ID string, paths array<array<array<double>>>")
    orders = spark.createDataFrame([("a", "s1"), ("b", "s9"), ("c", None), ("d", "")], "id string, SEGMENT string")
    out, missing = ops.attach_paths(orders, segs, "SEGMENT")
    assert {r.id: r.paths for r in out.collect() if r.paths} == {"a": [[[1.0, 2.0], [3.0, 4.0]]]}
    assert [r.id for r in missing.collect()] == ["b"]


def test_catalog_objects_and_all_their_fields_are_reconciled(spark):
    objects = spark.createDataFrame([("o1", "Signals"), ("o2", "Cameras"), ("o3", "New")], "OBJECT_KEY string, NAME string")
    fields = spark.createDataFrame([("o1", "a", "A", "int"), ("o2", "b", "B", "text"), ("o3", "c", "C", "int"), ("o2", "d", "D", "int"), ("o2", "e", "E", "int")],
                                   "OBJECT_KEY string, FIELD_KEY string, NAME string, TYPE string")
    cat_objects = spark.createDataFrame([("o1", "signals", "r1"), ("o2", "Cameras", "r2"), ("o4", "Gone", "r4")],
                                        "OBJECT_KEY string, NAME string, record_id string")
    cat_fields = spark.createDataFrame([("o1", "a", "A", "text", "f1"), ("o2", "b", "B", "int", "f2"), ("o1", "d", "D", "int", "f3"),
                                        ("o2", "e", "E", "int", "f4"), ("o4", "g", "G", "int", "f5"), ("o2", "h", "H", "int", "f6")],
                                       "OBJECT_KEY string, FIELD_KEY string, NAME string, TYPE string, record_id string")
    obj_actions, field_actions = ops.sync_catalog(objects, fields, cat_objects, cat_fields)
    ids = {r.OBJECT_KEY: (r.action, r.record_id) for r in obj_actions.collect()}
    new_id = ids["o3"][1]
    assert ids == {"o1": ("update", "r1"), "o3": ("create", new_id), "o4": ("delete", "r4")} and len(new_id) == 24
    got = sorted((r.FIELD_KEY, r.action, r.record_id, r.OBJECT_RECORD_ID) for r in field_actions.collect())
    # b has another type though its object is as it was, d moved, and g went with its object
    assert got == [("a", "update", "f1", "r1"), ("b", "update", "f2", "r2"), ("c", "create", None, new_id), ("d", "update", "f3", "r2"),
                   ("g", "delete", "f5", "r4"), ("h", "delete", "f6", "r2")]


def test_sign_messages_and_study_locations(spark):
    import datetime as dt
    signs = spark.createDataFrame([("r1", "d1", 7), ("r2", "d2", 8)], "id string, DMS_ID string, KITS_ID long")
    msgs = spark.createDataFrame([(7, "[pt40o0]ROAD[np]CLOSED[nl]AHEAD[fo13]", dt.datetime(2024, 6, 1, 12, 0))],
                                 "KITS_ID long, MESSAGE string, MESSAGE_TIME timestamp_ntz")
    r = ops.sign_messages(signs, msgs).collect()
    assert [(x.id, x.DMS_MESSAGE, x.MESSAGE_TIME) for x in r] == [("r1", "ROAD\nCLOSED AHEAD", 1717243200000)]
    feats = spark.createDataFrame([("g", "d", "s", None, "", "c", " ", 1717200000000, -97.123456789, 30.1)],
                                  "GlobalID string, Data_File string, Site_Code string, Comment_Field1 string, Comment_Field2 string, "
                                  "Comment_Field3 string, Comment_Field4 string, Start_Date long, x double, y double")
    loc = ops.study_locations(feats).first()
    # Midnight by the clock on the wall is five in the morning by UTC.
    assert (loc.GLOBALID, loc.START_DATE) == ("g", "2024-06-01T05:00:00+00:00")
    assert (loc.LONGITUDE, loc.LATITUDE) == (-97.123456, 30.1)
