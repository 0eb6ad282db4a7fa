"""Payload readers and dataset publishing on small payloads built here (made-up values)."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from roadops.plans.publish import DatasetSpec, has_rows, newest_rows, publish_dataset
from roadops.sources import payloads


def test_app_records_are_labelled_and_flattened(spark):
    page = {"records": [{"id": "r1", "field_1": "A", "field_2": {"unix_timestamp": 1700000000000},
                         "field_3": {"latitude": 30.1, "longitude": -97.2}, "field_4": [{"id": "p1", "identifier": "x"}]}]}
    pages = spark.createDataFrame([(json.dumps(page),)], "body string")
    fields = [("field_1", "NAME", "short_text"), ("field_2", "MODIFIED_DATE", "date_time"),
              ("field_3", "LOCATION", "address"), ("field_4", "PARENT", "connection")]
    r = payloads.scan_app_records(pages, fields).first()
    assert (r.id, r.NAME, r.MODIFIED_DATE, r.LOCATION_latitude, r.LOCATION_longitude, r.PARENT) == \
        ("r1", "A", 1700000000000, 30.1, -97.2, ["p1"])


def test_json_pages_and_features(spark):
    pages = spark.createDataFrame([('[{"a": 1, "b": "x"}, {"a": 2}]',), ("[]",)], "body string")
    assert sorted(tuple(r) for r in payloads.scan_json_pages(pages, "struct<a: int, b: string>").collect()) == \
        [(1, "x"), (2, None)]
    resp = {"features": [{"attributes": {"ID": 1}, "geometry": {"x": 1.5, "y": 2.5}},
                         {"attributes": {"ID": 2}, "geometry": {"paths": [[[0, 0], [1, 1]]]}}, {"attributes": {"ID": 3}}]}
    feats = payloads.scan_features(spark.createDataFrame([(json.dumps(resp),)], "body string"), "struct<ID: int>")
    got = {r.ID: r.geometry for r in feats.collect()}
    assert got[1].x == 1.5 and got[2].paths == [[[0.0, 0.0], [1.0, 1.0]]] and got[3] is None


def test_csv_dir_matches_by_header(spark):
    d = tempfile.mkdtemp(prefix="csvdir-")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("ROW_ID,COUNT\nr1,5\nr2,6\n")
    with open(os.path.join(d, "b.csv"), "w") as f:
        f.write("COUNT,ROW_ID,EXTRA\n7,r3,z\n")
    with open(os.path.join(d, "c.csv"), "w") as f:
        f.write("OTHER\n1\n")
    rows = payloads.scan_csv_dir(spark, d, ["ROW_ID", "COUNT"], "ROW_ID")
    assert sorted((r.ROW_ID, r.COUNT) for r in rows.collect()) == [("r1", "5"), ("r2", "6"), ("r3", "7")]


def test_csv_cells_survive_quotes_commas_and_line_breaks(spark, tmp_path):
    # made-up files; the one in the folder below is not read
    (tmp_path / "a b.csv").write_text('ID,"NOTE, LONG",N\r\n1," x, ""y""\r\nz ",3\r\n\r\n2,,\r\n', newline="")
    (tmp_path / "c.CSV").write_text('\ufeffN, ID ,N\n1,3,2\nbad,4,none\n5\n')
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1" / "d.csv").write_text("ID,N\n9,9\n")
    rows = payloads.scan_csv_dir(spark, str(tmp_path), ["ID", "NOTE, LONG", "N"], "ID", {"N": "int"})
    assert sorted([tuple(r)[1:] for r in rows.collect()], key=str) == [
        ("1", ' x, "y"\nz ', 3), ("2", None, None), ("3", None, 2), ("4", None, None), (None, None, None)]
    assert payloads.scan_csv_dir(spark, str(tmp_path), ["OTHER"], "OTHER").count() == 0


def test_pages_that_are_not_json_are_set_aside(spark, tmp_path):
    # made-up pages
    page = '{"records": [{"id": "%s", "field_1": "k", "field_2": %d, "field_3": [{"id": "b"}, {"id": "a"}]}]}'
    for name, body in {"1": page % ("r", 5), "2": page % ("r2", 7), "3": page[:30], "4": "", "5": '{"error": 1}', "6": '{"records": []}'}.items():
        (tmp_path / name).write_text(body)
    fields = [("field_1", "KEY", "short_text"), ("field_2", "AT", "auto_increment"), ("field_3", "OF", "connection")]
    got = payloads.load_record_pages(spark, str(tmp_path), fields, "KEY", "AT")
    assert [(r.id, r.KEY, r.AT, [x.id for x in r.OF]) for r in got.records.collect()] == [("r2", "k", 7, ["b", "a"])]
    assert sorted(r.file[-1] for r in got.rejects.collect()) == ["3", "5"]


def test_publish_dataset_modes(spark):
    spec = DatasetSpec("signals", "SIGNAL_ID", location_key="LOC")
    a = spark.createDataFrame([(1, "L1", 10), (2, "L2", 20)], "SIGNAL_ID long, LOC string, MODIFIED_DATE long")
    b = spark.createDataFrame([(3, "L1", 30)], "SIGNAL_ID long, LOC string, EDITED long")
    locs = spark.createDataFrame([("L1", 30.0, -97.0, 1), ("L1", 31.0, -98.0, 2), ("L2", None, -97.5, 1)],
                                 "LOC string, LOCATION_latitude double, LOCATION_longitude double, MODIFIED_DATE long")
    target = spark.createDataFrame([(1, "L1", 5, 0.0, 0.0, None), (9, "L9", 1, 0.0, 0.0, None)],
                                   "SIGNAL_ID long, LOC string, MODIFIED_DATE long, LOCATION_latitude double, "
                                   "LOCATION_longitude double, location struct<latitude:double,longitude:double>")
    portal = publish_dataset(spec, [(a, None), (b, "EDITED")], "portal",
                             target.withColumn("EDITED", F.lit(None).cast("long")), cursor=20, locations=locs)
    got = {r.SIGNAL_ID: r.location for r in portal.collect()}
    assert set(got) == {1, 2, 3, 9} and got[3].latitude == 31.0 and got[2] is None
    csv = publish_dataset(spec, [(a, None)], "csv", cursor=999)
    assert csv.count() == 2
    assert newest_rows(a, "MODIFIED_DATE").first().SIGNAL_ID == 2 and has_rows(a) and not has_rows(a.limit(0))


def test_raw_connections_and_upper_case_names(spark):
    from roadops.operators.projections import fold_column_case
    page = {"records": [{"id": "r1", "field_4": [{"id": "p1", "identifier": "Main"}], "field_5": 3.0}]}
    pages = spark.createDataFrame([(json.dumps(page),)], "body string")
    fields = [("field_4", "parent", "connection"), ("field_5", "total", "equation")]
    raw = payloads.scan_app_records(pages, fields, raw_connections=True).first()
    assert raw.parent[0].identifier == "Main" and raw.total == 3.0
    upper = fold_column_case(payloads.scan_app_records(pages, fields), upper=True)
    assert upper.columns == ["id", "PARENT", "TOTAL"]
