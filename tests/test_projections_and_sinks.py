import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadops.operators import projections as pj
from roadops.plans.backup import TABLE_BACKUP_SQL, table_backup
from roadops.sinks import writers
from tests.oracle import assert_same


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(
        [("a", "Yes", 0, ""), ("b", None, 3, "x"), ("c", "no", None, " ")],
        "id string, FLAG string, N int, T string")


def test_select_rename_fold(spark, rows):
    assert pj.select_columns(rows, ["T", "missing", "id"]).columns == ["T", "id"]
    assert pj.rename_columns(rows, {"T": "text", "zz": "q"}).columns == ["id", "FLAG", "N", "text"]
    assert pj.fold_column_case(rows).columns == ["id", "flag", "n", "t"]
    with pytest.raises(ValueError):
        pj.fold_column_case(spark.createDataFrame([(1, 2)], "CamID int, CAMID int"))


def test_filters(spark, rows):
    assert pj.filter_present(rows, "T").count() == 3
    assert pj.filter_present(rows, "T", non_empty=True).count() == 2
    assert pj.filter_present(rows, "N", non_empty=True).count() == 1
    assert [r.id for r in pj.filter_in(rows, {"id": ["a", "c"]}).orderBy("id").collect()] == ["a", "c"]
    rules = [{"field": "FLAG", "operator": "is", "value": "Yes"}, {"field": "T", "operator": "is not blank"}]
    assert sorted(r.id for r in pj.filter_rules(rows, rules, "or").collect()) == ["a", "b", "c"]
    assert pj.filter_rules(rows, rules, "and").count() == 0
    assert pj.filter_modified_since(rows, "N", 3).count() == 1
    assert pj.filter_modified_since(rows, "N", 3, replace=True).count() == 3


def test_defaults_casts_constants_blanks(spark, rows):
    filled = pj.fill_defaults(rows, {"N": 0, "CAPTURE": 1}).orderBy("id").collect()
    assert [r.N for r in filled] == [0, 3, 0] and all(r.CAPTURE == 1 for r in filled)
    cast = pj.cast_columns(rows.withColumn("S", F.lit("12")), {"S": "int", "id": "string", "absent": "double"})
    assert cast.columns == ["S", "id", "absent"] and cast.first().S == 12
    assert [r.T for r in pj.blank_to_null(rows).orderBy("id").collect()] == [None, "x", " "]
    assert pj.with_constants(rows, {"STATUS": "SENT"}).where("STATUS = 'SENT'").count() == 3
    conformed = pj.conform_to_schema(rows, [("id", "string"), ("NEW", "int")])
    assert conformed.columns == ["id", "NEW"] and conformed.where("NEW IS NULL").count() == 3


def test_writable_union_keys_and_maps(spark):
    df = spark.createDataFrame([("r1", [("p1",), ("p2",)], 5)],
                               "id string, PARENT array<struct<id:string>>, TOTAL int")
    out = pj.project_writable(df, [("TOTAL", "equation"), ("PARENT", "connection")])
    assert out.columns == ["id", "PARENT"] and out.first().PARENT == ["p1", "p2"]
    u = pj.union_sources([spark.createDataFrame([(1,)], "a int"), spark.createDataFrame([("x",)], "b string")])
    assert u.columns == ["a", "b"] and u.count() == 2
    k = spark.createDataFrame([("7", None)], "m string, y string").select(pj.concat_key(["m", "y"]).alias("k"))
    assert k.first().k == "7_"
    m = spark.createDataFrame([("Advidia",), ("Other",)], "make string").select(pj.map_values("make", {"Advidia": 16}))
    assert [r[0] for r in m.collect()] == [16, None]
    # made-up field-app and record-app values for the test
    t = spark.createDataFrame([('{"choice_values":["OK","X"]}',), ("plain",),
                               ('<span class="5a0001000000000000000002">A</span>',)], "v string")
    assert [r[0] for r in t.select(pj.first_choice("v")).collect()][:2] == ["OK", "plain"]
    assert t.select(pj.connection_ids("v")).collect()[2][0] == ["5a0001000000000000000002"]


def test_outbox_keys(spark):
    df = spark.createDataFrame([("signals", 10, "abc")], "app string, act long, rid string")
    k = df.select(writers.outbox_key("app", "act", "rid").alias("k"))
    r = k.select("k", writers.record_id_from_key("k").alias("rid"), writers.activity_id_from_key("k").alias("a")).first()
    assert r.k == "signals_-_10_-_abc" and r.rid == "abc" and r.a == 10


def test_table_backup_manifest_and_files(spark, mid_dir):
    root = tempfile.mkdtemp(prefix="backup-")
    manifest = table_backup(spark, mid_dir, target=root, exclude=["permits"])
    names = {r.table_name for r in manifest.collect()}
    assert "permits" not in names and "traffic_signals" in names
    back = spark.read.options(header=True, escape='"').csv(os.path.join(root, "traffic_signals", "snapshot_date=2024-07-01"))
    assert back.where(F.col("MODIFIED_DATE").endswith("+00:00")).count() == back.count() > 0
    assert_same(table_backup(spark, mid_dir, target=tempfile.mkdtemp(prefix="backup-")), TABLE_BACKUP_SQL, mid_dir)
