"""Smaller operators on rows built here (values are made up for the tests)."""

import os
import tempfile

from pyspark.sql import functions as F

from roadops.operators import calendar, joins, projections, spatial


def test_lookups_and_matches(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, v string")
    dim = spark.createDataFrame([(1, "x", 1), (1, "y", 2), (2, "z", 1)], "k long, f string, t int")
    assert sorted(r.k for r in joins.semi_join(rows, dim, "k").collect()) == [1, 2]
    assert [r.k for r in joins.anti_join(rows, dim, "k").collect()] == [3]
    multi = joins.left_lookup(rows, dim, "k", ["f"])
    assert multi.count() == 4
    last = {r.k: r.f for r in joins.left_lookup(rows, dim, "k", ["f"], last_wins_by="t").collect()}
    assert last == {1: "y", 2: "z", 3: None}
    text = joins.left_lookup(rows.withColumn("k", F.col("k").cast("string")), dim, "k", ["f"], as_text=True,
                             last_wins_by="t")
    assert {r.k: r.f for r in text.collect()} == {"1": "y", "2": "z", "3": None}
    pairs = spark.createDataFrame([("p", " 3 ", 2), ("p", "1", 1), ("q", "9", 5)], "key string, label string, fid int")
    first = {r.key: r.matches for r in joins.merge_matches(pairs, "key", "label", "use_first", "fid").collect()}
    assert first == {"p": "1", "q": "9"}
    joined = {r.key: r.matches for r in joins.merge_matches(pairs, "key", "label", "merge_all", sep=", ").collect()}
    assert joined == {"p": "1, 3", "q": "9"}


def test_child_records_and_geometry(spark):
    parents = spark.createDataFrame([("o1", [("f1", "Name"), ("f2", "Type")])],
                                    "obj string, fields array<struct<key:string,label:string>>")
    kids = projections.explode_child_records(parents, "obj", "fields").collect()
    assert [(k.obj, k.key, k.label) for k in kids] == [("o1", "f1", "Name"), ("o1", "f2", "Type")]
    pts = spark.createDataFrame([(-97.5, 30.25), (None, 30.0)], "x double, y double")
    got = pts.select(spatial.point_geometry(F.col("x"), F.col("y"), as_text=True).alias("g")).collect()
    assert [r.g for r in got] == ["SRID=4326;POINT(-97.5 30.25)", None]


def test_business_calendar_counts(spark):
    cal = calendar.business_calendar(spark, "2024-06-28", "2024-07-08").orderBy("cal_date").collect()
    business = [str(r.cal_date) for r in cal if r.is_business]
    assert business == ["2024-06-28", "2024-07-01", "2024-07-02", "2024-07-03", "2024-07-05", "2024-07-08"]
    assert cal[-1].cum == 6


def test_fallback_layer_prefers_primary(spark):
    sq = [[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0]]]
    big = [[[-5.0, -5.0], [5.0, -5.0], [5.0, 5.0], [-5.0, 5.0]]]
    primary = spark.createDataFrame([(2, "CITY", sq), (1, "CITY-1", sq)], "feature_id long, label string, rings array<array<array<double>>>")
    fallback = spark.createDataFrame([(9, "COUNTY", big)], "feature_id long, label string, rings array<array<array<double>>>")
    pts = spark.createDataFrame([("a", 1.0, 1.0), ("b", 4.0, 4.0), ("c", 9.0, 9.0)], "id string, x double, y double")
    got = {r.id: r.label for r in spatial.fallback_layer_join(pts, primary, fallback, "id", "x", "y").collect()}
    assert got == {"a": "CITY-1", "b": "COUNTY", "c": None}


def test_strip_geocoding(spark):
    df = spark.createDataFrame([((30.1, -97.2, "1 Main St"),)],
                               "location struct<latitude:double,longitude:double,human_address:string>")
    out = projections.strip_geocoding(df, "location")
    assert out.schema["location"].dataType.fieldNames() == ["latitude", "longitude"]
    assert tuple(out.first().location) == (30.1, -97.2)
