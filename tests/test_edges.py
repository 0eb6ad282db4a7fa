"""Rows at the edges: far dates, poles, deep pages, and files that must read back unchanged."""

import os
import tempfile

from pyspark.sql import functions as F

from roadops.functions.text import truncate_coordinate
from roadops.operators.calendar import business_days_elapsed
from roadops.operators.spatial import within_distance_geo
from roadops.plans import signals, studies
from roadops.sinks.writers import write_csv, write_json_lines

# Made up for the test: what free text may hold.
TEXTS = [(1, "  a  "), (2, 'say "hi", now'), (3, "two\nlines"), (4, None), (5, ""), (6, "back\\slash"), (7, "é,漢")]


def test_a_far_date_has_its_days(spark):
    rows = spark.sql("SELECT 1 AS id, timestamp_ntz'2024-06-03 09:00:00' AS s, timestamp_ntz'2024-06-04 09:00:00' AS e "
                     "UNION ALL SELECT 2, timestamp_ntz'2024-06-03 09:00:00', timestamp_ntz'9999-06-04 09:00:00'")
    got = {r["id"]: r["days"] for r in business_days_elapsed(rows, "s", "e").collect()}
    assert got[1] == 1 and got[2] > 1_900_000


def test_neighbours_at_the_pole_and_across_longitude_180(spark):
    a = spark.createDataFrame([(1, 89.9999, 0.0), (2, 10.0, 179.9999), (3, -90.0, 12.0), (4, 30.0, -97.0)], "i int, la double, lo double")
    b = spark.createDataFrame([(1, 89.9999, 180.0), (2, 10.0, -179.9999), (3, -90.0, -100.0), (4, 30.0005, -97.0), (5, 30.1, -97.0)],
                              "j int, lb double, lp double")
    got = within_distance_geo(a, b, "la", "lo", "lb", "lp", 107.0).collect()
    assert sorted((r["i"], r["j"]) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_pages_at_any_offset(spark):
    rows = spark.range(5000).select(F.col("id").alias("SIGNAL_ID"), F.col("id").cast("string").alias("id"), (-F.col("id") % 7).alias("MODIFIED_DATE"))
    want = sorted(((-i % 7 if i % 7 == 0 else -(i % 7)), i) for i in range(5000))
    for offset in (0, 30, 4990, 6000):
        got = sorted(tuple(r) for r in signals.page_of(rows, offset, 30).collect())
        assert [(p, s) for p, s, *_ in got] == [(offset + k + 1, s) for k, (_, s) in enumerate(want[offset:offset + 30])]


def test_small_coordinates_are_cut_as_decimals(spark):
    rows = spark.createDataFrame([(0.00012345678,), (-0.00098765432,), (-97.74306123,), (30.267153456,), (None,)], "v double")
    assert [r[0] for r in rows.select(truncate_coordinate("v")).collect()] == [0.00012345, -0.0009876, -97.743061, 30.2671534, None]


def test_exports_read_back_unchanged(spark):
    rows, root = spark.createDataFrame(TEXTS, "id int, text string"), tempfile.mkdtemp(prefix="exports-")
    write_csv(rows, os.path.join(root, "csv"))
    back = spark.read.options(header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False) \
        .schema("id int, text string").csv(os.path.join(root, "csv"))
    assert sorted((r["id"], r["text"] or "") for r in back.collect()) == [(i, t or "") for i, t in TEXTS]
    write_json_lines(rows, os.path.join(root, "json"))
    assert sorted((r["id"], r["text"]) for r in spark.read.json(os.path.join(root, "json")).collect()) == TEXTS
    assert spark.read.text(os.path.join(root, "json")).where("value LIKE '%\"text\":null%'").count() == 1


def speed_file(sections):
    head = "Data File,'A'\nSite Code,'B'\n"
    bins = ",".join(f"b{i}" for i in range(13))
    return head + "".join(f"Channel,'{n}'\nDate,Time,Total,{bins}\n" + "".join(f"{d},{t},5,{','.join('1' * 13)}\n" for d, t in rows)
                          for n, rows in sections)


def test_study_files_keep_instants_sections_and_paths(spark):
    early = [("11/3/2024", "1:30 AM")]
    files = spark.createDataFrame([("/in/a/xSPD.CSV", speed_file([("NB", early), ("SB", early), ("NB", [])])),
                                   ("/in/b/xSPD.CSV", speed_file([("NB", early)])), ("/in/b/VOL.CSV_SPD.CSV", speed_file([("EB", early)]))],
                                  "path string, content string").withColumn("modified_at", F.current_timestamp())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        parsed = studies.parse_speed(files).rows
        got = parsed.select("path", "SPEED_CHANNEL", F.unix_seconds("DATETIME")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(tuple(r) for r in got) == [("/in/a/xSPD.CSV", "SB", 1730615400), ("/in/b/VOL.CSV_SPD.CSV", "EB", 1730615400),
                                             ("/in/b/xSPD.CSV", "NB", 1730615400)]
    out = os.path.join(tempfile.mkdtemp(prefix="studies-"), "out")
    studies.write_per_input_file(parsed, ("_ord", "_pos"), studies.SPEED_COLUMNS, out)
    assert spark.read.option("header", True).csv(out).select("source_file").distinct().count() == 3
