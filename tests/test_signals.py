import pytest

from roadops.plans import signals
from roadops.sinks.writers import write_json_lines
from tests.oracle import assert_same

CASES = [
    (signals.strict_lookup_query, signals.STRICT_LOOKUP_SQL),
    (signals.signals_publish, signals.SIGNALS_PUBLISH_SQL),
    (signals.signals_json_export, signals.SIGNALS_JSON_EXPORT_SQL),
    (signals.ordered_page, signals.ORDERED_PAGE_SQL),
    (signals.batch_payloads, signals.BATCH_PAYLOADS_SQL),
    (signals.distinct_array_values, signals.DISTINCT_ARRAY_VALUES_SQL),
    (signals.truncate_coordinates, signals.TRUNCATE_COORDINATES_SQL),
    (signals.signal_features, signals.SIGNAL_FEATURES_SQL),
    (signals.secondary_signal_lists, signals.SECONDARY_SIGNAL_LISTS_SQL),
    (signals.fan_out_to_secondaries, signals.FAN_OUT_SQL),
    (signals.detection_status_rollup, signals.DETECTION_STATUS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_signal_queries_match_sql(spark, mid_dir, odd_dir, query, sql):
    assert_same(query(spark, mid_dir), sql, mid_dir)
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_truncation_examples(spark):
    from roadops.functions.text import truncate_coordinate
    df = spark.createDataFrame([(-97.74306123,), (30.267153456,), (None,)], "v double")
    got = [r[0] for r in df.select(truncate_coordinate("v")).collect()]
    assert got == [-97.743061, 30.2671534, None]


def test_batches_are_full_but_last(spark, mid_dir):
    rows = signals.batch_payloads(spark, mid_dir, size=7).orderBy("batch_no").collect()
    assert all(r["rows"] == 7 for r in rows[:-1]) and 1 <= rows[-1]["rows"] <= 7
    ids = [i for r in rows for i in r["ids"]]
    assert ids == sorted(ids)


def test_exports_and_feature_batches(spark, mid_dir):
    import json
    import os
    import tempfile
    from roadops.sources.tables import read_table
    sig = read_table(spark, mid_dir, "traffic_signals")
    root = tempfile.mkdtemp(prefix="exports-")
    signals.write_csv_export(sig, os.path.join(root, "csv"))
    assert spark.read.option("header", True).csv(os.path.join(root, "csv")).count() == sig.count()
    write_json_lines(signals.json_export_rows(sig), os.path.join(root, "json"))
    back = spark.read.json(os.path.join(root, "json"))
    assert back.count() == sig.count() and set(back.columns) == set(signals.JSON_EXPORT_COLUMNS)
    batches = signals.feature_batches(signals.point_features(sig), size=64).collect()
    assert all(b.rows <= 64 for b in batches) and sum(b.rows for b in batches) == sig.count()
    assert all(len(json.loads(b.features)) == b.rows for b in batches)
    portal = signals.publish_signals(sig, signals.signal_portal_rows(sig, replace=True), cursor=signals.DEFAULT_CURSOR_MS)
    assert portal.count() == sig.count()
