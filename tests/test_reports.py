"""Assets, peak hours, speed summaries and nearest signals against SQL or a plain computation."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from roadops.operators.spatial import nearest_geo
from roadops.plans import assets, requests, studies
from tests.oracle import assert_same


@pytest.mark.parametrize("query, sql", [
    (assets.assets_publish, assets.ASSETS_SQL),
])
def test_same_as_sql(spark, mid_dir, query, sql):
    assert assert_same(query(spark, mid_dir), sql, mid_dir) > 0


def test_asset_tables_upsert_or_replace(spark, small_dir):
    full = assets.asset_records(spark, small_dir, replace=True)
    for name, records in full.items():
        portal = assets.portal_table(name, records, replace=True)
        assert "location" in portal.columns and all(c == c.lower() for c in portal.columns)
        recent = assets.asset_records(spark, small_dir)[name]
        assert assets.portal_table(name, recent, portal).count() == portal.count() == records.count()


def speed_figures(bins):
    """The same figures, vehicle group by vehicle group."""
    limits, total = [0, *range(15, 75, 5), 200], sum(bins)

    def below(percent):
        seen = 0
        for i, n in enumerate(bins):
            if 100 * (seen + n) >= percent * total:
                return limits[i] + (limits[i + 1] - limits[i]) * (percent * total / 100 - seen) / n
            seen += n
    if not total:
        return 0, None, None, None, None
    best = max(range(1, 11), key=lambda i: (bins[i] + bins[i + 1], -i))
    return total, below(50), below(85), limits[best], (bins[best] + bins[best + 1]) / total


def test_speed_summary(spark, mid_dir):
    rows = {tuple(r)[1:] for r in studies.study_speed_rows(spark, mid_dir).collect()}
    sums = {}
    for r in rows:
        bins = sums.setdefault((r[1], r[9]), [0] * 13)
        for i, n in enumerate(r[10:]):
            bins[i] += n or 0
    got = {(r[0], r[1]): tuple(r)[2:] for r in studies.study_speed_summary(spark, mid_dir).collect()}
    assert got.keys() == sums.keys() and got
    for key, bins in sums.items():
        assert got[key] == pytest.approx(speed_figures(bins)), key


def metres(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_anywhere_on_the_globe(spark):
    some = random.Random(4)
    anywhere = lambda: (some.uniform(-90, 90), some.uniform(-180, 180))
    town = lambda: (some.uniform(38.6, 39.0), some.uniform(-94.9, -94.5))
    signals = [(k, *p) for k, p in enumerate([*(town() for _ in range(300)), *(anywhere() for _ in range(20)),
                                             (89.9, 10.0), (10.0, 179.999), (20.0, 20.0), (20.0, 20.0)])]
    places = [*(town() for _ in range(60)), *(anywhere() for _ in range(60)), (89.9, -170.0), (10.0, -179.999), (0.0, 0.0), (20.0, 20.0)]
    left = spark.createDataFrame([(i, *p) for i, p in enumerate(places)] + [(900, None, 1.0), (901, 91.0, 1.0)], "n int, lat double, lon double")
    right = spark.createDataFrame(signals + [(-1, None, 2.0), (-2, 0.0, 181.0)], "sid int, la double, lo double")
    got = {r.n: r for r in nearest_geo(left, right, "lat", "lon", "la", "lo", "sid").collect()}
    assert got.keys() == set(range(len(places)))
    for i, p in enumerate(places):
        d, k = min((metres(p, s[1:]), s[0]) for s in signals)
        assert (got[i].sid, got[i].distance_m) == (k, pytest.approx(d, abs=1e-3))


def test_percentiles_of_waits(spark):
    # made-up requests of 1, 2, 3 and 4 hours, one without an answer and one of no type
    hour = 3_600_000
    asked = spark.createDataFrame([(str(i), 0, " Signal ") for i in range(5)] + [("9", 0, None)], "SR_NUMBER string, CREATED_DATE long, REQUEST_TYPE string")
    done = spark.createDataFrame([(str(i), (i + 1) * hour) for i in range(4)] + [("0", 9 * hour), ("4", -hour), (None, 5), ("3", None)],
                                 "SR_NUMBER string, ACTIVITY_DATETIME long")
    got = {r.request_type: (r.requests, r.answered, r.median_hours, r.p90_hours) for r in requests.response_times(asked, done).collect()}
    assert got == {"SIGNAL": (5, 4, 2.5, pytest.approx(3.7)), None: (1, 0, None, None)}
