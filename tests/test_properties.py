"""Properties over generated small tables: diffs reproduce the new snapshot, upserts are
idempotent, grid joins equal brute force, numbering does not depend on partitioning."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadops.operators import changes, ids, keyed, spatial

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

snapshot = st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.sampled_from(["OK", "BROKEN", "", "ok"])),
                           max_size=12)


def _df(spark, d):
    return spark.createDataFrame(sorted(d.items()), "k int, v string")


@SETTINGS
@given(old=snapshot, new=snapshot)
def test_diff_applied_to_old_gives_new(spark, old, new):
    o, n = _df(spark, old), _df(spark, new)
    diff = changes.detect_changes(o, n, "k", ["v"])
    payload = diff.where(F.col("change_type").isin("new", "change")).drop("change_type") \
        .withColumn("deleted", F.lit(False)) \
        .unionByName(diff.where(F.col("change_type") == "delete").select("k", F.lit(True).alias("deleted")),
                     allowMissingColumns=True)
    assert sorted(tuple(r) for r in keyed.apply_tombstones(o, payload, "k").collect()) == sorted(new.items())
    once = keyed.upsert_by_key(o, n, "k")
    assert sorted(tuple(r) for r in keyed.upsert_by_key(once, n, "k").collect()) == \
        sorted(tuple(r) for r in once.collect())


points = st.lists(st.tuples(st.floats(0, 50, allow_nan=False), st.floats(0, 50, allow_nan=False)), max_size=15)


@SETTINGS
@given(left=points, right=points, radius=st.floats(0.5, 12))
def test_grid_join_equals_brute_force(spark, left, right, radius):
    lf = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(left)], "a int, ax double, ay double")
    rf = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(right)], "b int, bx double, by double")
    got = sorted((r.a, r.b) for r in spatial.within_distance_planar(lf, rf, "ax", "ay", "bx", "by", radius).collect())
    want = sorted((i, j) for i, p in enumerate(left) for j, q in enumerate(right)
                  if math.hypot(p[0] - q[0], p[1] - q[1]) <= radius)
    assert got == want


@SETTINGS
@given(keys=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), min_size=1, max_size=40, unique=True),
       parts=st.integers(1, 7))
def test_numbering_ignores_partitioning(spark, keys, parts):
    df = spark.createDataFrame(keys, "a int, b int").repartition(parts)
    got = sorted((r.a, r.b, r.n) for r in ids.renumber(df, ["a", "b"], "n").collect())
    assert got == [(a, b, i + 1) for i, (a, b) in enumerate(sorted(keys))]


geo_points = st.lists(st.tuples(st.floats(59.99, 60.01, allow_nan=False), st.floats(10.0, 10.03, allow_nan=False)),
                      max_size=15)


@SETTINGS
@given(left=geo_points, right=geo_points, radius=st.floats(20, 900))
def test_geo_grid_join_equals_brute_force_at_high_latitude(spark, left, right, radius):
    lf = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(left)], "a int, alat double, alon double")
    rf = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(right)], "b int, blat double, blon double")
    got = {(r.a, r.b) for r in spatial.within_distance_geo(lf, rf, "alat", "alon", "blat", "blon", radius).collect()}

    def hav(p, q):
        p1, p2 = math.radians(p[0]), math.radians(q[0])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(q[1] - p[1]) / 2) ** 2
        return 2 * spatial.EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))
    want = {(i, j) for i, p in enumerate(left) for j, q in enumerate(right) if hav(p, q) <= radius}
    # pairs within a hair of the radius may fall either way
    assert {x for x in got ^ want if abs(hav(left[x[0]], right[x[1]]) - radius) > 1e-6} == set()


def _inside(ring, x, y):
    c = False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            c = not c
    return c


def _on_edge(ring, x, y):
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if abs((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) <= 1e-12 and \
                min(x1, x2) - 1e-12 <= x <= max(x1, x2) + 1e-12 and min(y1, y2) - 1e-12 <= y <= max(y1, y2) + 1e-12:
            return True
    return False


polygons = st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8), st.integers(2, 6), st.booleans()), min_size=1, max_size=4)
grid_points = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=25)


@SETTINGS
@given(polys=polygons, pts=grid_points)
def test_point_in_polygon_join_equals_brute_force(spark, polys, pts):
    rows = []
    for fid, (x0, y0, size, hole) in enumerate(polys):
        shell = [[float(x0), float(y0)], [float(x0 + size), float(y0)], [float(x0 + size), float(y0 + size)],
                 [float(x0), float(y0 + size)]]
        rings = [shell]
        if hole:
            h = size / 4
            rings.append([[x0 + h, y0 + h], [x0 + 2 * h, y0 + h], [x0 + 2 * h, y0 + 2 * h], [x0 + h, y0 + 2 * h]])
        rows.append((fid, rings))
    pf = spark.createDataFrame(rows, "fid long, rings array<array<array<double>>>")
    points = [(i, x / 2.0, y / 2.0) for i, (x, y) in enumerate(pts)]
    qf = spark.createDataFrame(points, "p int, x double, y double")
    got = sorted((r.p, r.fid) for r in spatial.point_in_polygon_join(qf, pf, "x", "y", cell=1.3).collect())
    want = sorted((i, fid) for i, x, y in points for fid, rings in rows
                  if (_inside(rings[0], x, y) or _on_edge(rings[0], x, y))
                  and not any(_inside(h, x, y) and not _on_edge(h, x, y) for h in rings[1:]))
    assert got == want
