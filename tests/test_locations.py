import math

from roadops.plans import locations
from roadops.sources.tables import read_table
from tests.oracle import assert_same

R = 6371008.8


def _hav(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(a)))


def _edges(ring):
    n = len(ring)
    return [(ring[i][0], ring[i][1], ring[(i + 1) % n][0], ring[(i + 1) % n][1]) for i in range(n)]


def _inside(ring, x, y):
    c = 0
    for x1, y1, x2, y2 in _edges(ring):
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            c += 1
    return c % 2 == 1


def _on_edge(ring, x, y):
    for x1, y1, x2, y2 in _edges(ring):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if abs(cross) <= 1e-12 and min(x1, x2) - 1e-12 <= x <= max(x1, x2) + 1e-12 \
                and min(y1, y2) - 1e-12 <= y <= max(y1, y2) + 1e-12:
            return True
    return False


def _contains(rings, x, y):
    if not (_inside(rings[0], x, y) or _on_edge(rings[0], x, y)):
        return False
    return not any(_inside(h, x, y) and not _on_edge(h, x, y) for h in rings[1:])


def _dist_to_rings(rings, lat, lon):
    k = R * math.pi / 180
    c = math.cos(math.radians(lat))
    best = float("inf")
    for ring in rings:
        for x1, y1, x2, y2 in _edges(ring):
            ax, ay, bx, by = (x1 - lon) * c * k, (y1 - lat) * k, (x2 - lon) * c * k, (y2 - lat) * k
            dx, dy = bx - ax, by - ay
            l2 = dx * dx + dy * dy
            t = 0.0 if l2 == 0 else max(0.0, min(1.0, -(ax * dx + ay * dy) / l2))
            best = min(best, math.hypot(ax + t * dx, ay + t * dy))
    return best


def brute_force(signals, features):
    out = {}
    for s in signals:
        lat, lon = s["LOCATION_latitude"], s["LOCATION_longitude"]
        if lat is None or lon is None:
            continue
        d, j, jf, a, stops = [], [], [], [], []
        for f in features:
            if f["layer"] == "bus_stop":
                if f["x"] is not None and f["y"] is not None and _hav(lat, lon, f["y"], f["x"]) <= 107:
                    stops.append(f["label"])
                continue
            inside = _contains(f["rings"], lon, lat)
            if f["layer"] == "council_district" and (inside or _dist_to_rings(f["rings"], lat, lon) <= 33):
                d.append(f["label"])
            elif inside and f["layer"] == "jurisdiction":
                j.append((f["feature_id"], f["label"]))
            elif inside and f["layer"] == "jurisdiction_fallback":
                jf.append((f["feature_id"], f["label"]))
            elif inside and f["layer"] == "signal_eng_area":
                a.append((f["feature_id"], f["label"]))
        jur = min(j)[1] if j else (min(jf)[1] if jf else None)
        out[s["id"]] = (s["SIGNAL_ID"], sorted(set(d), key=float), jur, min(a)[1] if a else None, sorted(stops), True)
    return out


def test_enrichment_matches_brute_force(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        sig = read_table(spark, d, "traffic_signals")
        feat = read_table(spark, d, "gis_features")
        want = brute_force(sig.collect(), feat.collect())
        got = {r["id"]: (r["SIGNAL_ID"], list(r["COUNCIL_DISTRICT"]), r["JURISDICTION_LABEL"], r["SIGNAL_ENG_AREA"],
                         list(r["BUS_STOPS"]), r["UPDATE_PROCESSED"])
               for r in locations.location_enrichment(spark, d).collect()}
        assert got == want


def test_districts_and_stops_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same(locations.signals_in_districts(spark, d), locations.SIGNALS_IN_DISTRICTS_SQL, d)
        assert_same(locations.signals_near_bus_stops(spark, d), locations.SIGNALS_NEAR_BUS_STOPS_SQL, d)


def test_polygon_edges_holes_and_shared_borders(spark):
    from roadops.operators.spatial import point_in_polygon_join
    square = [[[0.0, 0.0], [2.0, 0.0], [2.0, 2.0], [0.0, 2.0], [0.0, 0.0]],
              [[0.5, 0.5], [1.0, 0.5], [1.0, 1.0], [0.5, 1.0]]]          # open hole ring
    right = [[[2.0, 0.0], [4.0, 0.0], [4.0, 2.0], [2.0, 2.0]]]
    polys = spark.createDataFrame([(1, square), (2, right)], "fid long, rings array<array<array<double>>>")
    pts = spark.createDataFrame([("edge", 2.0, 1.0), ("hole", 0.75, 0.75), ("hole_edge", 1.0, 0.75),
                                 ("corner", 0.0, 0.0), ("out", 5.0, 1.0), ("in", 1.5, 1.5)], "p string, x double, y double")
    got = sorted((r["p"], r["fid"]) for r in point_in_polygon_join(pts, polys, "x", "y", cell=0.7).collect())
    assert got == [("corner", 1), ("edge", 1), ("edge", 2), ("hole_edge", 1), ("in", 1)]


def _distance_to_edge(lat, lon, edge, lo=0.0, hi=1.0):
    """The distance to the nearest of ever more closely spaced places on an edge."""
    x1, y1, x2, y2 = edge
    for _ in range(6):
        d, t = min((_hav(lat, lon, y1 + (y2 - y1) * t, x1 + (x2 - x1) * t), t) for t in [lo + (hi - lo) * i / 400 for i in range(401)])
        lo, hi = max(0.0, t - (hi - lo) / 200), min(1.0, t + (hi - lo) / 200)
    return d


def test_nearness_holds_at_the_poles_and_across_longitude_180(spark):
    from roadops.operators.spatial import near_polygon_join
    # made-up districts: beside longitude 180, around most of the pole, and a wide one with long edges
    squares = {1: (179.0, 10.0, 179.9999, 11.0), 2: (-170.0, 89.99, 100.0, 89.9999), 3: (-60.0, -40.0, 60.0, 50.0)}
    polygons = {k: [[[x1, y1], [x2, y1], [x2, y2], [x1, y2]]] for k, (x1, y1, x2, y2) in squares.items()}
    polygons[4] = [[[0.0, 60.0], [2.0, 61.0], [1.0, 62.0]], [[0.9, 60.9], [1.1, 60.9], [1.1, 61.1], [0.9, 61.1]]]
    places = [(-180.0, 10.5), (-179.99985, 10.5), (-179.99985, 11.0001), (-179.999, 10.5), (140.0, 89.99991), (140.0, 89.99995), (140.0, 89.9995),
              (0.0, 90.0), (139.0, 89.9999), (60.0002, 0.0), (60.001, 0.0), (60.0004, 49.9), (0.0, 50.0002), (10.0, 50.0004), (1.0, 61.0),
              (0.9003, 61.0), (0.902, 61.0), (1.0, 60.4998), (1.0, 60.4997), (1.0, 60.499)]
    wanted = set()
    for i, (lon, lat) in enumerate(places):
        for k, rings in polygons.items():
            edges = [e for ring in rings for e in _edges(ring)]
            near = min(_distance_to_edge(lat, lon, e) for e in edges)
            if _contains(rings, lon, lat) or near <= 33:
                wanted.add((i, k))
    pts = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "p int, lon double, lat double")
    polys = spark.createDataFrame(list(polygons.items()), "feature_id long, rings array<array<array<double>>>")
    got = [(r["p"], r["feature_id"]) for r in near_polygon_join(pts, polys, "lat", "lon", 33.0, cell=5.0).collect()]
    assert len(got) == len(set(got)) and set(got) == wanted
    assert {(0, 1), (1, 1), (7, 2), (9, 3)} <= wanted and (3, 1) not in wanted
