"""Spatial joins as grid-keyed equi-joins.

A bare spatial predicate in a join condition plans as a nested loop over both sides.
Here every point gets one grid cell and every polygon (or search disc) every cell its
padded bounding box covers, so candidate pairs meet through an ordinary hash or
sort-merge join on the cell; the exact test then runs as native expressions
(``aggregate``/``filter`` over ring edges), never in Python.

Polygons are ``rings``: ``array<array<array<double>>>`` of ``[x, y]`` vertices, the first
ring the shell and the others holes.  Rings may be open or closed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8
# Tolerance of the boundary test, in squared-degree units of the edge cross product.
BOUNDARY_EPS = 1e-12


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _neighbour_cells(x: Column, y: Column, size_x: float, size_y: float) -> Column:
    """The 3 x 3 block of cells around a point, as an array of ``(cx, cy)`` structs."""
    cx, cy = _cell(x, size_x), _cell(y, size_y)
    return F.flatten(F.transform(F.sequence(cx - 1, cx + 1), lambda i: F.transform(
        F.sequence(cy - 1, cy + 1), lambda j: F.struct(i.alias("cx"), j.alias("cy")))))


def within_distance_planar(left: DataFrame, right: DataFrame, lx: str, ly: str, rx: str, ry: str,
                           radius: float, dist_col: str = "distance") -> DataFrame:
    """All pairs of left and right points at most ``radius`` apart in the plane.

    Right points are copied to their 3 x 3 neighbourhood of ``radius``-sized cells and
    left points join on their own cell, so every pair within the radius meets exactly once.
    """
    if radius <= 0:
        raise ValueError("the search radius must be positive")
    r = right.select("*", F.explode(_neighbour_cells(F.col(rx), F.col(ry), radius, radius)).alias("_c")) \
        .select("*", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy")).drop("_c")
    lft = left.select("*", _cell(F.col(lx), radius).alias("_cx"), _cell(F.col(ly), radius).alias("_cy"))
    d = F.sqrt(F.pow(F.col(lx) - F.col(rx), 2) + F.pow(F.col(ly) - F.col(ry), 2))
    return lft.join(r, ["_cx", "_cy"]).where(d <= radius).withColumn(dist_col, d).drop("_cx", "_cy")


def _sphere_cell(lat: Column, lon: Column, size: float) -> list[Column]:
    """The cube of side ``size`` metres that a point on the globe lies in, as three numbers."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.floor(EARTH_RADIUS_M * c / size).cast("long") for c in (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))]


def within_distance_geo(left: DataFrame, right: DataFrame, llat: str, llon: str, rlat: str, rlon: str,
                        radius_m: float, dist_col: str = "distance_m") -> DataFrame:
    """All pairs of left and right points within ``radius_m`` great-circle metres.

    Points meet in cubes around the globe.  A straight line is never longer than the way over
    the surface, so the 27 cubes around a point hold all its neighbours, also at the poles and
    across longitude 180, and no point widens the cubes of another.
    """
    if radius_m <= 0:
        raise ValueError("the search radius must be positive")
    names = ["_cx", "_cy", "_cz"]
    size = radius_m * 1.001  # room for rounding
    near = right
    for name, cell in zip(names, _sphere_cell(F.col(rlat), F.col(rlon), size)):
        near = near.withColumn(name, cell)
    for name in names:
        near = near.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    own = left.select("*", *[c.alias(n) for n, c in zip(names, _sphere_cell(F.col(llat), F.col(llon), size))])
    d = haversine_m(F.col(llat), F.col(llon), F.col(rlat), F.col(rlon))
    return own.join(near, names).withColumn(dist_col, d).where(F.col(dist_col) <= radius_m).drop(*names)


LEVEL_BITS = 3           # cubes are split in eight along each side from one level to the next
FINEST_BITS = 18         # the smallest cubes have sides of some 50 m
SAME_DISTANCE_M = 0.0005


def nearest_geo(left: DataFrame, right: DataFrame, lat: str, lon: str, rlat: str, rlon: str, key: str,
                dist_col: str = "distance_m") -> DataFrame:
    """``left`` with the ``key`` of the nearest right point, however far away, and its distance.

    The least key counts among equally near points.  Rows without valid coordinates drop out.

    Places look for their neighbour from large cubes around the globe to small ones.  Each cube with
    points has one of them as an example; the nearest example bounds the distance, and only cubes
    that reach within it are split further.  So a place meets few cubes at each level, and points
    only in the last one, whether its neighbour is next door or on another continent.
    """
    def valid(df: DataFrame, la: str, lo: str) -> DataFrame:
        return df.where(F.col(la).between(-90, 90) & F.col(lo).between(-180, 180))

    def on_globe(la: str, lo: str) -> Column:
        a, o = F.radians(la), F.radians(lo)
        return F.struct(*[(EARTH_RADIUS_M * c).alias(n) for n, c in
                          zip("xyz", (F.cos(a) * F.cos(o), F.cos(a) * F.sin(o), F.sin(a)))])

    def cube(at: Column, bits: int) -> Column:
        side = 2.001 * EARTH_RADIUS_M / (1 << bits)
        return F.struct(*[F.floor((at[n] + 1.0005 * EARTH_RADIUS_M) / side).alias(n) for n in "xyz"])

    def length(parts: list[Column]) -> Column:
        return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))

    points = valid(right, rlat, rlon).select(F.col(key).alias("_key"), F.col(rlat).alias("_la"), F.col(rlon).alias("_lo"),
                                             on_globe(rlat, rlon).alias("_point"))
    places = valid(left, lat, lon).select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")).distinct()
    near = places.select("_lat", "_lon", on_globe("_lat", "_lon").alias("_at")).withColumn("_cube", cube(F.col("_at"), 0))
    of_place = Window.partitionBy("_lat", "_lon")
    for bits in range(LEVEL_BITS, FINEST_BITS + 1, LEVEL_BITS):
        side = 2.001 * EARTH_RADIUS_M / (1 << bits)
        cubes = points.groupBy(cube(F.col("_point"), bits - LEVEL_BITS).alias("_cube"), cube(F.col("_point"), bits).alias("_part")) \
            .agg(F.min("_point").alias("_example"))
        to_example = length([F.col(f"_example.{n}") - F.col(f"_at.{n}") for n in "xyz"])
        low = [F.col(f"_part.{n}") * side - 1.0005 * EARTH_RADIUS_M for n in "xyz"]
        to_cube = length([F.greatest(F.lit(0.0), v - F.col(f"_at.{n}"), F.col(f"_at.{n}") - v - side) for n, v in zip("xyz", low)])
        near = near.join(cubes, "_cube").select(
            "_lat", "_lon", "_at", F.col("_part").alias("_cube"), to_cube.alias("_from"), F.min(to_example).over(of_place).alias("_within")) \
            .where(F.col("_from") <= F.col("_within") + 0.01).drop("_from", "_within")
    met = near.join(points.withColumn("_cube", cube(F.col("_point"), FINEST_BITS)), "_cube").select(
        "_lat", "_lon", "_key", haversine_m(F.col("_lat"), F.col("_lon"), F.col("_la"), F.col("_lo")).alias("_d"))
    least = met.select("*", F.min("_d").over(of_place).alias("_least")).where(F.col("_d") <= F.col("_least") + SAME_DISTANCE_M)
    best = least.groupBy("_lat", "_lon").agg(F.min(F.struct("_key", "_d")).alias("_best"))
    return left.join(best, (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon"))).select(
        *[left[c] for c in left.columns], F.col("_best._key").alias(key), F.col("_best._d").alias(dist_col))


def _edges(ring: Column) -> Column:
    """Edges of a ring as ``(x1, y1, x2, y2)`` structs, closing the ring if it is open."""
    n = F.size(ring)
    return F.transform(ring, lambda p, i: F.struct(
        p[0].alias("x1"), p[1].alias("y1"),
        F.element_at(ring, F.pmod(i + 1, n) + 1)[0].alias("x2"),
        F.element_at(ring, F.pmod(i + 1, n) + 1)[1].alias("y2")))


def _crossings(ring: Column, px: Column, py: Column) -> Column:
    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (px < x_at)
    return F.size(F.filter(_edges(ring), crosses))


def _on_boundary(ring: Column, px: Column, py: Column) -> Column:
    def touches(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        within_x = (px >= F.least(e["x1"], e["x2"]) - 1e-12) & (px <= F.greatest(e["x1"], e["x2"]) + 1e-12)
        within_y = (py >= F.least(e["y1"], e["y2"]) - 1e-12) & (py <= F.greatest(e["y1"], e["y2"]) + 1e-12)
        return (F.abs(cross) <= BOUNDARY_EPS) & within_x & within_y
    return F.exists(_edges(ring), touches)


def point_in_polygon(rings: Column, px: Column, py: Column) -> Column:
    """Inside the shell or on its boundary, and not strictly inside a hole (even-odd rule)."""
    shell = F.get(rings, 0)
    in_shell = (_crossings(shell, px, py) % 2 == 1) | _on_boundary(shell, px, py)
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    in_hole = F.exists(holes, lambda h: (_crossings(h, px, py) % 2 == 1) & ~_on_boundary(h, px, py))
    return in_shell & ~in_hole


def _bbox(rings: Column) -> dict[str, Column]:
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p[0])
    ys = F.transform(pts, lambda p: p[1])
    return {"minx": F.array_min(xs), "maxx": F.array_max(xs), "miny": F.array_min(ys), "maxy": F.array_max(ys)}


def polygon_cells(polygons: DataFrame, rings_col: str, size: float) -> DataFrame:
    """One row per polygon and grid cell covered by its bounding box."""
    b = _bbox(F.col(rings_col))
    with_box = polygons.select("*", *[v.alias(f"_{k}") for k, v in b.items()])
    cx = F.sequence(_cell(F.col("_minx"), size), _cell(F.col("_maxx"), size))
    cy = F.sequence(_cell(F.col("_miny"), size), _cell(F.col("_maxy"), size))
    cells = F.flatten(F.transform(cx, lambda i: F.transform(cy, lambda j: F.struct(i.alias("cx"), j.alias("cy")))))
    return with_box.select("*", F.explode(cells).alias("_c")) \
        .select("*", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy")).drop("_c")


# Grid cell size, in degrees, of polygon joins.
POLYGON_CELL_DEG = 0.02


def point_in_polygon_join(points: DataFrame, polygons: DataFrame, px: str, py: str, rings_col: str = "rings",
                          cell: float = POLYGON_CELL_DEG) -> DataFrame:
    """Pairs of points and the polygons that contain them (boundary included, holes excluded)."""
    pc = polygon_cells(polygons, rings_col, cell)
    pts = points.select("*", _cell(F.col(px), cell).alias("_cx"), _cell(F.col(py), cell).alias("_cy"))
    j = pts.join(pc, ["_cx", "_cy"])
    in_box = ((F.col(px) >= F.col("_minx")) & (F.col(px) <= F.col("_maxx"))
              & (F.col(py) >= F.col("_miny")) & (F.col(py) <= F.col("_maxy")))
    return j.where(in_box & point_in_polygon(F.col(rings_col), F.col(px), F.col(py))) \
        .drop("_cx", "_cy", "_minx", "_maxx", "_miny", "_maxy")


PIECE_M = 1000.0      # longest piece of an edge that is searched by itself
BEND_M = 0.2          # how far an edge may bend away from a straight piece


def _on_globe(lat: Column, lon: Column) -> Column:
    """A place as metres from the centre of the globe."""
    la, lo = F.radians(lat), F.radians(lon)
    axes = (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))
    return F.struct(*[(EARTH_RADIUS_M * c).alias(n) for n, c in zip("xyz", axes)])


def _square(a: Column, b: Column | None = None) -> Column:
    """The dot product of two vectors, or of one with itself."""
    b = a if b is None else b
    return a["x"] * b["x"] + a["y"] * b["y"] + a["z"] * b["z"]


def _minus(a: Column, b: Column, times: Column | float = 1.0) -> Column:
    return F.struct(*[(a[n] - b[n] * times).alias(n) for n in "xyz"])


def _reaches(piece: Column, at: Column, chord: float) -> Column:
    """Whether a straight piece comes within ``chord`` metres of a place, through the globe."""
    along, to = _minus(piece["b"], piece["a"]), _minus(at, piece["a"])
    length = _square(along)
    share = F.when(length > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), _square(to, along) / length))).otherwise(0.0)
    return _square(_minus(to, along, share)) <= chord * chord


def boundary_cells(polygons: DataFrame, key: str, radius_m: float, rings_col: str = "rings") -> DataFrame:
    """``key``, ``_cell`` and the ``_pieces`` of the polygon's edges that a place in that cell may be near.

    Edges are straight in degrees.  They are cut into pieces short enough to be straight on the globe
    as well, many near a pole and few elsewhere.  Cells are cubes around the globe, so they have the
    same size everywhere, and only those along an edge have a row, however large the polygon is.
    """
    e = F.col("_e")
    edges = polygons.select(key, F.explode(F.flatten(F.transform(rings_col, _edges))).alias("_e"))
    flattest = F.cos(F.radians(F.least(F.abs(e["y1"]), F.abs(e["y2"]), F.when(e["y1"] * e["y2"] <= 0, 0.0))))
    across = F.abs(F.radians(e["x2"] - e["x1"]))
    circle = EARTH_RADIUS_M * flattest  # radius of the widest parallel that the edge meets
    length = F.hypot(EARTH_RADIUS_M * F.radians(e["y2"] - e["y1"]), across * circle)
    count = F.ceil(F.greatest(F.lit(1.0), length / PIECE_M, across * F.sqrt(circle / (8 * BEND_M)))).cast("int")
    cut = edges.select(key, "_e", count.alias("_n"), F.explode(F.sequence(F.lit(0), count - 1)).alias("_i"))

    def end(i: Column) -> Column:
        share = i / F.col("_n")
        return _on_globe(e["y1"] + (e["y2"] - e["y1"]) * share, e["x1"] + (e["x2"] - e["x1"]) * share)

    pieces = cut.select(key, F.struct(end(F.col("_i")).alias("a"), end(F.col("_i") + 1).alias("b")).alias("_piece"))
    size = _boundary_cell_m(radius_m)
    for n in "xyz":
        a, b = F.col(f"_piece.a.{n}"), F.col(f"_piece.b.{n}")
        pieces = pieces.withColumn(f"_{n}", F.explode(F.sequence(
            F.floor((F.least(a, b) - radius_m - 1) / size), F.floor((F.greatest(a, b) + radius_m + 1) / size))))
    return pieces.groupBy(key, F.struct("_x", "_y", "_z").alias("_cell")).agg(F.collect_list("_piece").alias("_pieces"))


def _boundary_cell_m(radius_m: float) -> float:
    return max(PIECE_M, 2 * radius_m)


def near_polygon_join(points: DataFrame, polygons: DataFrame, lat: str, lon: str, radius_m: float, key: str = "feature_id",
                      rings_col: str = "rings", cell: float = POLYGON_CELL_DEG) -> DataFrame:
    """Pairs of points and polygons that contain them or lie within ``radius_m`` great-circle metres of them.

    Containment is decided in degrees, nearness on the globe, so a polygon reaches across longitude
    180 and over the poles.  ``key`` tells the polygons apart.
    """
    if radius_m <= 0:
        raise ValueError("the search radius must be positive")
    inside = point_in_polygon_join(points, polygons, lon, lat, rings_col, cell)
    size, chord = _boundary_cell_m(radius_m), 2 * EARTH_RADIUS_M * math.sin(min(radius_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    places = points.withColumn("_at", _on_globe(F.col(lat), F.col(lon)))
    places = places.withColumn("_cell", F.struct(*[F.floor(F.col(f"_at.{n}") / size).alias(f"_{n}") for n in "xyz"]))
    near = places.join(boundary_cells(polygons, key, radius_m, rings_col), "_cell") \
        .where(F.exists("_pieces", lambda p: _reaches(p, F.col("_at"), chord))).select(*points.columns, key)
    outside = near.join(polygons, key).where(~point_in_polygon(F.col(rings_col), F.col(lon), F.col(lat)))
    return inside.unionByName(outside.select(*inside.columns))


def point_geometry(x: Column, y: Column, as_text: bool = False, srid: int = 4326) -> Column:
    """An ``(x, y)`` point, longitude first, or its SQL text ``SRID=<srid>;POINT(x y)``.

    NULL when either coordinate is missing.
    """
    ok = x.isNotNull() & y.isNotNull()
    if as_text:
        return F.when(ok, F.format_string(f"SRID={srid};POINT(%s %s)", x.cast("string"), y.cast("string")))
    return F.when(ok, F.struct(x.alias("x"), y.alias("y")))


def fallback_layer_join(points: DataFrame, primary: DataFrame, fallback: DataFrame, key: str, px: str, py: str,
                        label: str = "label", order: str = "feature_id", out: str = "label") -> DataFrame:
    """Each point's label from the primary polygons containing it, else from the fallback
    layer, else NULL (first match by ``order``).

    Both layers go through one grid join, tagged with their priority, and one aggregate
    picks the best match per point.
    """
    layers = primary.select(F.lit(0).alias("_prio"), label, order, "rings") \
        .unionByName(fallback.select(F.lit(1).alias("_prio"), label, order, "rings"))
    hits = point_in_polygon_join(points.select(key, px, py), layers, px, py)
    best = hits.groupBy(key).agg(F.min_by(F.col(label), F.struct("_prio", order)).alias("_best"))
    return points.join(best, key, "left").withColumnRenamed("_best", out)


def unique_nearby_join(points: DataFrame, assets: DataFrame, key: str, px: str, py: str, ax: str, ay: str,
                       asset_id: str, radius: float) -> DataFrame:
    """Per point: ``none`` with no asset within ``radius``, ``one`` with the only asset, or
    ``several`` (asset left NULL).  This is not nearest-neighbour matching."""
    pairs = within_distance_planar(points.select(key, px, py), assets.select(asset_id, ax, ay), px, py, ax, ay, radius)
    near = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(asset_id).alias("_a"))
    n = F.coalesce(F.col("_n"), F.lit(0))
    return points.join(near, key, "left").select(
        *points.columns, F.when(n == 0, "none").when(n == 1, "one").otherwise("several").alias("nearby"),
        F.when(n == 1, F.col("_a")).alias(asset_id)).drop("_n", "_a")
