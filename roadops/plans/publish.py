"""Incremental publishing of a record dataset to the open-data portal, a GIS layer or CSV.

A dataset names its key and cursor column; rows come from one or more sources (each
filtered by its own cursor column), may take coordinates from a locations table, and are
upserted, replaced, or (for CSV) exported whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadops.operators.keyed import latest_per_key, upsert_by_key
from roadops.operators.projections import filter_modified_since, union_sources
from roadops.plans.signals import portal_location


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    key: str
    modified: str = "MODIFIED_DATE"
    location_key: str | None = None          # join coordinates from a locations table on this column
    lat: str = "LOCATION_latitude"
    lon: str = "LOCATION_longitude"


def modified_rows(spec: DatasetSpec, sources: Sequence[tuple[DataFrame, str | None]], cursor, replace: bool) -> DataFrame:
    """UNION ALL of the sources, each filtered at or after the cursor on its own column."""
    parts = [filter_modified_since(df, col or spec.modified, cursor, replace) for df, col in sources]
    return union_sources(parts)


def with_locations(rows: DataFrame, locations: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Coordinates copied from the locations table; it is first reduced to one row per key."""
    one = latest_per_key(locations.select(spec.location_key, spec.lat, spec.lon, spec.modified),
                         spec.location_key, [spec.modified]).drop(spec.modified)
    return rows.drop(spec.lat, spec.lon).join(one, spec.location_key, "inner")


def newest_rows(df: DataFrame, order: Column | str, k: int = 1) -> DataFrame:
    """The ``k`` newest rows (a top-k sort, never a full sort to one task)."""
    o = F.col(order) if isinstance(order, str) else order
    return df.orderBy(o.desc()).limit(k)


def has_rows(df: DataFrame) -> bool:
    """A one-row existence probe."""
    return not df.isEmpty()


def publish_dataset(spec: DatasetSpec, sources: Sequence[tuple[DataFrame, str | None]], destination: str,
                    target: DataFrame | None = None, cursor=None, replace: bool = False,
                    locations: DataFrame | None = None) -> DataFrame:
    """The next destination table.

    ``portal`` adds a location value and upserts by key (replace mode: the rows are the
    table); ``gis`` shapes point features and upserts by key; ``csv`` is always a full
    export, whatever the cursor.
    """
    full = destination == "csv"
    rows = modified_rows(spec, sources, None if full else cursor, replace or full)
    if locations is not None and spec.location_key:
        rows = with_locations(rows, locations, spec)
    if destination == "portal":
        rows = rows.withColumn("location", portal_location(spec.lat, spec.lon))
    elif destination == "gis":
        rows = rows.select(
            spec.key, F.struct(*[c for c in rows.columns if c not in (spec.lat, spec.lon)]).alias("attributes"),
            F.when(F.col(spec.lat).isNotNull() & F.col(spec.lon).isNotNull(),
                   F.struct(F.col(spec.lon).alias("x"), F.col(spec.lat).alias("y"))).alias("geometry"))
    elif destination != "csv":
        raise ValueError(f"unknown destination {destination!r}")
    if full or replace or target is None:
        return rows
    return upsert_by_key(target, rows, spec.key)
