"""Readers of landed remote payloads: record-app pages, JSON pages, GIS feature queries,
and folders of CSV files whose layouts differ.

Remote responses are landed as files or as a string column (one response per row), so
decoding runs on the executors with ``from_json``; of CSV files the driver sees the header lines.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadops.operators.keyed import latest_per_key
from roadops.sources.tables import files_in

# Record-app field types and how their values arrive in a page.
APP_FIELD_TYPES = {
    "short_text": "string", "paragraph_text": "string", "multiple_choice": "string", "email": "string",
    "number": "double", "auto_increment": "long", "boolean": "boolean",
    "date_time": "struct<unix_timestamp: long>",
    "address": "struct<latitude: double, longitude: double>",
    "connection": "array<struct<id: string, identifier: string>>",
    "equation": "double", "concatenation": "string",
}


def app_record_schema(fields: Sequence[tuple[str, str, str]]) -> str:
    """The page schema for ``(field key, label, type)`` metadata."""
    cols = ", ".join(f"`{key}`: {APP_FIELD_TYPES.get(kind, 'string')}" for key, _, kind in fields)
    return f"struct<records: array<struct<id: string, {cols}>>>"


def scan_app_records(pages: DataFrame, fields: Sequence[tuple[str, str, str]], body: str = "body",
                     raw_connections: bool = False) -> DataFrame:
    """One row per record of the landed pages, with columns named by label.

    Dates become epoch ms, addresses flatten to ``<label>_latitude``/``_longitude``, and
    connections become id lists unless ``raw_connections`` keeps the structs.
    """
    recs = pages.select(F.explode(F.from_json(F.col(body), app_record_schema(fields))["records"]).alias("r"))
    out = [F.col("r.id").alias("id")]
    for key, label, kind in fields:
        v = F.col(f"r.`{key}`")
        if kind == "date_time":
            out.append(v["unix_timestamp"].alias(label))
        elif kind == "address":
            out += [v["latitude"].alias(f"{label}_latitude"), v["longitude"].alias(f"{label}_longitude")]
        elif kind == "connection" and not raw_connections:
            out.append(F.transform(v, lambda c: c["id"]).alias(label))
        else:
            out.append(v.alias(label))
    return recs.select(*out)


class RecordLoad(NamedTuple):
    records: DataFrame    # each record in its newest version
    rejects: DataFrame    # pages that are no valid answer


def load_record_pages(spark: SparkSession, folder: str, fields: Sequence[tuple[str, str, str]], key: str,
                      newest: str) -> RecordLoad:
    """Records of the answer pages landed as JSON files below ``folder``.

    Of the versions of a record, by its ``key`` label, the one with the greatest ``newest`` label counts,
    whatever page it is on.  Connections keep their order as structs with an ``id``.  An empty file is no page.
    """
    pages = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select(
        F.col("path").alias("file"), F.col("content").cast("string").alias("body"))
    valid = F.try_parse_json("body").isNotNull() & F.from_json("body", "records array<string>")["records"].isNotNull()
    rows = scan_app_records(pages.where(valid), fields, raw_connections=True)
    links = {label for _, label, kind in fields if kind == "connection"}
    rows = rows.select(*[F.transform(c, lambda x: F.struct(x["id"].alias("id"))).alias(c) if c in links else F.col(c) for c in rows.columns])
    return RecordLoad(latest_per_key(rows, key, [newest, "id"]).select(*rows.columns), pages.where(~valid).select("file"))


def scan_json_pages(pages: DataFrame, schema: str | T.StructType, body: str = "body") -> DataFrame:
    """Rows of pages that each hold a JSON array of flat objects."""
    element = schema if isinstance(schema, str) else schema.simpleString()
    return pages.select(F.inline(F.from_json(F.col(body), f"array<{element}>")))


FEATURE_GEOMETRY = "struct<x: double, y: double, points: array<array<double>>, paths: array<array<array<double>>>>"


def scan_features(responses: DataFrame, attributes: str, body: str = "body") -> DataFrame:
    """GIS query responses as attribute columns plus ``geometry`` (point, points or paths,
    NULL when missing)."""
    schema = f"struct<features: array<struct<attributes: {attributes}, geometry: {FEATURE_GEOMETRY}>>>"
    feats = responses.select(F.explode(F.from_json(F.col(body), schema)["features"]).alias("f"))
    return feats.select("f.attributes.*", F.col("f.geometry").alias("geometry"))


def scan_csv_dir(spark: SparkSession, folder: str, columns: Sequence[str], key: str,
                 types: Mapping[str, str] | None = None) -> DataFrame:
    """Rows of every CSV file directly in ``folder``, matched to ``columns`` by header name, with their ``file``.

    Files may differ in layout.  Those with the same header are read together by Spark's CSV reader,
    so quoted commas, quotes and line breaks survive (as LF if the file's lines end in CR LF); files
    without the ``key`` column contribute nothing.  Columns that a file lacks are NULL, and so are
    empty cells.  Of a repeated header name the last column counts.  ``types`` names the columns that aren't text; a cell that doesn't fit is NULL.
    """
    kinds = {c: (types or {}).get(c, "string") for c in columns}
    out = spark.createDataFrame([], ", ".join(["file string", *(f"`{c}` {kinds[c]}" for c in columns)]))
    files = [f for f in files_in(spark, folder) if f.lower().endswith(".csv")]
    if not files:
        return out
    lines = spark.read.text(files).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("place")) \
        .where(F.col("_metadata.file_block_start") == 0)
    # One row for each file, as in the list of files that the driver keeps anyway.
    layouts: dict[str, list[str]] = {}
    for r in lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect():
        layouts.setdefault(r["header"].lstrip("\ufeff"), []).append(unquote(r["file"]))

    for header, files in sorted(layouts.items()):
        at = {name.strip(): i for i, name in enumerate(next(csv.reader([header])))}
        if key not in at:
            continue
        cells = spark.read.csv(files, ", ".join(f"_c{i} string" for i in range(max(at.values()) + 1)), header=True, multiLine=True,
                               quote='"', escape='"', enforceSchema=True)
        out = out.unionByName(cells.select(F.col("_metadata.file_path").alias("file"), *[
            (F.nullif(F.col(f"_c{at[c]}"), F.lit("")) if c in at else F.lit(None).cast("string")).try_cast(kinds[c]).alias(c)
            for c in columns]))
    return out


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8) -> DataFrame:
    """A SQL table or ``(query) alias`` read in parallel slices of a numeric column."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties)
