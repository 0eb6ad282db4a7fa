"""Traffic-study counter files: discovery, header parsing, sections and keyed rows.

A landed file is one row (``path``, ``content``).  Everything up to the data rows is
computed with array expressions on that row (lines, preamble, header position and
column positions), so a file is parsed where it was read.  Speed and class files carry
one section per channel; sections are found with a window over each file's lines.

Row ids chain over a file: the id of row ``n`` is the SHA-1 of the keys of rows
``1..n``.  That running digest is inherently sequential, so it is the one step done in
pandas, per file, with an incremental hash (linear in the file, unlike a window that
re-concatenates every prefix).
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadops.functions import times

VOLUME_CHANNELS = ("NB", "EB", "WB", "SB", "THRUS", "LTS")
# Section channels of speed and class files, in the order their rows are stacked.
SECTION_STACK = ("SB", "WB", "EB", "NB")
SPEED_BINS = ("SPEED_0_14", "SPEED_15_19", "SPEED_20_24", "SPEED_25_29", "SPEED_30_34", "SPEED_35_39",
              "SPEED_40_44", "SPEED_45_49", "SPEED_50_54", "SPEED_55_59", "SPEED_60_64", "SPEED_65_69",
              "SPEED_70_200")
CLASS_BINS = tuple(f"CLASS_{i}" for i in range(1, 14))
KIND_MARKERS = (("vol", "VOL.CSV"), ("spd", "SPD.CSV"), ("cls", "CLS.CSV"))
MIN_LINE_CHARS = 4


def in_processed_folder(path: Column) -> Column:
    """Whether any folder of the path (not the file name) contains ``PROCESSED``, any case."""
    folder = F.regexp_replace(path, r"/[^/]*$", "")
    return F.upper(folder).contains("PROCESSED")


def file_kind(path: Column) -> Column:
    """``vol``, ``spd`` or ``cls`` for the first marker the upper-cased path contains."""
    up = F.upper(path)
    expr = F.lit(None).cast("string")
    for kind, marker in reversed(KIND_MARKERS):
        expr = F.when(up.contains(marker), F.lit(kind)).otherwise(expr)
    return expr


def _lines(content: Column) -> Column:
    return F.split(content, r"\r?\n")


def _field2(line: Column) -> Column:
    return F.trim(F.replace(F.get(F.split(line, ","), 1), F.lit("'"), F.lit("")))


def _header_index(lines: Column) -> Column:
    """0-based index of the first line containing ``Date,Time``; NULL when there is none."""
    return F.array_min(F.transform(lines, lambda l, i: F.when(l.contains("Date,Time"), i)))


def landed(files: DataFrame, kind: str | None = None, by_file: bool = False) -> DataFrame:
    """Landed study files outside processed folders, with kind, preamble and header index.

    ``by_file`` hash-partitions the files by path before they are parsed: the parse then
    runs in parallel however few splits the input has, and the later per-file steps
    (section windows, running row ids) reuse this partitioning instead of shuffling the
    larger parsed rows again.
    """
    # A job takes every file with its marker; the inventory names the first marker of a path.
    k = file_kind(F.col("path")) if kind is None else F.when(
        F.upper("path").contains(dict(KIND_MARKERS)[kind]), F.lit(kind))
    picked = files.where(k.isNotNull() & ~in_processed_folder(F.col("path")))
    if by_file:
        picked = picked.repartition("path")
    lines = _lines(F.col("content"))
    return picked.select(
        "path", "modified_at", k.alias("kind"), lines.alias("_lines"),
        _field2(F.get(lines, 0)).alias("DATA_FILE"), _field2(F.get(lines, 1)).alias("SITE_CODE"),
        _header_index(lines).alias("_h"),
    )


def inventory(files: DataFrame) -> DataFrame:
    """Files the study jobs would pick up, their kind, preamble and whether they have a header."""
    return landed(files).select("path", "kind", F.col("DATA_FILE").alias("data_file"),
                                F.col("SITE_CODE").alias("site_code"), F.col("_h").isNotNull().alias("has_header"))


def _last_index(names: Column, name: str) -> Column:
    """0-based index of the last occurrence of ``name``; NULL when absent."""
    return F.when(F.array_contains(names, name), F.size(names) - F.array_position(F.reverse(names), name))


def _study_time(date_text: Column, time_text: Column) -> Column:
    return times.parse_study_time(date_text, time_text)


def _time_columns(instant: Column) -> list[Column]:
    parts = times.study_time_parts(instant)
    return [instant.alias("DATETIME"), *[c.alias(n) for n, c in parts.items()]]


def _iso_key(instant: Column) -> Column:
    return F.coalesce(times.instant_to_iso_utc(instant), F.lit(""))


def _int(cell: Column) -> Column:
    return F.trim(cell).try_cast("int")


def volume_rows_unkeyed(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Volume rows (one per data line and channel) with their hash key; and rejects."""
    f = landed(files, "vol", by_file=True)
    rejects = f.where(F.col("_h").isNull()).select("path", F.lit("no Date,Time header").alias("reason"))
    f = f.where(F.col("_h").isNotNull())
    names = F.transform(F.split(F.get(F.col("_lines"), F.col("_h")), ","), lambda n: F.trim(n))
    chans = F.filter(F.array(*[
        F.named_struct(F.lit("name"), F.lit(c), F.lit("ord"), F.lit(k), F.lit("idx"), _last_index(names, c))
        for k, c in enumerate(VOLUME_CHANNELS)]), lambda s: s["idx"].isNotNull())
    body = F.slice(F.col("_lines"), F.col("_h") + 2, F.greatest(F.size("_lines") - F.col("_h") - 1, F.lit(0)))
    rows = f.select(
        "path", "DATA_FILE", "SITE_CODE", chans.alias("_chans"),
        _last_index(names, "Date").alias("_di"), _last_index(names, "Time").alias("_ti"),
        _last_index(names, "Total").alias("_toti"),
        F.posexplode(body).alias("_pos", "_line"),
    ).where(F.length("_line") >= MIN_LINE_CHARS)
    cells = F.split(F.col("_line"), ",")
    with_cells = rows.select("path", "DATA_FILE", "SITE_CODE", "_pos", "_toti", cells.alias("_cells"),
                             F.get(cells, F.col("_di")).alias("_date"), F.get(cells, F.col("_ti")).alias("_time"),
                             F.explode("_chans").alias("_ch"))
    # The time is parsed once into its own column; every part below reads that column.
    with_cells = with_cells.withColumn("_instant", _study_time(F.col("_date"), F.col("_time")))
    instant = F.col("_instant")
    channel_text = F.get(F.col("_cells"), F.col("_ch.idx"))
    total_text = F.get(F.col("_cells"), F.col("_toti"))
    total_or_channel = F.when(total_text.isNotNull() & (total_text != ""), total_text).otherwise(channel_text)
    out = with_cells.select(
        "path", "_pos", F.col("_ch.ord").alias("_ord"),
        "DATA_FILE", "SITE_CODE", *_time_columns(instant),
        _int(total_or_channel).alias("COUNT_TOTAL"),
        F.col("_ch.name").alias("CHANNEL"), _int(channel_text).alias("COUNT_CHANNEL"),
        F.concat(_iso_key(instant), F.coalesce(F.col("DATA_FILE"), F.lit("")), F.coalesce(channel_text, F.lit("")))
        .alias("_key"),
    )
    return out, rejects


VOLUME_COLUMNS = ("ROW_ID", "DATA_FILE", "SITE_CODE", "DATETIME", "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK",
                  "TIME", "COUNT_TOTAL", "CHANNEL", "COUNT_CHANNEL")


def section_rows_unkeyed(files: DataFrame, kind: str, bins: tuple[str, ...], channel_col: str) -> tuple[DataFrame, DataFrame]:
    """Speed or class rows: one per data line of the last section of each stacked channel."""
    f = landed(files, kind, by_file=True)
    rejects = f.where(F.col("_h").isNull()).select("path", F.lit("no Date,Time header").alias("reason"))
    lines = f.where(F.col("_h").isNotNull()).select(
        "path", "DATA_FILE", "SITE_CODE", F.posexplode("_lines").alias("_ln", "_line")) \
        .where(F.length("_line") >= MIN_LINE_CHARS)
    is_section = F.upper(F.col("_line")).contains("CHANNEL")
    is_header = F.col("_line").contains("Date,Time")
    upto = Window.partitionBy("path").orderBy("_ln").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = lines.select(
        "*", is_section.alias("_is_sec"), is_header.alias("_is_hdr"),
        F.last(F.when(is_section, F.col("_ln")), ignorenulls=True).over(upto).alias("_sec_ln"),
        F.last(F.when(is_section, _field2(F.col("_line"))), ignorenulls=True).over(upto).alias("_sec"),
        F.last(F.when(is_header, F.col("_ln")), ignorenulls=True).over(upto).alias("_hdr_ln"),
        F.last(F.when(is_header, F.col("_line")), ignorenulls=True).over(upto).alias("_hdr"),
    )
    # The last section of a name counts, even if it has no rows.
    tagged = tagged.withColumn("_last_sec_ln", F.max("_sec_ln").over(Window.partitionBy("path", "_sec")))
    data = tagged.where(~F.col("_is_sec") & ~F.col("_is_hdr") & F.col("_sec").isin(*SECTION_STACK)
                        & (F.col("_hdr_ln") > F.col("_sec_ln")))
    data = data.where(F.col("_sec_ln") == F.col("_last_sec_ln"))
    names = F.transform(F.split(F.col("_hdr"), ","), lambda n: F.trim(n))
    bin_idx = F.filter(F.sequence(F.lit(0), F.size(names) - 1),
                       lambda i: ~F.get(names, i).isin("Date", "Time", "Total"))
    cells = F.split(F.col("_line"), ",")
    with_cells = data.select(
        "path", "DATA_FILE", "SITE_CODE", "_ln", F.col("_sec").alias(channel_col), cells.alias("_cells"),
        names.alias("_names"), bin_idx.alias("_bins"))
    date_text = F.get(F.col("_cells"), _last_index(F.col("_names"), "Date"))
    time_text = F.get(F.col("_cells"), _last_index(F.col("_names"), "Time"))
    kept = with_cells.where(F.coalesce(F.trim(date_text), F.lit("")) != "") \
        .withColumn("_instant", _study_time(date_text, time_text))
    stack_order = F.array_position(F.array(*[F.lit(s) for s in SECTION_STACK]), F.col(channel_col))
    out = kept.select(
        "path", F.col("_ln").alias("_pos"), stack_order.cast("int").alias("_ord"),
        "DATA_FILE", "SITE_CODE", *_time_columns(F.col("_instant")),
        _int(F.get(F.col("_cells"), _last_index(F.col("_names"), "Total"))).alias("COUNT_TOTAL"),
        channel_col,
        *[_int(F.get(F.col("_cells"), F.get(F.col("_bins"), i))).alias(b) for i, b in enumerate(bins)],
        F.concat(_iso_key(F.col("_instant")), F.coalesce(F.col("DATA_FILE"), F.lit("")), F.col(channel_col))
        .alias("_key"),
    )
    return out, rejects


@F.pandas_udf(T.ArrayType(T.StringType()))
def _chain_ids(keys: pd.Series) -> pd.Series:
    """For each file's keys in order, the SHA-1 of keys 1 to n for every n."""
    def chain(file_keys) -> list[str]:
        h, ids = hashlib.sha1(), []
        for key in file_keys:
            h.update(key.encode("utf-8"))
            ids.append(h.hexdigest())
        return ids
    return keys.map(chain)


def with_chained_ids(rows: DataFrame, major: str, minor: str, columns: tuple[str, ...]) -> DataFrame:
    """Add ``ROW_ID`` per file in (major, minor) order and keep ``path``, order and ``columns``.

    A file's rows are put in order as one array, and only their keys go to Python.
    """
    rest = [c for c in rows.columns if c not in ("path", major, minor)]
    files = rows.groupBy("path").agg(F.sort_array(F.collect_list(F.struct(major, minor, *rest))).alias("_rows"))
    keyed = files.withColumn("_ids", _chain_ids(F.transform("_rows", lambda r: r["_key"])))
    numbered = keyed.select("path", F.explode(F.arrays_zip("_rows", "_ids")).alias("_r"))
    return numbered.select("path", "_r._rows.*", F.col("_r._ids").alias("ROW_ID")).select("path", major, minor, *columns)
