"""Traffic-study jobs: volume, speed and class rows, the volume master, daily volumes.

Counter files land as rows of ``study_files``; each job parses every eligible file in
one scan (see :mod:`roadops.sources.study_files`) and returns its rows plus the files
it rejected.  Writers place one output file per input file under the UTC year of the
file's first row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.functions import times
from roadops.operators.ids import renumber
from roadops.sources import study_files as sf
from roadops.sources.tables import read_table

SPEED_COLUMNS = ("ROW_ID", "DATA_FILE", "SITE_CODE", "DATETIME", "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK",
                 "TIME", "COUNT_TOTAL", "SPEED_CHANNEL", *sf.SPEED_BINS)
CLASS_COLUMNS = ("ROW_ID", "DATA_FILE", "SITE_CODE", "DATETIME", "YEAR", "MONTH", "DAY_OF_MONTH", "DAY_OF_WEEK",
                 "TIME", "COUNT_TOTAL", "CLASS_CHANNEL", *sf.CLASS_BINS)


class Parsed(NamedTuple):
    rows: DataFrame      # keyed rows with ``path`` and output order columns
    rejects: DataFrame   # files that could not be parsed


def parse_volume(files: DataFrame) -> Parsed:
    rows, rejects = sf.volume_rows_unkeyed(files)
    return Parsed(sf.with_chained_ids(rows, "_pos", "_ord", sf.VOLUME_COLUMNS), rejects)


def parse_speed(files: DataFrame) -> Parsed:
    rows, rejects = sf.section_rows_unkeyed(files, "spd", sf.SPEED_BINS, "SPEED_CHANNEL")
    return Parsed(sf.with_chained_ids(rows, "_ord", "_pos", SPEED_COLUMNS), rejects)


def parse_class(files: DataFrame) -> Parsed:
    rows, rejects = sf.section_rows_unkeyed(files, "cls", sf.CLASS_BINS, "CLASS_CHANNEL")
    return Parsed(sf.with_chained_ids(rows, "_ord", "_pos", CLASS_COLUMNS), rejects)


def study_volume_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_volume(read_table(spark, base_dir, "study_files")).rows.select(*sf.VOLUME_COLUMNS)


def study_speed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_speed(read_table(spark, base_dir, "study_files")).rows.select(*SPEED_COLUMNS)


def study_class_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_class(read_table(spark, base_dir, "study_files")).rows.select(*CLASS_COLUMNS)


def write_per_input_file(parsed: DataFrame, order: tuple[str, str], columns: tuple[str, ...], path: str) -> None:
    """One CSV per input path, under ``study_year=<UTC year of the file's first row>``."""
    first_year = parsed.groupBy("path").agg(F.min_by("YEAR", F.struct(*order)).alias("study_year"))
    out = parsed.join(first_year, "path").select(
        *columns, "study_year", F.regexp_replace("path", r"^/+", "").alias("source_file"))
    (out.repartition("study_year", "source_file")
     .write.mode("errorifexists").option("header", True)
     .partitionBy("study_year", "source_file").csv(path))


def inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return sf.inventory(read_table(spark, base_dir, "study_files"))


def site_daily_volume(volume_rows: DataFrame) -> DataFrame:
    """Daily volume per site and channel; rows repeated by copied files count once."""
    distinct = volume_rows.dropDuplicates(["DATA_FILE", "DATETIME", "CHANNEL"])
    day = F.to_date(times.instant_to_wall_clock(F.col("DATETIME")))
    return distinct.groupBy("SITE_CODE", day.alias("study_date"), "CHANNEL").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("COUNT_CHANNEL").cast("bigint").alias("volume"))


def study_site_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return site_daily_volume(sf.volume_rows_unkeyed(read_table(spark, base_dir, "study_files"))[0])


MASTER_CUTOFF = "2024-06-01 00:00:00"  # UTC


def merge_master(master: DataFrame, batch: DataFrame, id_col: str = "TRAFFIC_STUDY_COUNT_ID") -> DataFrame:
    """Batch rows replace master rows by ROW_ID; all rows are renumbered 1..N, batch first.

    Duplicate ROW_IDs inside the batch all survive.  An empty batch leaves the master as
    it was (numbers included).  Batch and kept rows are numbered in one pass, ordered by
    a batch flag first.
    """
    cols = [c for c in master.columns if c != id_col]
    if batch.isEmpty():
        return master
    new_rows = batch.select(*cols).withColumn("_kept", F.lit(0))
    kept = master.select(*cols).join(batch.select("ROW_ID"), "ROW_ID", "left_anti") \
        .select(*cols).withColumn("_kept", F.lit(1))
    order = ["_kept", "ROW_ID", "DATA_FILE", "DATETIME", "CHANNEL"]
    return renumber(new_rows.unionByName(kept), order, id_col).drop("_kept")


def study_master_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The volume master of files landed before the cut-off, merged with the later files."""
    files = read_table(spark, base_dir, "study_files")
    landed = files.select("path", (F.col("modified_at") >= times.instant_literal(MASTER_CUTOFF)).alias("_later"))
    # Old and new rows are each read several times, so all files are parsed once before.
    parsed = parse_volume(files).rows.select("path", *sf.VOLUME_COLUMNS).join(landed, "path").checkpoint()
    old, batch = (parsed.where(side).select(*sf.VOLUME_COLUMNS) for side in (~F.col("_later"), F.col("_later")))
    master = old.withColumn("TRAFFIC_STUDY_COUNT_ID", F.lit(None).cast("bigint"))
    if batch.isEmpty():
        return renumber(old, ["ROW_ID", "DATA_FILE", "DATETIME", "CHANNEL"], "TRAFFIC_STUDY_COUNT_ID")
    return merge_master(master, batch).select(*sf.VOLUME_COLUMNS, "TRAFFIC_STUDY_COUNT_ID")


def publish_master(merged: DataFrame, old_master_path: str | None, archive_path: str, target_path: str) -> None:
    """Keep a dated copy of the old master, then write the new master as a full replace.

    The new master goes to a fresh ``target_path``: a path that is being read is never
    overwritten.
    """
    if old_master_path is not None:
        spark = merged.sparkSession
        spark.read.parquet(old_master_path).write.mode("errorifexists").parquet(archive_path)
    merged.write.mode("errorifexists").parquet(target_path)


SPEED_LIMITS = (0, *range(15, 75, 5), 200)  # where the speed bins begin, and the last one's end


def speed_summary(speed_rows: DataFrame) -> DataFrame:
    """Median and 85th-percentile speed and the 10 mph pace of each site and channel.

    Vehicles count as spread evenly within their speed bin.  The pace is the fullest pair of
    adjoining 5 mph bins, the slower one in a tie.  Without vehicles the figures are NULL.
    """
    distinct = speed_rows.select([c for c in SPEED_COLUMNS if c != "ROW_ID"]).distinct()
    sums = distinct.groupBy("SITE_CODE", "SPEED_CHANNEL").agg(
        F.array(*[F.coalesce(F.sum(F.col(f"`{b}`")), F.lit(0)) for b in sf.SPEED_BINS]).alias("_bins"))
    so_far = F.transform("_bins", lambda n, i: F.aggregate(F.slice("_bins", 1, i + 1), F.lit(0).cast("long"), lambda a, b: a + b))
    sums = sums.select("*", so_far.alias("_upto"), F.element_at(so_far, -1).alias("vehicles"))
    limits = F.array(*[F.lit(v) for v in SPEED_LIMITS])

    def speed_below(percent: int) -> Column:
        reached = F.filter(F.sequence(F.lit(0), F.lit(len(sf.SPEED_BINS) - 1)),
                           lambda i: F.get("_upto", i) * 100 >= F.col("vehicles") * percent)
        i = F.get(reached, 0)
        inside = F.col("vehicles") * percent - (F.get("_upto", i) - F.get("_bins", i)) * 100
        low = F.get(limits, i)
        return low + (F.get(limits, i + 1) - low) * F.try_divide(inside.cast("double"), F.get("_bins", i) * 100)

    pace = F.array_max(F.transform(F.sequence(F.lit(1), F.lit(len(sf.SPEED_BINS) - 3)), lambda i: F.struct(
        (F.get("_bins", i) + F.get("_bins", i + 1)).alias("n"), (-F.get(limits, i)).alias("slowest"))))
    some = F.col("vehicles") > 0
    return sums.select(
        "SITE_CODE", "SPEED_CHANNEL", "vehicles", F.when(some, speed_below(50)).alias("p50_speed"),
        F.when(some, speed_below(85)).alias("p85_speed"), F.when(some, -pace["slowest"]).alias("pace_start"),
        F.when(some, pace["n"] / F.col("vehicles")).alias("pace_share"))


def study_speed_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    # Row ids are not needed, so the files' rows are taken before they get any.
    rows, _ = sf.section_rows_unkeyed(read_table(spark, base_dir, "study_files"), "spd", sf.SPEED_BINS, "SPEED_CHANNEL")
    return speed_summary(rows)
