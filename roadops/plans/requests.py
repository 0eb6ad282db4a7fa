"""Service requests, their notes, review permits and signal-request evaluations.

Jobs here compute the values a record app should hold (due dates, assigned assets,
ranks, elapsed business days) and emit only the records whose stored value differs, as
patches by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadops.functions import times
from roadops.functions.text import escape_xml_ascii, flag_exact, flag_lenient, flag_numeric, strip_markup, trim_whitespace
from roadops.operators.calendar import business_days_elapsed
from roadops.operators.ids import renumber
from roadops.operators.joins import first_match_join
from roadops.operators.keyed import upsert_by_key
from roadops.operators.spatial import unique_nearby_join
from roadops.sources.tables import read_table

DEFAULT_CURSOR_MS = 1717200000000  # 2024-06-01 00:00 UTC


def notes_since(notes: DataFrame, cursor: int | None = DEFAULT_CURSOR_MS) -> DataFrame:
    """Notes created at or after the cursor, lower-case names, creation time as UTC text."""
    start = cursor if cursor is not None else 0
    picked = notes.where(F.col("CREATED_DATE") >= F.lit(start))
    return picked.select(
        F.col("note_id"), F.col("SR_NUMBER").alias("sr_number"),
        F.col("FLEX_QUESTION_CODE").alias("flex_question_code"),
        F.col("FLEX_ATTRIBUTE_VALUE").alias("flex_attribute_value"),
        times.millis_to_iso_utc("CREATED_DATE").alias("created_date"),
    )


def archive_notes(notes: DataFrame, archive: DataFrame | None, cursor: int | None = DEFAULT_CURSOR_MS) -> DataFrame:
    """Next archive: new notes upserted by note id."""
    rows = notes_since(notes, cursor)
    return rows if archive is None else upsert_by_key(archive, rows, "note_id")


def notes_archive(spark: SparkSession, base_dir: str, cursor: int = DEFAULT_CURSOR_MS) -> DataFrame:
    return notes_since(read_table(spark, base_dir, "request_notes"), cursor)


NOTES_ARCHIVE_SQL = """
SELECT note_id, SR_NUMBER AS sr_number, FLEX_QUESTION_CODE AS flex_question_code,
       FLEX_ATTRIBUTE_VALUE AS flex_attribute_value,
       strftime(make_timestamp(CREATED_DATE * 1000), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS created_date
FROM request_notes WHERE CREATED_DATE >= 1717200000000
"""


def escape_xml_ascii_query(spark: SparkSession, base_dir: str, legacy: bool = False) -> DataFrame:
    notes = read_table(spark, base_dir, "request_notes")
    return notes.select("note_id", escape_xml_ascii("FLEX_ATTRIBUTE_VALUE", legacy).alias("safe_text"))


ESCAPE_XML_ASCII_SQL = """
SELECT note_id,
       replace(replace(replace(replace(replace(regexp_replace(FLEX_ATTRIBUTE_VALUE, '[^\\x00-\\x7F]', '', 'g'),
         '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&apos;') AS safe_text
FROM request_notes
"""


def strip_markup_query(spark: SparkSession, base_dir: str) -> DataFrame:
    notes = read_table(spark, base_dir, "request_notes")
    return notes.select("note_id", strip_markup("FLEX_ATTRIBUTE_VALUE").alias("clean_text"))


STRIP_MARKUP_SQL = """
SELECT note_id, replace(replace(replace(FLEX_ATTRIBUTE_VALUE, '<br />', ''), '<', ''), '>', '') AS clean_text
FROM request_notes
"""


def normalize_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = read_table(spark, base_dir, "evaluations")
    return ev.select("id", flag_lenient("EVAL_STATUS").alias("lenient"), flag_exact("EVAL_STATUS").alias("exact"),
                     flag_numeric("EXCLUDE_FROM_RANKING").alias("numeric"))


NORMALIZE_FLAGS_SQL = """
SELECT id, NOT coalesce(lower(EVAL_STATUS) = 'no', false) AS lenient,
       CASE WHEN EVAL_STATUS = 'Yes' THEN true WHEN EVAL_STATUS = 'No' THEN false END AS exact,
       CAST(EXCLUDE_FROM_RANKING AS INTEGER) AS numeric
FROM evaluations
"""

RANKED_STATUSES = ("NEW", "IN PROGRESS", "COMPLETED")


def rank_changes(evaluations: DataFrame, eval_type: str = "traffic_signal") -> DataFrame:
    """Competition ranks by integer score within each round, for rows whose rank changed.

    A NULL score counts as 0; excluded rows get a NULL rank and do not take a place.
    """
    ev = evaluations.where((F.col("EVAL_TYPE") == eval_type) & F.col("EVAL_STATUS").isin(*RANKED_STATUSES))
    ev = ev.withColumn("rank_round", F.concat_ws("_", "RANK_ROUND_MO", "RANK_ROUND_YR")) \
        .withColumn("_score", F.coalesce(F.col("EVAL_SCORE"), F.lit(0.0)).cast("long")) \
        .withColumn("_excluded", F.coalesce(F.col("EXCLUDE_FROM_RANKING"), F.lit(False)))
    # A competition rank is 1 + the number of ranked rows of the round with a higher
    # score.  Counting per (round, score) first leaves one row per distinct score, so the
    # running sum never holds a whole round in one task, however large the round.
    per_score = ev.where(~F.col("_excluded")).groupBy("rank_round", "_score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.partitionBy("rank_round").orderBy(F.col("_score").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select("rank_round", "_score",
                             (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("_r"))
    ranked = ev.join(ranks, ["rank_round", "_score"], "left") \
        .withColumn("_rank", F.when(~F.col("_excluded"), F.col("_r")))
    return ranked.where(~F.col("_rank").eqNullSafe(F.col("EVAL_RANK"))).select(
        "id", "EVAL_ID", "rank_round", F.col("_rank").alias("EVAL_RANK"))


def request_ranking(spark: SparkSession, base_dir: str, eval_type: str = "traffic_signal") -> DataFrame:
    return rank_changes(read_table(spark, base_dir, "evaluations"), eval_type)


REQUEST_RANKING_SQL = """
WITH e AS (
  SELECT id, EVAL_ID, RANK_ROUND_MO || '_' || RANK_ROUND_YR AS rank_round,
         CAST(trunc(coalesce(EVAL_SCORE, 0)) AS BIGINT) AS score,
         coalesce(EXCLUDE_FROM_RANKING, false) AS excluded, EVAL_RANK
  FROM evaluations WHERE EVAL_TYPE = 'traffic_signal' AND EVAL_STATUS IN ('NEW', 'IN PROGRESS', 'COMPLETED')
), r AS (
  SELECT *, CASE WHEN NOT excluded THEN CAST(rank() OVER (PARTITION BY rank_round, excluded ORDER BY score DESC) AS INTEGER) END AS nr
  FROM e
)
SELECT id, EVAL_ID, rank_round, nr AS EVAL_RANK FROM r WHERE nr IS DISTINCT FROM EVAL_RANK
"""

DUE_DATE_CODE = "SRSLADAT"


def due_dates(requests: DataFrame, notes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each request's due date from its first due-date note; returns (rows, rejects)."""
    due_notes = notes.where(F.col("FLEX_QUESTION_CODE") == DUE_DATE_CODE) \
        .select("SR_NUMBER", "note_id", "CREATED_DATE", "FLEX_ATTRIBUTE_VALUE")
    first = first_match_join(requests.select("id", "SR_NUMBER"), due_notes, "SR_NUMBER",
                             ["CREATED_DATE", "note_id"], ["note_id", "FLEX_ATTRIBUTE_VALUE"])
    parsed = first.withColumn("_d", times.parse_due_date("FLEX_ATTRIBUTE_VALUE"))
    rows = parsed.select("id", "SR_NUMBER", "note_id", times.format_us_date("_d").alias("due_date"))
    rejects = parsed.where(F.col("_d").isNull()).select("id", "SR_NUMBER", "note_id", "FLEX_ATTRIBUTE_VALUE")
    return rows, rejects


def request_due_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return due_dates(read_table(spark, base_dir, "service_requests"), read_table(spark, base_dir, "request_notes"))[0]


REQUEST_DUE_DATES_SQL = """
WITH n AS (
  SELECT r.id, r.SR_NUMBER, n.note_id, n.FLEX_ATTRIBUTE_VALUE AS v,
         row_number() OVER (PARTITION BY r.SR_NUMBER ORDER BY n.CREATED_DATE, n.note_id) AS rn
  FROM service_requests r JOIN request_notes n ON r.SR_NUMBER = n.SR_NUMBER
  WHERE n.FLEX_QUESTION_CODE = 'SRSLADAT'
)
SELECT id, SR_NUMBER, note_id, strftime(try_strptime(trim(v), '%b %d, %Y'), '%m/%d/%Y') AS due_date
FROM n WHERE rn = 1
"""

NEAR_FEET = 10.0


def assign_assets(requests: DataFrame, signals: DataFrame, radius: float = NEAR_FEET) -> tuple[DataFrame, DataFrame]:
    """Link each request to the only signal within ``radius`` feet; returns (rows, rejects).

    Requests with two or more near signals keep their stored values and give no row; those
    without a location, a NULL or 0 in either coordinate, are rejects.
    """
    ok = (F.coalesce("CSR_X_VALUE", F.lit(0.0)) != 0) & (F.coalesce("CSR_Y_VALUE", F.lit(0.0)) != 0)
    rejects = requests.where(~ok).select("id", "SR_NUMBER", "CSR_X_VALUE", "CSR_Y_VALUE")
    req = requests.where(ok).select("id", "SR_NUMBER", "CSR_X_VALUE", "CSR_Y_VALUE")
    sig = signals.where(F.col("LOCATION_x").isNotNull() & F.col("LOCATION_y").isNotNull()) \
        .select("SIGNAL_ID", "LOCATION_x", "LOCATION_y")
    near = unique_nearby_join(req, sig, "id", "CSR_X_VALUE", "CSR_Y_VALUE", "LOCATION_x", "LOCATION_y",
                              "SIGNAL_ID", radius)
    assigned = F.col("nearby") == "one"
    rows = near.where(F.col("nearby") != "several").select(
        "id", "SR_NUMBER",
        F.when(assigned, "assigned").otherwise("no_asset_found").alias("assign_status"),
        "SIGNAL_ID",
        F.when(assigned, F.lit("Signal")).alias("asset_type"),
    )
    return rows, rejects


def request_asset_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    return assign_assets(read_table(spark, base_dir, "service_requests"),
                         read_table(spark, base_dir, "traffic_signals"))[0]


REQUEST_ASSET_ASSIGNMENT_SQL = """
WITH r AS (SELECT * FROM service_requests WHERE CSR_X_VALUE <> 0 AND CSR_Y_VALUE <> 0),
p AS (
  SELECT r.id, count(s.SIGNAL_ID) AS n, min(s.SIGNAL_ID) AS sig
  FROM r LEFT JOIN traffic_signals s
    ON s.LOCATION_x IS NOT NULL AND s.LOCATION_y IS NOT NULL
   AND sqrt(power(r.CSR_X_VALUE - s.LOCATION_x, 2) + power(r.CSR_Y_VALUE - s.LOCATION_y, 2)) <= 10
  GROUP BY r.id
)
SELECT r.id, r.SR_NUMBER, CASE WHEN p.n = 1 THEN 'assigned' ELSE 'no_asset_found' END AS assign_status,
       CASE WHEN p.n = 1 THEN p.sig END AS SIGNAL_ID, CASE WHEN p.n = 1 THEN 'Signal' END AS asset_type
FROM r JOIN p ON r.id = p.id WHERE p.n <= 1
"""

DEFAULT_AS_OF = "2024-07-01 00:00:00"  # UTC


def review_days(permits: DataFrame, as_of: str = DEFAULT_AS_OF, juneteenth: bool = True) -> DataFrame:
    """Business days each permit spent in review, where the stored value is blank or differs.

    Times are read as US Central wall clock; an open review ends at ``as_of``.
    """
    until = times.instant_to_wall_clock(times.instant_literal(as_of))
    p = permits.where(F.col("SUBMITTED_DATE").isNotNull()).select(
        "id", "PERMIT_NUMBER", "DAYS_ELAPSED",
        times.instant_to_wall_clock(times.millis_to_instant("SUBMITTED_DATE")).alias("_start"),
        F.coalesce(times.instant_to_wall_clock(times.millis_to_instant("REVIEW_COMPLETED_DATE")), until)
        .alias("_end"))
    counted = business_days_elapsed(p, "_start", "_end", "_days", juneteenth)
    return counted.where(~F.col("_days").eqNullSafe(F.col("DAYS_ELAPSED"))).select(
        "id", "PERMIT_NUMBER", F.col("_days").alias("DAYS_ELAPSED"))


def permit_review_days(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return review_days(read_table(spark, base_dir, "permits"), as_of)


def response_times(requests: DataFrame, activities: DataFrame) -> DataFrame:
    """How many hours requests wait for their first activity, by type and US Central month of creation.

    ``activities`` have ``SR_NUMBER`` and ``ACTIVITY_DATETIME``.  Percentiles are read off a numbering
    of all waits in order, so a type with most of the requests is spread over many tasks.
    """
    group = ["request_type", "month"]
    created = times.instant_to_wall_clock(times.millis_to_instant("CREATED_DATE"))
    asked = requests.select("SR_NUMBER", "CREATED_DATE", F.upper(trim_whitespace("REQUEST_TYPE")).alias("request_type"),
                            F.trunc(created, "month").alias("month"))
    done = activities.select(F.col("SR_NUMBER").alias("_sr"), F.col("ACTIVITY_DATETIME").alias("_at"))
    waits = asked.join(done, (F.col("SR_NUMBER") == F.col("_sr")) & (F.col("_at") >= F.col("CREATED_DATE")), "left") \
        .groupBy("SR_NUMBER", *group).agg(((F.min("_at") - F.min("CREATED_DATE")) / 3_600_000).alias("hours"))
    numbered = renumber(waits, [*group, F.col("hours").asc_nulls_last(), "SR_NUMBER"], "place")
    sizes = numbered.groupBy(*group).agg(F.count(F.lit(1)).alias("requests"), F.count("hours").alias("answered"), F.min("place").alias("_first"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    placed = numbered.withColumnsRenamed({c: f"_{c}" for c in group}).join(sizes, same)

    def percentile(share: float) -> Column:
        rank, at = F.lit(share) * (F.col("answered") - 1), F.col("place") - F.col("_first")
        low, high = (F.max(F.when(at == end, F.col("hours"))) for end in (F.floor(rank), F.ceil(rank)))
        return low + (high - low) * F.max(rank - F.floor(rank))
    return placed.groupBy(*group, "requests", "answered").agg(
        percentile(0.5).alias("median_hours"), percentile(0.9).alias("p90_hours"))


def request_response_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from a service request to the first work recorded on it."""
    activities = read_table(spark, base_dir, "app_records").where("kind = 'activities'")
    return response_times(read_table(spark, base_dir, "service_requests"), activities)


REQUEST_RESPONSE_TIMES_SQL = """
WITH w AS (
  SELECT r.SR_NUMBER, upper(trim(r.REQUEST_TYPE)) AS request_type,
         CAST(date_trunc('month', make_timestamp(r.CREATED_DATE * 1000) AT TIME ZONE 'UTC' AT TIME ZONE 'America/Chicago') AS DATE) AS month,
         (min(a.ACTIVITY_DATETIME) - r.CREATED_DATE) / 3600000.0 AS hours
  FROM service_requests r LEFT JOIN app_records a
    ON a.kind = 'activities' AND a.SR_NUMBER = r.SR_NUMBER AND a.ACTIVITY_DATETIME >= r.CREATED_DATE
  GROUP BY r.SR_NUMBER, r.REQUEST_TYPE, r.CREATED_DATE
)
SELECT request_type, month, count(*) AS requests, count(hours) AS answered,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM w GROUP BY ALL
"""
