"""Signal controller operation states: latest state, flash set changes, transitions, episodes.

Controllers report an ``operation_state`` (text ``0``–``5``; ``1``, ``2`` and ``3`` are
flash states) with a Central wall-clock change time.  Reports arrive late and out of
order, and some repeat exactly; ids may carry stray white space.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadops.functions import times
from roadops.functions.text import trim_whitespace
from roadops.operators.changes import detect_changes
from roadops.operators.keyed import apply_tombstones, latest_per_key
from roadops.operators.windows import previous_value, running_count
from roadops.sources.tables import read_table

FLASH_STATES = ("1", "2", "3")
STATE_COLUMNS = ("signal_id", "operation_state", "operation_state_datetime", "plan_id", "received_at")


def clean_reports(states: DataFrame) -> DataFrame:
    """Reports with trimmed ids, exact repeats removed."""
    return (states.withColumn("signal_id", trim_whitespace("signal_id"))
            .dropDuplicates(["signal_id", "operation_state_datetime"]))


def state_at(states: DataFrame, as_of: str) -> DataFrame:
    """Each signal's most recent report at or before ``as_of`` (Central wall clock).

    ``max_by`` inside a grouped aggregate reduces on the map side, so a chatty controller
    does not pile its whole history into one task.
    """
    cut = states.where(F.col("operation_state_datetime") <= times.wall_clock_literal(as_of))
    trimmed = cut.withColumn("signal_id", trim_whitespace("signal_id"))
    latest = latest_per_key(trimmed.select(*STATE_COLUMNS), "signal_id",
                            ["operation_state_datetime", "received_at", "operation_state", "plan_id"])
    return latest.select(*STATE_COLUMNS)


def latest_signal_state(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30 12:00:00") -> DataFrame:
    return state_at(read_table(spark, base_dir, "signal_states"), as_of)


LATEST_SIGNAL_STATE_SQL = """
SELECT signal_id, operation_state, operation_state_datetime, plan_id, received_at FROM (
  SELECT trim(signal_id) AS signal_id, operation_state, operation_state_datetime, plan_id, received_at,
         row_number() OVER (PARTITION BY trim(signal_id)
                            ORDER BY operation_state_datetime DESC, received_at DESC) AS rn
  FROM signal_states WHERE operation_state_datetime <= TIMESTAMP '2024-06-30 12:00:00'
) WHERE rn = 1
"""


def signal_points(signals: DataFrame) -> DataFrame:
    """Signal ids as text with their coordinates, the join side of state reports."""
    return signals.select(
        F.col("SIGNAL_ID").cast("string").alias("signal_id"),
        F.col("LOCATION_latitude").alias("location_latitude"),
        F.col("LOCATION_longitude").alias("location_longitude"),
    )


def flash_set(states: DataFrame, signals: DataFrame, as_of: str) -> DataFrame:
    """Known signals whose state at ``as_of`` is a flash state, with their coordinates."""
    flashing = state_at(states, as_of).where(F.col("operation_state").isin(*FLASH_STATES))
    return flashing.drop("received_at").join(signal_points(signals), "signal_id", "inner")


FLASH_COLUMNS = ("signal_id", "change_type", "operation_state", "operation_state_datetime", "plan_id",
                 "location_latitude", "location_longitude")


class FlashPublish(NamedTuple):
    changes: DataFrame    # change set with record id and processed time
    table: DataFrame      # next published flash table
    stale: bool           # newest report older than the limit


def publish_flash_status(states: DataFrame, signals: DataFrame, published: DataFrame, as_of: str,
                         stale_minutes: int = 60) -> FlashPublish:
    """Diff the current flash set against the published one and apply it.

    New rows get a ``record_id`` (``<signal>_<epoch seconds of the state time>``), new and
    changed rows ``as_of`` in UTC as ``processed_datetime``; signals that recovered are deleted.
    """
    newest = states.where(F.col("operation_state_datetime") <= times.wall_clock_literal(as_of)) \
        .agg(F.max("operation_state_datetime")).first()[0]
    stale = newest is None or newest < dt.datetime.fromisoformat(as_of) - dt.timedelta(minutes=stale_minutes)
    current = flash_set(states, signals, as_of)
    changes = detect_changes(published.select(*current.columns), current, "signal_id", ["operation_state"]) \
        .where(F.col("change_type") != "no_change")
    stamped = changes.select(
        *FLASH_COLUMNS,
        F.when(F.col("change_type") == "new", F.concat_ws(
            "_", F.col("signal_id"),
            times.wall_clock_to_epoch_seconds("operation_state_datetime").cast("string"))).alias("record_id"),
        F.when(F.col("change_type") != "delete", times.instant_to_utc_wall_clock(times.wall_clock_to_instant(times.wall_clock_literal(as_of))))
        .alias("processed_datetime"),
    )
    payload = stamped.select(*current.columns, (F.col("change_type") == "delete").alias("deleted"))
    table = apply_tombstones(published.select(*current.columns), payload, "signal_id")
    return FlashPublish(stamped, table, bool(stale))


def states_at_two_times(states: DataFrame, earlier: str, later: str) -> tuple[DataFrame, DataFrame]:
    """Each signal's latest report at two times, from one scan and one aggregation."""
    t = F.col("operation_state_datetime")
    e, l_ = times.wall_clock_literal(earlier), times.wall_clock_literal(later)
    cut = states.where(t <= F.greatest(e, l_)).withColumn("signal_id", trim_whitespace("signal_id"))
    report = F.struct(*[F.col(c) for c in STATE_COLUMNS[1:]])
    order = F.struct("operation_state_datetime", "received_at", "operation_state", "plan_id")
    both = cut.groupBy("signal_id").agg(
        F.max_by(report, F.when(t <= e, order)).alias("_e"),
        F.max_by(report, F.when(t <= l_, order)).alias("_l"))

    def at(col: str) -> DataFrame:
        return both.where(F.col(col).isNotNull()).select("signal_id", *[F.col(f"{col}.{c}").alias(c)
                                                                       for c in STATE_COLUMNS[1:]])
    return at("_e"), at("_l")


def flash_status_changes(states: DataFrame, signals: DataFrame, as_of: str, prev_as_of: str) -> DataFrame:
    before, now = states_at_two_times(states, prev_as_of, as_of)
    points = signal_points(signals)

    def flashing(df: DataFrame) -> DataFrame:
        return df.where(F.col("operation_state").isin(*FLASH_STATES)).drop("received_at").join(points, "signal_id")
    published, current = flashing(before), flashing(now)
    changes = detect_changes(published.select(*current.columns), current, "signal_id", ["operation_state"])
    return changes.where(F.col("change_type") != "no_change").select(*FLASH_COLUMNS)


def flash_status_publish(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30 12:00:00",
                         prev_as_of: str = "2024-06-29 12:00:00") -> DataFrame:
    """Signals entering, changing or leaving flash between the published snapshot and now."""
    return flash_status_changes(read_table(spark, base_dir, "signal_states"),
                                read_table(spark, base_dir, "traffic_signals"), as_of, prev_as_of)


_FLASH_SET_SQL = """
  SELECT s.signal_id, s.operation_state, s.operation_state_datetime, s.plan_id,
         t.LOCATION_latitude AS location_latitude, t.LOCATION_longitude AS location_longitude
  FROM (SELECT * FROM (
          SELECT trim(signal_id) AS signal_id, operation_state, operation_state_datetime, plan_id,
                 row_number() OVER (PARTITION BY trim(signal_id)
                                    ORDER BY operation_state_datetime DESC, received_at DESC) AS rn
          FROM signal_states WHERE operation_state_datetime <= TIMESTAMP '{t}') WHERE rn = 1) s
  JOIN traffic_signals t ON s.signal_id = CAST(t.SIGNAL_ID AS VARCHAR)
  WHERE s.operation_state IN ('1', '2', '3')
"""

FLASH_STATUS_SQL = f"""
WITH cur AS ({_FLASH_SET_SQL.format(t='2024-06-30 12:00:00')}),
pub AS ({_FLASH_SET_SQL.format(t='2024-06-29 12:00:00')})
SELECT cur.signal_id, CASE WHEN pub.signal_id IS NULL THEN 'new' ELSE 'change' END AS change_type,
       cur.operation_state, cur.operation_state_datetime, cur.plan_id, cur.location_latitude, cur.location_longitude
FROM cur LEFT JOIN pub ON cur.signal_id = pub.signal_id
WHERE pub.signal_id IS NULL OR pub.operation_state <> cur.operation_state
UNION ALL
SELECT pub.signal_id, 'delete', pub.operation_state, pub.operation_state_datetime, pub.plan_id,
       pub.location_latitude, pub.location_longitude
FROM pub WHERE pub.signal_id NOT IN (SELECT signal_id FROM cur)
"""


def flash_value(state: Column) -> Column:
    return F.when(state.isin(*FLASH_STATES), state)


TRANSITION_COLUMNS = ("signal_id", "operation_state_datetime", "transition", "from_state", "to_state")


def transition_kind(before: Column, now: Column) -> Column:
    """How one flash value follows another, NULL being none."""
    return (F.when(before.isNull() & now.isNotNull(), "enter")
            .when(before.isNotNull() & now.isNull(), "leave")
            .when(before.isNotNull() & now.isNotNull() & (before != now), "change"))


def flash_transitions(states: DataFrame) -> DataFrame:
    """One row whenever a signal's flash value differs from its previous report's.

    ``enter`` goes from no flash to flash, ``change`` from one flash state to another,
    ``leave`` from flash to none.  The previous report is found per signal and day, with
    the day's edges stitched through a one-row-per-day summary, so one busy signal is
    spread over many tasks.
    """
    reports = clean_reports(states).select(
        "signal_id", "operation_state_datetime", flash_value(F.col("operation_state")).alias("flash"))
    with_prev = previous_value(reports, ["signal_id"], "operation_state_datetime", "flash")
    before = F.col("prev.v")
    now = F.col("flash")
    return with_prev.select(
        "signal_id", "operation_state_datetime", transition_kind(before, now).alias("transition"),
        before.alias("from_state"), now.alias("to_state"),
    ).where(F.col("transition").isNotNull())


def stream_flash_transitions_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    return flash_transitions(read_table(spark, base_dir, "signal_states"))


FLASH_TRANSITIONS_SQL = """
WITH r AS (
  SELECT DISTINCT trim(signal_id) AS signal_id, operation_state_datetime,
         CASE WHEN operation_state IN ('1', '2', '3') THEN operation_state END AS flash
  FROM signal_states
), p AS (
  SELECT *, lag(flash) OVER (PARTITION BY signal_id ORDER BY operation_state_datetime) AS before FROM r
)
SELECT signal_id, operation_state_datetime,
       CASE WHEN before IS NULL AND flash IS NOT NULL THEN 'enter'
            WHEN before IS NOT NULL AND flash IS NULL THEN 'leave'
            ELSE 'change' END AS transition,
       before AS from_state, flash AS to_state
FROM p WHERE (before IS NULL) <> (flash IS NULL) OR before <> flash
"""


def episodes(transitions: DataFrame) -> DataFrame:
    """Continuous flash episodes from transitions: enter to the next leave of the signal.

    Episodes are numbered by a running count of ``enter`` transitions (per signal and
    day, stitched across days), then each episode is one grouped aggregate.
    """
    numbered = running_count(transitions, ["signal_id"], "operation_state_datetime",
                             F.col("transition") == "enter", "_episode")
    t = F.col("operation_state_datetime")
    grouped = numbered.where(F.col("_episode") > 0).groupBy("signal_id", "_episode").agg(
        F.min(F.when(F.col("transition") == "enter", t)).alias("started"),
        F.min(F.when(F.col("transition") == "leave", t)).alias("ended"),
        F.min_by(F.col("to_state"), F.when(F.col("transition") == "enter", F.lit(0)).otherwise(F.lit(1)))
        .alias("first_state"),
        F.count_if(F.col("transition") == "change").alias("changes"),
    )
    return grouped.select(
        "signal_id", "started", "ended", "first_state", F.col("changes").cast("bigint").alias("changes"),
        F.timestamp_diff("SECOND", F.col("started"), F.col("ended")).cast("bigint").alias("seconds"),
    )


def flash_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return episodes(flash_transitions(read_table(spark, base_dir, "signal_states")))


FLASH_EPISODES_SQL = f"""
WITH t AS ({FLASH_TRANSITIONS_SQL}),
n AS (
  SELECT *, sum(CASE WHEN transition = 'enter' THEN 1 ELSE 0 END)
              OVER (PARTITION BY signal_id ORDER BY operation_state_datetime) AS ep
  FROM t
)
SELECT signal_id,
       min(operation_state_datetime) FILTER (WHERE transition = 'enter') AS started,
       min(operation_state_datetime) FILTER (WHERE transition = 'leave') AS ended,
       min(to_state) FILTER (WHERE transition = 'enter') AS first_state,
       count(*) FILTER (WHERE transition = 'change') AS changes,
       CAST(date_diff('second', min(operation_state_datetime) FILTER (WHERE transition = 'enter'),
                      min(operation_state_datetime) FILTER (WHERE transition = 'leave')) AS BIGINT) AS seconds
FROM n WHERE ep > 0 GROUP BY signal_id, ep
"""


def feed_freshness(states: DataFrame, as_of: str, limit: int) -> DataFrame:
    """One row: newest report at or before ``as_of``, its lag in seconds, and staleness."""
    as_of_lit = times.wall_clock_literal(as_of)
    newest = states.where(F.col("operation_state_datetime") <= as_of_lit) \
        .agg(F.max("operation_state_datetime").alias("newest"))
    lag = F.timestamp_diff("SECOND", F.col("newest"), as_of_lit)
    return newest.select(
        "newest", lag.cast("bigint").alias("lag_seconds"),
        (F.col("newest").isNull() | (lag > limit * 60)).alias("stale"),
    )


def state_feed_freshness(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30 12:00:00",
                         limit: int = 15) -> DataFrame:
    return feed_freshness(read_table(spark, base_dir, "signal_states"), as_of, limit)


STATE_FEED_FRESHNESS_SQL = """
SELECT newest, CAST(date_diff('second', newest, TIMESTAMP '2024-06-30 12:00:00') AS BIGINT) AS lag_seconds,
       (newest IS NULL OR date_diff('second', newest, TIMESTAMP '2024-06-30 12:00:00') > 900) AS stale
FROM (SELECT max(operation_state_datetime) AS newest FROM signal_states
      WHERE operation_state_datetime <= TIMESTAMP '2024-06-30 12:00:00')
"""
