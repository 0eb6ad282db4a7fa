"""Flash transitions from a stream of reports, with each signal's reports kept as streaming state.

Whether a report is a transition depends on the report before it.  State holds the times and flash
values of a signal's reports in one month, nine bytes each, so a busy signal is many small states.
When reports arrive, however late, only they and the reports right after them can change.  What a
batch finds out about these is appended to a log; earlier entries stay as they are, and the latest
one on a report counts.  The first report of a month is compared with the month before on reading,
from one entry for each signal and month.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadops.functions.text import trim_whitespace
from roadops.plans.states import FLASH_STATES, TRANSITION_COLUMNS, transition_kind

STATE = "times binary, flashes binary"
ENTRY = "signal_id string, month int, at timestamp_ntz, before int, now int, last int"


def _entries(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """What new reports of one signal and month say; ``last`` is only set in the entry on the whole month."""
    times, flashes = np.empty(0, "datetime64[us]"), np.empty(0, np.int8)
    if state.exists:
        stored = state.get
        times, flashes = np.frombuffer(stored[0], times.dtype), np.frombuffer(stored[1], np.int8)
    known = len(times)
    new = pd.concat(batches)
    times = np.concatenate([times, new["at"].to_numpy().astype(times.dtype)])
    times, first = np.unique(times, return_index=True)  # of copies, the one known already
    flashes = np.concatenate([flashes, new["flash"].to_numpy(np.int8)])[first]
    added = first >= known
    if not added.any():
        return
    state.update((times.tobytes(), flashes.tobytes()))
    before, after_new = flashes[:-1], added[:-1]
    # A new report that is no transition has no entry yet and needs none.
    told = 1 + np.flatnonzero((added[1:] & (before != flashes[1:])) | (~added[1:] & after_new))
    yield pd.DataFrame({
        "signal_id": key[0], "month": key[1], "at": np.append(times[told], times[0]),
        "before": np.append(flashes[told - 1], 0), "now": np.append(flashes[told], flashes[0]),
        "last": pd.array([None] * len(told) + [int(flashes[-1])], "Int32")})


def transition_entries(reports: DataFrame) -> DataFrame:
    """The log entries of a stream of reports."""
    flash = F.array_position(F.array(*map(F.lit, FLASH_STATES)), F.col("operation_state")).cast("int")
    at = F.col("operation_state_datetime")
    return reports.select(trim_whitespace("signal_id").alias("signal_id"), (F.year(at) * 12 + F.month(at)).alias("month"),
                          at.alias("at"), F.coalesce(flash, F.lit(0)).alias("flash")) \
        .groupBy("signal_id", "month").applyInPandasWithState(_entries, ENTRY, STATE, "Update", "NoTimeout")


def transitions_from(log: DataFrame) -> DataFrame:
    """The transitions that the log of all batches adds up to."""
    def latest(*columns: str) -> Column:
        return F.max_by(F.struct(*columns), "batch_id").alias("said")

    within = log.where("last IS NULL").groupBy("signal_id", "at").agg(latest("before", "now")).select("signal_id", "at", "said.*")
    months = log.where("last IS NOT NULL").groupBy("signal_id", "month").agg(latest("at", "now", "last"))
    before = F.lag("said.last", 1, 0).over(Window.partitionBy("signal_id").orderBy("month"))
    opening = months.select("signal_id", "said.at", before.alias("before"), "said.now")
    values = F.array(*map(F.lit, FLASH_STATES))
    return within.unionByName(opening).where("before <> now").select(
        "signal_id", F.col("at").alias("operation_state_datetime"),
        F.get(values, F.col("before") - 1).alias("from_state"), F.get(values, F.col("now") - 1).alias("to_state")) \
        .withColumn("transition", transition_kind(F.col("from_state"), F.col("to_state"))).select(*TRANSITION_COLUMNS)
