"""Business-day calendar and elapsed business days.

The calendar is a small date table (one row per day of the span the data needs), built
with ``sequence`` on the executors, flagged with weekends and observed US federal
holidays and carrying a running count of business days.  Elapsed days are then two
equi-joins to it and a subtraction.  Dates end in year 9999, so the table stays under four
million rows whatever the data hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fixed-date federal holidays as (month, day); on a Saturday they are observed the Friday
# before, on a Sunday the Monday after (possibly in the neighbouring year).
FIXED_HOLIDAYS = ((1, 1), (7, 4), (11, 11), (12, 25))
# Juneteenth (June 19), observed the same way, from this year on.
JUNETEENTH = (6, 19)
JUNETEENTH_FROM = 2021


def _is_fixed(d: Column, juneteenth: bool) -> Column:
    m, dom = F.month(d), F.dayofmonth(d)
    cond = F.lit(False)
    for mm, dd in FIXED_HOLIDAYS:
        cond = cond | ((m == mm) & (dom == dd))
    if juneteenth:
        cond = cond | ((m == JUNETEENTH[0]) & (dom == JUNETEENTH[1]) & (F.year(d) >= JUNETEENTH_FROM))
    return cond


def is_federal_holiday(d: Column, juneteenth: bool = True) -> Column:
    """Whether date ``d`` is an observed US federal holiday."""
    dow = F.dayofweek(d)  # 1 = Sunday ... 7 = Saturday
    dom = F.dayofmonth(d)
    m = F.month(d)
    weekday = (dow >= 2) & (dow <= 6)
    observed_fixed = ((weekday & _is_fixed(d, juneteenth))
                      | ((dow == 6) & _is_fixed(F.date_add(d, 1), juneteenth))
                      | ((dow == 2) & _is_fixed(F.date_sub(d, 1), juneteenth)))
    monday, thursday = dow == 2, dow == 5
    nth = F.floor((dom - 1) / 7) + 1
    floating = ((m == 1) & monday & (nth == 3)           # Martin Luther King Jr. Day
                | (m == 2) & monday & (nth == 3)         # Washington's Birthday
                | (m == 5) & monday & (dom + 7 > 31)     # Memorial Day, last Monday
                | (m == 9) & monday & (nth == 1)         # Labor Day
                | (m == 10) & monday & (nth == 2)        # Columbus Day
                | (m == 11) & thursday & (nth == 4))     # Thanksgiving
    return observed_fixed | floating


def business_calendar(spark, start: Column | str, end: Column | str, juneteenth: bool = True) -> DataFrame:
    """Dates from ``start`` to ``end`` with ``is_business`` (0/1) and ``cum``, the running count.

    ``start`` and ``end`` are date literals or expressions over a one-row DataFrame.
    """
    s = F.to_date(F.lit(start)) if isinstance(start, str) else start
    e = F.to_date(F.lit(end)) if isinstance(end, str) else end
    days = spark.range(1).select(F.explode(F.sequence(s, e)).alias("cal_date"))
    return with_running_count(days, juneteenth)


def with_running_count(days: DataFrame, juneteenth: bool = True) -> DataFrame:
    d = F.col("cal_date")
    flagged = days.select(
        "cal_date",
        F.when((F.dayofweek(d).between(2, 6)) & ~is_federal_holiday(d, juneteenth), 1).otherwise(0)
        .alias("is_business"))
    # The calendar is one row per day of a bounded span, so an unpartitioned running sum is cheap.
    w = Window.orderBy("cal_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("cum", F.sum("is_business").over(w))


def calendar_for(rows: DataFrame, start_col: str, end_col: str, juneteenth: bool = True) -> DataFrame:
    """The calendar covering every date in two timestamp columns of ``rows``."""
    bounds = rows.agg(
        F.least(F.min(F.to_date(start_col)), F.min(F.to_date(end_col))).alias("lo"),
        F.greatest(F.max(F.to_date(start_col)), F.max(F.to_date(end_col))).alias("hi"),
    ).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("cal_date"))
    return with_running_count(days, juneteenth)


def business_days_elapsed(rows: DataFrame, start_col: str, end_col: str, out_col: str = "days",
                          juneteenth: bool = True) -> DataFrame:
    """Business days in the closed range of two wall-clock timestamps, minus one.

    With ``cum`` the running count and ``b`` the business flag:
    ``n = cum(end) - cum(start) + b(start) - late``, where ``late`` is 1 when either end
    is a business day and the end's time of day is before the start's; the result is
    ``max(n, 0) - 1``, so a reversed or all-weekend range gives -1 and a same-day one 0.
    """
    cal = calendar_for(rows, start_col, end_col, juneteenth)
    s = cal.select(F.col("cal_date").alias("_sd"), F.col("is_business").alias("_sb"), F.col("cum").alias("_sc"))
    e = cal.select(F.col("cal_date").alias("_ed"), F.col("is_business").alias("_eb"), F.col("cum").alias("_ec"))
    j = (rows.join(s, F.to_date(rows[start_col]) == F.col("_sd"), "left")
         .join(e, F.to_date(rows[end_col]) == F.col("_ed"), "left"))

    def tod(c: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.date_trunc("DAY", F.col(c)), F.col(c))

    late = F.when(((F.col("_sb") == 1) | (F.col("_eb") == 1)) & (tod(end_col) < tod(start_col)), 1).otherwise(0)
    n = F.col("_ec") - F.col("_sc") + F.col("_sb") - late
    return j.withColumn(out_col, (F.greatest(n, F.lit(0)) - 1).cast("int")) \
        .drop("_sd", "_sb", "_sc", "_ed", "_eb", "_ec")
