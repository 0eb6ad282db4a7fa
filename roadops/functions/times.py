"""Time conversions for road-operations data.

Three time conventions meet in these tables: epoch milliseconds (record-app dates),
instants (``timestamp`` columns such as poll and receipt times) and US Central
wall-clock times held as ``timestamp_ntz`` (detector readings, controller reports,
counter files).  Every helper here is independent of ``spark.sql.session.timeZone``:
instants are moved through epoch arithmetic and wall-clock values stay ``timestamp_ntz``,
so a job gives the same answer whatever zone the session runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTRAL = "America/Chicago"

# Text layout of an ISO-8601 time without its offset; the offset is appended separately.
ISO_NO_OFFSET = "yyyy-MM-dd'T'HH:mm:ss"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_wall_clock() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz``."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def millis_to_utc_wall_clock(ms: Column | str) -> Column:
    """Epoch milliseconds as the UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", col(ms), epoch_wall_clock())


def instant_to_utc_wall_clock(ts: Column | str) -> Column:
    """A ``timestamp`` instant as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), epoch_wall_clock())


def wall_clock_to_epoch_seconds(ntz: Column | str, zone: str = CENTRAL) -> Column:
    """Whole epoch seconds of a wall-clock time read in ``zone``."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), col(ntz))
    return F.timestamp_diff("SECOND", epoch_wall_clock(), utc)


def wall_clock_to_epoch_millis(ntz: Column | str, zone: str = CENTRAL) -> Column:
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), col(ntz))
    return F.timestamp_diff("MILLISECOND", epoch_wall_clock(), utc)


def wall_clock_to_instant(ntz: Column | str, zone: str = CENTRAL) -> Column:
    """Relabel a naive wall-clock time as ``zone`` and return the instant."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), col(ntz))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch_wall_clock(), utc))


def instant_to_wall_clock(ts: Column | str, zone: str = CENTRAL) -> Column:
    """The wall-clock time in ``zone`` of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant_to_utc_wall_clock(ts))


def millis_to_instant(ms: Column | str) -> Column:
    return F.timestamp_millis(col(ms))


def instant_to_millis(ts: Column | str) -> Column:
    return F.unix_millis(col(ts))


def millis_to_iso_utc(ms: Column | str) -> Column:
    """Epoch ms as ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return F.concat(F.date_format(millis_to_utc_wall_clock(ms), ISO_NO_OFFSET), F.lit("+00:00"))


def instant_to_iso_utc(ts: Column | str) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss+00:00``."""
    return F.concat(F.date_format(instant_to_utc_wall_clock(ts), ISO_NO_OFFSET), F.lit("+00:00"))


def millis_to_iso(ms: Column | str, zone: str = CENTRAL) -> Column:
    """Epoch ms as ISO text in ``zone`` with its numeric offset, e.g. ``-05:00``."""
    utc = millis_to_utc_wall_clock(ms)
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    offset = F.timestamp_diff("MINUTE", utc, local)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset)
    return F.when(
        col(ms).isNotNull(),
        F.concat(
            F.date_format(local, ISO_NO_OFFSET),
            sign,
            F.lpad((mag / 60).cast("int").cast("string"), 2, "0"),
            F.lit(":"),
            F.lpad((mag % 60).cast("string"), 2, "0"),
        ),
    )


def local_millis(ts: Column | str, zone: str = CENTRAL, offset_ms: int = 0) -> Column:
    """'Local' epoch ms of an instant: its ``zone`` wall clock counted as if it were UTC.

    The record app stores dates this way; ``offset_ms`` pushes the stamp ahead so that
    the next incremental publish sees the row.
    """
    local = instant_to_wall_clock(ts, zone)
    return F.timestamp_diff("MILLISECOND", epoch_wall_clock(), local) + F.lit(offset_ms)


def reading_time_parts(ntz: Column | str) -> dict[str, Column]:
    """Local date parts of a wall-clock reading; weekday counts Sunday as 0."""
    t = col(ntz)
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "day_of_week": F.dayofweek(t) - 1,
    }


def nearest_time_bin(ntz: Column | str, minutes: int = 15) -> Column:
    """Nearest ``minutes`` bin of the time of day as ``HH:mm``; seconds are ignored.

    Minute 7 rounds down and 8 up; the bin wraps at midnight, so 23:53 gives ``00:00``
    while the date stays on the reading's own day.
    """
    t = col(ntz)
    of_day = F.hour(t) * 60 + F.minute(t)
    half = minutes // 2
    binned = F.pmod(F.floor((of_day + half) / minutes) * minutes, 1440).cast("int")
    return F.concat(
        F.lpad((binned / 60).cast("int").cast("string"), 2, "0"),
        F.lit(":"),
        F.lpad((binned % 60).cast("string"), 2, "0"),
    )


_US_DATE_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}) ?([AaPp][Mm])$"


def parse_us_wall_clock(date_text: Column | str, time_text: Column | str) -> Column:
    """``M/D/YYYY`` plus ``h:mm AM`` as a ``timestamp_ntz``; NULL when it is not a valid time.

    Built from the text's parts with ``try_make_timestamp_ntz``, so the result never
    depends on the session time zone.
    """
    text = F.concat_ws(" ", F.trim(col(date_text)), F.trim(col(time_text)))

    def part(i: int) -> Column:
        return F.regexp_extract(text, _US_DATE_TIME, i).try_cast("int")
    h12 = part(4)
    pm = F.upper(F.regexp_extract(text, _US_DATE_TIME, 6)) == "PM"
    hour = F.pmod(h12, F.lit(12)) + F.when(pm, 12).otherwise(0)
    ok = text.rlike(_US_DATE_TIME) & h12.between(1, 12)
    return F.when(ok, F.try_make_timestamp_ntz(part(3), part(1), part(2), hour, part(5), F.lit(0)))


def parse_study_time(date_text: Column | str, time_text: Column | str, zone: str = CENTRAL) -> Column:
    """``M/D/YYYY`` plus ``h:mm AM`` read in ``zone``, as an instant; NULL when it does not parse."""
    return wall_clock_to_instant(parse_us_wall_clock(date_text, time_text), zone)


# Month abbreviations of RFC 822 dates, January first.
MONTH_ABBREVIATIONS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")
_RFC822 = r"(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?"


def parse_rfc822_wall_clock(text: Column | str) -> Column:
    """The wall-clock part of an RFC 822 date (``Mon, 01 Apr 2024 03:11:11 -0500``) as a
    ``timestamp_ntz``, ignoring the offset; NULL when it does not parse."""
    t = col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _RFC822, i)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(part(2))).cast("int")
    secs = F.coalesce(F.nullif(part(6), F.lit("")).try_cast("int"), F.lit(0))
    return F.when(t.rlike(_RFC822) & (month > 0), F.try_make_timestamp_ntz(
        part(3).try_cast("int"), month, part(1).try_cast("int"), part(4).try_cast("int"),
        part(5).try_cast("int"), secs))


def parse_rfc822_utc(text: Column | str) -> Column:
    """The UTC wall clock of an RFC 822 date, its numeric offset applied; without one it is UTC."""
    offset = F.regexp_extract(col(text), r"([+-]\d{4})\s*$", 1)
    minutes = F.coalesce(F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 4, 2).try_cast("int"), F.lit(0))
    east = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return parse_rfc822_wall_clock(text) - F.make_dt_interval(F.lit(0), F.lit(0), east)


def study_time_parts(instant: Column | str) -> dict[str, Column]:
    """UTC parts of a study time: year, month, day, weekday with Monday 0, ``HH:mm``."""
    utc = instant_to_utc_wall_clock(instant)
    return {
        "YEAR": F.year(utc),
        "MONTH": F.month(utc),
        "DAY_OF_MONTH": F.dayofmonth(utc),
        "DAY_OF_WEEK": F.weekday(utc),
        "TIME": F.date_format(utc, "HH:mm"),
    }


def parse_due_date(text: Column | str) -> Column:
    """``DEC 04, 2018`` (month name in any case) as a date; NULL when not a valid date."""
    return F.try_to_date(F.trim(col(text)), "MMM d, yyyy")


def format_us_date(d: Column | str) -> Column:
    return F.date_format(col(d), "MM/dd/yyyy")


def wall_clock_literal(text: str) -> Column:
    """A ``timestamp_ntz`` literal such as ``2024-06-15 00:00:00``."""
    return F.to_timestamp_ntz(F.lit(text))


def instant_literal(text: str) -> Column:
    """An instant given as UTC text, such as ``2024-07-01 00:00:00``."""
    return wall_clock_to_instant(wall_clock_literal(text), "UTC")
