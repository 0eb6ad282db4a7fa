import datetime as dt

import pytest

from roadops.plans import requests as rq
from tests.oracle import assert_same

CASES = [
    (rq.notes_archive, rq.NOTES_ARCHIVE_SQL),
    (rq.escape_xml_ascii_query, rq.ESCAPE_XML_ASCII_SQL),
    (rq.strip_markup_query, rq.STRIP_MARKUP_SQL),
    (rq.normalize_flags, rq.NORMALIZE_FLAGS_SQL),
    (rq.request_ranking, rq.REQUEST_RANKING_SQL),
    (rq.request_due_dates, rq.REQUEST_DUE_DATES_SQL),
    (rq.request_asset_assignment, rq.REQUEST_ASSET_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_request_queries_match_sql(spark, mid_dir, odd_dir, query, sql):
    assert_same(query(spark, mid_dir), sql, mid_dir)
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_text_examples(spark):
    from pyspark.sql import functions as F
    from roadops.functions.text import escape_xml_ascii, strip_markup
    df = spark.createDataFrame([("a<br />b <> <i>", "café <b> & 'x'")], "m string, t string")
    r = df.select(strip_markup("m").alias("s"), escape_xml_ascii("t").alias("e"),
                  escape_xml_ascii(F.lit("<"), legacy=True).alias("l")).first()
    assert r["s"] == "ab  i"
    assert r["e"] == "caf &lt;b&gt; &amp; &apos;x&apos;"
    assert r["l"] == "&amp;lt;"


def _pandas_counter():
    import pandas as pd
    from pandas.tseries.holiday import USFederalHolidayCalendar
    from pandas.tseries.offsets import CustomBusinessDay
    holidays = USFederalHolidayCalendar().holidays("2000-01-01", "2040-12-31")
    freq = CustomBusinessDay(holidays=holidays)
    return lambda start, end: len(pd.date_range(start=start, end=end, freq=freq)) - 1


def test_review_days_match_pandas_calendar(spark, mid_dir, odd_dir):
    from zoneinfo import ZoneInfo
    from roadops.sources.tables import read_table
    central = ZoneInfo("America/Chicago")
    as_of = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    count = _pandas_counter()
    for d in (mid_dir, odd_dir):
        permits = read_table(spark, d, "permits").collect()
        want = {}
        for p in permits:
            if p["SUBMITTED_DATE"] is None:
                continue
            s = dt.datetime.fromtimestamp(p["SUBMITTED_DATE"] / 1000, central).replace(tzinfo=None)
            e = (dt.datetime.fromtimestamp(p["REVIEW_COMPLETED_DATE"] / 1000, central) if p["REVIEW_COMPLETED_DATE"]
                 is not None else as_of.astimezone(central)).replace(tzinfo=None)
            days = count(s, e)
            if p["DAYS_ELAPSED"] != days:
                want[p["id"]] = days
        got = {r["id"]: r["DAYS_ELAPSED"] for r in rq.permit_review_days(spark, d).collect()}
        assert got == want


def test_calendar_edges(spark):
    from pyspark.sql import functions as F
    from roadops.operators.calendar import is_federal_holiday
    days = ["2021-12-31", "2022-01-17", "2023-07-04", "2021-06-18", "2023-11-23", "2020-12-25", "2024-05-27",
            "2024-06-19", "2023-11-10", "2022-12-26", "2024-07-05"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    got = [r[0] for r in df.select(is_federal_holiday(F.col("d"))).collect()]
    assert got == [True] * 10 + [False]


def test_requests_without_a_location_are_rejected(spark):
    # made-up requests and one signal at the origin's side
    requests = spark.createDataFrame([("a", "1", 5.0, 5.0), ("b", "2", 0.0, 5.0), ("c", "3", 5.0, 0.0), ("d", "4", None, 5.0), ("e", "5", 90.0, 5.0)],
                                     "id string, SR_NUMBER string, CSR_X_VALUE double, CSR_Y_VALUE double")
    signals = spark.createDataFrame([(7, 4.0, 4.0)], "SIGNAL_ID long, LOCATION_x double, LOCATION_y double")
    rows, rejects = rq.assign_assets(requests, signals)
    assert {r["id"]: r["assign_status"] for r in rows.collect()} == {"a": "assigned", "e": "no_asset_found"}
    assert {r["id"] for r in rejects.collect()} == {"b", "c", "d"}
