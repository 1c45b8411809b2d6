"""UTC calendar helpers give the same answer whatever the session time zone."""

from __future__ import annotations

import datetime

from tidepool.functions import utc


def test_boundaries_ignore_the_session_time_zone(spark):
    instants = [datetime.datetime(2026, 3, 2, 23, 59, 59, 999999, tzinfo=datetime.timezone.utc),
                datetime.datetime(2026, 3, 1, 0, 0, tzinfo=datetime.timezone.utc),
                datetime.datetime(1969, 12, 31, 23, 30, tzinfo=datetime.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(df.select(utc.utc_date("t").cast("string"), utc.utc_week("t").cast("string"),
                                     utc.utc_hour_of_day("t"), utc.utc_weekday("t"),
                                     utc.utc_hour("t").cast("long")).collect())
        assert results[0] == results[1] == results[2]
        assert [tuple(r)[:4] for r in results[0]] == [
            ("2026-03-02", "2026-03-02", 23, 0), ("2026-03-01", "2026-02-23", 0, 6),
            ("1969-12-31", "1969-12-29", 23, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
