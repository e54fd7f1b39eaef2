import datetime as dt

import pytest

from resolog.operators.parse import parse_timestamps

CASES = [
    ("Wed Oct 31 22:30:00 EDT 2012", dt.date(2012, 11, 1)),
    ("Wed Oct 31 22:30:00 -0400 2012", dt.date(2012, 11, 1)),
    ("Sun Jul 01 19:30:00 EST 2012", dt.date(2012, 7, 2)),
    ("Sat Sep 01 01:40:37 GMT 2012", dt.date(2012, 9, 1)),
    ("Mon Oct 01 12:00:00 PDT 2012", dt.date(2012, 10, 1)),
    ("2013-01-01 00:30:00.000+0200", dt.date(2012, 12, 31)),
    ("2012-01-05 23:59:59.999Z", dt.date(2012, 1, 5)),
    ("2012-10-01 12:00:00.000+0000 x", dt.date(2012, 10, 1)),
    ("2012-09-01 07:42:42.892+0530", dt.date(2012, 9, 1)),
    ("2012-02-30 00:00:00.000+0000", None),
    ("2014-13-01 00:00:00.000Z", None),
    ("2012-10-01 24:00:00.000Z", None),
    ("Mon Oct 01 12:00:00 XST 2012", None),
    ("2013-05-0", None),
    ("2012-10-01 12:00:00.000+000", None),
    ("yesterday", None),
    ("-", None),
    ("", None),
]


def _epoch(text):
    if text.startswith("20"):
        base = dt.datetime.strptime(text[:23], "%Y-%m-%d %H:%M:%S.%f")
        zone = text[23:28]
        offset = 0 if zone.startswith("Z") else int(zone[0] + "1") * (int(zone[1:3]) * 60 + int(zone[3:5]))
    else:
        parts = text.split(" ")
        base = dt.datetime.strptime(" ".join(parts[1:4] + parts[5:6]), "%b %d %H:%M:%S %Y")
        names = {"EDT": -240, "EST": -300, "GMT": 0, "PDT": -420}
        z = parts[4]
        offset = names[z] if z in names else int(z[0] + "1") * (int(z[1:3]) * 60 + int(z[3:5]))
    return int((base - dt.timedelta(minutes=offset) - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_layouts_and_rejections(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "time_text string")
        got = {r.time_text: (r.day, r.epoch_ms) for r in parse_timestamps(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text, day in CASES:
        assert got[text][0] == day, text
        if day is not None:
            assert got[text][1] == _epoch(text), text
        else:
            assert got[text][1] is None


def test_reporting_zone_with_daylight_saving(spark):
    df = spark.createDataFrame(
        [("2013-03-10 06:30:00.000Z",), ("2013-11-03 05:30:00.000Z",), ("2013-07-01 03:59:00.000Z",)], "time_text string"
    )
    got = {r.time_text: r.day for r in parse_timestamps(df, zone="America/New_York").collect()}
    assert got["2013-03-10 06:30:00.000Z"] == dt.date(2013, 3, 10)
    assert got["2013-11-03 05:30:00.000Z"] == dt.date(2013, 11, 3)
    assert got["2013-07-01 03:59:00.000Z"] == dt.date(2013, 6, 30)
