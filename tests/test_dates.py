"""Export dates, week numbers and percent formats."""

import datetime

import pytest
from pyspark.sql import functions as F

from logrill.functions.dates import FORMAT_SPECIFIERS, format_datetime, parse_export_datetime, week_fields


@pytest.mark.parametrize("text, expected", [
    ("960802131400", datetime.datetime(1996, 8, 2, 13, 14, 0)),
    ("691231235959", datetime.datetime(2069, 12, 31, 23, 59, 59)),
    ("700101000000", datetime.datetime(1970, 1, 1, 0, 0, 0)),
    ("20190921093615", datetime.datetime(2019, 9, 21, 9, 36, 15)),
    ("2014-05-17 09:55:47", datetime.datetime(2014, 5, 17, 9, 55, 47)),
    ("2024-02-30 10:00:00", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-01 23:59:60", None),
    ("000000000000", None),
    ("991332256161", None),
    ("n/a", None),
    ("", None),
    ("2014-05-17 09:55:47\r", None),
    ("20190921093615\n", None),
    (None, None),
])
def test_export_datetimes(spark, text, expected):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(parse_export_datetime(F.col("c")).alias("t")).first().t == expected


def _weeks(spark, day):
    df = spark.createDataFrame([(datetime.datetime(day.year, day.month, day.day),)], "t timestamp_ntz")
    return tuple(df.select(*week_fields(F.col("t")).values()).first())


def test_week_fields_of_new_year_1999(spark):
    assert _weeks(spark, datetime.date(1999, 1, 1)) == ("00", "00", "52", "1998", "53", "1998")


def test_week_fields_against_calendar_rules(spark):
    start = datetime.date(1995, 1, 1)
    days = [start + datetime.timedelta(days=i) for i in range(0, 365 * 12, 3)]
    df = spark.createDataFrame([(datetime.datetime(d.year, d.month, d.day),) for d in days], "t timestamp_ntz")
    got = [tuple(r) for r in df.select(*week_fields(F.col("t")).values()).collect()]
    for d, row in zip(days, got):
        doy = d.timetuple().tm_yday
        sunday = d - datetime.timedelta(days=d.isoweekday() % 7)
        iso = d.isocalendar()
        want = (d.strftime("%U"), f"{(doy + 9 - d.weekday()) // 7:02d}",
                f"{(sunday.timetuple().tm_yday + 6) // 7:02d}", f"{sunday.year:04d}",
                f"{iso[1]:02d}", f"{iso[0]:04d}")
        assert row == want, d


def test_format_examples(spark):
    df = spark.createDataFrame([(datetime.datetime(2015, 10, 16, 17, 38, 59, 123456),)], "t timestamp_ntz")
    fmt = lambda f: df.select(format_datetime(F.col("t"), f).alias("s")).first().s
    assert fmt("%Y-%m-%d %T") == "2015-10-16 17:38:59"
    assert fmt("%a %b %c %D %e %j %k %l %p %r") == "Fri Oct 10 16th 16 289 17 5 PM 05:38:59 PM"
    assert fmt("%W %w %M %f %y %% %Q") == "Friday 5 October 123456 15 % Q"
    assert fmt("%D") == "16th"
    assert len(FORMAT_SPECIFIERS) == 31


@pytest.mark.parametrize("day, suffix", [(1, "1st"), (2, "2nd"), (3, "3rd"), (4, "4th"), (11, "11th"),
                                         (12, "12th"), (13, "13th"), (21, "21st"), (22, "22nd"), (31, "31st")])
def test_day_suffixes(spark, day, suffix):
    df = spark.createDataFrame([(datetime.datetime(2020, 1, day),)], "t timestamp_ntz")
    assert df.select(format_datetime(F.col("t"), "%D").alias("s")).first().s == suffix
