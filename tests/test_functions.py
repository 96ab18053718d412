"""Parsers, exact rounding and ages against plain-Python statements of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carestar.functions import parsing
from carestar.functions.parsing import (
    completed_years,
    duration_micros,
    parse_amount,
    parse_date,
    parse_event_time,
    parse_timestamp,
    rounded_quotient,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_amount(spark):
    values = ["139.995", "139.994", "-0.005", "12", ".5", "$12.00", "N/A", "", None, " 12.5", "1e5",
              "99999999999.99"]
    got = one_column(spark, values, parse_amount)
    assert got == [Decimal("140.00"), Decimal("139.99"), Decimal("-0.01"), Decimal("12.00"),
                   Decimal("0.50"), None, None, None, None, None, None, None]


def test_parse_dates_and_times(spark):
    values = ["2019-02-17", "2019-02-17T05:07:38Z", "03/01/2020", "2019-02-30", "", None, "2020"]
    assert one_column(spark, values, parse_date) == [
        dt.date(2019, 2, 17), dt.date(2019, 2, 17), None, None, None, None, None,
    ]
    stamps = ["2019-02-17T05:07:38Z", "2019-02-17T05:07:38", "2019-02-17", "2019-02-17 05:07:38", None]
    assert one_column(spark, stamps, parse_timestamp) == [
        dt.datetime(2019, 2, 17, 5, 7, 38), dt.datetime(2019, 2, 17, 5, 7, 38), None, None, None,
    ]
    assert one_column(spark, stamps, parse_event_time)[2] == dt.datetime(2019, 2, 17)


def python_age(birth: dt.date, end: dt.date) -> int:
    years = end.year - birth.year
    return years - 1 if (end.month, end.day) < (birth.month, birth.day) else years


def test_completed_years_leap_days(spark):
    pairs = [
        (dt.date(2000, 2, 29), dt.date(2021, 2, 28)),
        (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
        (dt.date(2000, 2, 29), dt.date(2024, 2, 29)),
        (dt.date(1980, 2, 28), dt.date(2025, 2, 28)),
        (dt.date(1990, 12, 31), dt.date(2025, 2, 28)),
    ]
    df = spark.createDataFrame(pairs, "b date, e date")
    got = [r[0] for r in df.select(completed_years("b", "e")).collect()]
    assert got == [python_age(b, e) for b, e in pairs] == [20, 21, 24, 45, 34]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**15, 10**15), st.integers(-10**9, 10**9)), min_size=1, max_size=20
    )
)
def test_rounded_quotient_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient("n", "d")).collect()]
    for (n, d), value in zip(pairs, got):
        if d == 0:
            assert value is None
            continue
        exact = Fraction(n, d)
        sign = -1 if exact < 0 else 1
        hundredths = (abs(exact) * 100 * 2 + 1) // 2
        expected = Decimal(sign * int(hundredths)) / 100
        assert value == expected


def test_durations_ignore_the_session_time_zone(spark):
    """Wall-clock spans across a daylight-saving change keep their length."""
    df = spark.createDataFrame(
        [("2020-03-08T01:30:00Z", "2020-03-08T03:30:00Z"), ("2020-11-01T00:30:00Z", "2020-11-01T02:30:00Z")],
        "s string, e string",
    ).select(parse_timestamp("s").alias("s"), parse_timestamp("e").alias("e"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(duration_micros("s", "e")).collect()]
            assert got == [7_200_000_000, 7_200_000_000], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_durations_do_not_depend_on_the_session_time_zone(spark):
    # The hour from 02:00 does not exist on this day in New York, nor on 29 March in Berlin.
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = [("2020-03-08T02:30:00Z", "2020-03-08T03:30:00Z"), ("2020-03-29T01:30:00Z", "2020-03-29T03:30:00Z")]
    try:
        for name in ("UTC", "America/New_York", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            times = spark.createDataFrame(rows, "a string, b string")
            micros = parsing.duration_micros(parsing.parse_timestamp("a"), parsing.parse_timestamp("b"))
            assert [r[0] for r in times.select(micros).collect()] == [3_600_000_000, 7_200_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_trailing_line_break_is_no_valid_value(spark):
    row = spark.createDataFrame([("12.5\n", "2020-01-01T00:00:00Z\n", "2020-01-01\n")], "n string, t string, d string").select(
        parsing.parse_amount("n"), parsing.parse_timestamp("t"), parsing.parse_event_time("d")
    )
    assert tuple(row.first()) == (None, None, None)
