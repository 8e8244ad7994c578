"""Column builders on hand-made odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkfunnel.functions.dates import DateWindow, present_date, seconds_of_day
from linkfunnel.functions.ip import ipv4_number, strip_mapped_prefix
from linkfunnel.functions.order import REGION_ORDER, ZONE_ORDER, order_key
from linkfunnel.functions.text import (
    PHONE_PATTERN,
    clean_name,
    join_name,
    link_code,
    phone_reject_reason,
    phone_valid,
    split_list,
    strip_ws,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_phone_rule(spark):
    # Made-up phone numbers covering each way the rule can fail.
    values = [
        "9876543210", " 9876543210\t", "9876543210\n", "987654321", "98765432101", "4876543210",
        "98765 43210", "+919876543210", None, "", "   ", "５876543210",
    ]
    assert one_col(spark, values, phone_valid) == [
        True, True, True, False, False, False, False, False, False, False, False, False,
    ]
    assert one_col(spark, values, phone_reject_reason) == [
        None, None, None, "length", "length", "first_digit", "non_digit", "non_digit", "blank", "blank", "blank",
        "non_digit",
    ]
    assert one_col(spark, [" 98 76\t\n", None], strip_ws) == ["98 76", None]


def test_names(spark):
    df = spark.createDataFrame(
        [("Ana", "Ruiz"), ("Ana", ""), ("Ana", None), (None, None), ("Zoë  O'Neil!", "x_1")], "f string, l string"
    )
    out = df.select(join_name("f", "l").alias("n")).select("n", clean_name("n").alias("c")).collect()
    assert [tuple(r) for r in out] == [
        ("Ana Ruiz", "Ana Ruiz"), ("Ana ", "Ana"), ("Ana ", "Ana"), (" ", ""), ("Zoë  O'Neil! x_1", "Zo  ONeil x_1"),
    ]


def test_link_code(spark):
    urls = [
        "https://s.example.net/abc123def0", "https://s.example.net/abc123def0?utm=1", "https://s.example.net/abc123def0#x",
        "https://s.example.net/abc123def0/", "https://s.example.net/ABC123DEF0", "https://s.example.net/",
        "https://s.example.net", "https://s.example.net/favicon.ico", None,
    ]
    assert one_col(spark, urls, link_code) == [
        "abc123def0", "abc123def0", "abc123def0", "abc123def0", "ABC123DEF0", None, None, "favicon.ico", None,
    ]


def test_split_list(spark):
    values = ["UP, West ,HP", "", None, " , ,", "North,,North", " a\t, b "]
    assert one_col(spark, values, split_list) == [["UP", "West", "HP"], [], [], [], ["North", "North"], ["a", "b"]]


def test_present_date(spark):
    values = ["2024-12-18", " 2024-12-18 ", "", None, "0000-00-00", "2024-02-30", "2024-1-5", "18/12/2024"]
    assert one_col(spark, values, present_date) == [
        dt.date(2024, 12, 18), dt.date(2024, 12, 18), None, None, None, None, None, None,
    ]


def test_ipv4(spark):
    values = ["10.0.0.1", "::ffff:10.0.0.1", "2001:db8::1", "256.1.1.1", None, "", "1.2.3"]
    nums = one_col(spark, values, lambda c: ipv4_number(strip_mapped_prefix(c)), "string")
    assert nums == [167772161, 167772161, None, None, None, None, None]


def test_order_key(spark):
    assert one_col(spark, ["Central", "West", "Islands", None, "west"], lambda c: order_key(c, REGION_ORDER)) == [
        1, 6, 0, 0, 0,
    ]
    assert one_col(spark, ["UP", "UP Central", "Delhi"], lambda c: order_key(c, ZONE_ORDER)) == [1, 13, 14]


def test_windows():
    assert DateWindow.last_days("2024-12-18", 15) == DateWindow(dt.date(2024, 12, 3), dt.date(2024, 12, 18))
    assert DateWindow.week_to_date("2024-12-18").start == dt.date(2024, 12, 16)
    # The week of 1 Jan 2024 (a Monday) does not reach 30 Dec 2024 of the same ISO week number.
    wk = DateWindow.week("2024-01-01")
    assert wk.start == dt.date(2024, 1, 1) and wk.end == dt.date(2024, 1, 7)
    # A week crossing the new year is cut to the calendar year.
    assert DateWindow.week("2024-12-31") == DateWindow(dt.date(2024, 12, 30), dt.date(2024, 12, 31))
    assert DateWindow.month("2024-02-10") == DateWindow(dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_date_helpers(spark):
    from linkfunnel.functions.dates import shift_date_text
    from linkfunnel.functions.text import shorter_than_bytes

    assert one_col(spark, ["2024-12-30", "2024-02-28", "", None], lambda c: shift_date_text(c, 2)) == [
        "2025-01-01", "2024-03-01", None, None,
    ]
    assert one_col(spark, ["abc", "äbc", "abcd"], lambda c: shorter_than_bytes(c, 4)) == [True, False, False]


def test_report_ranges_are_checked():
    import pytest

    with pytest.raises(ValueError):
        DateWindow.required("2024-12-01", None)
    with pytest.raises(ValueError):
        DateWindow.required("null", "2024-12-01")
    assert DateWindow.optional("", "2024-12-01") is None
    assert DateWindow.optional("2024-12-01", "2024-12-02") == DateWindow(dt.date(2024, 12, 1), dt.date(2024, 12, 2))


def test_utc_now_ignores_session_zone(spark):
    from linkfunnel.functions.dates import utc_literal, utc_now

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.range(1).select(
            utc_now().alias("now"), utc_literal(dt.datetime(2024, 12, 18, 6, 0, 0)).alias("lit")
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert abs((row["now"] - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).total_seconds()) < 300
    assert row["lit"] == dt.datetime(2024, 12, 18, 6, 0, 0)


def test_patterns_take_no_line_end(spark):
    texts = ["9876543210\n", "9876543210\u0085", "10.0.0.1\n", "10.0.0.1\u0085", "2024-01-01\u0085"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert df.where(F.col("t").rlike(PHONE_PATTERN)).count() == 0
    assert df.where(ipv4_number("t").isNotNull() | present_date("t").isNotNull()).count() == 0


def test_seconds_of_day(spark):
    cases = {"00:00:00": 0, " 23:59:59 ": 86399, "12:05:00 AM": 300, "12:05:00 PM": 43500, "1:00:01 PM": 46801,
             "24:00:00": None, "13:00:00 PM": None, "9:00:00": None, "": None, None: None, "10:60:00": None}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "t string, want int")
    assert df.where(~seconds_of_day("t").eqNullSafe(F.col("want"))).collect() == []
