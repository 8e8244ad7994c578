"""Date column builders.

Campaign tables keep dates as text: NULL, '', 'yyyy-MM-dd', sometimes '0000-00-00'. A date is
*present* when its trimmed text is a valid calendar date; everything else means "not happened".
Event times are stored as TIMESTAMP_NTZ holding the UTC wall clock, so their date, hour and
text forms need no zone conversion; a TIMESTAMP (instant) column is read in the session zone,
which the library's session sets to UTC.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkfunnel.functions.text import strip_ws

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_TEXT = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])(?: ([AP]M))?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def present_date(col: Column | str) -> Column:
    """DateType value of a text date, NULL when absent ('' / NULL / invalid such as 0000-00-00)."""
    t = strip_ws(col)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def utc(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an event time as TIMESTAMP_NTZ."""
    return _c(ts).cast("timestamp_ntz")


def utc_now() -> Column:
    """The current time as a UTC wall clock (TIMESTAMP_NTZ), whatever the session zone."""
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()).cast("timestamp_ntz")


def utc_literal(value: dt.datetime) -> Column:
    """A naive datetime taken as a UTC wall clock (TIMESTAMP_NTZ)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an event time."""
    return F.to_date(utc(ts))


def utc_date_text(ts: Column | str) -> Column:
    """UTC date of an event time as yyyy-MM-dd text."""
    return F.date_format(utc(ts), "yyyy-MM-dd")


def utc_time_text(ts: Column | str) -> Column:
    """UTC time of day of an event time as HH:mm:ss text."""
    return F.date_format(utc(ts), "HH:mm:ss")


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of an event time."""
    return F.hour(utc(ts))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", utc(earlier), utc(later)) / F.lit(3_600_000_000.0)


def seconds_of_day(col: Column | str) -> Column:
    """Seconds since midnight of a time text, 'HH:mm:ss' or 'h:mm:ss AM' / 'h:mm:ss PM'; NULL when it is neither."""
    t = strip_ws(col)
    part = lambda k: F.regexp_extract(t, _TIME_TEXT, k)
    hour, half = F.nullif(part(1), F.lit("")).cast("int"), part(4)
    hour24 = F.when((half == "") & (F.length(part(1)) == 2) & (hour < 24), hour).when(
        (half != "") & hour.between(1, 12), hour % 12 + F.when(half == "PM", 12).otherwise(0))
    return F.when(t.rlike(_TIME_TEXT), hour24 * 3600 + part(2).try_cast("int") * 60 + part(3).try_cast("int"))


def joined_time(date: Column | str, time: Column | str) -> Column:
    """A date and a time text as one UTC wall clock; NULL when either is missing or invalid."""
    return F.timestamp_add("SECOND", seconds_of_day(time), _c(date).cast("timestamp_ntz"))


def shift_date_text(col: Column | str, days: int) -> Column:
    """A yyyy-MM-dd text date moved by ``days``, zero-padded; NULL when the text is no date."""
    return F.date_format(F.date_add(present_date(col), days), "yyyy-MM-dd")


def week_start(d: Column) -> Column:
    """Monday on or before ``d`` (weekday 0 = Monday)."""
    return F.date_sub(d, F.weekday(d))


def as_date(value: str | dt.date) -> dt.date:
    """A date from a date or yyyy-MM-dd text."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


@dataclass(frozen=True)
class DateWindow:
    """Inclusive calendar window; ``end`` None means open ended."""

    start: dt.date
    end: dt.date | None

    @staticmethod
    def of(start: str | dt.date, end: str | dt.date | None) -> DateWindow:
        return DateWindow(as_date(start), None if end is None else as_date(end))

    @staticmethod
    def required(start: str | dt.date | None, end: str | dt.date | None) -> DateWindow:
        """A report's inclusive range; both ends must be given (None, '' and 'null' are missing)."""
        missing = [n for n, v in (("date_from", start), ("date_to", end)) if v in (None, "", "null")]
        if missing:
            raise ValueError(f"missing {' and '.join(missing)}")
        return DateWindow.of(start, end)

    @staticmethod
    def optional(start: str | dt.date | None, end: str | dt.date | None) -> DateWindow | None:
        """A range used only when both ends are given; otherwise no date filter."""
        if start in (None, "", "null") or end in (None, "", "null"):
            return None
        return DateWindow.of(start, end)

    def contains(self, d: Column) -> Column:
        cond = d >= F.lit(self.start)
        if self.end is not None:
            cond = cond & (d <= F.lit(self.end))
        return cond

    @staticmethod
    def day(as_of: str | dt.date) -> DateWindow:
        d = as_date(as_of)
        return DateWindow(d, d)

    @staticmethod
    def last_days(as_of: str | dt.date, days: int = 15, open_ended: bool = False) -> DateWindow:
        """``as_of`` minus ``days`` through ``as_of`` (both ends in), or without upper end."""
        d = as_date(as_of)
        return DateWindow(d - dt.timedelta(days=days), None if open_ended else d)

    @staticmethod
    def week_to_date(as_of: str | dt.date) -> DateWindow:
        d = as_date(as_of)
        return DateWindow(d - dt.timedelta(days=d.weekday()), d)

    @staticmethod
    def week(as_of: str | dt.date) -> DateWindow:
        """Monday-to-Sunday week of ``as_of``, cut to its calendar year."""
        d = as_date(as_of)
        start = d - dt.timedelta(days=d.weekday())
        end = start + dt.timedelta(days=6)
        return DateWindow(max(start, dt.date(d.year, 1, 1)), min(end, dt.date(d.year, 12, 31)))

    @staticmethod
    def month(as_of: str | dt.date) -> DateWindow:
        d = as_date(as_of)
        first = d.replace(day=1)
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        return DateWindow(first, nxt - dt.timedelta(days=1))


def label(d: dt.date) -> str:
    """Report label text of a date, yyyy/MM/dd."""
    return d.strftime("%Y/%m/%d")
