"""Calendar expressions: keys, names, periods and idle-time status."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date | None) -> Column:
    """A date literal, or today's date when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def date_key(date: Column) -> Column:
    """``yyyymmdd`` integer key of a date (works for any year)."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def date_key_of(value: dt.date | str) -> int:
    """``yyyymmdd`` key of a Python date, for pruning literal ranges."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return value.year * 10000 + value.month * 100 + value.day


def month_abbrev(date: Column) -> Column:
    """English three-letter month name, 'Jan' to 'Dec'."""
    return F.date_format(date, "MMM")


def calendar_row(date: Column) -> list[Column]:
    """The seven date-dimension columns derived from a date."""
    return [
        date_key(date).alias("date_key"),
        date.alias("full_date"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        month_abbrev(date).alias("month_name"),
        F.quarter(date).alias("quarter"),
    ]


def idle_status(age: Column) -> Column:
    """Label for days since the last purchase; bounds are strict."""
    return (F.when(age > 30, F.lit("30+ days"))
            .when(age > 14, F.lit("14+ days"))
            .when(age > 7, F.lit("7+ days"))
            .otherwise(F.lit("Active")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_text(ts: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> Column:
    """An instant written as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), pattern)


def utc_timestamp(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time such as '2026-12-01 00:00'."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")
