"""Date helpers for the text layouts that registry extracts use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Layouts, as Spark datetime patterns.  One-letter month and day fields also
# accept two digits, so '1/5/2020' and '01/05/2020' both parse.
MDY_DASH = "M-d-yyyy"
MDY_SLASH = "M/d/yyyy"
COMPACT = "yyyyMMdd"


def parse_date(col: Column | str, layout: str) -> Column:
    """Text to date; text that does not fit the layout gives NULL."""
    return F.try_to_date(_col(col), layout)


def parse_mdy_dash(col: Column | str) -> Column:
    return parse_date(col, MDY_DASH)


def parse_mdy_slash(col: Column | str) -> Column:
    return parse_date(col, MDY_SLASH)


def parse_compact(col: Column | str) -> Column:
    """yyyyMMdd text to date, NULL when absent or not a real date."""
    c = _col(col)
    return F.when(c.rlike(r"^\d{8}$"), parse_date(c, COMPACT))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from start to end, as bigint; NULL while either is NULL."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def quarter_label(col: Column | str) -> Column:
    """'2024Q1' style label of a date."""
    c = _col(col)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def week_monday(col: Column | str) -> Column:
    """The Monday on or before a date."""
    c = _col(col)
    return F.date_sub(c, F.weekday(c))


# Fixed time-of-day suffix that weekly snapshot names carry.
SNAPSHOT_SUFFIX = "T03-00-00-0400"


def snapshot_stamp(col: Column | str) -> Column:
    """Weekly snapshot name: the week's Monday as yyyy-MM-dd plus the fixed suffix."""
    return F.concat(F.date_format(week_monday(col), "yyyy-MM-dd"), F.lit(SNAPSHOT_SUFFIX))


def window_start(as_of: dt.date, years_lookback: int) -> dt.date:
    """1 January of year(as_of) - years_lookback: the scorecard window's first day."""
    return dt.date(as_of.year - years_lookback, 1, 1)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Works from epoch seconds, so a session configured for another zone does
    not move instants near midnight to a neighbouring day.
    """
    c = _col(col)
    return F.date_from_unix_date(F.floor(c.cast("double") / 86400).cast("int"))
