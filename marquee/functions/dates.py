"""Date expressions: request dates, week ranges and release dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts of the upstream strings: week ranges are "yyyyMMdd~yyyyMMdd";
# release dates come as "yyyy-MM-dd" on charts and "yyyyMMdd" in details.
RANGE_DATE = "yyyyMMdd"
DASHED_DATE = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_length(d: Column | str) -> Column:
    """Number of days in the month of ``d`` (leap years counted)."""
    return F.dayofmonth(F.last_day(_col(d)))


def target_date_text(d: Column | str) -> Column:
    """The zero-padded ``yyyyMMdd`` text a chart request names its date by."""
    return F.date_format(_col(d), RANGE_DATE)


def range_start(show_range: Column | str) -> Column:
    """First day of a week range: its first 8 characters as ``yyyyMMdd``, else null."""
    return F.try_to_date(F.substring(_col(show_range), 1, 8), RANGE_DATE)


def range_end(show_range: Column | str) -> Column:
    """Last day of a week range: characters 10 to 17 as ``yyyyMMdd``, else null."""
    return F.try_to_date(F.substring(_col(show_range), 10, 8), RANGE_DATE)


def monday_on_or_before(d: Column | str) -> Column:
    """The Monday that starts the Monday-Sunday week holding ``d``."""
    c = _col(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def parse_open_date(text: Column | str) -> Column:
    """A release date given as ``yyyy-MM-dd`` or ``yyyyMMdd``; null when blank or invalid."""
    c = _col(text)
    return F.coalesce(F.try_to_date(c, DASHED_DATE), F.try_to_date(c, RANGE_DATE))
