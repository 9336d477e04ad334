"""Text expressions for display and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chart label of a quarter: the number followed by the Korean word for quarter.
QUARTER_LABEL = "%d분기"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands(n: Column | str) -> Column:
    """Integer text grouped by three digits with commas, no decimals: 1234567 -> '1,234,567'."""
    return F.format_number(_col(n), 0)


def quarter_label(quarter: Column | str, template: str = QUARTER_LABEL) -> Column:
    """Chart label of a quarter number, e.g. 3 -> '3분기'."""
    return F.format_string(template, _col(quarter))


def all_digits(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(_col(text).rlike(r"\A[0-9]+\z"), F.lit(False))


def whole_number(text: Column | str) -> Column:
    """True when the text is all digits and fits a 64-bit integer."""
    return all_digits(text) & _col(text).try_cast("bigint").isNotNull()


def blank_to_null(text: Column | str) -> Column:
    """Null for a missing or empty string, the string otherwise."""
    c = _col(text)
    return F.when(c != "", c)
