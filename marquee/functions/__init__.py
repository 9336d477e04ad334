"""Column expressions used inside the jobs; all are built-in Spark functions."""

from marquee.functions.dates import (DASHED_DATE, RANGE_DATE, month_length,
                                     monday_on_or_before, parse_open_date, range_end,
                                     range_start, target_date_text)
from marquee.functions.text import all_digits, blank_to_null, quarter_label, thousands

__all__ = ["DASHED_DATE", "RANGE_DATE", "month_length", "monday_on_or_before",
           "parse_open_date", "range_end", "range_start", "target_date_text",
           "all_digits", "blank_to_null", "quarter_label", "thousands"]
