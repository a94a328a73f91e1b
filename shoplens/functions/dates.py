"""Date and time expressions: months, whole days, and the accepted date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signup date formats of the legacy export, tried in this order:
# 2022-03-07, "March 07, 2022", 3/7/2022, 07-Mar-2022. Month names are English and
# read in any case; the whole text must match and the date must exist.
SIGNUP_DATE_FORMATS = ("yyyy-MM-dd", "MMMM d, yyyy", "M/d/yyyy", "d-MMM-yyyy")

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, formats: Sequence[str] = SIGNUP_DATE_FORMATS) -> Column:
    """First format that reads the whole text as a real calendar date; else NULL."""
    text = _col(c)
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def month_label(c: Column | str) -> Column:
    """'yyyy-MM' text of a date or timestamp."""
    return F.date_format(_col(c), "yyyy-MM")


def as_timestamp(c: Column | str) -> Column:
    """A date at midnight (or a timestamp unchanged) as TIMESTAMP_NTZ."""
    return _col(c).cast("timestamp_ntz")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, flooring the elapsed time (26 hours is 1 day; -1 hour is -1)."""
    micros = F.timestamp_diff("MICROSECOND", as_timestamp(start), as_timestamp(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")
