"""Expressions for dates stored as unvalidated strings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ardoise.period import Period

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_iso_date(text: Column | str) -> Column:
    """Parse a strict YYYY-MM-DD string to a date; null if it is malformed or not a valid date."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(rf"\A(?!0000){ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def day_literal(day: date) -> Column:
    """Return a date literal that is independent of the Python and JVM time zones."""
    return F.lit(day.isoformat()).cast("date")


def is_in_period(day: Column, period: Period) -> Column:
    """Check whether the date falls within the period, inclusive of both bounds."""
    return day.between(day_literal(period.start), day_literal(period.end))


def is_iso_date_in_period(column: str, period: Period) -> Column:
    """Check whether a string column holds a date in the period that ``parse_iso_date`` accepts.

    ISO dates sort lexicographically, and a string range predicate can be pushed down to the scan.
    """
    in_range = F.col(column).between(period.start.isoformat(), period.end.isoformat())
    return in_range & parse_iso_date(column).isNotNull()


def seconds_interval(seconds: int) -> Column:
    """Return an interval of the given number of seconds, for timestamp arithmetic."""
    return F.make_dt_interval(secs=F.lit(seconds))
