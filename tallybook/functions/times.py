"""Column expressions for periods (YYYYMM) and wall-clock timestamps.

All timestamps are TIMESTAMP_NTZ. Spark's `date_format` and `timestampdiff` are avoided because they
convert through the session time zone, which shifts values that fall in a daylight-saving gap.
"""

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.functions.text import matches
from tallybook.vocabulary import NAMESPACE_PREFIX

PERIOD_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"
ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_TIME_PATTERN = r"T(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
ISO_ZONE_PATTERN = "Z|[+-][0-9]{2}(?::?[0-9]{2})?"
SECONDS_PER_DAY = 86_400


def validate_period(period: str) -> str:
    """Return the period, or raise `ValueError` if it is not YYYYMM with a month from 01 to 12."""
    if not re.fullmatch(PERIOD_PATTERN, period):
        raise ValueError(
            f"A period is YYYYMM with a month from 01 to 12, not {period!r}"
        )
    return period


def is_valid_period(text: Column | str) -> Column:
    """Return true if the text is YYYYMM with a month from 01 to 12, and false for null."""
    return F.coalesce(matches(text, PERIOD_PATTERN), F.lit(False))


def period_namespace(period: Column | str) -> Column:
    """Return the name of the namespace that contains the period's landed tables."""
    return F.concat(F.lit(NAMESPACE_PREFIX), period)


def to_period(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to its YYYYMM period."""
    date = F.to_date(timestamp)
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def period_start_date(period: Column | str) -> Column:
    """Return the first day of the period, or null if the period is invalid."""
    year, month = (
        F.substring(period, *part).try_cast("int") for part in ((1, 4), (5, 2))
    )
    return F.when(is_valid_period(period), F.make_date(year, month, F.lit(1)))


def month_index(period: Column | str) -> Column:
    """Return a sequential month index for the period, or null if the period is invalid."""
    start_date = period_start_date(period)
    return F.year(start_date) * 12 + F.month(start_date)


def next_period(period: Column | str) -> Column:
    """Return the period for the following calendar month."""
    return to_period(F.add_months(period_start_date(period), 1))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A plain `lit` would depend on the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def at_hour(date: Column, hour: int) -> Column:
    """Return the timestamp at the start of the given hour on the given date."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hour))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a zoneless ISO datetime with optional seconds and fraction; null for other input."""
    return F.when(
        matches(text, ISO_DATE_PATTERN + ISO_TIME_PATTERN),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date. Return null for other formats and invalid dates."""
    return F.when(matches(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse the date part of an ISO date or datetime. Return null for other input."""
    pattern = f"{ISO_DATE_PATTERN}(?:{ISO_TIME_PATTERN}(?:{ISO_ZONE_PATTERN})?)?"
    return F.when(matches(text, pattern), F.substring(text, 1, 10).try_cast("date"))


def format_minutes(timestamp: Column) -> Column:
    """Format the timestamp to minute precision, e.g. 2023-05-09 07:04."""
    return F.substring_index(timestamp.cast("string"), ":", 2)


def format_iso_seconds(timestamp: Column) -> Column:
    """Format the timestamp as ISO 8601 to second precision, e.g. 2023-05-09T07:04:00."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " ", "T")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of whole 24-hour days from `start` to `end`, truncated toward zero."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal, so sums don't depend on row order."""
    return (end - start).cast("decimal(20,6)")


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to fractional 24-hour days."""
    return seconds.cast("double") / SECONDS_PER_DAY
