"""Date and wall-clock time expressions, independent of the session and system time zones."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_HOUR = 12


def day_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def timestamp_ntz_literal(timestamp: date) -> Column:
    """Build a timestamp literal without a time zone. A plain date is treated as midnight."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_id(day: Column | str) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("long")


def week_id(day: Column | str) -> Column:
    """Return ISO year * 100 + ISO week, so a week that spans a year boundary has a single ID."""
    return (F.extract(F.lit("YEAROFWEEK"), day) * 100 + F.weekofyear(day)).cast("long")


def month_id(day: Column | str) -> Column:
    return (F.year(day) * 100 + F.month(day)).cast("long")


def previous_period(as_of: Column | str, grain: Column) -> tuple[Column, Column]:
    """Return the first and last day of the last complete period before `as_of`. `grain` is 'week' or 'month'."""
    last_day = F.date_sub(F.call_function("trunc", as_of, grain), 1)
    return F.call_function("trunc", last_day, grain), last_day


def report_time(day: Column) -> Column:
    """Return the scheduled report start time on `day`."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(REPORT_HOUR))


def hours_between(start: Column, end: Column) -> Column:
    """Return the wall-clock hours from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(24, 6)").cast("double") / 3600
