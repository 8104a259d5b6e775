"""Column expressions for business dates, billing cycles and local times.

Source timestamps are timezone-naive. Nothing here depends on the session time zone or system clock.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from fibregrade.rules import CYCLE_END_DAY, DEFAULT_RULES, Rules

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24

_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Build a `timestamp_ntz` literal from a naive datetime, or from a date at midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Return an interval literal of `count` hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def minutes(count: int) -> Column:
    """Return an interval literal of `count` minutes."""
    return F.expr(f"INTERVAL {count:d} MINUTES")


def business_time(utc_time: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Convert a timezone-naive UTC timestamp to local business time."""
    return utc_time + minutes(rules.utc_offset_minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def time_slot(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a local timestamp."""
    epoch_seconds = (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(20,6)")
    return F.floor(epoch_seconds / width_seconds).cast("bigint")


def hour_number(day: Column, hour: Column) -> Column:
    """Convert a date and hour to hours since the epoch, matching hourly `time_slot` indexes."""
    return F.unix_date(day).cast("bigint") * HOURS_PER_DAY + hour


def hour_start(epoch_hour: Column) -> Column:
    """Convert hours since the epoch to the local timestamp at the start of that hour."""
    return timestamp_ntz_literal(_EPOCH) + hours(1) * epoch_hour


def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its calendar month."""
    return F.trunc(day, "month")


def shift_days(day: Column, days: int) -> Column:
    """Add `days` to a date; negative values subtract."""
    return F.date_add(day, days)


def age_days(opened_at: Column, as_of: date) -> Column:
    """Return the age in calendar days at `as_of`; a ticket from 23:59 yesterday is one day old."""
    return F.datediff(F.lit(as_of), opened_at.cast("date"))


def billing_cycle(day: Column) -> tuple[Column, Column]:
    """Return the first and last date of the billing cycle that contains `day`."""
    start_month = month_start(shift_days(day, -CYCLE_END_DAY))
    start = shift_days(start_month, CYCLE_END_DAY)
    return start, shift_days(F.add_months(start, 1), -1)


def cycle_end(day: Column) -> Column:
    """Return the last date of the billing cycle that contains `day`."""
    return billing_cycle(day)[1]


def days_left(day: Column) -> Column:
    """Return the days from `day` to the end of its billing cycle; 0 on the last day."""
    return F.datediff(cycle_end(day), day)
