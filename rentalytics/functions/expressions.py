"""Column expressions for money, rental durations and the calendar.

Money is summed as fixed-point decimal so that totals and means do not depend
on row order or partitioning: a double sum changes with the order in which
partial sums meet, which makes results differ between runs and engines. Means
are rounded half up in integer arithmetic on the unscaled values, so that a
mean such as 1.005 rounds to 1.01 however it is computed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of decimal places of a money amount; amounts carry cents.
MONEY_SCALE = 2

# Full English weekday names, Monday first (ISO order).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """An amount as a fixed-point decimal with ``scale`` places."""
    return _col(c).cast(f"decimal(18,{scale})")


def units(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """An amount as a whole number of its smallest unit (cents by default)."""
    return (money(c, scale) * (10 ** scale)).cast("decimal(18,0)")


def sum_units(c: str | Column, scale: int = MONEY_SCALE) -> Column:
    """Exact aggregate sum of an amount, in smallest units (decimal(28,0))."""
    return F.sum(units(c, scale))


def units_to_double(total: Column, scale: int = MONEY_SCALE) -> Column:
    """Turn a sum of smallest units back into a double amount."""
    return (total.cast("decimal(38,0)") / F.lit(10 ** scale).cast("decimal(38,0)")).cast("double")


def rounded_mean(total: Column, n: Column, scale: int = MONEY_SCALE) -> Column:
    """Exact mean ``total / n`` of unit sums, rounded half up (away from zero).

    ``total`` is a sum of smallest units and ``n`` the count of summed values.
    The quotient is formed with integral division, so no intermediate rounding
    can turn a value just below a half into a half. Null when ``n`` is 0.
    """
    t = total.cast("decimal(38,0)")
    m = n.cast("decimal(38,0)")
    q = F.call_function("div", F.abs(t) * 2 + m, m * 2)
    signed = F.when(t < 0, -q).otherwise(q)
    return F.when(m > 0, (signed / F.lit(10 ** scale).cast("decimal(38,0)")).cast("double"))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``; null if either is null.

    Wall-clock timestamps without a zone are read as they are written, so no
    daylight-saving change alters a duration.
    """
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def duration_centihours(start: str | Column, end: str | Column) -> Column:
    """Rental duration in hundredths of an hour, rounded half up per rental.

    Negative durations (a return recorded before the pickup) are kept.
    """
    secs = duration_seconds(start, end).cast("decimal(20,0)")
    return F.round(secs / F.lit(36), 0).cast("decimal(20,0)")


def duration_hours(start: str | Column, end: str | Column) -> Column:
    """Rental duration in hours, rounded half up to 2 places per rental."""
    return (duration_centihours(start, end) / F.lit(100)).cast("double")


def exact_hours(start: str | Column, end: str | Column) -> Column:
    """Rental duration in hours from the full microsecond difference, unrounded."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3.6e9)


def weekday_number(ts: str | Column) -> Column:
    """ISO weekday number, Monday 1 to Sunday 7."""
    return F.weekday(_col(ts)) + 1


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name of a timestamp or date."""
    return F.date_format(_col(ts), "EEEE")


def week_ending_sunday(d: str | Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding date ``d``."""
    return F.next_day(F.date_sub(_col(d), 1), "Sun")


def hundredths_percent(rank_minus_one: Column, n_minus_one: Column) -> Column:
    """``100 * r / m`` rounded half up to 2 places, in exact integer arithmetic; 0 when m is 0."""
    r = rank_minus_one.cast("decimal(38,0)")
    m = n_minus_one.cast("decimal(38,0)")
    q = F.call_function("div", r * 20000 + m, m * 2)
    return F.when(m > 0, (q / F.lit(100)).cast("double")).otherwise(F.lit(0.0))
