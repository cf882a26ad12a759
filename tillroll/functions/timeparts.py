"""Time arithmetic on zone-less timestamps that never consults the session zone.

Differences "count boundaries crossed": both sides are truncated to the unit
and then subtracted, so 10:00:50 -> 10:01:10 is one minute.  Truncation is
done on the microsecond offset from 1970-01-01 00:00:00 with floor division,
which is exact and identical in every session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))


def from_epoch_micros(micros) -> Column:
    """Inverse of :func:`epoch_micros`, giving a TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", _col(micros), epoch_ntz())


def _floor_div(value: Column, divisor: int) -> Column:
    # value - pmod(value, d) is an exact multiple of d, so the quotient is exact.
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def _units_crossed(start, end, unit_micros: int) -> Column:
    return (_floor_div(epoch_micros(end), unit_micros)
            - _floor_div(epoch_micros(start), unit_micros))


def minutes_crossed(start, end) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (negative when end is earlier)."""
    return _units_crossed(start, end, _MICROS_PER_MINUTE)


def seconds_crossed(start, end) -> Column:
    """Second boundaries crossed from ``start`` to ``end``."""
    return _units_crossed(start, end, _MICROS_PER_SECOND)


def day_name(ts) -> Column:
    """Three-letter English weekday name: 'Sun', 'Mon', ... 'Sat'."""
    return F.dayname(_col(ts))


def weekday_index(ts) -> Column:
    """0 for Sunday up to 6 for Saturday, so weekdays sort from Sunday."""
    return F.dayofweek(_col(ts)) - F.lit(1)


def period_start(day, origin: str, days: int) -> Column:
    """First day of the ``days``-long period (counted from ``origin``) holding ``day``.

    Days before the origin fall into negative periods; callers drop them.
    """
    origin_col = F.lit(origin).cast("date")
    gap = F.datediff(F.to_date(_col(day)), origin_col)
    offset = gap - F.pmod(gap, F.lit(days))
    return F.date_add(origin_col, offset)
