"""Rental lengths: exact elapsed time between two zone-less timestamps.

Both timestamps are ``timestamp_ntz``, so ``end - start`` is an exact wall-clock
``interval day to second`` with microseconds and no daylight-saving shift. Every
other measure is derived from that interval's exact microsecond count with integer
or decimal arithmetic, never from floating point, so per-rental rounding is exact:

* 18 s is 0.005 h and rounds to 0.01; 54 s is 0.015 h and rounds to 0.02;
* halves round away from zero (not to even), so -18 s rounds to -0.01.

All functions return NULL when either timestamp is NULL (an open rental).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
# Half of one hundredth of an hour, in microseconds (18 seconds).
HALF_HUNDREDTH_HOUR_MICROS = 18_000_000
HUNDREDTH_HOUR_MICROS = 36_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed(start: Column | str, end: Column | str) -> Column:
    """``end - start`` as an ``interval day to second``; negative when end is earlier."""
    return _col(end) - _col(start)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds exact to the microsecond, sign kept, as ``decimal(24,6)``."""
    return elapsed(start, end).cast("decimal(24,6)")


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds as a ``bigint``, sign kept."""
    return (elapsed_seconds(start, end) * F.lit(1_000_000)).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours as a ``double``, not truncated, sign kept."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def absolute_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds made positive, as ``decimal(24,6)``."""
    return F.abs(elapsed_seconds(start, end))


def absolute_hours_numeric(start: Column | str, end: Column | str) -> Column:
    """Absolute elapsed hours as ``decimal(38,12)``, halves at the 12th place away from zero.

    The quotient is formed at a wider scale first; because a microsecond is far
    larger than 1e-12 hours the intermediate rounding can never move a value
    across a half at the 12th place.
    """
    seconds = absolute_seconds(start, end).cast("decimal(30,12)")
    return (seconds / F.lit(Decimal(3600))).cast("decimal(38,12)")


def hundredths_of_hours(micros: Column) -> Column:
    """Hundredths of an hour in ``micros`` rounded half away from zero, as a ``bigint``."""
    shifted = F.abs(micros) + F.lit(HALF_HUNDREDTH_HOUR_MICROS)
    # shifted - pmod(shifted, step) is an exact multiple of step, so the quotient is exact.
    whole = ((shifted - F.pmod(shifted, F.lit(HUNDREDTH_HOUR_MICROS))) / F.lit(HUNDREDTH_HOUR_MICROS)).cast(
        "bigint"
    )
    return F.when(micros < 0, -whole).otherwise(whole)


def hundredths_to_hours(hundredths: Column) -> Column:
    """Whole hundredths of an hour as hours, ``decimal(18,2)``."""
    return (hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")


def rounded_hours(start: Column | str, end: Column | str) -> Column:
    """Signed elapsed hours rounded to 0.01 with halves away from zero, ``decimal(18,2)``."""
    return hundredths_to_hours(hundredths_of_hours(elapsed_micros(start, end)))


def rental_hours(start: Column | str, end: Column | str) -> Column:
    """Absolute elapsed hours rounded to 0.01 with halves up, ``decimal(18,2)``.

    A return recorded before the rental counts by its positive length. Sums of this
    column add per-rental rounded values, which is how rental hours are reported.
    """
    return hundredths_to_hours(hundredths_of_hours(F.abs(elapsed_micros(start, end))))
