"""Arithmetic helpers: percentage changes, rounding, weekday counts, delays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-05 was a Monday; weekday arithmetic counts from it.
_MONDAY_EPOCH = "1970-01-05"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(c: Column | str, places: int = 4) -> Column:
    """Round half-up (on the decimal text of the double) to ``places``.

    Only large values and those close to a tie need their decimal text, which
    is slow to make; for all others plain arithmetic gives the same double.
    """
    c = _col(c)
    scale = float(10**places)
    scaled = c * scale
    clear = (F.abs(scaled) < 1e9) & (F.abs(scaled - F.floor(scaled) - 0.5) > 1e-6)
    return F.when(clear, F.floor(scaled + 0.5) / scale).otherwise(F.round(c, places))


def pct_change(new: Column | str, old: Column | str, places: int | None = 4) -> Column:
    """``(new - old) / old * 100`` in that order, rounded; NULL when old is NULL or 0."""
    new, old = _col(new), _col(old)
    raw = F.try_divide(new - old, old) * F.lit(100)
    return raw if places is None else rounded(raw, places)


def weekdays_through(d: Column | str) -> Column:
    """Number of Monday-to-Friday dates from the epoch Monday up to and including ``d``."""
    n = F.datediff(_col(d), F.lit(_MONDAY_EPOCH).cast("date"))
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    return (weeks * 5 + F.least(rest + 1, F.lit(5))).cast("int")


def weekdays_between(after: Column | str, through: Column | str) -> Column:
    """Weekdays strictly after ``after`` up to and including ``through`` (0 when none)."""
    return F.greatest(weekdays_through(through) - weekdays_through(after), F.lit(0)).cast("int")


def delay_hours(received_at: Column | str, obs_date: Column | str) -> Column:
    """Hours from midnight UTC ending the observation date to arrival; negative when early."""
    end_of_day = (F.unix_date(_col(obs_date)).cast("long") + 1) * F.lit(_MICROS_PER_DAY)
    return (F.unix_micros(_col(received_at)) - end_of_day) / F.lit(float(_MICROS_PER_HOUR))
