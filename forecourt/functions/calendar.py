"""Calendar expressions: date parts, day windows and the seasonal demand model."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public holidays of 2025 that lift demand in the synthetic sales model.
HOLIDAYS_2025 = [
    "2025-01-01", "2025-01-20", "2025-02-17", "2025-05-26",
    "2025-07-04", "2025-09-01", "2025-11-27", "2025-12-25",
]

# Demand model: 1 + amplitude * sin((day_of_year - phase) * 2*pi / 365),
# times a weekend lift and a holiday lift.
SEASON_AMPLITUDE = 0.25
SEASON_PHASE_DAY = 80
WEEKEND_LIFT = 1.15
HOLIDAY_LIFT = 1.25


def ntz(value: dt.datetime | dt.date) -> Column:
    """A wall-clock ``timestamp_ntz`` literal.  Built from text, so the
    session time zone cannot shift it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_parts(ts: Column | str, with_hour: bool = True) -> list[Column]:
    """Calendar date and integer year, month, day (and hour) of a timestamp,
    named ``transaction_date_key`` and ``transaction_{year,month,day,hour}``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    parts = [
        F.to_date(c).alias("transaction_date_key"),
        F.year(c).alias("transaction_year"),
        F.month(c).alias("transaction_month"),
        F.dayofmonth(c).alias("transaction_day"),
    ]
    if with_hour:
        parts.append(F.hour(c).alias("transaction_hour"))
    return parts


def day_window(ts: Column | str, day: dt.date | str) -> Column:
    """Predicate: ``ts`` falls on calendar ``day`` (midnight included, next
    midnight excluded).  Written as a half-open range on the raw timestamp so
    Parquet row groups outside the day are skipped."""
    c = F.col(ts) if isinstance(ts, str) else ts
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime.combine(d, dt.time())
    end = start + dt.timedelta(days=1)
    return (c >= ntz(start)) & (c < ntz(end))


def season_term(date_col: Column | str) -> Column:
    """``sin((day_of_year - 80) * 2*pi / 365)`` for a date column."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.sin((F.dayofyear(c) - F.lit(SEASON_PHASE_DAY)) * F.lit(2 * math.pi / 365))


def is_weekend(date_col: Column | str) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.weekday(c) >= 5


def demand_factor(date_col: Column | str, holidays: Iterable[str | dt.date] = HOLIDAYS_2025) -> Column:
    """Relative demand of a day: seasonal sine, lifted at weekends and on
    holidays."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    hol = [F.lit(dt.date.fromisoformat(h) if isinstance(h, str) else h) for h in holidays]
    base = F.lit(1.0) + F.lit(SEASON_AMPLITUDE) * season_term(c)
    weekend = F.when(is_weekend(c), F.lit(WEEKEND_LIFT)).otherwise(F.lit(1.0))
    holiday = (F.when(c.isin(*hol), F.lit(HOLIDAY_LIFT)).otherwise(F.lit(1.0))
               if hol else F.lit(1.0))
    return base * weekend * holiday
