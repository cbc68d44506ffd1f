"""Dutch public holidays and calendar flags."""

from collections.abc import Iterable
from datetime import date, timedelta

from dateutil.easter import easter
from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY = 6

# Dutch public holidays, defined by a fixed (month, day) or an offset in days from Easter Sunday.
_FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1),
    "Liberation Day": (5, 5),
    "Christmas Day": (12, 25),
    "Boxing Day": (12, 26),
}
_EASTER_HOLIDAYS = {
    "Good Friday": -2,
    "Easter Sunday": 0,
    "Easter Monday": 1,
    "Ascension Day": 39,
    "Whit Sunday": 49,
    "Whit Monday": 50,
}


def public_holidays(years: Iterable[int]) -> list[tuple[date, str]]:
    """Return the given years' holidays as sorted (date, name) pairs. Two can share a date."""
    holidays = []
    for year in set(years):
        holidays += [
            (date(year, *month_day), name)
            for name, month_day in _FIXED_HOLIDAYS.items()
        ]
        holidays += [
            (easter(year) + timedelta(n), name) for name, n in _EASTER_HOLIDAYS.items()
        ]
        holidays.append((_kings_day(year), "King's Day"))
    return sorted(holidays)


def _kings_day(year: int) -> date:
    birthday = date(year, 4, 27)
    return birthday - timedelta(1) if birthday.weekday() == SUNDAY else birthday


def holiday_flag(col_name: str, holidays: Iterable[date]) -> Column:
    """Return 1 if the column's date is in ``holidays``, else 0."""
    date_literals = ", ".join(f"DATE '{holiday}'" for holiday in holidays)
    return flag(F.expr(f"{col_name} IN ({date_literals or 'NULL'})"))


def weekend_flag(weekday: Column, weekend_days: Iterable[int]) -> Column:
    """Return 1 if the weekday (Monday is 0) is in ``weekend_days``, else 0."""
    return flag(weekday.isin(list(weekend_days)))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def hour_start(date_col: Column, hour: Column) -> Column:
    """Combine a date and an hour into a ``timestamp_ntz`` in the reports' local time."""
    return date_col.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def period_start(date_col: Column, period: str) -> Column:
    """Truncate a date to its ``day``, ``week`` (starting on Monday) or ``month``."""
    if period not in ("day", "week", "month"):
        raise ValueError(f"period must be day, week or month, not {period!r}")
    return date_col if period == "day" else F.trunc(date_col, period)
