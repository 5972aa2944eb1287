"""Calendar attributes of a date."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit, sequence, weekday, weekofyear

MONTHS = range(1, 13)

# Months in each season. Winter groups December with January and February of the same year.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def year_start(year: int) -> datetime.date:
    return datetime.date(year, 1, 1)


def days_in_year(year: int) -> int:
    return (year_start(year + 1) - year_start(year)).days


def iso_weeks_in_year(year: int) -> list[int]:
    """Return the sorted, distinct ISO week numbers that occur in a calendar year."""
    days = (
        year_start(year) + datetime.timedelta(days=n) for n in range(days_in_year(year))
    )
    return sorted({day.isocalendar().week for day in days})


def in_range(day: Column, start: datetime.date, stop: datetime.date) -> Column:
    """Build a ``start <= day < stop`` filter that supports Parquet predicate pushdown."""
    return (day >= start) & (day < stop)


def in_year(day: Column, year: int) -> Column:
    return in_range(day, year_start(year), year_start(year + 1))


def in_month(day: Column, year: int, month: int) -> Column:
    next_month_start = datetime.date(year + month // 12, month % 12 + 1, 1)
    return in_range(day, datetime.date(year, month, 1), next_month_start)


def dates_between(start: datetime.date, stop: datetime.date) -> Column:
    """Return an array of dates from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return sequence(lit(start), lit(stop - datetime.timedelta(days=1)))


def dates_of_year(year: int) -> Column:
    return dates_between(year_start(year), year_start(year + 1))


def iso_weekday(day: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return (weekday(day) + 1).cast("smallint")


def iso_week(day: Column) -> Column:
    return weekofyear(day).cast("smallint")


def month_number(day: Column) -> Column:
    return F.month(day).cast("smallint")


def season(day: Column) -> Column:
    season_by_month = {
        month: name for name, months in SEASONS.items() for month in months
    }
    return element_at(lit([season_by_month[month] for month in MONTHS]), F.month(day))


CALENDAR_PARTS = {
    "weekday": iso_weekday,
    "week_of_year": iso_week,
    "month": month_number,
    "season": season,
}
