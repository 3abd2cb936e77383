"""Date and instant parsing for entered, posted and served trades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, functions as F

# Entered (form) dates: exactly yyyy-MM-dd.
FORM_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Posted dates: four-digit year, one- or two-digit month and day; '/' is read as '-'.
POSTED_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Served instants: yyyy-MM-ddTHH:mm:ss.SSSZ (T and Z in either case).
SERVED_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[Zz]$"


def ntz(moment: datetime | str) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    text = moment if isinstance(moment, str) else moment.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def _fixed(text: Column, *spans: tuple[int, int]) -> list[Column]:
    """Numbers at fixed places (1-based start, length) of a text whose form was checked."""
    return [F.substring(text, start, length).try_cast("int") for start, length in spans]


def _real_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or NULL when (year, month, day) is not a real date."""
    return F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))


def form_date_lenient(text: Column) -> Column:
    """yyyy-MM-dd with calendar rollover: Jan 1 of the year, plus (month-1) months, plus (day-1) days.

    2023-02-30 gives 2023-03-02 and 2024-00-00 gives 2023-11-30. NULL when the pattern fails.
    """
    s = F.trim(text)
    year, month, day = _fixed(s, (1, 4), (6, 2), (9, 2))
    start = F.to_date(F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    rolled = F.date_add(F.add_months(start, month - 1), day - 1)
    return F.when(s.rlike(FORM_DATE), rolled)


def form_date_strict(text: Column) -> Column:
    """yyyy-MM-dd only when it names a real calendar date, else NULL."""
    s = F.trim(text)
    year, month, day = _fixed(s, (1, 4), (6, 2), (9, 2))
    return F.when(s.rlike(FORM_DATE), _real_date(year, month, day))


def posted_date(text: Column) -> Column:
    """Posted dates: '-' and '/' are equivalent, one or two digit month and day; real dates only."""
    s = F.translate(F.trim(text), "/", "-")
    year, month, day = (F.split_part(s, F.lit("-"), F.lit(i)).try_cast("int") for i in (1, 2, 3))
    return F.when(s.rlike(POSTED_DATE), _real_date(year, month, day))


def served_instant(text: Column) -> Column:
    """ISO instants yyyy-MM-ddTHH:mm:ss.SSSZ as a UTC timestamp_ntz kept to the millisecond."""
    s = F.trim(text)
    p = _fixed(s, (1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2), (21, 3))
    seconds = (p[5] + p[6].cast("decimal(6,3)") / F.lit(1000)).cast("decimal(8,6)")
    return F.when(s.rlike(SERVED_INSTANT) & (p[5] < 60), F.try_make_timestamp_ntz(p[0], p[1], p[2], p[3], p[4], seconds))


def at_midnight(day: Column) -> Column:
    """A date as a timestamp_ntz at 00:00."""
    return day.cast("timestamp_ntz")


def day_month_year(ts: Column) -> Column:
    """Unpadded day/month/year, e.g. 5/3/2024."""
    return F.concat_ws("/", F.dayofmonth(ts).cast("string"), F.month(ts).cast("string"), F.year(ts).cast("string"))
