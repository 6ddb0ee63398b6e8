"""Report dates and epidemiological weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(text="data") -> Column:
    """The date written as ``yyyy-MM-dd`` text; NULL for any other text."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def week_start(date) -> Column:
    """The Sunday on or before a date (``dayofweek`` counts Sunday as 1)."""
    d = _col(date)
    return F.date_sub(d, F.dayofweek(d) - 1)


def epi_week(date) -> Column:
    """Epidemiological week number of a date.

    Weeks run Sunday to Saturday.  A week belongs to the year holding at
    least four of its days, which is the year of its Wednesday; week 1 is
    the first such week.
    """
    wednesday = F.date_add(week_start(date), 3)
    return (F.floor((F.dayofyear(wednesday) - 1) / 7) + 1).cast("int")


def utc_day(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    )


def utc_hour_start(ts) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour) * hour)
