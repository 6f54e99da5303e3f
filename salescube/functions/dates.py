"""Day arithmetic that does not depend on the session time zone.

Load times are instants; the report compares them with calendar days in UTC.
Spark's ``to_date`` on a timestamp uses the session time zone, so these helpers
go through the epoch instead and give the same answer in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC date of an instant."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def iso_day_number(iso_text: str | Column) -> Column:
    """Days since 1970-01-01 of an ISO 'YYYY-MM-DD' text; NULL when unreadable."""
    return F.unix_date(F.try_to_date(_col(iso_text), "yyyy-MM-dd"))


def days_from_day_to_load(iso_day: str | Column, loaded_at: str | Column) -> Column:
    """Whole days from a calendar day to the UTC date of a load time."""
    return utc_day_number(loaded_at) - iso_day_number(iso_day)


def loaded_before_day_offset(loaded_at: str | Column, iso_day: str | Column, days: int) -> Column:
    """True when the load happened before 00:00 UTC of ``iso_day + days``."""
    return utc_day_number(loaded_at) < iso_day_number(iso_day) + F.lit(days)
