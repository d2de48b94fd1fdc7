"""UTC calendar columns computed from the instant itself.

Dates, hours and weekdays are derived from epoch microseconds, so the result
is the UTC calendar whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_millis(ts: Column | str) -> Column:
    """Truncate a timestamp to whole milliseconds (towards the past)."""
    return F.timestamp_millis(F.unix_millis(_col(ts)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """The instant at the start of the UTC hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def year_month(d: Column | str) -> Column:
    """Month as an integer, year * 100 + month."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def weekday_monday_first(d: Column | str) -> Column:
    """Day of week of a date, Monday 1 to Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def week_start_sunday(d: Column | str) -> Column:
    """The Sunday on or before a date."""
    d = _col(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def plus_years(ts: Column | str, years: int) -> Column:
    """Add calendar years to the UTC date of an instant (29 Feb + 1 year = 28 Feb), keeping its time of day."""
    date = F.add_months(utc_date(ts), 12 * years)
    time = F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY))
    return F.timestamp_micros(F.unix_date(date).cast("long") * F.lit(_MICROS_PER_DAY) + time)
