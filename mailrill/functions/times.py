"""Time expressions: payload time parsing, windows, cutoffs and formatting.

All of them assume the session time zone is UTC (see ``mailrill.session``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailrill.policy import run_time

# ISO-8601 date and time with optional fraction of up to six digits and an
# optional 'Z' or +HH:MM / -HH:MM offset; no offset means UTC.
ISO_INSTANT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"

ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_event_time(text: Column) -> Column:
    """The UTC instant written by ``text``, or NULL when it is not such a time.

    The text must match :data:`ISO_INSTANT` and name a real calendar date and
    time of day; offsets are applied, microseconds kept.
    """
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def as_timestamp(value: datetime | str | Column | None) -> Column:
    """A timestamp literal for an instant given as datetime, ISO text or column; the run's time if none is given."""
    if isinstance(value, Column):
        return value
    if value is None:
        value = run_time()
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value.astimezone(timezone.utc)).cast("timestamp")


def months_before(instant: Column, months: int) -> Column:
    """``instant`` minus calendar months, keeping the time of day."""
    return instant - F.make_interval(months=F.lit(months))


def days_after(instant: Column, days: int) -> Column:
    """``instant`` plus whole days; NULL stays NULL."""
    return instant + F.make_interval(days=F.lit(days))


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.to_date(instant)


def utc_month(instant: Column) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(F.to_date(instant), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, microseconds as the fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def format_iso_millis(instant: Column) -> Column:
    """UTC ISO-8601 text with milliseconds, as result records carry it."""
    return F.date_format(instant, ISO_MILLIS_FORMAT)


def stamp_audit_times(df, as_of: Column | None, columns: tuple[str, ...] = ("createdAt", "updatedAt")):
    """Sets audit columns to the run's instant (one ``as_of`` for the whole run; the
    current time when none is given, which makes a rerun stamp differently)."""
    stamp = as_of if as_of is not None else F.current_timestamp()
    return df.withColumns({c: stamp for c in columns})
