"""The ``as_of`` clock of a run.

Reports that depend on "now" take an explicit ``as_of``.  When none is given
the clock is read from the data (the newest timestamp of the job's main
input), so re-running over the same tables gives the same answer.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, functions as F


def from_micros(micros: int) -> datetime:
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=micros)


def as_utc(ts: datetime) -> datetime:
    """A timezone-aware UTC datetime; naive values are taken as UTC."""
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def latest_time(df: DataFrame, column: str) -> datetime | None:
    """Newest value of a timestamp column, as an aware UTC datetime."""
    micros = df.select(F.max(F.unix_micros(column))).first()[0]
    return None if micros is None else from_micros(micros)


def latest_date(df: DataFrame, column: str) -> date | None:
    value = df.select(F.max(F.unix_date(column))).first()[0]
    return None if value is None else date(1970, 1, 1) + timedelta(days=value)


def midnight(d: date) -> datetime:
    return datetime(d.year, d.month, d.day, tzinfo=timezone.utc)
