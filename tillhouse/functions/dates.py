"""Date keys, partition columns and timezone-naive timestamp arithmetic.

All timestamps are ``timestamp_ntz`` in UTC. No function here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def to_date_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd integer key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_keys_between(start_date: date, end_date: date) -> list[int]:
    """Return the yyyyMMdd keys from ``start_date`` to ``end_date``, inclusive."""
    return [
        to_date_key(start_date + timedelta(days=n))
        for n in range((end_date - start_date).days + 1)
    ]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` would apply the local time zone."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def business_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return F.to_date(timestamp)


def date_key(date_col: str) -> Column:
    """Convert a date or timestamp column to a yyyyMMdd integer key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_key(key_col: str) -> Column:
    """Convert a yyyyMMdd key column to a yyyyMM integer key."""
    return F.expr(f"int({key_col} / 100)")


def date_from_key(key_col: str) -> Column:
    """Convert a yyyyMMdd key column to a date."""
    return F.expr(
        f"make_date(int({key_col} / 10000), int({key_col} / 100) % 100, {key_col} % 100)"
    )


def with_day_partitions(df: DataFrame, key: Column) -> DataFrame:
    """Add zero-padded ``year``, ``month`` and ``day`` partition columns from a yyyyMMdd key."""
    return df.withColumn("_key", key.cast("string")).selectExpr(
        "* EXCEPT (_key)",
        "lpad(left(_key, length(_key) - 4), greatest(length(_key) - 4, 4), '0') AS year",
        "substr(_key, -4, 2) AS month",
        "right(_key, 2) AS day",
    )


def with_hour_partitions(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the date partition columns and a zero-padded ``hour`` column from a timestamp."""
    hour_expr = f"lpad(string(hour({timestamp_col})), 2, '0') AS hour"
    return with_day_partitions(df, date_key(timestamp_col)).selectExpr("*", hour_expr)


def period_start(timestamp: Column, minutes: int) -> Column:
    """Floor ``timestamp`` to the start of its ``minutes``-long window, aligned to midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = business_date(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def second_of_day(timestamp_col: str) -> Column:
    """Return the number of whole seconds since midnight for a timestamp column."""
    return F.expr(
        f"hour({timestamp_col}) * 3600 + minute({timestamp_col}) * 60 + second({timestamp_col})"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")
