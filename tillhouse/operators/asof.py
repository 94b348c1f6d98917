"""Day-level as-of join: match each row to the latest value on or before its date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.layout import coalesce_if_tiny

MAX_BROADCAST_ROWS = 2_000_000
MAX_FORWARD_FILL_DAYS = 31

_MAX_DAY = 2**31 - 1


def asof_join(
    df: DataFrame,
    series_df: DataFrame,
    by: str,
    day: Column,
    time_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join each row to the latest ``series_df`` row for its ``by`` key, on or before ``day``.

    Timestamp ties resolve to the greatest series row. ``df`` may be a streaming DataFrame.

    Each value is valid for a range of days. Nearly all ranges are short and are forward-filled to
    one row per day, which allows an equi-join. The few long ones use a range join, so a date in
    year 1 or 9999 adds only one row. Both lookup tables are broadcast if their combined size is
    within ``max_broadcast_rows``; otherwise they use a sort-merge join.
    """
    value_cols = ", ".join([time_col, *series_df.drop(by, time_col).columns])
    valid_df = coalesce_if_tiny(series_df).where(
        f"{by} IS NOT NULL AND {time_col} IS NOT NULL"
    )
    from_sql = f"bigint(unix_date(date({time_col}))) AS _from"
    points_df = valid_df.selectExpr(
        f"{by} AS _by", from_sql, f"struct({value_cols}) AS _point"
    )
    until_sql = f"nvl(lead(_from) OVER (PARTITION BY _by ORDER BY _from) - 1, {_MAX_DAY}) AS _until"
    ranges_df = points_df.groupBy("_by", "_from").agg(F.max("_point").alias("_point"))
    ranges_df = ranges_df.selectExpr("*", until_sql)
    is_short = f"_until - _from < {MAX_FORWARD_FILL_DAYS}"
    (num_rows,) = ranges_df.selectExpr(
        f"nvl(sum(if({is_short}, _until - _from + 1, 1)), 0)"
    ).first()
    strategy = "broadcast" if num_rows <= max_broadcast_rows else "merge"

    filled_df = ranges_df.where(is_short).selectExpr(
        f"_by AS {by}", "explode(sequence(_from, _until)) AS _day", "_point AS _filled"
    )
    in_range = F.expr(
        f"{by} = _by AND _filled IS NULL AND _from <= _day AND _day <= _until"
    )
    return (
        df.withColumn("_day", F.unix_date(day).cast("bigint"))
        .join(filled_df.hint(strategy), [by, "_day"], "left")
        .join(ranges_df.where(f"NOT {is_short}").hint(strategy), in_range, "left")
        .withColumn("_found", F.coalesce("_filled", "_point"))
        .select(*df.columns, "_found.*")
    )
