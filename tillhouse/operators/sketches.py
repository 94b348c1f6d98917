"""Approximate distinct counts and quantiles using fixed-size sketches.

Sketches are built map-side, so no group is ever shuffled in full. They are also mergeable, so a
trailing window needs one sketch per day rather than another pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_REGISTER_BITS = 14
# Gives a rank error below 0.1%. Groups of up to this many values are stored exactly.
_QUANTILE_SKETCH_SIZE = 4096


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch itself would skip empty strings.
    """
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _DISTINCT_REGISTER_BITS
    )


def quantile_sketch(column: Column) -> Column:
    """Aggregate integers into a KLL sketch, which stores them without rounding."""
    return F.kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE)


def quantile_from_sketch(sketch: Column, fraction: float) -> Column:
    """Return an approximate quantile from a KLL sketch. It is always one of the input values."""
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(fraction))


def trailing_days_window(by: str, day: Column, num_days: int) -> WindowSpec:
    """Return a window covering the current day and the preceding ``num_days - 1`` days.

    Expects one row per ``by`` key and day.
    """
    return (
        Window.partitionBy(by).orderBy(F.unix_date(day)).rangeBetween(1 - num_days, 0)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one scan: row, null and approximate distinct counts, max length."""
    profiles = []
    for field in df.schema:
        column = df[field.name]
        max_len = (
            F.max(F.length(column))
            if isinstance(field.dataType, StringType)
            else F.lit(None)
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(column.isNull()).alias("null_count"),
                max_len.cast("int").alias("max_length"),
                F.hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
