"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.staging import Staging

MAX_SORTED_VALUES = 5_000_000

# Logarithmic histogram bins, each about 3% wide. Monotonic in the value, including negatives.
_LOG_BIN_SQL = "int(signum(double(value)) * log1p(abs(double(value)) * 100) * 32)"
# Equal-width bins over the range from ``low`` to ``high``.
_LINEAR_BIN_SQL = "int(try_divide(double(value - low), double(high - low)) * 4096)"


def exact_quantile(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    fraction: Decimal,
    staging: Staging,
    max_sorted_values: int = MAX_SORTED_VALUES,
) -> DataFrame:
    """Compute the exact ``quantile`` and the non-null ``value_count`` for each group.

    The quantile is the value at zero-based sorted position ``fraction * (value_count - 1)``,
    linearly interpolated using decimal arithmetic. Null grouping keys form their own group.

    Spark's ``percentile`` holds all distinct values of a group in memory and returns a double.
    Instead, a histogram of at most a few thousand bins per group locates the ranges containing the
    target ranks, and a second scan sorts only the values in those ranges. Ranges with more than
    ``max_sorted_values`` values are first narrowed by additional scans.
    """
    position = f"{fraction:f} * (value_count - 1)"
    values_df = (
        df.selectExpr(*by, f"{value_col} AS value")
        .where("value IS NOT NULL")
        .selectExpr("*", f"{_LOG_BIN_SQL} AS bin")
    )
    group_sql = ", ".join(by)
    bin_aggs = (
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )

    def find_target_ranges(histogram_df: DataFrame) -> DataFrame:
        """Return the one or two ranges per group that contain the target ranks.

        ``below`` is the number of values that precede each range.
        """
        below_sql = f"below + sum(count) OVER (PARTITION BY {group_sql}, below ORDER BY low) - count"
        contains_rank = (
            f"below <= ceil({position}) AND below + count > floor({position})"
        )
        return staging.freeze(
            histogram_df.withColumn("below", F.expr(below_sql)).where(contains_rank)
        )

    bins_df = values_df.groupBy(*by, "bin").agg(*bin_aggs)
    group_size = f"sum(count) OVER (PARTITION BY {group_sql}) AS value_count"
    ranges_df = find_target_ranges(bins_df.selectExpr("*", group_size, "0L AS below"))
    while not ranges_df.where(f"count > {max_sorted_values} AND low < high").isEmpty():
        rebinned_df = _filter_values_in_ranges(ranges_df, values_df, by).withColumn(
            "part", F.expr(_LINEAR_BIN_SQL)
        )
        ranges_df = find_target_ranges(
            rebinned_df.groupBy(*by, "bin", "value_count", "below", "part").agg(
                *bin_aggs
            )
        )

    running_count = f"below + sum(count) OVER (PARTITION BY {group_sql}, below ORDER BY value) AS reached"
    bounds_df = (
        _filter_values_in_ranges(ranges_df, values_df, by)
        .groupBy(*by, "value_count", "below", "value")
        .count()
        .selectExpr("*", running_count)
        .groupBy(*by, "value_count")
        .agg(
            F.expr(f"min(value) FILTER (WHERE reached > floor({position})) AS low"),
            F.expr(f"min(value) FILTER (WHERE reached > ceil({position})) AS high"),
        )
    )
    quantile = f"low + (high - low) * ({position} % 1) AS quantile"
    return bounds_df.selectExpr(*by, "value_count", quantile)


def _filter_values_in_ranges(
    ranges_df: DataFrame, values_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    same_bin = " AND ".join(f"found.{name} <=> wanted.{name}" for name in (*by, "bin"))
    in_range = F.expr(f"{same_bin} AND low <= value AND value <= high")
    return (
        values_df.alias("found")
        .join(ranges_df.alias("wanted"), in_range)
        .select("wanted.*", "value")
    )
