"""Deduplication and validity periods for tables with multiple versions per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import period_start
from tillhouse.operators.layout import build_hot_key_filter

MAX_VERSIONS_PER_TASK = 100_000


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, treating null as the oldest.

    Ties are broken by the remaining columns in order, ascending with nulls last, so the result is
    deterministic regardless of partitioning.

    Spark keeps only one row per key in each input partition before the shuffle, so keys with many
    versions don't cause skew.
    """
    order_by = ", ".join(
        [f"{version_col} DESC NULLS LAST", *_tiebreak_order(df, *key, version_col)]
    )
    row_number = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number).where("_place = 1").drop("_place")


def build_validity_periods(
    df: DataFrame, key: str, valid_from: str, max_per_task: int = MAX_VERSIONS_PER_TASK
) -> DataFrame:
    """Return one row per key and non-null ``valid_from``, with ``version_no`` and ``valid_to``.

    ``valid_to`` is the start of the next version. Rows with the same start are deduplicated to the
    one that sorts first. Regular keys use a single window. Hot keys, with more than
    ``max_per_task`` versions, are bucketed by minute and sorted across many tasks.
    """
    df = df.dropna(subset=[key, valid_from])
    is_hot = build_hot_key_filter(df, key, max_per_task)
    if is_hot is None:
        return _periods_by_window(df, key, valid_from)
    regular_df = _periods_by_window(df.where(~is_hot), key, valid_from)
    return regular_df.unionByName(_periods_by_minute(df.where(is_hot), key, valid_from))


def _periods_by_window(df: DataFrame, key: str, valid_from: str) -> DataFrame:
    order_by = ", ".join([valid_from, *_tiebreak_order(df, key, valid_from)])
    window_sql = f"OVER (PARTITION BY {key} ORDER BY {order_by})"
    return (
        df.selectExpr(
            "*", f"lag({valid_from}) {window_sql} <=> {valid_from} AS _is_repeat"
        )
        .where("NOT _is_repeat")
        .selectExpr(
            *df.columns,
            f"row_number() {window_sql} AS version_no",
            f"lead({valid_from}) {window_sql} AS valid_to",
        )
    )


def _periods_by_minute(df: DataFrame, key: str, valid_from: str) -> DataFrame:
    """Build periods in one-minute buckets, so the per-key window sorts only one row per minute."""
    bucketed_df = df.withColumn("_minute", period_start(F.col(valid_from), 1))
    minute_window = Window.partitionBy(key, "_minute").orderBy(valid_from)
    ranked_df = get_latest_per_key(
        bucketed_df, [key, valid_from], valid_from
    ).withColumns(
        {
            "_place": F.row_number().over(minute_window),
            "_next": F.lead(valid_from).over(minute_window),
        }
    )
    key_window = Window.partitionBy(key).orderBy("_minute")
    minute_stats_df = (
        bucketed_df.groupBy(key, "_minute")
        .agg(
            F.count_distinct(valid_from).alias("_versions"),
            F.min(valid_from).alias("_first"),
        )
        .select(
            key,
            "_minute",
            (F.sum("_versions").over(key_window) - F.col("_versions")).alias(
                "_earlier"
            ),
            F.lead("_first").over(key_window).alias("_after_minute"),
        )
    )
    return ranked_df.join(minute_stats_df, [key, "_minute"]).select(
        *df.columns,
        (F.col("_earlier") + F.col("_place")).cast("int").alias("version_no"),
        F.coalesce("_next", "_after_minute").alias("valid_to"),
    )


def _tiebreak_order(df: DataFrame, *excluded_cols: str) -> list[str]:
    return [f"`{name}` NULLS LAST" for name in df.columns if name not in excluded_cols]
