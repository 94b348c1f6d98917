"""Combine the five health signals into a common schema for the dashboard and notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.model import TIMESTAMP_TYPE
from tillhouse.operators.merge import union_all

ALARM_SIGNALS = (
    "job_failures",
    "quality_alarms",
    "lag_alarms",
    "volume_alarms",
    "latency_alarms",
)


def build_signal_readings(
    jobs: DataFrame,
    quality: DataFrame,
    lag: DataFrame,
    volume: DataFrame,
    latency: DataFrame,
) -> DataFrame:
    """Return the ``problems`` count for each ``signal``, ``subject`` and ``period_start``.

    The subject is the monitored entity: a job, a source, a shard or a query class.
    """
    signals = (
        jobs.select("job_name", "run_date", "failures"),
        quality.select("source_system", "arrival_date", "alarm"),
        lag.select("shard", "window_start", "alarm"),
        volume.select("source_system", "arrival_date", "is_anomaly"),
        latency.select("query_class", "query_date", "alarm"),
    )
    return union_all(
        df.toDF("subject", "period_start", "problems").select(
            F.lit(name).alias("signal"),
            "subject",
            F.col("period_start").cast(TIMESTAMP_TYPE),
            F.col("problems").cast("bigint"),
        )
        for name, df in zip(ALARM_SIGNALS, signals)
    )


def build_health_overview(readings: DataFrame) -> DataFrame:
    """Pivot the signals into one row per day. A signal is null on days without a reading."""
    report_date = F.to_date("period_start").alias("report_date")
    totals = (
        F.expr(f"sum(if(signal = '{name}', problems, NULL)) AS {name}")
        for name in ALARM_SIGNALS
    )
    firing_count = F.expr(" + ".join(f"if({name} > 0, 1, 0)" for name in ALARM_SIGNALS))
    return (
        readings.groupBy(report_date)
        .agg(*totals)
        .withColumn("signals_firing", firing_count)
    )


def find_alarm_episodes(readings: DataFrame) -> DataFrame:
    """Group consecutive unhealthy readings into episodes, each cleared by the next healthy reading.

    Notifications are sent when an alarm is raised or cleared, not for every reading in between.
    ``cleared_at`` is null while the alarm is still active.
    """
    window = Window.partitionBy("signal", "subject").orderBy("period_start")
    is_unhealthy = F.col("problems") > 0
    # Gaps and islands: consecutive unhealthy readings and the healthy one that ends them all have
    # the same number of preceding healthy readings.
    episode_id = F.count_if(~is_unhealthy).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        readings.withColumn("episode", episode_id)
        .groupBy("signal", "subject", "episode")
        .agg(
            F.min("period_start").alias("raised_at"),
            F.min(F.when(~is_unhealthy, F.col("period_start"))).alias("cleared_at"),
            F.count_if(is_unhealthy).alias("bad_periods"),
            F.sum("problems").alias("problems"),
        )
        .where("bad_periods > 0")
        .drop("episode")
    )
