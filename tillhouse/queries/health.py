"""Platform health metrics and alarms derived from operational logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import alarms, monitoring
from tillhouse.plans.silver import compute_daily_quality_scores
from tillhouse.plans.silver_sources import UPLOADS_CONFIG
from tillhouse.queries.common import validate_uploads, landed_lines
from tillhouse.sources.inputs import read_input
from tillhouse.sources.staging import Staging


def file_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily files per source, flagging deviations over 50% from the prior 7-day average."""
    return monitoring.compute_file_volume(landed_lines(spark, folder).files())


def shard_capacity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each shard's daily traffic, peak utilization of its write limit and hottest key."""
    return monitoring.compute_shard_load(read_input(spark, folder, "stream_records"))


def query_latency_p95(
    spark: SparkSession, folder: str, sla_ms: int = monitoring.QUERY_SLA_MS
) -> DataFrame:
    """Compute the exact daily p95 latency per query class and compare it with the SLA."""
    return monitoring.compute_daily_latency(
        read_input(spark, folder, "query_log"), Staging(spark), sla_ms
    )


def query_latency_rolling_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate p95 latency per query class over a rolling 7-day window."""
    return monitoring.compute_rolling_latency(read_input(spark, folder, "query_log"))


def workflow_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outcome, retry count and failed step of each scheduled execution."""
    return monitoring.get_execution_outcomes(read_input(spark, folder, "job_runs"))


def job_health_composite_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate failure and data quality alarms per job and day, paging only when both fire."""
    return monitoring.compute_job_health(read_input(spark, folder, "job_runs"))


def operations_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize job failures and quality, lag, volume and latency alarms in one row per day."""
    return alarms.build_health_overview(_collect_signal_readings(spark, folder))


def alarm_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each alarm was raised and cleared across the five signals, for notifications."""
    return alarms.find_alarm_episodes(_collect_signal_readings(spark, folder))


def _collect_signal_readings(spark: SparkSession, folder: str) -> DataFrame:
    return alarms.build_signal_readings(
        jobs=job_health_composite_alarm(spark, folder),
        quality=compute_daily_quality_scores(
            validate_uploads(spark, folder), UPLOADS_CONFIG.checks
        ),
        lag=monitoring.compute_consumer_lag(
            read_input(spark, folder, "stream_records")
        ),
        volume=file_volume_anomalies(spark, folder),
        latency=query_latency_p95(spark, folder),
    )
