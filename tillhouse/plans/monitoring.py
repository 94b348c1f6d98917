"""Platform health metrics, computed from operational logs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    business_date,
    period_start,
    second_of_day,
    seconds_between,
)
from tillhouse.operators.quality import MIN_QUALITY_SCORE
from tillhouse.operators.quantiles import exact_quantile
from tillhouse.operators.sketches import (
    quantile_sketch,
    quantile_from_sketch,
    trailing_days_window,
)
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.sources.staging import Staging

MAX_LAG_MS = 5 * 60 * 1000
LAG_PERIOD_MINUTES = 5
QUERY_SLA_MS = 30_000
# Write throughput limit of a single stream shard.
SHARD_BYTES_PER_SECOND = 1024 * 1024

HAS_FAILED = "outcome IN ('FAILED', 'TIMEOUT')"


def compute_file_volume(
    files: DataFrame, history_days: int = 7, tolerance: float = 0.5
) -> DataFrame:
    """Count files per source and day, flagging large deviations from the trailing average.

    Days without files count as 0, and nothing is flagged until the lookback window is full.
    """
    counts = files.groupBy("source_system", "arrival_date").agg(
        F.count("*").alias("file_count")
    )
    all_days = counts.agg(
        F.sequence(F.min("arrival_date"), F.max("arrival_date"))
    ).scalar()
    calendar = (
        counts.select("source_system")
        .distinct()
        .withColumn("days", all_days)
        .select("source_system", F.explode("days").alias("arrival_date"))
    )
    source_window = Window.partitionBy("source_system").orderBy("arrival_date")
    lookback_window = source_window.rowsBetween(-history_days, -1)
    has_history = F.count("*").over(lookback_window) == history_days
    lookback_total = F.when(has_history, F.sum("file_count").over(lookback_window))
    # Compare totals to avoid rounding error in the average.
    is_anomaly = (
        F.abs(F.col("file_count") * history_days - lookback_total)
        > lookback_total * tolerance
    )
    return (
        calendar.join(counts, ["source_system", "arrival_date"], "left")
        .fillna({"file_count": 0})
        .withColumns(
            {
                "average_7d": lookback_total / history_days,
                "is_anomaly": _is_true(is_anomaly),
            }
        )
    )


def compute_consumer_lag(
    deliveries: DataFrame, max_lag_ms: int = MAX_LAG_MS
) -> DataFrame:
    """Compute consumer lag per shard and five-minute window. Redeliveries are deduplicated."""
    records = deliveries.select(
        "sequence_number", "shard", "arrived_at", "read_at"
    ).distinct()
    lag_ms = F.floor(
        seconds_between(F.col("arrived_at"), F.col("read_at")) * 1000
    ).cast("bigint")
    window_start = period_start(F.col("arrived_at"), LAG_PERIOD_MINUTES).alias(
        "window_start"
    )
    return (
        records.groupBy("shard", window_start)
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("read_at")).alias("unread"),
            F.max(lag_ms).alias("max_lag_ms"),
        )
        .withColumn("alarm", _is_true(F.col("max_lag_ms") > max_lag_ms))
    )


def compute_shard_load(
    records: DataFrame, capacity: int = SHARD_BYTES_PER_SECOND
) -> DataFrame:
    """Compute each shard's daily traffic, peak per-second use of ``capacity``, and hottest key.

    Splitting a shard only helps if no single key accounts for most of its traffic.
    """
    group_keys = ["shard", "arrival_date"]
    record_sizes = records.select(
        "sequence_number",
        "shard",
        "shard_key",
        business_date("arrived_at").alias("arrival_date"),
        second_of_day("arrived_at").alias("second"),
        F.octet_length("payload").alias("bytes"),
    ).distinct()
    per_second = record_sizes.groupBy(*group_keys, "second").agg(
        F.count("*").alias("records"), F.sum("bytes").alias("bytes")
    )
    traffic = per_second.groupBy(group_keys).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("bytes").alias("peak_second_bytes"),
    )
    per_key = record_sizes.groupBy(*group_keys, "shard_key").agg(
        F.sum("bytes").alias("key_bytes")
    )
    return traffic.join(
        get_latest_per_key(per_key, group_keys, "key_bytes"), group_keys
    ).select(
        *traffic.columns,
        (F.col("peak_second_bytes") / capacity).alias("peak_utilisation"),
        F.col("shard_key").alias("busiest_key"),
        F.try_divide("key_bytes", "payload_bytes").alias("busiest_key_share"),
    )


def compute_daily_latency(
    query_log: DataFrame, staging: Staging, sla_ms: int = QUERY_SLA_MS
) -> DataFrame:
    """Compute the exact p95 query duration per day and class, and check it against the SLA."""
    queries = staging.freeze(_deduplicate_timed_queries(query_log))
    group_keys = ["query_date", "query_class"]
    breaches = queries.groupBy(F.struct(*group_keys).alias("kind")).agg(
        F.count_if(F.col("duration_ms") > sla_ms).alias("over_sla")
    )
    return (
        exact_quantile(queries, group_keys, "duration_ms", Decimal("0.95"), staging)
        .join(breaches, F.struct(*group_keys) == F.col("kind"))
        .select(
            *group_keys,
            F.col("value_count").alias("queries"),
            F.col("quantile").cast("double").alias("p95_ms"),
            "over_sla",
            (F.col("quantile") > sla_ms).alias("alarm"),
        )
    )


def compute_rolling_latency(
    query_log: DataFrame, days: int = 7, sla_ms: int = QUERY_SLA_MS
) -> DataFrame:
    """Estimate the p95 query duration per class over a trailing window of ``days``."""
    window = trailing_days_window("query_class", F.col("query_date"), days)
    merged_sketch = F.kll_merge_agg_bigint("sketch").over(window)
    return (
        _deduplicate_timed_queries(query_log)
        .groupBy("query_date", "query_class")
        .agg(
            F.count("*").alias("queries"),
            quantile_sketch(F.col("duration_ms")).alias("sketch"),
        )
        .withColumn("queries", F.sum("queries").over(window))
        .withColumn("p95_ms", quantile_from_sketch(merged_sketch, 0.95))
        .withColumn("alarm", F.col("p95_ms") > sla_ms)
        .drop("sketch")
    )


def get_execution_outcomes(job_runs: DataFrame) -> DataFrame:
    """Return each execution's outcome from its last attempt. A successful retry clears a failure."""
    attempt = F.struct(
        "started_at", "attempt_id", "job_name", "outcome", "ended_at", "error_text"
    )
    attempt_log = job_runs.select(
        "execution_id", "job_name", "attempt_no", attempt.alias("last")
    )
    attempts = attempt_log.distinct()
    per_job = attempts.groupBy("execution_id", "job_name").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("attempt_no") > 1).alias("retries"),
        F.min("last.started_at").alias("started_at"),
        F.max("last").alias("last"),
    )
    executions = per_job.groupBy("execution_id").agg(
        F.count("*").alias("jobs"),
        F.sum("attempts").alias("attempts"),
        F.sum("retries").alias("retries"),
        F.min("started_at").alias("started_at"),
        F.max("last").alias("last"),
    )
    return executions.withColumn("outcome", F.col("last.outcome")).selectExpr(
        "execution_id",
        f"""CASE WHEN outcome = 'SUCCEEDED' THEN 'succeeded'
                 WHEN {HAS_FAILED} THEN 'failed'
                 ELSE 'unfinished' END AS status""",
        "jobs",
        "attempts",
        "retries",
        "started_at",
        "last.ended_at",
        f"if({HAS_FAILED}, last.job_name, NULL) AS failed_job",
        f"if({HAS_FAILED}, last.error_text, NULL) AS error_text",
    )


def compute_job_health(
    job_runs: DataFrame, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Compute failures and data quality per job and day. Page only when both alarms fire."""
    attempts = job_runs.select(
        "attempt_id", "job_name", "started_at", "outcome", "rows_checked", "rows_passed"
    ).distinct()

    def sum_reported_rows(column: str) -> Column:
        has_both_counts = F.isnotnull("rows_checked") & F.isnotnull("rows_passed")
        return F.sum(F.when(has_both_counts, F.col(column)))

    return (
        attempts.groupBy("job_name", business_date("started_at").alias("run_date"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.expr(HAS_FAILED)).alias("failures"),
            F.try_divide(
                sum_reported_rows("rows_passed"), sum_reported_rows("rows_checked")
            ).alias("quality_score"),
        )
        .withColumn("failure_alarm", F.col("failures") > 0)
        .withColumn("quality_alarm", _is_true(F.col("quality_score") < min_score))
        .withColumn("page", F.col("failure_alarm") & F.col("quality_alarm"))
    )


def _deduplicate_timed_queries(query_log: DataFrame) -> DataFrame:
    """Return one row per query that has a duration, dropping duplicate log entries."""
    query_date = business_date("started_at").alias("query_date")
    timed_queries = query_log.where("duration_ms IS NOT NULL")
    return (
        timed_queries.select("query_id", query_date, "query_class", "duration_ms")
        .distinct()
        .drop("query_id")
    )


def _is_true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))
