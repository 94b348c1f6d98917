"""DuckDB reference SQL for the health signals, excluding approximate ones."""

from __future__ import annotations

from tillhouse.queries.streams_sql import STREAM_LAG_ALARM
from tillhouse.queries.uploads_sql import QUALITY_DAILY_SCORE

FILE_VOLUME_ANOMALIES = """
    WITH files AS (
        SELECT DISTINCT source_system, file_name, arrived_at::DATE AS arrival_date
        FROM landing_lines
    ), calendar AS (
        SELECT source_system, unnest((
            SELECT generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY) FROM files
        ))::DATE AS arrival_date
        FROM (SELECT DISTINCT source_system FROM files)
    ), counted AS (
        SELECT source_system, arrival_date, count(file_name) AS file_count,
               if(count(*) OVER week = 7, sum(file_count) OVER week, NULL) AS week_total
        FROM calendar LEFT JOIN files USING (source_system, arrival_date)
        GROUP BY source_system, arrival_date
        WINDOW week AS (PARTITION BY source_system ORDER BY arrival_date
                        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    )
    SELECT source_system, arrival_date, file_count, week_total / 7 AS average_7d,
           coalesce(2 * abs(7 * file_count - week_total) > week_total, false) AS is_anomaly
    FROM counted"""

SHARD_CAPACITY_CHECK = """
    WITH sized AS (
        SELECT shard, shard_key, arrived_at::DATE AS arrival_date, strlen(payload) AS bytes,
               sum(bytes) OVER (PARTITION BY shard, date_trunc('second', arrived_at)) AS in_second,
               sum(bytes) OVER (PARTITION BY shard, arrival_date, shard_key) AS of_key
        FROM (SELECT DISTINCT * FROM stream_records)
    )
    SELECT shard, arrival_date, count(*) AS records, sum(bytes)::BIGINT AS payload_bytes,
           max(in_second)::BIGINT AS peak_second_bytes,
           peak_second_bytes / 1048576 AS peak_utilisation,
           first(shard_key ORDER BY of_key DESC, shard_key) AS busiest_key,
           max(of_key) / nullif(payload_bytes, 0) AS busiest_key_share
    FROM sized GROUP BY shard, arrival_date"""

TIMED_QUERIES = """
    SELECT DISTINCT query_id, started_at::DATE AS query_date, query_class, duration_ms
    FROM query_log WHERE duration_ms IS NOT NULL"""

QUERY_LATENCY_P95 = f"""
    SELECT query_date, query_class, count(*) AS queries, quantile_cont(duration_ms, 0.95) AS p95_ms,
           count(*) FILTER (duration_ms > 30000) AS over_sla, p95_ms > 30000 AS alarm
    FROM ({TIMED_QUERIES}) GROUP BY query_date, query_class"""

WORKFLOW_RUN_OUTCOMES = """
    SELECT execution_id,
           CASE WHEN outcome = 'SUCCEEDED' THEN 'succeeded'
                WHEN outcome IN ('FAILED', 'TIMEOUT') THEN 'failed' ELSE 'unfinished' END AS status,
           count(DISTINCT job_name) OVER execution AS jobs, count(*) OVER execution AS attempts,
           count(*) FILTER (attempt_no > 1) OVER execution AS retries,
           min(attempt.started_at) OVER execution AS started_at, ended_at,
           if(status = 'failed', job_name, NULL) AS failed_job,
           if(status = 'failed', error_text, NULL) AS error_text
    FROM (SELECT DISTINCT * FROM job_runs) attempt
    WINDOW execution AS (PARTITION BY execution_id)
    QUALIFY row_number() OVER (
        PARTITION BY execution_id ORDER BY attempt.started_at DESC, attempt_id DESC) = 1"""

JOB_HEALTH_COMPOSITE_ALARM = """
    SELECT job_name, started_at::DATE AS run_date, count(*) AS attempts,
           count(*) FILTER (outcome IN ('FAILED', 'TIMEOUT')) AS failures,
           sum(rows_passed) FILTER (rows_checked IS NOT NULL)
               / nullif(sum(rows_checked) FILTER (rows_passed IS NOT NULL), 0) AS quality_score,
           failures > 0 AS failure_alarm, coalesce(quality_score < 0.9, false) AS quality_alarm,
           failure_alarm AND quality_alarm AS page
    FROM (SELECT DISTINCT * FROM job_runs) GROUP BY job_name, run_date"""


def _daily_total_sql(
    signal_sql: str, date_column: str, value_column: str, alias: str
) -> str:
    sum_expr = f"sum({value_column}::BIGINT)::BIGINT AS {alias}"
    return f"(SELECT {date_column}::DATE AS report_date, {sum_expr} FROM ({signal_sql}) GROUP BY ALL)"


OPERATIONS_DASHBOARD = f"""
    SELECT *, len([n FOR n IN [job_failures, quality_alarms, lag_alarms, volume_alarms,
                               latency_alarms] IF n > 0])::INT AS signals_firing
    FROM {_daily_total_sql(JOB_HEALTH_COMPOSITE_ALARM, "run_date", "failures", "job_failures")}
    NATURAL FULL JOIN {_daily_total_sql(QUALITY_DAILY_SCORE, "arrival_date", "alarm", "quality_alarms")}
    NATURAL FULL JOIN {_daily_total_sql(STREAM_LAG_ALARM, "window_start", "alarm", "lag_alarms")}
    NATURAL FULL JOIN
        {_daily_total_sql(FILE_VOLUME_ANOMALIES, "arrival_date", "is_anomaly", "volume_alarms")}
    NATURAL FULL JOIN {_daily_total_sql(QUERY_LATENCY_P95, "query_date", "alarm", "latency_alarms")}"""

ALARM_EPISODES = f"""
    WITH readings(signal, subject, period_start, problems) AS MATERIALIZED (
        SELECT 'job_failures', job_name, run_date::TIMESTAMP, failures
        FROM ({JOB_HEALTH_COMPOSITE_ALARM})
        UNION ALL SELECT 'quality_alarms', source_system, arrival_date, alarm::INT
        FROM ({QUALITY_DAILY_SCORE})
        UNION ALL SELECT 'lag_alarms', shard, window_start, alarm::INT FROM ({STREAM_LAG_ALARM})
        UNION ALL SELECT 'volume_alarms', source_system, arrival_date, is_anomaly::INT
        FROM ({FILE_VOLUME_ANOMALIES})
        UNION ALL SELECT 'latency_alarms', query_class, query_date, alarm::INT
        FROM ({QUERY_LATENCY_P95})
    )
    SELECT signal, subject, min(period_start) AS raised_at, cleared_at,
           count(*) AS bad_periods, sum(problems)::BIGINT AS problems
    FROM (SELECT *, min(period_start) FILTER (problems = 0) OVER (
                        PARTITION BY signal, subject ORDER BY period_start DESC) AS cleared_at
          FROM readings)
    WHERE problems > 0 GROUP BY signal, subject, cleared_at"""
