"""Inspect a running lake with ad-hoc SQL and alarms derived from its operational logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import model
from tillhouse.operators.quality import add_quality_score
from tillhouse.plans import alarms, monitoring
from tillhouse.plans.silver_sources import SILVER_TABLES, UPLOADS_CONFIG
from tillhouse.sources.landing import UPLOAD_KEY
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake

# Tables that SQL queries can reference.
QUERYABLE_TABLES = (
    model.BRONZE,
    *(table.spec for table in SILVER_TABLES),
    *model.STAR_SCHEMA_TABLES,
    model.DIM_CUSTOMER_KEYED,
    model.REVENUE_SUMMARY,
    UPLOADS_CONFIG.quarantine,
    UPLOADS_CONFIG.unrouted,
    UPLOADS_CONFIG.withdrawn_events,
    UPLOADS_CONFIG.scores,
    model.RULE_RESULTS,
    model.STREAM_LAG,
    model.STREAM_QUALITY,
    model.FACT_REJECTS,
    model.REPRICINGS,
    model.WATERMARKS,
    model.LOAD_HISTORY,
    model.JOB_RUNS,
    model.EXECUTIONS,
)


def query_lake(lake: Lake, sql: str) -> DataFrame:
    """Run SQL directly on the lake's files. Tables are named ``<layer>.<name>``.

    Registering a table triggers a file listing, so only tables mentioned in ``sql`` are registered.
    """
    for spec in QUERYABLE_TABLES:
        if spec.layer in sql.lower() and spec.name in sql.lower():
            lake.table(spec).register()
    return lake.spark.sql(sql)


def get_alarm_history(lake: Lake, query_log_df: DataFrame) -> DataFrame:
    """Return when alarms were raised and cleared, based on the lake's logs and the warehouse query log."""
    job_runs_df = lake.table(model.JOB_RUNS).read()
    failures_df = job_runs_df.groupBy(
        "job_name", F.to_date("started_at").alias("run_date")
    ).agg(F.count_if(F.expr(monitoring.HAS_FAILED)).alias("failures"))
    # With late-arriving files, one day can have quality scores from several loads.
    scores_by_day = (
        lake.table(UPLOADS_CONFIG.scores)
        .read()
        .groupBy("source_system", "arrival_date")
    )
    daily_counts_df = scores_by_day.agg(
        *(F.sum(name).alias(name) for name in ("rows_checked", "rows_failed"))
    )
    files_df = lake.table(model.INGESTED_FILES).read().select(UPLOAD_KEY).distinct()
    readings_df = alarms.build_signal_readings(
        jobs=failures_df,
        quality=add_quality_score(daily_counts_df),
        lag=lake.table(model.STREAM_LAG).read(),
        volume=monitoring.compute_file_volume(files_df),
        latency=monitoring.compute_daily_latency(query_log_df, Staging(lake.spark)),
    )
    return alarms.find_alarm_episodes(readings_df)
