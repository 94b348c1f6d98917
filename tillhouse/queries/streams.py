"""Streaming queries. Each runs its consumers until all available events are processed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import Deployment
from tillhouse.jobs.daily import rebuild_lake
from tillhouse.jobs.fact_load import refresh_fact_from_silver
from tillhouse.jobs.models import write_baselines
from tillhouse.jobs.serving import read_serving_table
from tillhouse.jobs.silver import read_silver_payments
from tillhouse.jobs.summaries import refresh_live_revenue
from tillhouse.model import (
    FACT,
    FACT_VALUE_COLUMNS,
    LIVE_REVENUE,
    PAYMENT_COLUMNS,
    SOURCE_TAGS,
)
from tillhouse.operators.merge import find_added_or_changed
from tillhouse.plans.silver_sources import (
    CARD_PAYMENTS,
    SILVER_PAYMENT_KEY,
    DECIMAL_COMMA_UPLOADS_CONFIG,
)
from tillhouse.queries.common import (
    merge_pending_deliveries,
    read_event_stream,
    compute_fact_rows,
    populate_silver,
    snapshot_silver_payments,
    ingest_stream,
    run_initial_daily_job,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import MasterData, read_input
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake
from tillhouse.streaming.enrichment import (
    ENRICHED_EVENTS,
    PAYMENT_ALERTS,
    alert_on_anomalies,
    enrich_events,
)
from tillhouse.streaming.ingest import dead_letters, read_delivered_records
from tillhouse.streaming.merge import redrive_dead_letters
from tillhouse.streaming.monitors import (
    STREAM_LAG,
    STREAM_QUALITY,
    watch_lag,
    watch_quality,
)

STRICTER_RULES = {
    "no_category": "company_category IS NOT NULL",
    "implausible_date": """
        (try_cast(left(transaction_date, 10) AS date)
            BETWEEN DATE '2024-01-01' AND try_cast(left(update_date, 10) AS date)) IS NOT FALSE""",
}


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest valid events into hourly Bronze partitions and return them with string fields."""
    bronze_df = read_delivered_records(ingest_stream(Lake.scratch(spark), folder))
    metadata_columns = ("sequence_number", "shard", "arrived_at", "partition_path")
    return bronze_df.select(*metadata_columns, "source_system", *PAYMENT_COLUMNS)


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that fail validation, with their raw payload and failed rules."""
    dead_letters_df = dead_letters(ingest_stream(Lake.scratch(spark), folder))
    return dead_letters_df.select(
        "sequence_number", "shard", "arrived_at", "payload", "failed_rules"
    )


def stream_silver_merge(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Merge events into empty Silver tables, keeping each payment's latest version even if late."""
    lake = merge_pending_deliveries(
        ingest_stream(Lake.scratch(spark), folder), num_batches
    )
    return read_silver_payments(lake).select(CARD_PAYMENTS.values)


def dead_letter_redrive(spark: SparkSession, folder: str) -> DataFrame:
    """Redrive dead letters allowing decimal commas, and return new or changed Silver payments."""
    lake = merge_pending_deliveries(ingest_stream(Lake.scratch(spark), folder))
    before_df = snapshot_silver_payments(lake)
    codes_df = read_input(spark, folder, "lookup_codes")
    redrive_dead_letters(
        lake, codes_df, "redrive-1", DECIMAL_COMMA_UPLOADS_CONFIG.events
    )
    return find_added_or_changed(
        before_df, read_silver_payments(lake), SILVER_PAYMENT_KEY
    )


def batch_stream_unified_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Load batch uploads and stream events into Silver and return each payment with its origin."""
    lake = Lake.scratch(spark)
    run_in_parallel(
        spark,
        lambda: populate_silver(lake, folder, *SOURCE_TAGS),
        lambda: ingest_stream(lake, folder),
    )
    merge_pending_deliveries(lake)
    return read_silver_payments(lake).select(*CARD_PAYMENTS.values, "origin")


def stream_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table from uploads, then refresh it with streamed payments and corrections."""
    lake = Lake.scratch(spark)
    rates_df = read_input(spark, folder, "currencies")
    run_in_parallel(
        spark,
        lambda: refresh_fact_from_silver(
            populate_silver(lake, folder), rates_df, "exec-1"
        ),
        lambda: ingest_stream(lake, folder),
    )
    merge_pending_deliveries(lake)
    refresh_fact_from_silver(lake, rates_df, "exec-2")
    return lake.table(FACT).read()


def lake_rebuild_from_bronze(
    spark: SparkSession, folder: str, rules: Mapping[str, str] = STRICTER_RULES
) -> DataFrame:
    """Reprocess Bronze files and events with extra rules and return the serving fact table."""
    lake = Lake.scratch(spark)
    master_data = MasterData.read(spark, folder)
    run_in_parallel(
        spark,
        lambda: run_initial_daily_job(lake, folder),
        lambda: ingest_stream(lake, folder),
    )
    refresh_fact_from_silver(
        merge_pending_deliveries(lake), master_data.quotes, "exec-2"
    )
    before_df = Staging(spark).freeze(
        lake.table(FACT).read().select(FACT_VALUE_COLUMNS)
    )

    silver_jobs = Deployment(payments={"rules": rules}).upload_jobs()
    rebuild_lake(lake, master_data, "rebuild-1", silver_jobs=silver_jobs)
    after_df = read_serving_table(lake, FACT).select(
        "fact_money_in_sk", *FACT_VALUE_COLUMNS
    )
    changes_df = find_added_or_changed(before_df, after_df, FACT.key).select(
        "transaction_id", "effect"
    )
    comparison_df = after_df.join(changes_df, "transaction_id", "left").fillna(
        {"effect": "unchanged"}
    )
    return comparison_df.select(*after_df.columns, "effect")


def stream_revenue_refresh(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Return daily revenue by category, refreshed from the stream after each micro-batch."""
    lake = ingest_stream(Lake.scratch(spark), folder)
    refresh = partial(
        refresh_live_revenue, lake, read_input(spark, folder, "currencies")
    )
    merge_pending_deliveries(lake, num_batches, refresh)
    return lake.table(LIVE_REVENUE).read().drop("refreshed_by")


def stream_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each valid event with its company name, company region and USD amount."""
    lake = Lake.scratch(spark)
    master_data = MasterData.read(spark, folder)
    enrich_events(
        lake, read_event_stream(spark, folder), master_data
    ).awaitTermination()
    return lake.table(ENRICHED_EVENTS).read().drop("shard", "arrived_at")


def stream_anomaly_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return events that are outliers against their company's historical baseline."""
    lake = Lake.scratch(spark)
    master_data = MasterData.read(spark, folder)
    write_baselines(lake, compute_fact_rows(spark, folder))
    alert_on_anomalies(
        lake, read_event_stream(spark, folder), master_data
    ).awaitTermination()
    return lake.table(PAYMENT_ALERTS).read().drop("shard", "arrived_at")


def stream_lag_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Return consumer lag per shard and five-minute window, with an alarm for high lag."""
    lake = Lake.scratch(spark)
    watch_lag(lake, read_event_stream(spark, folder)).awaitTermination()
    return lake.table(STREAM_LAG).read()


def stream_quality_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of valid events per hour, with an alarm when it drops."""
    lake = Lake.scratch(spark)
    codes_df = read_input(spark, folder, "lookup_codes")
    watch_quality(lake, read_event_stream(spark, folder), codes_df).awaitTermination()
    return lake.table(STREAM_QUALITY).read()
