"""Queries that load the payments fact table from the card, account and detail feeds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.fact_load import (
    LoadOptions,
    load_fact,
    preview_rejects,
    reprice_fact,
    get_watermarked_feeds,
)
from tillhouse.jobs.progress import JobRun, Watermarks
from tillhouse.jobs.reconciliation import reconcile_fact
from tillhouse.jobs.summaries import refresh_revenue_summary
from tillhouse.jobs.tenants import (
    TenancyConfig,
    Tenant,
    overwrite_tenant_tables,
    refresh_tenants,
)
from tillhouse.model import (
    CONTROL_TABLE_NAMES,
    FACT,
    FACT_CHANGES,
    FACT_REJECTS,
    LOAD_HISTORY,
    REPRICINGS,
    REVENUE_SUMMARY,
)
from tillhouse.plans.fact import current_payments
from tillhouse.queries.common import LOAD_SCHEDULE, replay_loads
from tillhouse.sources.inputs import PaymentFeeds, read_input
from tillhouse.sources.tables import Lake

REGIONS = ("AMER", "EMEA", "APAC", "LATAM")

# An initial load of all history except the last day, then an incremental load of that day.
HISTORY_AND_ONE_NIGHT = {"run-1": datetime(2025, 1, 31, 2), "run-2": None}


def fact_full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial fact load and return each payment's latest version, fee and USD value."""
    lake = Lake.scratch(spark)
    load_fact(lake, PaymentFeeds.read(spark, folder), "run-1")
    return lake.table(FACT).read()


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after three watermark-based incremental loads."""
    return replay_loads(PaymentFeeds.read(spark, folder)).table(FACT).read()


def fact_daily_delta_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact table after a nightly load merges one day of changes into the full history."""
    feeds = PaymentFeeds.read(spark, folder)
    return replay_loads(feeds, schedule=HISTORY_AND_ONE_NIGHT).table(FACT).read()


def fact_incremental_changed_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table in the cheapest mode, joining only details changed in the same run."""
    options = LoadOptions(changed_details_only=True)
    return replay_loads(PaymentFeeds.read(spark, folder), options).table(FACT).read()


def fact_lookback_load(
    spark: SparkSession, folder: str, lookback: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Load the fact table with a lookback window before each watermark to catch late rows."""
    return (
        replay_loads(PaymentFeeds.read(spark, folder), LoadOptions(lookback))
        .table(FACT)
        .read()
    )


def fact_merge_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each load's merge action per affected payment, with its old and new date and value."""
    lake = replay_loads(PaymentFeeds.read(spark, folder), LoadOptions(log_changes=True))
    return lake.table(FACT_CHANGES).read().drop("etl_load_timestamp", "load_key")


def fact_load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows a full load would reject, with the reject reason and original values."""
    lake = Lake.scratch(spark)
    preview_rejects(lake, PaymentFeeds.read(spark, folder), "run-1")
    return lake.table(FACT_REJECTS).read().drop("etl_batch_id", "load_key")


def fact_load_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed's watermark history over four runs, the last of which has no new rows."""
    lake = Lake.scratch(spark)
    feeds = PaymentFeeds.read(spark, folder)
    post_arrival_runs = {
        "run-3": datetime(2025, 2, 1, 2),
        "run-4": datetime(2025, 2, 2, 2),
    }
    for batch_id, run_time in {**LOAD_SCHEDULE, **post_arrival_runs}.items():
        visible_feeds = get_watermarked_feeds(
            feeds.as_seen_at(LOAD_SCHEDULE.get(batch_id))
        )
        watermarks = Watermarks(lake, CONTROL_TABLE_NAMES)
        watermarks.advance(
            watermarks.extract(visible_feeds, "update_date"), JobRun(batch_id, run_time)
        )
    return lake.table(LOAD_HISTORY).read()


def fact_reprice_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill late and corrected exchange rate quotes, and return the repriced payments."""
    feeds = PaymentFeeds.read(spark, folder)
    lake = replay_loads(feeds)
    reprice_fact(lake, feeds.quotes, "reprice-1")
    return lake.table(REPRICINGS).read().drop("etl_batch_id", "load_key")


def fact_source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return payments that differ between the incrementally loaded fact table and its sources."""
    feeds = PaymentFeeds.read(spark, folder)
    return reconcile_fact(replay_loads(feeds), feeds)


def revenue_summary_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily revenue summary table, refreshed for the affected days after each load."""
    lake = replay_loads(
        PaymentFeeds.read(spark, folder), after_load=refresh_revenue_summary
    )
    return lake.table(REVENUE_SUMMARY).read()


def tenant_configured_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Write payments to one tenant per region plus a shared fallback, and read them back."""
    tenancy = _build_regional_tenancy(Lake.scratch(spark))
    fact = current_payments(PaymentFeeds.read(spark, folder))
    overwrite_tenant_tables(
        fact, read_input(spark, folder, "company_profiles"), tenancy
    )
    return tenancy.read(spark)


def tenant_incremental_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return tenant payments after a nightly load and a refresh of only the affected days."""
    companies = read_input(spark, folder, "company_profiles")

    def refresh_after_load(lake: Lake, batch_id: str) -> None:
        refresh_tenants(lake, companies, _build_regional_tenancy(lake), batch_id)

    feeds = PaymentFeeds.read(spark, folder)
    lake = replay_loads(
        feeds, after_load=refresh_after_load, schedule=HISTORY_AND_ONE_NIGHT
    )
    return _build_regional_tenancy(lake).read(spark)


def _build_regional_tenancy(lake: Lake) -> TenancyConfig:
    def build_tenant(name: str, *regions: str) -> Tenant:
        namespace = f"tenant_{name.lower()}"
        return Tenant(
            name, lake.catalog_schema(namespace), lake.folder(namespace), regions
        )

    return TenancyConfig(
        tuple(build_tenant(region, region) for region in REGIONS),
        build_tenant("SHARED"),
    )
