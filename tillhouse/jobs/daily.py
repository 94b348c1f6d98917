"""Scheduled end-to-end pipelines, from the sources to the serving layer.

Each step derives its pending work from the previous step's persisted output, so it can be retried
independently and catches up on work left by a failed execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from tillhouse.jobs.bronze import NewUploads, ingest_new_files
from tillhouse.jobs.dimensions import (
    sync_dimensions_with_fact,
    publish_tables,
    rebuild_profile_dimensions,
    refresh_customers,
)
from tillhouse.jobs.discovery import discover_schemas
from tillhouse.jobs.fact_load import (
    LoadOptions,
    load_fact,
    rebuild_fact_from_silver,
    refresh_fact_from_silver,
)
from tillhouse.jobs.serving import refresh_serving_tables
from tillhouse.jobs.silver import rebuild_from_bronze, load_uploads_to_silver
from tillhouse.jobs.steps import RetryPolicy, run_steps
from tillhouse.jobs.summaries import refresh_revenue_summary
from tillhouse.model import DIMENSIONS, FACT, KEYED_DIMENSIONS
from tillhouse.plans.silver import SilverConfig
from tillhouse.plans.silver_sources import UPLOADS_CONFIG
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import MasterData, PaymentFeeds
from tillhouse.sources.landing import UploadSource
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake, TableSpec


def run_daily_batch(
    lake: Lake,
    uploads: UploadSource,
    master_data: MasterData,
    execution_id: str,
    retry_policy: RetryPolicy = RetryPolicy(),
    silver_jobs: Sequence[SilverConfig] = (UPLOADS_CONFIG,),
) -> None:
    """Process new uploads through Bronze, Silver and Gold, then refresh the serving layer."""

    def load_silver() -> None:
        for config in silver_jobs:
            load_uploads_to_silver(lake, master_data.lookup_codes, execution_id, config)

    def load_gold() -> None:
        run_in_parallel(
            lake.spark,
            lambda: refresh_fact_from_silver(lake, master_data.quotes, execution_id),
            lambda: rebuild_profile_dimensions(lake, master_data),
        )
        sync_dimensions_with_fact(lake, master_data, execution_id)

    with Staging(lake.spark) as staging:
        new_uploads = NewUploads(lake, uploads, staging)
        steps = {
            "crawl": lambda: discover_schemas(lake, new_uploads),
            "bronze": lambda: ingest_new_files(lake, new_uploads, execution_id),
            "silver": load_silver,
            "gold": load_gold,
            "serve": lambda: _refresh_serving_layer(lake, DIMENSIONS, execution_id),
        }
        run_steps(lake, execution_id, steps, retry_policy)


def run_nightly_batch(
    lake: Lake,
    feeds: PaymentFeeds,
    master_data: MasterData,
    batch_id: str,
    retry_policy: RetryPolicy = RetryPolicy(),
    options: LoadOptions = LoadOptions(),
) -> None:
    """Load the fact table from the source tables, then refresh the dimensions and serving layer."""

    def refresh_dimensions() -> None:
        if master_data.customers is not None:
            refresh_customers(lake, master_data.customers, batch_id)
        run_in_parallel(
            lake.spark,
            lambda: sync_dimensions_with_fact(lake, master_data, batch_id),
            lambda: rebuild_profile_dimensions(
                lake, replace(master_data, customers=None)
            ),
        )

    steps = {
        "gold": lambda: load_fact(lake, feeds, batch_id, options),
        "dimensions": refresh_dimensions,
        "serve": lambda: _refresh_serving_layer(lake, KEYED_DIMENSIONS, batch_id),
    }
    run_steps(lake, batch_id, steps, retry_policy)


def rebuild_lake(
    lake: Lake,
    master_data: MasterData,
    batch_id: str,
    retry_policy: RetryPolicy = RetryPolicy(),
    silver_jobs: Sequence[SilverConfig] = (UPLOADS_CONFIG,),
) -> None:
    """Rebuild Silver, Gold and the serving layer from Bronze using the current rules."""

    def rebuild_silver() -> None:
        for config in silver_jobs:
            rebuild_from_bronze(lake, master_data.lookup_codes, batch_id, config)

    def rebuild_gold() -> None:
        rebuild_fact_from_silver(lake, master_data.quotes, batch_id)
        sync_dimensions_with_fact(lake, master_data, batch_id)

    steps = {
        "silver": rebuild_silver,
        "gold": rebuild_gold,
        "serve": lambda: _refresh_serving_layer(lake, DIMENSIONS, batch_id),
    }
    run_steps(lake, batch_id, steps, retry_policy)


def _refresh_serving_layer(
    lake: Lake, dimensions: Sequence[TableSpec], batch_id: str
) -> None:
    # Skip the fact table's primary key check: the upsert already guarantees uniqueness, and the
    # check would shuffle the full history.
    run_in_parallel(
        lake.spark,
        lambda: publish_tables(lake, dimensions),
        lambda: refresh_revenue_summary(lake, batch_id),
    )
    refresh_serving_tables(lake, batch_id, [FACT, *dimensions])
