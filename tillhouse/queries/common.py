"""Setup helpers shared by the query modules."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.bronze import ingest_new_files
from tillhouse.jobs.daily import run_daily_batch
from tillhouse.jobs.fact_load import LoadOptions, load_fact
from tillhouse.jobs.silver import load_uploads_to_silver, read_silver_payments
from tillhouse.plans.bronze import bronze_rows
from tillhouse.plans.fact import current_payments, current_payments_without_fees
from tillhouse.plans.silver import clean_and_validate
from tillhouse.plans.silver_sources import CARD_PAYMENTS, UPLOADS_CONFIG
from tillhouse.sources.inputs import MasterData, PaymentFeeds, input_path, read_input
from tillhouse.sources.landing import LandingTable, LandingFolder, restore_uploads
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake
from tillhouse.streaming.events import read_records
from tillhouse.streaming.ingest import get_delivered_bytes, ingest_events
from tillhouse.streaming.merge import AfterBatchCallback, merge_deliveries

# Schedule for replaying incremental loads: each run reads the rows that arrived before its cutoff.
LOAD_SCHEDULE: Mapping[str, datetime | None] = {
    "run-1": datetime(2024, 12, 20, 2),
    "run-2": datetime(2025, 1, 10, 2),
    "run-3": None,
}


def compute_fact_rows(
    spark: SparkSession, folder: str, with_fees: bool = False
) -> DataFrame:
    """Compute the fact rows of a full load directly from the feeds, without writing a table."""
    feeds = PaymentFeeds.read(spark, folder)
    return (
        current_payments(feeds) if with_fees else current_payments_without_fees(feeds)
    )


def replay_loads(
    feeds: PaymentFeeds,
    options: LoadOptions = LoadOptions(),
    after_load: Callable[[Lake, str], None] | None = None,
    schedule: Mapping[str, datetime | None] = LOAD_SCHEDULE,
) -> Lake:
    """Run the scheduled loads into a new lake, each reading the feeds as of its cutoff."""
    lake = Lake.scratch(feeds.card.sparkSession)
    for batch_id, cutoff in schedule.items():
        load_fact(lake, feeds.as_seen_at(cutoff), batch_id, options)
        if after_load:
            after_load(lake, batch_id)
    return lake


def landed_lines(spark: SparkSession, folder: str, *sources: str) -> LandingTable:
    """Read the uploaded lines, optionally filtered to the given source systems."""
    lines = read_input(spark, folder, "landing_lines")
    return LandingTable(
        lines.where(F.col("source_system").isin(*sources)) if sources else lines
    )


def land_files(lake: Lake, lines: DataFrame) -> LandingFolder:
    """Write uploaded lines to the lake's landing folder as their original raw files."""
    return restore_uploads(lines, lake.folder("landing"))


def run_initial_daily_job(lake: Lake, folder: str) -> LandingFolder:
    """Land all uploads as raw files and run the daily job on them."""
    landing = land_files(lake, read_input(lake.spark, folder, "landing_lines"))
    run_daily_batch(lake, landing, MasterData.read(lake.spark, folder), "exec-1")
    return landing


def validate_uploads(spark: SparkSession, folder: str, *sources: str) -> DataFrame:
    """Return all Bronze rows, cleaned and tagged with failed rules, without writing any layer."""
    bronze = bronze_rows(landed_lines(spark, folder, *sources).records(Staging(spark)))
    return clean_and_validate(
        bronze, UPLOADS_CONFIG.checks, read_input(spark, folder, "lookup_codes")
    )


def populate_silver(lake: Lake, folder: str, *sources: str) -> Lake:
    """Load uploads through Bronze into Silver, optionally filtered to the given sources."""
    config = UPLOADS_CONFIG.only(*sources) if sources else UPLOADS_CONFIG
    ingest_new_files(lake, landed_lines(lake.spark, folder, *sources), "exec-1")
    load_uploads_to_silver(
        lake, read_input(lake.spark, folder, "lookup_codes"), "exec-1", config
    )
    return lake


def snapshot_silver_payments(lake: Lake) -> DataFrame:
    """Snapshot the current Silver payment values for comparison with a later state."""
    return Staging(lake.spark).freeze(
        read_silver_payments(lake).select(CARD_PAYMENTS.values)
    )


def read_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Read the application events as a streaming DataFrame."""
    return read_records(spark, input_path(folder, "stream_records"))


def ingest_stream(lake: Lake, folder: str) -> Lake:
    """Ingest the entire stream into the lake's Bronze folders and dead-letter sink."""
    codes = read_input(lake.spark, folder, "lookup_codes")
    ingest_events(
        lake, read_event_stream(lake.spark, folder), codes, every=None
    ).awaitTermination()
    return lake


def merge_pending_deliveries(
    lake: Lake, target_batches: int = 3, after_batch: AfterBatchCallback = None
) -> Lake:
    """Merge all delivered files into Silver in roughly ``target_batches`` or more micro-batches."""
    # A batch stops before the file that would exceed its byte limit, so plan for a half-full last batch.
    bytes_per_batch = math.ceil(get_delivered_bytes(lake) / (target_batches - 0.5))
    merge_deliveries(lake, None, bytes_per_batch, after_batch).awaitTermination()
    return lake
