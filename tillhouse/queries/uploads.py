"""Batch pipeline: daily JSON and CSV uploads through Bronze and Silver to the serving fact table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.bronze import NewUploads, ingest_new_files
from tillhouse.jobs.discovery import discover_schemas
from tillhouse.jobs.serving import read_serving_table
from tillhouse.jobs.silver import (
    rebuild_from_bronze,
    load_uploads_to_silver,
    read_silver_payments,
    write_quarantine,
    write_quality_scores,
)
from tillhouse.model import BRONZE, DETAIL_FEED, FACT, SOURCE_TAGS
from tillhouse.operators.merge import find_added_or_changed
from tillhouse.plans.bronze import build_schema_drift_report
from tillhouse.plans.reconciliation import reconcile_row_counts
from tillhouse.plans.silver import clean_and_validate, with_original_record
from tillhouse.plans.silver_sources import (
    CARD_PAYMENTS,
    DETAILS,
    SILVER_PAYMENT_KEY,
    UPLOADS_CONFIG,
    DECIMAL_COMMA_UPLOADS_CONFIG,
)
from tillhouse.queries.common import (
    populate_silver,
    snapshot_silver_payments,
    validate_uploads,
    land_files,
    landed_lines,
    run_initial_daily_job,
)
from tillhouse.sources.inputs import filter_by_arrival_time, read_input
from tillhouse.sources.landing import LandingTable
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw files into Bronze and return every line as text, with lineage columns."""
    lake = Lake.scratch(spark)
    ingest_new_files(
        lake, land_files(lake, read_input(spark, folder, "landing_lines")), "run-1"
    )
    return lake.table(BRONZE).read().drop("other_fields", "batch_id")


def bronze_bookmarked_ingest(
    spark: SparkSession, folder: str, first_run_at: datetime = datetime(2025, 1, 16, 1)
) -> DataFrame:
    """Report which run ingested each file: the initial run, its retry, or an incremental run."""
    lake = Lake.scratch(spark)
    lines = read_input(spark, folder, "landing_lines")
    landing = land_files(lake, filter_by_arrival_time(lines, None, first_run_at))
    ingest_new_files(lake, landing, "1")
    ingest_new_files(lake, landing, "2")
    land_files(lake, filter_by_arrival_time(lines, first_run_at, None))
    ingest_new_files(lake, landing, "3")
    return (
        lake.table(BRONZE)
        .read()
        .groupBy(
            "source_file_name",
            "source_system",
            F.col("batch_id").cast("int").alias("run_no"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count("corrupt_record").alias("corrupt_count"),
        )
    )


def schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each source's fields from the data and flag those that were added later."""
    return discover_schemas(Lake.scratch(spark), landed_lines(spark, folder))


def bronze_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing fields, extra fields and corrupt lines for each upload."""
    return build_schema_drift_report(
        landed_lines(spark, folder).records(Staging(spark))
    )


def silver_payments_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build typed, validated, deduplicated Silver card and account payments with payers masked."""
    lake = populate_silver(Lake.scratch(spark), folder, *SOURCE_TAGS)
    return read_silver_payments(lake).select(CARD_PAYMENTS.values)


def silver_details_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Silver table of each payment's latest valid method and fee."""
    lake = populate_silver(Lake.scratch(spark), folder, DETAIL_FEED)
    return lake.table(DETAILS.spec).read().select(DETAILS.values)


def silver_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Bronze rows that fail validation, with their failed rules and original text."""
    lake = Lake.scratch(spark)
    validated_df = with_original_record(validate_uploads(spark, folder))
    write_quarantine(lake, validated_df, UPLOADS_CONFIG, "all", "exec-1")
    return (
        lake.table(UPLOADS_CONFIG.quarantine)
        .read()
        .drop("arrival_date", "batch_id", "load_key")
    )


def quality_daily_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pass rate per source and day, with an alarm flag and the top failing rule."""
    lake = Lake.scratch(spark)
    write_quality_scores(
        lake, validate_uploads(spark, folder), UPLOADS_CONFIG, "all", "exec-1"
    )
    return lake.table(UPLOADS_CONFIG.scores).read().drop("batch_id", "load_key")


def silver_reprocess_after_fix(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess with decimal commas allowed in amounts; return added or changed Silver payments."""
    lake = populate_silver(Lake.scratch(spark), folder)
    before_df = snapshot_silver_payments(lake)
    lookup_codes = read_input(spark, folder, "lookup_codes")
    rebuild_from_bronze(lake, lookup_codes, "exec-2", DECIMAL_COMMA_UPLOADS_CONFIG)
    return find_added_or_changed(
        before_df, read_silver_payments(lake), SILVER_PAYMENT_KEY
    )


def silver_schema_evolution(
    spark: SparkSession, folder: str, second_run_from: datetime = datetime(2025, 1, 15)
) -> DataFrame:
    """Return Silver payments with two fields that the source systems added between runs."""
    lake = Lake.scratch(spark)
    lines = read_input(spark, folder, "landing_lines")
    lookup_codes = read_input(spark, folder, "lookup_codes")
    config = replace(UPLOADS_CONFIG, adds_new_fields=True)
    for batch_id, cutoff in {"exec-1": second_run_from, "exec-2": None}.items():
        with Staging(spark) as staging:
            new_uploads = NewUploads(
                lake, LandingTable(filter_by_arrival_time(lines, None, cutoff)), staging
            )
            discover_schemas(lake, new_uploads)
            ingest_new_files(lake, new_uploads, batch_id)
        load_uploads_to_silver(lake, lookup_codes, batch_id, config)

    def select_with_optional_column(
        df: DataFrame, columns: list[str], name: str
    ) -> DataFrame:
        optional_col = F.col(name) if name in df.columns else F.lit(None).cast("string")
        return df.select(*columns, optional_col.alias(name))

    payments = select_with_optional_column(
        read_silver_payments(lake), CARD_PAYMENTS.values, "channel"
    )
    details = select_with_optional_column(
        lake.table(DETAILS.spec).read(), ["transaction_id"], "instalments"
    )
    return payments.join(details, "transaction_id", "left").select(
        *payments.columns, "instalments"
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each source's row counts across layers to show that no landed line was dropped."""
    lake = populate_silver(Lake.scratch(spark), folder)
    return reconcile_row_counts(
        landed_lines(spark, folder).kinds(),
        clean_and_validate(
            lake.table(BRONZE).read(),
            UPLOADS_CONFIG.checks,
            read_input(spark, folder, "lookup_codes"),
        ),
        lake.table(UPLOADS_CONFIG.quarantine).read(),
        {
            table.source_system: lake.table(table.spec).read()
            for table in UPLOADS_CONFIG.tables
        },
    )


def daily_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job end to end on all raw files and return the serving fact table."""
    lake = Lake.scratch(spark)
    run_initial_daily_job(lake, folder)
    return read_serving_table(lake, FACT)
