"""Stateless consumers that enrich and score events using lookup data as of query start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import with_day_partitions
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.jobs.models import BASELINES
from tillhouse.model import DIM_COMPANY, SOURCE_TAGS, TIMESTAMP_TYPE
from tillhouse.operators.merge import upsert
from tillhouse.plans.anomalies import find_baseline_outliers
from tillhouse.plans.dimensions import get_latest_companies
from tillhouse.plans.pricing import price_in_usd
from tillhouse.plans.silver import Checks, cast_to_schema
from tillhouse.plans.silver_sources import CARD_PAYMENTS, EVENT_CHECKS
from tillhouse.sources.inputs import MasterData
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Field, Lake, TableSpec
from tillhouse.streaming.events import start, start_foreach_batch, get_valid_events

ENRICHED_EVENTS = TableSpec(
    "silver",
    "enriched_events",
    (
        Field("sequence_number", "bigint"),
        Field("source_system"),
        Field("transaction_id"),
        Field("transaction_date", "date"),
        Field("company_id"),
        Field("currency"),
        Field("amount", MONEY_TYPE),
        Field("company_name"),
        Field("company_region"),
        Field("amount_usd", MONEY_TYPE),
        Field("shard"),
        Field("arrived_at", TIMESTAMP_TYPE),
    ),
    by_day="arrived_at",
)

PAYMENT_ALERTS = TableSpec(
    "metrics",
    "payment_alerts",
    (
        Field("sequence_number", "bigint"),
        Field("transaction_id"),
        Field("company_id"),
        Field("transaction_source"),
        Field("amount_usd", MONEY_TYPE),
        Field("score", "double"),
        Field("shard"),
        Field("arrived_at", TIMESTAMP_TYPE),
    ),
    key=("sequence_number",),
    by_day="arrived_at",
)


def enrich_events(
    lake: Lake,
    records: DataFrame,
    master_data: MasterData,
    trigger_interval: str | None = None,
    checks: Checks = EVENT_CHECKS,
) -> StreamingQuery:
    """Append each valid event, enriched with its company name, region and USD amount.

    Company attributes come from ``master_data`` if it has profiles, else from the stored dimension.
    """
    profiles = master_data.companies
    companies = (
        lake.table(DIM_COMPANY).read()
        if profiles is None
        else get_latest_companies(profiles)
    )
    # Snapshot the dimension, since it may be overwritten while the query is running.
    companies = Staging(lake.spark).freeze(
        companies.selectExpr("company_id", "company_name", "region AS company_region")
    )
    spec = ENRICHED_EVENTS
    enriched_df = _price_events(records, master_data, checks).join(
        companies, "company_id", "left"
    )
    output_df = with_day_partitions(enriched_df.select(spec.columns), spec.day_key)
    writer = output_df.writeStream.format("parquet").partitionBy(*spec.folders)
    writer = writer.options(path=lake.table(spec).path, compression=spec.codec)
    return start(writer, lake, "event_enrichment", trigger_interval)


def alert_on_anomalies(
    lake: Lake,
    records: DataFrame,
    master_data: MasterData,
    trigger_interval: str | None = None,
    checks: Checks = EVENT_CHECKS,
) -> StreamingQuery:
    """Write an alert for each outlier against the stored baseline for its company and source.

    Alerts are upserted by sequence number, which deduplicates redeliveries without streaming state.
    """
    source_tag = F.coalesce(
        *(
            F.when(F.col("source_system") == system, tag)
            for system, tag in SOURCE_TAGS.items()
        )
    )
    payments = _price_events(records, master_data, checks).withColumn(
        "transaction_source", source_tag
    )
    baselines = lake.table(BASELINES).read()

    def upsert_alerts(batch_df: DataFrame, _: str) -> None:
        alerts = find_baseline_outliers(batch_df, baselines).select(
            PAYMENT_ALERTS.columns
        )
        with Staging(lake.spark) as staging:
            upsert(lake.table(PAYMENT_ALERTS), staging.freeze(alerts.distinct()))

    required_cols = [
        name for name in PAYMENT_ALERTS.columns if name in payments.columns
    ]
    return start_foreach_batch(
        payments.select(required_cols), upsert_alerts, lake, "alerts", trigger_interval
    )


def _price_events(
    records: DataFrame, master_data: MasterData, checks: Checks
) -> DataFrame:
    payments = cast_to_schema(
        get_valid_events(records, master_data.lookup_codes, checks), CARD_PAYMENTS
    )
    return price_in_usd(payments, master_data.quotes, F.col("transaction_date"))
