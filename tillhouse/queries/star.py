"""Queries for the Gold star schema's dimension, fact and serving tables."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.jobs.daily import run_nightly_batch
from tillhouse.jobs.dimensions import (
    build_dimensions,
    extend_calendar,
    publish_tables,
    read_star_schema,
    overwrite_dimension,
    upsert_customers,
)
from tillhouse.jobs.fact_load import load_fact
from tillhouse.jobs.serving import (
    create_history_view,
    load_serving_tables,
    query_by_customer,
    refresh_serving_tables,
    read_serving_table,
    read_fact_range,
)
from tillhouse.model import (
    DIM_COMPANY,
    DIM_CURRENCY,
    DIM_CUSTOMER,
    DIM_CUSTOMER_KEYED,
    DIM_DATE,
    FACT,
    FACT_VALUE_COLUMNS,
    REVENUE_SUMMARY,
    STAR_SCHEMA_TABLES,
)
from tillhouse.plans.dimensions import (
    CALENDAR_END,
    CALENDAR_START,
    build_company_dimension,
    build_currency_dimension,
    build_customer_dimension,
    build_date_dimension,
)
from tillhouse.plans.fact import union_payment_feeds
from tillhouse.plans.revenue import customer_totals, summed_measures
from tillhouse.queries.common import LOAD_SCHEDULE, replay_loads
from tillhouse.session import run_in_parallel
from tillhouse.sources.inputs import (
    MasterData,
    PaymentFeeds,
    filter_by_arrival_time,
    read_input,
)
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake

# Example analytical query that spans cold storage and the serving table.
JANUARY_GROWTH = """
    WITH months AS (
        SELECT company_id, transaction_date_sk >= 20250101 AS in_january,
               CAST(amount_usd AS decimal(38, 4)) AS usd
        FROM payment_history
        WHERE transaction_date_sk >= 20241201 AND transaction_date_sk <= 20250131
    ), totals AS (
        SELECT company_id,
               count_if(NOT in_january) AS december_payments,
               count_if(in_january) AS january_payments,
               coalesce(sum(usd) FILTER (WHERE NOT in_january), 0) AS december_usd,
               coalesce(sum(usd) FILTER (WHERE in_january), 0) AS january_usd
        FROM months
        GROUP BY company_id
    )
    SELECT *, CASE WHEN december_usd > 0
                   THEN double(january_usd - december_usd) / double(december_usd) END AS growth
    FROM totals
"""


def dim_date_build(
    spark: SparkSession,
    folder: str,
    first: date = CALENDAR_START,
    last: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension with ISO weeks, quarters, and weekend and holiday flags."""
    lake = Lake.scratch(spark)
    codes_df = read_input(spark, folder, "lookup_codes")
    extend_calendar(
        lake, build_date_dimension(codes_df, first, last), codes_df, "run-1"
    )
    return lake.table(DIM_DATE).read().drop("added_by")


def dim_customer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension: current segment, region and birth year, without direct PII."""
    customers_df = build_customer_dimension(
        read_input(spark, folder, "customer_profiles")
    )
    return overwrite_dimension(Lake.scratch(spark), DIM_CUSTOMER, customers_df)


def dim_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each load's changes into the customer dimension, keeping surrogate keys stable."""
    lake = Lake.scratch(spark)
    profiles_df = read_input(spark, folder, "customer_profiles")
    previous_cutoff = None
    for batch_id, cutoff in LOAD_SCHEDULE.items():
        upsert_customers(
            lake, filter_by_arrival_time(profiles_df, previous_cutoff, cutoff), batch_id
        )
        previous_cutoff = cutoff
    return lake.table(DIM_CUSTOMER_KEYED).read()


def dim_company_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company dimension, flattening a category hierarchy of any depth."""
    profiles_df = read_input(spark, folder, "company_profiles")
    with Staging(spark) as staging:
        companies_df = build_company_dimension(
            profiles_df, read_input(spark, folder, "lookup_codes"), staging
        )
        return overwrite_dimension(Lake.scratch(spark), DIM_COMPANY, companies_df)


def dim_currency_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the currency dimension, with name and region, from payments, rates and lookup codes."""
    feeds = PaymentFeeds.read(spark, folder)
    codes_df = read_input(spark, folder, "lookup_codes")
    versions_df = union_payment_feeds(feeds.card, feeds.account)
    currencies_df = build_currency_dimension(versions_df, feeds.quotes, codes_df)
    return overwrite_dimension(Lake.scratch(spark), DIM_CURRENCY, currencies_df)


def gold_star_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and validate the star schema, then return payments joined to its four dimensions."""
    lake = Lake.scratch(spark)
    feeds = PaymentFeeds.read(spark, folder)
    master_data = MasterData.read(spark, folder)
    versions_df = union_payment_feeds(feeds.card, feeds.account)
    run_in_parallel(
        spark,
        lambda: load_fact(lake, feeds, "run-1"),
        lambda: build_dimensions(lake, master_data, versions_df, "run-1"),
    )
    publish_tables(lake, STAR_SCHEMA_TABLES)
    return read_star_schema(lake).select(
        *("transaction_id", "transaction_source", "transaction_date_sk", "amount_usd"),
        *("week_of_year", "is_weekend", "is_holiday"),
        *("segment", "customer_region"),
        *("company_name", "top_category", "company_region"),
        *("currency_name", "currency_region"),
    )


def serving_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue per customer from serving tables after a second load overwrites the first."""
    lake = Lake.scratch(spark)
    customers_df = build_customer_dimension(
        read_input(spark, folder, "customer_profiles")
    )
    run_in_parallel(
        spark,
        lambda: load_fact(lake, PaymentFeeds.read(spark, folder), "run-1"),
        lambda: overwrite_dimension(lake, DIM_CUSTOMER, customers_df),
    )
    load_serving_tables(lake, [FACT, DIM_CUSTOMER])
    load_serving_tables(lake, [FACT, DIM_CUSTOMER])
    return query_by_customer(
        lake, partial(customer_totals, customers=read_serving_table(lake, DIM_CUSTOMER))
    )


def warehouse_nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run three nightly batches and return payment counts and revenue for each calendar day."""
    lake = Lake.scratch(spark)
    feeds = PaymentFeeds.read(spark, folder)
    master_data = MasterData.read(spark, folder)
    for batch_id, cutoff in LOAD_SCHEDULE.items():
        run_nightly_batch(
            lake, feeds.as_seen_at(cutoff), master_data.as_seen_at(cutoff), batch_id
        )

    date_key = F.col("transaction_date_sk").alias("date_sk")
    customers_df = read_serving_table(lake, DIM_CUSTOMER_KEYED).select(
        "customer_id", "customer_sk"
    )
    unmatched_count = F.count_if(F.isnull("customer_sk")).alias("without_customer")
    payments_df = read_serving_table(lake, FACT).join(
        customers_df, "customer_id", "left"
    )
    counts_df = payments_df.groupBy(date_key).agg(
        F.count("*").alias("payments"), unmatched_count
    )
    summary_by_date = lake.table(REVENUE_SUMMARY).read().groupBy(date_key)
    revenue_df = summary_by_date.agg(
        *summed_measures(), F.max("refreshed_by").alias("refreshed_by")
    )
    return (
        read_serving_table(lake, DIM_DATE)
        .select("date_sk", "full_date", "week_of_year", "is_holiday", "added_by")
        .join(counts_df, "date_sk", "left")
        .join(revenue_df.drop("payments"), "date_sk", "left")
        .fillna(0, ["payments", "without_customer", "unpriced"])
    )


def serving_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the serving fact table, refreshing affected months after each incremental load."""
    refresh = partial(refresh_serving_tables, tables=[FACT])
    lake = replay_loads(PaymentFeeds.read(spark, folder), after_load=refresh)
    return read_serving_table(lake, FACT).select(FACT_VALUE_COLUMNS)


def hot_cold_history_sql(
    spark: SparkSession,
    folder: str,
    query: str = JANUARY_GROWTH,
    hot_start_date: date = date(2025, 1, 1),
) -> DataFrame:
    """Query ``payment_history``, a view over recent serving data and older data in lake files."""
    lake = Lake.scratch(spark)
    load_fact(lake, PaymentFeeds.read(spark, folder), "run-1")
    load_serving_tables(lake, [FACT], hot_start_date)
    create_history_view(lake, hot_start_date)
    return spark.sql(query)


def fact_date_source_slice(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 12, 28),
    last: date = date(2025, 1, 3),
    sources: Collection[str] = ("CARD",),
) -> DataFrame:
    """Return fact rows for the given sources and date range, reading only matching partitions."""
    lake = Lake.scratch(spark)
    load_fact(lake, PaymentFeeds.read(spark, folder), "run-1")
    return read_fact_range(lake, first, last, sources).select(FACT_VALUE_COLUMNS)
