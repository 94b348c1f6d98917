"""Revenue reports and models over the current version of every payment."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import business_date, to_date_key
from tillhouse.jobs.models import (
    score_payments,
    segment_customers,
    train_segment_model,
    train_size_model,
)
from tillhouse.plans import revenue
from tillhouse.plans.anomalies import (
    PEER_GROUP_COLUMNS,
    compute_mad_baselines,
    find_baseline_outliers,
    flag_for_review,
)
from tillhouse.plans.dimensions import (
    build_customer_dimension,
    build_date_dimension,
    get_listed_currencies,
)
from tillhouse.plans.fact import current_payments_without_fees, union_payment_feeds
from tillhouse.plans.pricing import price_in_usd
from tillhouse.plans.segments import build_customer_features
from tillhouse.queries.common import compute_fact_rows
from tillhouse.sources.inputs import PaymentFeeds, read_input
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake


def usd_conversion_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Convert all card and account rows, valid or not, to USD as of their transaction date."""
    feeds = PaymentFeeds.read(spark, folder)
    transaction_day = business_date("transaction_date").alias("transaction_day")
    versions_df = union_payment_feeds(feeds.card, feeds.account).select(
        "transaction_source",
        "transaction_id",
        "update_date",
        transaction_day,
        "currency",
        "amount",
    )
    return price_in_usd(versions_df, feeds.quotes, F.col("transaction_day"))


def daily_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily USD revenue by company category."""
    return revenue.daily_revenue(compute_fact_rows(spark, folder))


def revenue_restatements(
    spark: SparkSession, folder: str, closed_at: datetime = datetime(2025, 1, 1, 2)
) -> DataFrame:
    """Find revenue changes on closed days from late payments, corrections and exchange rates."""
    feeds = PaymentFeeds.read(spark, folder)
    is_closed = F.col("transaction_date_sk") < to_date_key(closed_at)
    reported_df = current_payments_without_fees(feeds.as_seen_at(closed_at)).where(
        is_closed
    )
    return revenue.find_restatements(
        reported_df, current_payments_without_fees(feeds).where(is_closed)
    )


def star_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up revenue by quarter, month, customer segment and currency region, with subtotals."""
    codes_df = read_input(spark, folder, "lookup_codes")
    customers_df = build_customer_dimension(
        read_input(spark, folder, "customer_profiles")
    )
    fact_df = compute_fact_rows(spark, folder)
    return revenue.revenue_rollup(
        fact_df,
        build_date_dimension(codes_df),
        customers_df,
        get_listed_currencies(codes_df),
    )


def category_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's direct revenue and its total including all descendants."""
    codes_df = read_input(spark, folder, "lookup_codes")
    return revenue.category_rollup(
        compute_fact_rows(spark, folder), codes_df, Staging(spark)
    )


def calendar_revenue_trend(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 12, 1),
    last: date = date(2025, 1, 31),
) -> DataFrame:
    """Compute gap-filled daily revenue per source, with rolling 7-day and month-to-date totals."""
    codes_df = read_input(spark, folder, "lookup_codes")
    return revenue.revenue_trend(
        compute_fact_rows(spark, folder), codes_df, first, last
    )


def fees_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total fees and the effective fee rate by source, payment method and currency."""
    return revenue.fee_totals(compute_fact_rows(spark, folder, with_fees=True))


def leading_customers_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's top ten customers by revenue, with their segment and revenue share."""
    customers_df = build_customer_dimension(
        read_input(spark, folder, "customer_profiles")
    )
    return revenue.rank_top_customers(compute_fact_rows(spark, folder), customers_df)


def active_customers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct paying customers per category, daily and over the trailing 30 days."""
    return revenue.estimate_active_customers(compute_fact_rows(spark, folder))


def payment_size_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of payment amounts per company and source."""
    return revenue.payment_sizes(compute_fact_rows(spark, folder))


def transaction_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find payments over ten median absolute deviations from their company and source's median."""
    staging = Staging(spark)
    priced_df = _stage_prices(compute_fact_rows(spark, folder), staging).drop(
        "transaction_date_sk"
    )
    # Materialize the small baselines table so Spark knows its size and avoids shuffling payments.
    outliers_df = find_baseline_outliers(
        priced_df, staging.freeze(compute_mad_baselines(priced_df, staging))
    )
    baseline_columns = (
        F.col(name).cast("double") for name in ("median_usd", "mad_usd")
    )
    return outliers_df.select(*priced_df.columns, *baseline_columns, "score")


def transaction_anomaly_model(
    spark: SparkSession, folder: str, scoring_start_date: date = date(2025, 1, 10)
) -> DataFrame:
    """Train a model on earlier payments, score later ones and flag the most anomalous 2%."""
    lake = Lake.scratch(spark)
    staging = Staging(spark)
    priced_df = _stage_prices(compute_fact_rows(spark, folder), staging)
    is_training_row = F.col("transaction_date_sk") < to_date_key(scoring_start_date)
    train_size_model(lake, priced_df.where(is_training_row))
    return flag_for_review(
        score_payments(lake, priced_df.where(~is_training_row)), staging
    )


def customer_segment_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster paying customers and return their behavioural features and assigned segments."""
    lake = Lake.scratch(spark)
    features_df = Staging(spark).freeze(
        build_customer_features(compute_fact_rows(spark, folder))
    )
    train_segment_model(lake, features_df)
    return segment_customers(lake, features_df)


def _stage_prices(fact_df: DataFrame, staging: Staging) -> DataFrame:
    priced_df = fact_df.where("amount_usd IS NOT NULL")
    columns = (
        "transaction_id",
        *PEER_GROUP_COLUMNS,
        "transaction_date_sk",
        "amount_usd",
    )
    return staging.freeze(priced_df.select(*columns))
