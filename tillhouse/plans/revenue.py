"""Revenue reports for the dashboards.

Each report takes stored or computed fact rows and pre-aggregates them, so joins to dimensions
and hierarchies process a few rows per key instead of every payment.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key, to_date_key
from tillhouse.functions.money import (
    MONEY_TYPE,
    subtract_totals,
    coalesce_zero,
    safe_divide,
    total,
)
from tillhouse.model import SOURCE_TAGS
from tillhouse.operators.sketches import (
    distinct_sketch,
    quantile_sketch,
    quantile_from_sketch,
    trailing_days_window,
)
from tillhouse.plans.dimensions import (
    UNKNOWN,
    build_category_chains,
    code_list,
    build_date_dimension,
)
from tillhouse.sources.staging import Staging

_MONEY_UNITS_PER_DOLLAR = 10_000


def revenue_measures() -> list[Column]:
    """Return aggregates over fact rows: ``payments``, ``unpriced`` payments and ``revenue_usd``."""
    return [
        F.count("*").alias("payments"),
        F.count_if(F.isnull("amount_usd")).alias("unpriced"),
        total("amount_usd").alias("revenue_usd"),
    ]


def summed_measures() -> list[Column]:
    """Return aggregates that sum the revenue measures over pre-aggregated rows."""
    return [F.sum(name).alias(name) for name in ("payments", "unpriced", "revenue_usd")]


def daily_revenue(
    fact: DataFrame, date_column: str = "transaction_date_sk"
) -> DataFrame:
    """Aggregate revenue by day and company category. Null categories form their own group."""
    return fact.groupBy(date_column, "company_category").agg(*revenue_measures())


def find_restatements(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Find the days and categories whose payment count or revenue differs between fact snapshots."""

    def aggregate_snapshot(fact: DataFrame, prefix: str) -> DataFrame:
        renames = {"payments": f"{prefix}_payments", "revenue_usd": f"{prefix}_usd"}
        return daily_revenue(fact).withColumnsRenamed(renames)

    return (
        aggregate_snapshot(reported, "reported")
        .unionByName(aggregate_snapshot(current, "current"), allowMissingColumns=True)
        .groupBy("transaction_date_sk", "company_category")
        .agg(
            F.coalesce(F.sum("reported_payments"), F.lit(0)).alias("reported_payments"),
            F.coalesce(F.sum("current_payments"), F.lit(0)).alias("current_payments"),
            coalesce_zero(F.sum("reported_usd")).alias("reported_usd"),
            coalesce_zero(F.sum("current_usd")).alias("current_usd"),
        )
        .where("reported_payments <> current_payments OR reported_usd <> current_usd")
        .withColumn(
            "change_usd", subtract_totals(F.col("current_usd"), F.col("reported_usd"))
        )
    )


def revenue_rollup(
    fact: DataFrame, dates: DataFrame, customers: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Roll up revenue by quarter, month, segment and currency region.

    Includes subtotals at every level, with the grand total at ``depth`` 0.
    """
    rollup_keys = ["quarter_label", "month_label", "segment", "currency_region"]
    periods = dates.select(
        F.col("date_sk").alias("transaction_date_sk"),
        F.format_string("%04d-Q%d", "year", "quarter").alias("quarter_label"),
        F.format_string("%04d-%02d", "year", "month").alias("month_label"),
    )
    return (
        fact.join(periods, "transaction_date_sk", "left")
        .join(currencies.select("currency", "currency_region"), "currency", "left")
        .groupBy("quarter_label", "month_label", "currency_region", "customer_id")
        .agg(*revenue_measures())
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .fillna(UNKNOWN, rollup_keys)
        .groupBy(rollup_keys)
        .agg(*summed_measures())
        .rollup(rollup_keys)
        .agg(
            (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("depth"),
            *summed_measures(),
        )
        .select("depth", *rollup_keys, "payments", "unpriced", "revenue_usd")
    )


def category_rollup(
    fact: DataFrame, lookup_codes: DataFrame, staging: Staging
) -> DataFrame:
    """Compute each lookup category's direct revenue and its total including all descendants."""
    direct_revenue = fact.groupBy(F.col("company_category").alias("paid_in")).agg(
        *revenue_measures()
    )
    category_closure = build_category_chains(lookup_codes, staging).select(
        F.col("category").alias("paid_in"), F.explode("chain").alias("category")
    )

    def sum_direct(measure: str) -> Column:
        return F.sum(F.when(F.col("paid_in") == F.col("category"), F.col(measure)))

    totals = (
        category_closure.join(direct_revenue, "paid_in", "left")
        .groupBy("category")
        .agg(
            F.coalesce(sum_direct("payments"), F.lit(0)).alias("own_payments"),
            coalesce_zero(sum_direct("revenue_usd")).alias("own_usd"),
            F.coalesce(F.sum("payments"), F.lit(0)).alias("total_payments"),
            coalesce_zero(F.sum("revenue_usd")).alias("total_usd"),
        )
    )
    categories = code_list(lookup_codes, "CATEGORY")
    return categories.selectExpr(
        "code AS category", "parent_code AS parent_category"
    ).join(totals, "category")


def revenue_trend(
    fact: DataFrame, lookup_codes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date revenue per source for every day in a range."""
    lookback_start = min(start_date - timedelta(days=6), start_date.replace(day=1))
    date_sk = F.col("transaction_date_sk")
    daily_totals = (
        fact.where(date_sk.between(to_date_key(lookback_start), to_date_key(end_date)))
        .groupBy("transaction_source", date_sk.alias("date_sk"))
        .agg(*revenue_measures())
    )
    calendar = build_date_dimension(lookup_codes, lookback_start, end_date).withColumn(
        "transaction_source", F.explode(F.lit(list(SOURCE_TAGS.values())))
    )
    window_7d = trailing_days_window("transaction_source", F.col("full_date"), 7)
    window_mtd = Window.partitionBy("transaction_source", "year", "month").orderBy(
        "full_date"
    )
    return (
        calendar.join(daily_totals, ["transaction_source", "date_sk"], "left")
        .select(
            "transaction_source",
            "full_date",
            "week_of_year",
            "is_weekend",
            "is_holiday",
            F.coalesce("payments", F.lit(0)).alias("payments"),
            coalesce_zero("revenue_usd").alias("revenue_usd"),
            coalesce_zero(F.sum("revenue_usd").over(window_7d)).alias("revenue_7d_usd"),
            coalesce_zero(F.sum("revenue_usd").over(window_mtd)).alias(
                "month_to_date_usd"
            ),
        )
        .where(F.col("full_date") >= start_date.isoformat())
    )


def fee_totals(fact: DataFrame) -> DataFrame:
    """Aggregate fees by source, method and currency, without currency conversion."""
    return (
        fact.groupBy("transaction_source", "transaction_method", "currency")
        .agg(
            F.count("*").alias("payments"),
            F.count("in_fee").alias("payments_with_fee"),
            total("in_fee").alias("fee_total"),
            total(F.when(F.isnotnull("in_fee"), F.col("amount"))).alias("amount_total"),
        )
        .withColumn("fee_rate", safe_divide(F.col("fee_total"), F.col("amount_total")))
    )


def customer_totals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each paying customer's segment, revenue, and first and last payment dates."""
    totals = fact.groupBy("customer_id").agg(
        *revenue_measures(),
        F.min("transaction_date_sk").alias("first_date_sk"),
        F.max("transaction_date_sk").alias("last_date_sk"),
    )
    joined = totals.join(
        customers.select("customer_id", "segment"), "customer_id", "left"
    )
    return joined.select("customer_id", "segment", *totals.columns[1:])


def rank_top_customers(
    fact: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each company's top customers by revenue, with their share of its total.

    Each task keeps only its local top N per company, which avoids fully sorting a large company.
    """
    customer_revenue = (
        fact.where("amount_usd IS NOT NULL")
        .groupBy("company_id", "customer_id")
        .agg(F.count("*").alias("payments"), total("amount_usd").alias("revenue_usd"))
    )
    rank_window = Window.partitionBy("company_id").orderBy(
        F.desc("revenue_usd"), "customer_id"
    )
    ranked = customer_revenue.withColumn("place", F.row_number().over(rank_window))
    company_totals = customer_revenue.groupBy("company_id").agg(
        F.sum("revenue_usd").alias("company_usd")
    )
    share = F.when(
        F.col("company_usd") > 0,
        safe_divide(F.col("revenue_usd"), F.col("company_usd")),
    )
    measures = ("payments", "revenue_usd", "revenue_share")
    return (
        ranked.where(F.col("place") <= top_n)
        .join(company_totals, "company_id")
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .withColumn("revenue_share", share)
        .select("company_id", "place", "customer_id", "segment", *measures)
    )


def estimate_active_customers(fact: DataFrame) -> DataFrame:
    """Estimate distinct paying customers per category, daily and over a trailing 30-day window."""
    window_30d = trailing_days_window(
        "company_category", date_from_key("transaction_date_sk"), 30
    )
    merged_sketch = F.hll_union_agg("sketch").over(window_30d)
    return (
        fact.groupBy("transaction_date_sk", "company_category")
        .agg(
            F.count("*").alias("payments"),
            distinct_sketch(F.col("customer_id")).alias("sketch"),
        )
        .withColumn("customers_day", F.hll_sketch_estimate("sketch"))
        .withColumn("customers_30d", F.hll_sketch_estimate(merged_sketch))
        .drop("sketch")
    )


def payment_sizes(fact: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50/p95/p99 USD amounts per company and source."""
    amount_units = (F.col("amount_usd") * _MONEY_UNITS_PER_DOLLAR).cast("bigint")
    amount_stats = (
        fact.where("amount_usd IS NOT NULL")
        .groupBy("company_id", "transaction_source")
        .agg(
            F.count("*").alias("payments"),
            F.min("amount_usd").alias("min_usd"),
            F.max("amount_usd").alias("max_usd"),
            quantile_sketch(amount_units).alias("sketch"),
        )
    )

    def estimate_percentile(percent: int) -> Column:
        quantile_units = quantile_from_sketch(F.col("sketch"), percent / 100).cast(
            "decimal(18,0)"
        )
        return (
            (quantile_units / _MONEY_UNITS_PER_DOLLAR)
            .cast(MONEY_TYPE)
            .alias(f"p{percent}_usd")
        )

    return amount_stats.select(
        "company_id",
        "transaction_source",
        "payments",
        "min_usd",
        *map(estimate_percentile, (50, 95, 99)),
        "max_usd",
    )
