"""Audit the feeds and fact table for issues that current-state, watermark-based loads miss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    business_date,
    date_from_key,
    seconds_between,
    timestamp_ntz_literal,
)
from tillhouse.functions.money import total
from tillhouse.model import (
    INITIAL_WATERMARK,
    FACT,
    FACT_VALUE_COLUMNS,
    PAYMENT_COLUMNS,
    TIMESTAMP_TYPE,
)
from tillhouse.operators.merge import diff_rows, union_all
from tillhouse.operators.quality import (
    Rule,
    find_dangling_references,
    in_range,
    matches,
    max_length,
    not_null,
    find_duplicate_keys,
)
from tillhouse.operators.versions import get_latest_per_key, build_validity_periods
from tillhouse.sources.staging import Staging

STALE_RATE_DAYS = 7
DAILY_LOAD_HOUR = 2
LOOKBACK_CHOICES_HOURS = (1, 6, 24, 72, 168, 720)

# Data quality rules for the raw card and account feeds.
FEED_RULES = (
    *(
        not_null(f"not_null_{name}", name)
        for name in PAYMENT_COLUMNS
        if name != "company_category"
    ),
    in_range("amount_range", "amount", 0, 1_000_000_000),
    matches("currency_format", "[A-Z]{3}", "currency"),
    max_length("id_width", {"transaction_id": 50, "customer_id": 50, "company_id": 50}),
    max_length("category_width", {"company_category": 100}),
    Rule("paid_before_update", "transaction_date <= update_date"),
)


def union_with_table_name(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results that share a schema, prepending a ``table_name`` column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in results.items()
    )


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every payment. ``valid_to`` is exclusive."""
    return build_validity_periods(versions, "transaction_id", "update_date").selectExpr(
        "transaction_id",
        "version_no",
        "update_date AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "transaction_source",
        "transaction_date",
        "currency",
        "amount",
        "company_category",
    )


def find_duplicate_versions(feed: DataFrame) -> DataFrame:
    """Find duplicate (``transaction_id``, ``update_date``) keys.

    Duplicates with different values are conflicts, since the timestamp can't break the tie.
    """
    version_key = ["transaction_id", "update_date"]
    duplicates = find_duplicate_keys(
        feed.dropna(subset=version_key).drop("arrived_at"), version_key
    )
    return duplicates.withColumn("is_conflict", F.col("variants") > 1)


def find_cross_feed_ids(card: DataFrame, account: DataFrame) -> DataFrame:
    """Find transaction IDs present in both feeds, which the fact table deduplicates.

    Reports which source takes precedence and whether both records describe the same payment.
    """

    def get_latest_versions(feed: DataFrame, prefix: str) -> DataFrame:
        versions = feed.select(*PAYMENT_COLUMNS)
        return get_latest_per_key(
            versions, ["transaction_id"], "update_date"
        ).selectExpr(
            "transaction_id",
            f"update_date AS {prefix}_update_date",
            f"amount AS {prefix}_amount",
            f"(customer_id, company_id, currency, amount, date(transaction_date) AS day) AS {prefix}",
        )

    return (
        get_latest_versions(card, "card")
        .join(get_latest_versions(account, "account"), "transaction_id")
        .selectExpr(
            "transaction_id",
            "card_update_date",
            "account_update_date",
            "card_amount",
            "account_amount",
            "if(card_update_date > account_update_date, 'CARD', 'ACCOUNT') AS winning_source",
            "card <=> account AS same_payment",
        )
    )


def find_early_or_orphan_details(
    card: DataFrame, account: DataFrame, details: DataFrame
) -> DataFrame:
    """Find IDs whose details arrived before their payment or are orphaned, with the wait time."""

    def select_arrivals(feed: DataFrame, is_detail: bool) -> DataFrame:
        return feed.select(
            "transaction_id", "arrived_at", F.lit(is_detail).alias("is_detail")
        )

    arrivals = union_all(
        [
            select_arrivals(card, False),
            select_arrivals(account, False),
            select_arrivals(details, True),
        ]
    )
    wait_end = F.coalesce(
        "payment_arrived_at", arrivals.agg(F.max("arrived_at")).scalar()
    )
    wait_seconds = F.floor(seconds_between(F.col("detail_arrived_at"), wait_end)).cast(
        "bigint"
    )
    return (
        arrivals.where("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            F.count_if("is_detail").alias("detail_rows"),
            F.expr("min(arrived_at) FILTER (WHERE is_detail) AS detail_arrived_at"),
            F.expr(
                "min(arrived_at) FILTER (WHERE NOT is_detail) AS payment_arrived_at"
            ),
        )
        .where(
            "detail_rows > 0 AND coalesce(payment_arrived_at > detail_arrived_at, true)"
        )
        .select(
            "transaction_id",
            F.expr("if(payment_arrived_at IS NULL, 'open', 'resolved') AS status"),
            "detail_rows",
            "detail_arrived_at",
            "payment_arrived_at",
            wait_seconds.alias("wait_seconds"),
        )
    )


def find_rows_missed_by_watermark(
    feeds: Mapping[str, DataFrame], staging: Staging, load_hour: int = DAILY_LOAD_HOUR
) -> DataFrame:
    """Find rows that daily loads never pick up: undated, or at or below their table's watermark.

    All runs are evaluated at once. Watermarks are derived from one row per table and day, and each
    input row is then compared with the watermark of the first run after its arrival.
    """
    load_offset = F.make_dt_interval(hours=F.lit(load_hour))
    run_date = F.date_add(business_date(F.col("arrived_at") - load_offset), 1)
    columns = ["transaction_id", "update_date", "arrived_at"]
    arrivals = union_with_table_name(
        {name: feed.select(columns) for name, feed in feeds.items()}
    )
    arrivals = arrivals.withColumn(
        "run_at", run_date.cast(TIMESTAMP_TYPE) + load_offset
    )

    run_key = ["table_name", "run_at"]
    window = Window.partitionBy("table_name").orderBy("run_at")
    earlier_runs = window.rowsBetween(Window.unboundedPreceding, -1)
    watermark = F.greatest(
        F.max("newest").over(earlier_runs), timestamp_ntz_literal(INITIAL_WATERMARK)
    )
    runs = arrivals.groupBy(run_key).agg(F.max("update_date").alias("newest"))
    watermarks = staging.freeze(runs.select(*run_key, watermark.alias("mark")))
    with_watermarks = arrivals.join(watermarks, run_key).select(
        *arrivals.columns, "mark"
    )
    return with_watermarks.where("update_date IS NULL OR update_date <= mark")


def compute_lookback_coverage(
    missed_rows: DataFrame, lookback_hours: Sequence[int] = LOOKBACK_CHOICES_HOURS
) -> DataFrame:
    """Count the missed rows that each lookback window would have recovered, per table.

    No lookback recovers a row without a valid ``update_date``. Those are counted as ``undated``.
    """
    has_valid_date = F.col("update_date") > timestamp_ntz_literal(INITIAL_WATERMARK)

    def build_coverage_struct(hours: int) -> Column:
        cutoff = F.col("mark") - F.make_dt_interval(hours=F.lit(hours))
        recovered_count = F.count_if(has_valid_date & (F.col("update_date") > cutoff))
        return F.struct(
            F.lit(hours).alias("lookback_hours"), recovered_count.alias("rows_caught")
        )

    return (
        missed_rows.groupBy("table_name")
        .agg(
            F.array(*map(build_coverage_struct, lookback_hours)).alias("choices"),
            F.count("*").alias("rows_missed"),
            (F.count("*") - F.count_if(has_valid_date)).alias("undated"),
        )
        .select("table_name", F.inline("choices"), "rows_missed", "undated")
        .withColumn("caught_share", F.col("rows_caught") / F.col("rows_missed"))
    )


def find_fact_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find payments that differ between the stored fact table and a rebuild from its sources."""
    differences = diff_rows(
        stored.select(FACT_VALUE_COLUMNS), rebuilt.select(FACT_VALUE_COLUMNS), FACT.key
    )
    return differences.selectExpr(
        "transaction_id",
        """CASE WHEN before IS NULL THEN 'missing'
                WHEN after IS NULL THEN 'extra'
                ELSE 'different' END AS status""",
        "array_join(differing, ',') AS differing_columns",
        "before.amount_usd AS stored_amount_usd",
        "after.amount_usd AS rebuilt_amount_usd",
    )


def compute_rate_coverage(
    fact: DataFrame, stale_after_days: int = STALE_RATE_DAYS
) -> DataFrame:
    """Report the exchange rate used and its age for each non-USD currency and day."""
    rate_age_days = F.datediff(
        date_from_key("transaction_date_sk"), "exchange_rate_date"
    )
    coverage = (
        F.when(F.isnull("exchange_rate_used"), "unpriced")
        .when(rate_age_days == 0, "same_day")
        .when(rate_age_days <= stale_after_days, "carried")
        .otherwise("stale")
    )
    key_cols = ["currency", "transaction_date_sk"]
    rate_cols = ["exchange_rate_used", "exchange_rate_date"]
    return (
        fact.where("currency <> 'USD'")
        .groupBy(*key_cols, *rate_cols)
        .agg(F.count("*").alias("payments"), total("amount").alias("amount_total"))
        .select(*key_cols, "payments", "amount_total", *rate_cols)
        .withColumns({"rate_age_days": rate_age_days, "coverage": coverage})
    )


def find_missing_dimension_keys(
    fact: DataFrame,
    customer_ids: DataFrame,
    company_ids: DataFrame,
    currencies: DataFrame,
    date_keys: DataFrame,
) -> DataFrame:
    """Find foreign keys with no dimension row. Each dimension is passed as its key column."""
    dimensions = {
        "customer": ("customer_id", customer_ids),
        "company": ("company_id", company_ids),
        "currency": ("currency", currencies),
        "date": ("transaction_date_sk", date_keys),
    }
    measures: list[Column] = [
        F.count("*").alias("payments"),
        F.min("transaction_id").alias("first_transaction_id"),
    ]
    return find_dangling_references(fact, dimensions, *measures).withColumnRenamed(
        "parent", "dimension"
    )
