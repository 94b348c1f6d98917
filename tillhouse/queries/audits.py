"""Data quality checks and audits for the source feeds and the fact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.metrics import check_rules
from tillhouse.model import ACCOUNT_FEED, CARD_FEED, DETAIL_FEED
from tillhouse.operators.quality import Rule
from tillhouse.operators.sketches import profile_columns
from tillhouse.plans import audits
from tillhouse.plans.dimensions import code_list, build_date_dimension
from tillhouse.plans.fact import loadable, union_payment_feeds
from tillhouse.queries.common import compute_fact_rows
from tillhouse.sources.inputs import read_input
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake

_PAYMENT_FEEDS = (CARD_FEED, ACCOUNT_FEED)
_ALL_FEEDS = (*_PAYMENT_FEEDS, DETAIL_FEED)


def quality_rule_results(
    spark: SparkSession, folder: str, rules: Sequence[Rule] = audits.FEED_RULES
) -> DataFrame:
    """Count failing rows per payment feed and rule, and return the stored metrics."""
    return check_rules(
        Lake.scratch(spark), _read_feeds(spark, folder, _PAYMENT_FEEDS), rules, "run-1"
    )


def quality_reference_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find the fact table's customer, company, currency and date keys with no dimension row."""
    codes = read_input(spark, folder, "lookup_codes")
    return audits.find_missing_dimension_keys(
        compute_fact_rows(spark, folder),
        read_input(spark, folder, "customer_profiles").select("customer_id"),
        read_input(spark, folder, "company_profiles").select("company_id"),
        code_list(codes, "CURRENCY").select("code"),
        build_date_dimension(codes).select("date_sk"),
    )


def quality_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeated (ID, update time) keys and classify them as exact duplicates or conflicts."""
    feeds = _read_feeds(spark, folder, _ALL_FEEDS)
    return audits.union_with_table_name(
        {name: audits.find_duplicate_versions(feed) for name, feed in feeds.items()}
    )


def column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every feed column: null counts, value lengths and approximate distinct counts."""
    feeds = _read_feeds(spark, folder, _ALL_FEEDS)
    return audits.union_with_table_name(
        {name: profile_columns(feed) for name, feed in feeds.items()}
    )


def watermark_missed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that daily loads with a strict high watermark skip permanently."""
    return audits.find_rows_missed_by_watermark(
        _read_feeds(spark, folder, _ALL_FEEDS), Staging(spark)
    )


def lookback_sizing(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missed rows that each candidate lookback window would recover, to help size it."""
    return audits.compute_lookback_coverage(watermark_missed_rows(spark, folder))


def cross_feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs present in both payment feeds, which the fact load deduplicates to one payment."""
    return audits.find_cross_feed_ids(
        *map(loadable, _read_feeds(spark, folder, _PAYMENT_FEEDS).values())
    )


def orphan_details_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Find details that are orphaned or arrived before their payment, with their wait time."""
    return audits.find_early_or_orphan_details(
        *_read_feeds(spark, folder, _ALL_FEEDS).values()
    )


def payment_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each payment with its validity interval (SCD Type 2)."""
    return audits.build_version_history(
        union_payment_feeds(*_read_feeds(spark, folder, _PAYMENT_FEEDS).values())
    )


def rate_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the exchange rate used per currency and day, flagging stale or missing rates."""
    return audits.compute_rate_coverage(compute_fact_rows(spark, folder))


def _read_feeds(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: read_input(spark, folder, name) for name in names}
