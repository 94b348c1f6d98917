"""Schemas and readers for the raw input tables, each stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal

_PAYMENT_FEED_SCHEMA = """
    transaction_id string, customer_id string, transaction_date timestamp_ntz, currency string,
    amount decimal(18,4), company_id string, company_category string,
    update_date timestamp_ntz, arrived_at timestamp_ntz"""

INPUT_SCHEMAS = {
    "card_money_in": _PAYMENT_FEED_SCHEMA,
    "account_money_in": _PAYMENT_FEED_SCHEMA,
    "money_in_extended_details": """
        transaction_id string, transaction_method string, in_fee decimal(18,4),
        update_date timestamp_ntz, arrived_at timestamp_ntz""",
    "currencies": """
        currency_from string, currency_to string, rate decimal(18,6),
        quoted_at timestamp_ntz, arrived_at timestamp_ntz""",
    "landing_lines": """
        file_name string, line_no int, source_system string, arrived_at timestamp_ntz,
        line_text string""",
    "stream_records": """
        sequence_number bigint, shard string, shard_key string, arrived_at timestamp_ntz,
        read_at timestamp_ntz, payload string""",
    "customer_profiles": """
        customer_id string, full_name string, email string, phone string, birth_date date,
        segment string, region string, update_date timestamp_ntz, arrived_at timestamp_ntz""",
    "company_profiles": """
        company_id string, company_name string, category string, region string,
        update_date timestamp_ntz""",
    "lookup_codes": "code_set string, code string, code_name string, parent_code string",
    "access_grants": "principal_name string, company_id string, region string",
    "job_runs": """
        attempt_id bigint, execution_id bigint, job_name string, attempt_no int,
        started_at timestamp_ntz, ended_at timestamp_ntz, outcome string,
        rows_checked bigint, rows_passed bigint, error_text string""",
    "query_log": """
        query_id bigint, principal_name string, query_class string, started_at timestamp_ntz,
        duration_ms bigint""",
}


def input_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(folder, name))


def filter_by_arrival_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter to rows with ``start <= arrived_at < end``; None leaves that side unbounded."""
    if start:
        df = df.where(F.col("arrived_at") >= timestamp_ntz_literal(start))
    if end:
        df = df.where(F.col("arrived_at") < timestamp_ntz_literal(end))
    return df


@dataclass(frozen=True)
class PaymentFeeds:
    """The four inputs to the fact table. They can come from any Spark source."""

    card: DataFrame
    account: DataFrame
    details: DataFrame
    quotes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> PaymentFeeds:
        names = (
            "card_money_in",
            "account_money_in",
            "money_in_extended_details",
            "currencies",
        )
        return cls(*(read_input(spark, folder, name) for name in names))

    def as_seen_at(self, cutoff: datetime | None) -> PaymentFeeds:
        """Filter the feeds to rows that arrived before ``cutoff``; None keeps all rows."""
        feeds = (self.card, self.account, self.details, self.quotes)
        return PaymentFeeds(
            *(filter_by_arrival_time(feed, None, cutoff) for feed in feeds)
        )


@dataclass(frozen=True)
class MasterData:
    """Reference data used to validate, convert and enrich payments. The profiles are optional."""

    lookup_codes: DataFrame
    quotes: DataFrame
    customers: DataFrame | None = None
    companies: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> MasterData:
        names = ("lookup_codes", "currencies", "customer_profiles", "company_profiles")
        return cls(*(read_input(spark, folder, name) for name in names))

    def as_seen_at(self, cutoff: datetime | None) -> MasterData:
        """Filter quotes and customers to rows that arrived before ``cutoff``; None keeps all rows."""
        customers = self.customers and filter_by_arrival_time(
            self.customers, None, cutoff
        )
        return replace(
            self,
            quotes=filter_by_arrival_time(self.quotes, None, cutoff),
            customers=customers,
        )
