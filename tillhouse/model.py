"""Data lake table definitions: schemas, constraints and storage layout.

Silver tables are not defined here; they are derived from their configuration in ``plans.silver``.
"""

from __future__ import annotations

from datetime import datetime

from tillhouse.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE, RATE_TYPE
from tillhouse.sources.tables import Field, TableSpec

TIMESTAMP_TYPE = "timestamp_ntz"

CARD_FEED = "card_money_in"
ACCOUNT_FEED = "account_money_in"
DETAIL_FEED = "money_in_extended_details"

# The fact table's transaction_source value for each payment feed.
SOURCE_TAGS = {CARD_FEED: "CARD", ACCOUNT_FEED: "ACCOUNT"}

# Names of the card, account and detail feeds in the control table.
CONTROL_TABLE_NAMES = ("Card_MoneyIn", "Account_MoneyIn", "MoneyIn_Extended_Details")

# Initial value of every high-water mark. Record versions dated at or before it are never loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1)

# Feed columns, in the order used to break ties between record versions.
PAYMENT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "currency",
    "amount",
    "company_id",
    "company_category",
    "update_date",
)
DETAIL_COLUMNS = ("transaction_id", "transaction_method", "in_fee", "update_date")

# Upload and event fields that are stored as dedicated Bronze columns.
RECORD_COLUMNS = (
    *PAYMENT_COLUMNS,
    "payer_account",
    "memo",
    "channel",
    "transaction_method",
    "in_fee",
    "instalments",
)

# Bronze

BRONZE = TableSpec(
    "bronze",
    "uploads",
    (
        Field("source_system"),
        Field("source_file_name"),
        Field("arrival_date", "date"),
        Field("ingestion_timestamp", TIMESTAMP_TYPE),
        *map(Field, RECORD_COLUMNS),
        Field("corrupt_record"),
        Field("other_fields", "map<string,string>"),
        Field("batch_id"),
    ),
    by_day="arrival_date",
    sort_by=("source_system", "source_file_name"),
    codec="snappy",
)

# Valid events replayed directly from the stream, persisted so that rebuilds include them.
REPLAYED_EVENTS = TableSpec(
    "bronze",
    "replayed_events",
    (
        Field("sequence_number", "bigint"),
        Field("shard"),
        Field("shard_key"),
        Field("arrived_at", TIMESTAMP_TYPE),
        Field("read_at", TIMESTAMP_TYPE),
        Field("payload"),
    ),
    by_day="arrived_at",
)

# Gold

FACT = TableSpec(
    "gold",
    "fact_money_in",
    (
        Field("fact_money_in_sk", "bigint", required=True),
        Field("transaction_id", required=True, width=50),
        Field("transaction_source", required=True, width=10),
        Field("transaction_date_sk", "int", required=True),
        Field("customer_id", required=True, width=50),
        Field("company_id", required=True, width=50),
        Field("company_category", width=100),
        Field("transaction_method", width=50),
        Field("currency", required=True, width=3),
        Field("amount", MONEY_TYPE, required=True),
        Field("in_fee", MONEY_TYPE),
        Field("amount_usd", MONEY_TYPE),
        Field("exchange_rate_used", RATE_TYPE),
        Field("exchange_rate_date", "date"),
        Field("update_date", TIMESTAMP_TYPE, required=True),
        Field(
            "etl_load_timestamp",
            TIMESTAMP_TYPE,
            required=True,
            default="localtimestamp()",
        ),
        Field("etl_batch_id", width=100),
    ),
    key=("transaction_id",),
    by_day="transaction_date_sk",
    by_block="fact_money_in_sk",
    sort_by=("transaction_date_sk", "transaction_source"),
)

# Business fields of the fact table, excluding the surrogate key and ETL audit columns.
FACT_VALUE_FIELDS = tuple(
    field
    for field in FACT.fields
    if field.name != "fact_money_in_sk" and "etl_" not in field.name
)
FACT_VALUE_COLUMNS = [field.name for field in FACT_VALUE_FIELDS]

DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    (
        Field("date_sk", "int", required=True),
        Field("full_date", "date", required=True),
        Field("year", "smallint", required=True),
        Field("quarter", "smallint", required=True),
        Field("month", "smallint", required=True),
        Field("month_name", required=True, width=10),
        Field("week_of_year", "smallint", required=True),
        Field("day_of_month", "smallint", required=True),
        Field("day_of_week", "smallint", required=True),
        Field("day_name", required=True, width=10),
        Field("is_weekend", "boolean", required=True),
        Field("is_holiday", "boolean", required=True, default="false"),
        Field("added_by"),
    ),
    key=("date_sk",),
    sort_by=("date_sk",),
    single_file=True,
)

DIM_CUSTOMER = TableSpec(
    "gold",
    "dim_customer",
    (
        Field("customer_id", required=True),
        Field("segment", required=True),
        Field("region", required=True),
        Field("birth_year", "int"),
        Field("update_date", TIMESTAMP_TYPE),
    ),
    key=("customer_id",),
)

DIM_CUSTOMER_KEYED = TableSpec(
    "gold",
    "dim_customer_keyed",
    (
        Field("customer_sk", "bigint", required=True),
        *DIM_CUSTOMER.fields,
        Field("inserted_by"),
        Field("written_by"),
    ),
    key=("customer_id",),
    by_block="customer_sk",
)

DIM_COMPANY = TableSpec(
    "gold",
    "dim_company",
    (
        Field("company_id", required=True),
        Field("company_name"),
        Field("region"),
        Field("category"),
        Field("top_category"),
        Field("category_path"),
        Field("category_depth", "int"),
    ),
    key=("company_id",),
)

DIM_CURRENCY = TableSpec(
    "gold",
    "dim_currency",
    (
        Field("currency", required=True, width=3),
        Field("currency_name"),
        Field("currency_region"),
        Field("is_listed", "boolean", required=True),
        Field("is_used", "boolean", required=True),
    ),
    key=("currency",),
)

REVENUE_FIELDS = (
    Field("payments", "bigint"),
    Field("unpriced", "bigint"),
    Field("revenue_usd", MONEY_TOTAL_TYPE),
)

REVENUE_SUMMARY = TableSpec(
    "gold",
    "daily_revenue",
    (
        Field("transaction_date_sk", "int"),
        Field("company_category"),
        *REVENUE_FIELDS,
        Field("refreshed_by"),
    ),
    by_day="transaction_date_sk",
)

LIVE_REVENUE = TableSpec(
    "gold",
    "live_revenue",
    (
        Field("transaction_date", "date"),
        Field("company_category"),
        *REVENUE_FIELDS,
        Field("refreshed_by"),
    ),
    by_day="transaction_date",
)

DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_COMPANY, DIM_CURRENCY)
KEYED_DIMENSIONS = (DIM_DATE, DIM_CUSTOMER_KEYED, DIM_COMPANY, DIM_CURRENCY)
STAR_SCHEMA_TABLES = (FACT, *DIMENSIONS)

# ETL control and audit

WATERMARKS = TableSpec(
    "etl",
    "etl_watermark",
    (
        Field("table_name", required=True, width=100),
        Field(
            "last_update_date",
            TIMESTAMP_TYPE,
            required=True,
            default="TIMESTAMP_NTZ '1900-01-01'",
        ),
        Field("last_run_ts", TIMESTAMP_TYPE),
    ),
    key=("table_name",),
    single_file=True,
)

LOAD_HISTORY = TableSpec(
    "etl",
    "load_history",
    (
        Field("etl_batch_id"),
        Field("table_name"),
        Field("mark_before", TIMESTAMP_TYPE),
        Field("rows_extracted", "bigint"),
        Field("last_update_date", TIMESTAMP_TYPE),
        Field("last_run_ts", TIMESTAMP_TYPE),
    ),
    single_file=True,
)

FACT_REJECTS = TableSpec(
    "etl",
    "fact_rejects",
    (
        Field("record_source"),
        Field("transaction_id"),
        Field("update_date", TIMESTAMP_TYPE),
        Field("reason"),
        Field("original_record"),
        Field("etl_batch_id"),
        Field("load_key"),
    ),
    by_batch="load_key",
)

FACT_CHANGES = TableSpec(
    "etl",
    "fact_changes",
    (
        Field("etl_batch_id"),
        Field("transaction_id"),
        Field("action"),
        Field("old_date_sk", "int"),
        Field("new_date_sk", "int"),
        Field("old_amount_usd", MONEY_TYPE),
        Field("new_amount_usd", MONEY_TYPE),
        Field("etl_load_timestamp", TIMESTAMP_TYPE),
        Field("load_key"),
    ),
    by_batch="load_key",
)

REPRICINGS = TableSpec(
    "etl",
    "fact_repricings",
    (
        Field("transaction_id"),
        Field("currency"),
        Field("transaction_date_sk", "int"),
        Field("old_rate", RATE_TYPE),
        Field("old_rate_date", "date"),
        Field("old_amount_usd", MONEY_TYPE),
        Field("new_rate", RATE_TYPE),
        Field("new_rate_date", "date"),
        Field("new_amount_usd", MONEY_TYPE),
        Field("etl_batch_id"),
        Field("load_key"),
    ),
    by_batch="load_key",
)

# The last surrogate key allocated by each load attempt, recorded before it writes the fact table.
FACT_KEY_RANGES = TableSpec(
    "etl",
    "fact_key_ranges",
    (Field("load_key"), Field("last_key", "bigint")),
    single_file=True,
)

INGESTED_FILES = TableSpec(
    "etl",
    "ingested_files",
    (
        Field("source_system"),
        Field("file_name"),
        Field("arrival_date", "date"),
        Field("batch_id"),
        Field("ingestion_timestamp", TIMESTAMP_TYPE),
    ),
    single_file=True,
)

UPLOAD_FIELDS = TableSpec(
    "etl",
    "upload_fields",
    (
        Field("source_system"),
        Field("file_name"),
        Field("arrival_date", "date"),
        Field("field_name"),
        Field("value_count", "bigint"),
        Field("fitting_types", "int"),
    ),
)

JOB_RUNS = TableSpec(
    "etl",
    "job_runs",
    (
        Field("attempt_id"),
        Field("execution_id"),
        Field("job_name"),
        Field("attempt_no", "int"),
        Field("started_at", TIMESTAMP_TYPE),
        Field("ended_at", TIMESTAMP_TYPE),
        Field("outcome"),
        Field("error_text"),
    ),
    single_file=True,
)

EXECUTIONS = TableSpec(
    "etl",
    "executions",
    (
        Field("execution_id"),
        Field("status"),
        Field("started_at", TIMESTAMP_TYPE),
        Field("ended_at", TIMESTAMP_TYPE),
        Field("failed_job"),
        Field("error_text"),
    ),
    single_file=True,
)

# Metrics

QUALITY_SCORES = TableSpec(
    "metrics",
    "quality_scores",
    (
        Field("source_system"),
        Field("arrival_date", "date"),
        Field("rows_checked", "bigint"),
        Field("rows_failed", "bigint"),
        Field("score", "double"),
        Field("alarm", "boolean"),
        Field("worst_rule"),
        Field("batch_id"),
        Field("load_key"),
    ),
    by_batch="load_key",
)

RULE_RESULTS = TableSpec(
    "metrics",
    "rule_results",
    (
        Field("table_name"),
        Field("rule_name"),
        Field("rows_checked", "bigint"),
        Field("rows_failed", "bigint"),
        Field("pass_share", "double"),
        Field("batch_id"),
    ),
    key=("table_name", "rule_name", "batch_id"),
)

STREAM_DELIVERIES = TableSpec(
    "metrics",
    "stream_deliveries",
    (
        Field("sequence_number", "bigint"),
        Field("shard"),
        Field("arrived_at", TIMESTAMP_TYPE),
        Field("read_at", TIMESTAMP_TYPE),
    ),
    by_day="arrived_at",
)

STREAM_LAG = TableSpec(
    "metrics",
    "stream_lag",
    (
        Field("shard"),
        Field("window_start", TIMESTAMP_TYPE),
        Field("records", "bigint"),
        Field("unread", "bigint"),
        Field("max_lag_ms", "bigint"),
        Field("alarm", "boolean"),
    ),
    key=("shard", "window_start"),
    by_day="window_start",
)

STREAM_QUALITY = TableSpec(
    "metrics",
    "stream_quality",
    (
        Field("arrival_hour", TIMESTAMP_TYPE),
        Field("rows_checked", "bigint"),
        Field("rows_failed", "bigint"),
        Field("rows_corrupt", "bigint"),
        Field("score", "double"),
        Field("alarm", "boolean"),
    ),
    key=("arrival_hour",),
)
