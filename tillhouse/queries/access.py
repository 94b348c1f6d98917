"""Access control queries: masking and tokenization by persona, row-level security by grant.

Tokenization uses the configured secret, falling back to a random per-process secret.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.privacy import get_token_secret, throwaway_secret
from tillhouse.jobs.bronze import ingest_new_files
from tillhouse.jobs.fact_load import load_fact
from tillhouse.jobs.governed import GovernedLake
from tillhouse.jobs.silver import refine_table
from tillhouse.model import BRONZE, FACT, SOURCE_TAGS
from tillhouse.operators.merge import union_all
from tillhouse.operators.quality import split_quarantine
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.plans import access
from tillhouse.plans.dimensions import get_latest_companies, get_latest_customers
from tillhouse.plans.silver import conform
from tillhouse.plans.silver_sources import (
    CARD_PAYMENTS,
    CUSTOMER_PROFILES,
    CUSTOMERS_CONFIG,
    SILVER_PAYMENT_KEY,
)
from tillhouse.queries.common import (
    compute_fact_rows,
    validate_uploads,
    landed_lines,
    run_initial_daily_job,
)
from tillhouse.session import run_in_parallel, create_small_dataframe
from tillhouse.sources.inputs import PaymentFeeds, read_input
from tillhouse.sources.tables import Lake

# A sample analyst query, and the relation that holds the payments in each layer.
CUSTOMERS_PER_COMPANY = """
    SELECT company_id, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           count_if(customer_id = 'CU0000000000') AS guest_rows
    FROM {payments} GROUP BY company_id
"""
_PAYMENTS_OF_LAYER = {
    "bronze": "bronze_uploads",
    "silver": """(SELECT company_id, customer_id FROM silver_card_money_in
                  UNION ALL SELECT company_id, customer_id FROM silver_account_money_in)""",
    "gold": "gold_fact_money_in",
}


def silver_customers_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    """Onboard customer profiles to Silver with tokenized PII, using configuration only."""
    lake = Lake.scratch(spark)
    profiles = read_input(spark, folder, "customer_profiles")
    refine_table(
        lake, profiles, CUSTOMERS_CONFIG, "run-1", secret=_resolve_secret(spark)
    )
    return lake.table(CUSTOMER_PROFILES.spec).read().select(CUSTOMER_PROFILES.values)


def analyst_masked_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register the ``analyst_customers`` view: the latest profiles with PII columns masked."""
    customers = _read_latest_customers(spark, folder)
    masked = access.apply_persona_policy(
        customers, "silver", "analyst", access.STANDARD_POLICY
    )
    view = masked.withColumnRenamed("birth_date", "birth_year").drop("update_date")
    return access.register_temp_view(view, "analyst_customers")


def scientist_tokenized_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register ``scientist_payments`` and ``scientist_customers`` and join on the customer token."""
    valid, _ = split_quarantine(validate_uploads(spark, folder, *SOURCE_TAGS))
    silver = get_latest_per_key(
        conform(valid, CARD_PAYMENTS), SILVER_PAYMENT_KEY, "update_date"
    )
    payments = access.tokenize_payments(silver, _resolve_secret(spark))
    customers = access.tokenize_customers(
        _read_latest_customers(spark, folder), _resolve_secret(spark)
    )
    joined = access.register_temp_view(payments, "scientist_payments").join(
        access.register_temp_view(customers, "scientist_customers"),
        "customer_token",
        "left",
    )
    return joined.select(
        *SILVER_PAYMENT_KEY,
        *("customer_token", "email_token"),
        *("transaction_date", "currency", "amount", "segment", "region"),
    )


def persona_access_views(
    spark: SparkSession,
    folder: str,
    policy: access.AccessPolicy = access.STANDARD_POLICY,
) -> DataFrame:
    """Count the rows and PII values that the policy's views expose per persona and layer."""
    lake = Lake.scratch(spark)
    run_in_parallel(
        spark,
        lambda: ingest_new_files(lake, landed_lines(spark, folder), "run-1"),
        lambda: load_fact(lake, PaymentFeeds.read(spark, folder), "run-1"),
    )
    bronze = lake.table(BRONZE).read()
    gold = lake.table(FACT).read()
    layers = {
        "bronze": bronze,
        "silver": _read_latest_customers(spark, folder),
        "gold": gold,
    }
    return access.register_persona_views(layers, policy, _resolve_secret(spark))


def governed_lake_sql(
    spark: SparkSession,
    folder: str,
    principal: str = "user_000",
    policy: access.AccessPolicy = access.LAKE_POLICY,
) -> DataFrame:
    """Query per-company counts in the governed lake as one principal, per persona and layer."""
    lake = Lake.scratch(spark)
    run_initial_daily_job(lake, folder)
    grants = read_input(spark, folder, "access_grants")
    governed = GovernedLake(lake, grants, policy, _resolve_secret(spark))
    schema = "company_id string, row_count bigint, customers bigint, guest_rows bigint"

    def run_query(persona: str, layer: str) -> DataFrame:
        sql = CUSTOMERS_PER_COMPANY.format(payments=_PAYMENTS_OF_LAYER[layer])
        try:
            status, result = "allowed", governed.query(sql, persona, principal)
        except PermissionError:
            status, result = "denied", create_small_dataframe(
                spark, [(None,) * 4], schema
            )
        labels = {"persona": persona, "layer": layer, "status": status}
        return result.select(
            *(F.lit(value).alias(name) for name, value in labels.items()), "*"
        )

    return union_all(
        run_query(persona, layer)
        for persona in policy.personas
        for layer in _PAYMENTS_OF_LAYER
    )


def tenant_row_filter(
    spark: SparkSession, folder: str, principal: str = "user_000"
) -> DataFrame:
    """Register the ``my_payments`` view, filtered by a principal's company and region grants."""
    fact = compute_fact_rows(spark, folder, with_fees=True)
    visible = access.filter_visible_payments(
        fact, *_read_grants_and_companies(spark, folder), principal
    )
    return access.register_temp_view(visible, "my_payments")


def tenant_revenue_by_principal(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly revenue for every principal over the payments they can access."""
    return access.revenue_by_principal(
        compute_fact_rows(spark, folder), *_read_grants_and_companies(spark, folder)
    )


def _read_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_customers(read_input(spark, folder, "customer_profiles"))


def _read_grants_and_companies(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the access grants and the latest company profiles needed to resolve region grants."""
    companies = get_latest_companies(read_input(spark, folder, "company_profiles"))
    return read_input(spark, folder, "access_grants"), companies


def _resolve_secret(spark: SparkSession) -> str:
    return get_token_secret(spark) or throwaway_secret()
