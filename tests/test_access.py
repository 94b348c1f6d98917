"""Tests for tokenization, persona policies and multi-tenancy. All PII and secrets are synthetic."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import ParseException

from tests.support import (
    query_duckdb,
    assert_same_rows,
    list_data_files,
    make_feeds,
    january,
    payment,
    rows,
    detect_shuffles,
    table,
    written_plans,
)
from tillhouse.jobs.fact_load import load_fact
from tillhouse.jobs.governed import GovernedLake
from tillhouse.jobs.tenants import (
    TenancyConfig,
    Tenant,
    overwrite_tenant_tables,
    refresh_tenants,
)
from tillhouse.model import FACT
from tillhouse.plans.access import STANDARD_POLICY, apply_persona_policy
from tillhouse.plans.fact import current_payments
from tillhouse.queries import access, access_sql
from tillhouse.session import create_small_dataframe
from tillhouse.sources.tables import Table


@pytest.mark.parametrize(
    ("query", "in_the_clear", "key"),
    [
        (
            access.silver_customers_onboarding,
            access_sql.SILVER_CUSTOMERS_CLEARTEXT,
            ["customer_id"],
        ),
        (
            access.scientist_tokenized_view,
            access_sql.SCIENTIST_VIEW_CLEARTEXT,
            ["source_system", "transaction_id"],
        ),
    ],
    ids=["customers", "scientists"],
)
def test_tokens_map_one_to_one_to_cleartext_values(
    spark, odd_folder, query, in_the_clear, key
):
    sort_keys = [(name, "ascending") for name in key]
    actual = query(spark, odd_folder).toArrow().sort_by(sort_keys)
    expected = query_duckdb(odd_folder, in_the_clear).sort_by(sort_keys)
    token_columns = [name for name in actual.column_names if name.endswith("_token")]
    assert_same_rows(actual, expected.drop_columns(token_columns))
    for name in token_columns:
        tokens, values = actual[name].to_pylist(), expected[name].to_pylist()
        assert len(set(zip(tokens, values))) == len(set(tokens)) == len(set(values))
        assert [token and len(token) for token in tokens] == [
            value and 44 for value in values
        ]


def test_policy_masks_tokenizes_or_denies_by_persona(spark):
    customers_df = table(spark, "customer_profiles", ("C1", "Ann", *[None] * 7))

    def read_name_as(persona, secret="one secret"):
        return (
            apply_persona_policy(
                customers_df, "silver", persona, STANDARD_POLICY, secret
            )
            .first()
            .full_name
        )

    assert (read_name_as("platform"), read_name_as("analyst")) == ("Ann", "A**")
    token = read_name_as("scientist")
    assert token == read_name_as("scientist") != read_name_as("scientist", "other")
    for denied_persona in ("bi", "Platform", "stranger"):
        with pytest.raises(PermissionError):
            read_name_as(denied_persona)


def test_tags_are_case_insensitive_and_must_match_a_column(spark):
    emails_df = create_small_dataframe(spark, [("ann@example.org",)], "Email string")
    policy = replace(STANDARD_POLICY, tags={"silver": {"EMAIL": "email"}})
    assert rows(apply_persona_policy(emails_df, "silver", "analyst", policy)) == [
        ("***@example.org",)
    ]
    with pytest.raises(ValueError, match="email"):
        apply_persona_policy(emails_df.toDF("e_mail"), "silver", "analyst", policy)


def test_governed_sql_enforces_column_masking_and_row_level_security(spark, lake):
    load_fact(lake, make_feeds(spark, [payment("T1", customer="C-123456")]), "run-1")
    governed = GovernedLake(lake, table(spark, "access_grants", ("ann", "K1", None)))
    select_all_sql = "SELECT * FROM GOLD_fact_money_in WHERE '{' <> '}' -- a comment"
    masked_df = governed.query(select_all_sql, "analyst", "ann")
    assert (
        masked_df.columns == FACT.columns
        and masked_df.first().customer_id == "****3456"
    )
    cleartext_filter_sql = (
        "FROM gold_fact_money_in SELECT 1 WHERE customer_id = 'C-123456'"
    )
    row_counts = {
        viewer: governed.query(cleartext_filter_sql, *viewer).count()
        for viewer in [
            ("analyst", "ann"),
            ("bi", "ann"),
            ("bi", "bob"),
            ("platform", "bob"),
        ]
    }
    assert list(row_counts.values()) == [0, 1, 0, 1]

    fact = lake.table(FACT)
    for persona, sql in [
        ("stranger", "SELECT 1"),
        ("scientist", select_all_sql),
        ("bi", "SELECT * FROM gold_daily_revenue"),
        ("analyst", f"SELECT * FROM {fact.name}"),
        ("analyst", f"SELECT (SELECT max(customer_id) FROM parquet.`{fact.path}`)"),
        (
            "analyst",
            f"WITH f AS (TABLE IDENTIFIER('{fact.name}')) SELECT 1 WHERE EXISTS (TABLE f)",
        ),
    ]:
        with pytest.raises(PermissionError):
            governed.query(sql, persona, "ann")
    with pytest.raises(ParseException):
        governed.query(f"DROP TABLE {fact.name}", "platform", "ann")
    with pytest.raises(ValueError, match="gold.facts"):
        replace(governed, policy=replace(governed.policy, tags={"gold.facts": {}}))


@pytest.fixture
def tenant(lake):
    def make_tenant(name, *regions):
        return Tenant(name, lake.catalog_schema(name), lake.folder(name), regions)

    return make_tenant


def test_payments_move_between_tenants_when_company_region_changes(spark, lake, tenant):
    tenancy = TenancyConfig((tenant("west", "AMER", "LATAM"),), fallback=tenant("rest"))
    fact_df = current_payments(make_feeds(spark, [payment("T1")]))
    for region, expected_tenant in (("LATAM", "west"), ("latam", "rest")):
        profiles_df = table(
            spark, "company_profiles", ("K1", "One", None, region, january(1))
        )
        overwrite_tenant_tables(fact_df, profiles_df, tenancy)
        assert rows(tenancy.read(spark), "tenant", "transaction_id") == [
            (expected_tenant, "T1")
        ]
    assert spark.table(f"{lake.catalog_schema('west')}.fact_money_in").isEmpty()
    with pytest.raises(ValueError, match="region"):
        TenancyConfig((tenant("a", "AMER"), tenant("b", "AMER")), tenant("rest"))


def test_tenant_refresh_writes_payments_without_shuffle(
    spark, lake, tenant, as_if_large
):
    tenancy = TenancyConfig((tenant("west", "AMER"),), tenant("rest"))
    profiles_df = table(spark, "company_profiles", ("K1", "One", None, "AMER", None))
    card_rows = [payment("T1"), payment("T2"), payment("T2", 5, version=3)]
    for batch_id, batch_rows in {"run-1": card_rows[:2], "run-2": card_rows}.items():
        load_fact(lake, make_feeds(spark, batch_rows), batch_id)
        with written_plans("transaction_id") as plans:
            refresh_tenants(lake, profiles_df, tenancy, batch_id)
        assert set(detect_shuffles(plans)) == {False}
    tenant_rows = rows(tenancy.read(spark), "tenant", "transaction_id", "amount")
    assert tenant_rows == [("west", "T1", 100), ("west", "T2", 5)]


def test_tenant_refresh_picks_up_partition_company_and_tenant_changes(
    spark, lake, tenant
):
    west = tenant("west", "AMER")

    def refresh(region, fallback="rest"):
        tenancy = TenancyConfig((west,), tenant(fallback))
        profiles = ("K1", "One", None, region, None), ("K2", "Two", None, "AMER", None)
        refresh_tenants(
            lake, table(spark, "company_profiles", *profiles), tenancy, "refresh"
        )
        return rows(tenancy.read(spark), "tenant", "transaction_id")

    card_rows = [payment("T1", paid=1)]
    load_fact(lake, make_feeds(spark, card_rows), "run-1")
    assert refresh("AMER") == [("west", "T1")]
    files_before = list_data_files(west.location)

    load_fact(lake, make_feeds(spark, [*card_rows, payment("T2", version=3)]), "run-2")
    assert refresh("AMER") == [("west", "T1"), ("west", "T2")]
    assert files_before < list_data_files(west.location)

    with patch.object(Table, "overwrite", side_effect=OSError), pytest.raises(OSError):
        refresh("EMEA")
    assert refresh("AMER") == [("west", "T1"), ("west", "T2")]
    assert refresh("EMEA") == [("rest", "T1"), ("rest", "T2")]
    assert refresh("EMEA", fallback="new") == [("new", "T1"), ("new", "T2")]
