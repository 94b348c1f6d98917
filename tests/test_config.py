"""Tests for sources, rules and tenants defined only in a configuration file."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import make_feeds, january, make_master_data, payment, rows, table
from tillhouse.cli import main
from tillhouse.config import Deployment
from tillhouse.jobs.fact_load import load_fact
from tillhouse.model import RULE_RESULTS
from tillhouse.session import create_small_dataframe
from tillhouse.sources.inputs import input_path

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "deployment.toml"


@pytest.fixture
def config(tmp_path):
    """Copy the example config, pointing its tenant locations at the test's temp directory."""
    config_path = tmp_path / EXAMPLE_CONFIG_PATH.name
    config_path.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace("/data/", f"{tmp_path}/")
    )
    return str(config_path)


@pytest.fixture
def run(spark, lake, config, tmp_path):
    """Return a helper that appends input tables and runs a CLI command with the example config."""

    def run_command(*command, **inputs):
        for name, df in inputs.items():
            df.write.parquet(input_path(tmp_path, name), mode="append")
        main(
            [
                *command,
                "--lake",
                lake.root,
                "--inputs",
                str(tmp_path),
                "--config",
                config,
            ],
            spark,
        )

    return run_command


def refunds(spark, arrival_day, *records):
    """Build a DataFrame of raw refunds with string fields and a dummy account number."""
    schema = """refund_id string, refund_date string, currency string, amount string,
        transaction_id string, payee_account string, update_date string, arrived_at timestamp_ntz"""
    defaults = "T1", "0000-1111-2222", f"2025-01-{arrival_day:02}", january(arrival_day)
    return create_small_dataframe(spark, [(*row, *defaults) for row in records], schema)


def test_config_only_source_is_loaded_to_silver(spark, lake, config, run):
    first_df = refunds(
        spark,
        2,
        ("R1", "2025-01-01", " eur ", "5"),
        ("R2", "2025-02-30", "XXX", "ten"),
        ("R3", None, "USD", "5"),
    )
    codes_df = make_master_data(spark).lookup_codes
    run(
        "refine-table",
        "refunds",
        "--batch-id",
        "run-1",
        refunds=first_df,
        lookup_codes=codes_df,
    )
    second_df = refunds(spark, 3, ("R1", "2025-01-02", "eur", "6"))
    run("refine-table", "refunds", "--batch-id", "run-2", refunds=second_df)

    silver_config = Deployment.read(spark, config).silver_config("refunds")
    assert rows(
        lake.table(silver_config.tables[0].spec).read().drop("origin", "written_at")
    ) == [("R1", "T1", date(2025, 1, 2), "EUR", 6, "**********2222", january(3))]
    assert rows(
        lake.table(silver_config.quarantine).read(), "refund_id", "failed_rules"
    ) == [
        ("R2", "bad_type,unknown_currency,not_positive"),
        ("R3", "missing"),
    ]


def test_batches_with_same_arrival_time_are_each_processed_once(
    spark, lake, config, run
):
    first_df = refunds(
        spark, 2, ("R1", "2025-01-01", "EUR", "5"), ("R2", None, "EUR", "5")
    )
    second_df = refunds(
        spark, 2, ("R3", "2025-01-01", "EUR", "5"), ("R4", None, "EUR", "5")
    )
    command = ("refine-table", "refunds", "--batch-id")
    codes_df = make_master_data(spark).lookup_codes
    run(*command, "run-1", refunds=first_df, lookup_codes=codes_df)
    run(*command, "run-2", refunds=second_df)
    run(*command, "run-3")
    silver_config = Deployment.read(spark, config).silver_config("refunds")
    assert rows(lake.table(silver_config.tables[0].spec).read(), "refund_id") == [
        ("R1",),
        ("R3",),
    ]
    quarantine_df = lake.table(silver_config.quarantine).read()
    assert rows(quarantine_df, "refund_id", "batch_id") == [
        ("R2", "run-1"),
        ("R4", "run-2"),
    ]


def test_configured_rules_produce_metrics(spark, lake, run):
    card_df = table(
        spark, "card_money_in", payment("T1", -1), payment(None, -1), payment("T2")
    )
    command = (
        "check-rules",
        "card_money_in",
        "--rules",
        "payments",
        "--batch-id",
        "run-1",
    )
    run(*command, card_money_in=card_df)
    run(*command)
    assert rows(
        lake.table(RULE_RESULTS).read(), "rule_name", "rows_checked", "rows_failed"
    ) == [
        ("amount_range", 3, 2),
        ("identified", 3, 1),
        ("paid_before_update", 3, 3),
    ]


def test_payments_are_routed_to_configured_tenants(spark, lake, config, run):
    load_fact(lake, make_feeds(spark, [payment("T1")]), "run-1")
    companies_df = table(
        spark, "company_profiles", ("K1", "One", None, "LATAM", january(1))
    )
    run("deliver-tenants", "--batch-id", "run-1", company_profiles=companies_df)
    delivered_df = Deployment.read(spark, config).tenancy().read(spark)
    assert rows(delivered_df, "tenant", "transaction_id") == [("americas", "T1")]


@pytest.mark.parametrize(
    "email", [{"protekt": "token"}, {"protect": "tokens"}, {"stored_as": "email_token"}]
)
def test_rejects_misconfiguration_that_would_leave_pii_unprotected(email):
    source = {"key": "id", "fields": {"id": {}, "email": email}}
    with pytest.raises((TypeError, ValueError), match="prote"):
        Deployment(sources={"people": source}).silver_config("people")


def test_tenancy_requires_exactly_one_fallback_tenant():
    tenant = {"schema": "west", "location": "west", "regions": ["AMER"]}
    with pytest.raises(ValueError, match="Exactly one"):
        Deployment(tenants={"west": tenant}).tenancy()
