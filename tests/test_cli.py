"""Tests for the command-line interface. All uploads, events and personal data are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import (
    query_duckdb,
    assert_same_rows,
    january,
    make_master_data,
    payment,
    payment_text,
    rows,
    table,
    upload,
)
from tillhouse.cli import main
from tillhouse.jobs.dimensions import read_star_schema
from tillhouse.jobs.serving import read_serving_table
from tillhouse.jobs.silver import read_silver_payments
from tillhouse.model import DETAIL_FEED, DIM_DATE, FACT, REVENUE_SUMMARY, STREAM_QUALITY
from tillhouse.plans.silver_sources import UPLOADS_CONFIG
from tillhouse.queries.loads_sql import FACT_FULL_LOAD
from tillhouse.sources.inputs import INPUT_SCHEMAS, input_path
from tillhouse.sources.landing import LandingFolder
from tillhouse.streaming.enrichment import ENRICHED_EVENTS, PAYMENT_ALERTS

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "deployment.toml"


@pytest.fixture
def inputs(spark, tmp_path):
    """Provide a function that appends rows to an input table and returns its path.

    All tables start empty except ``lookup_codes``, which is seeded with two currencies.
    """

    def append_rows(name, *records):
        table(spark, name, *records).write.parquet(
            input_path(tmp_path, name), mode="append"
        )
        return input_path(tmp_path, name)

    for name in INPUT_SCHEMAS:
        Path(input_path(tmp_path, name)).mkdir()
    append_rows("lookup_codes", *rows(make_master_data(spark).lookup_codes))
    return append_rows


@pytest.fixture
def run(spark, lake, inputs, tmp_path):
    def run_cli(*command):
        location_args = (
            "--lake",
            lake.root,
            "--prefix",
            lake.prefix,
            "--inputs",
            tmp_path,
        )
        main([*map(str, command + location_args)], spark)

    return run_cli


def events(*payloads):
    return [
        (i, "s1", "K1", january(26), None, payload)
        for i, payload in enumerate(payloads)
    ]


def test_lists_queries_with_descriptions_and_runs_them(spark, odd_folder, capsys):
    main(["list"])
    assert "daily_revenue_by_category: Daily USD revenue" in capsys.readouterr().out
    main(["query", "workflow_run_outcomes", "--inputs", odd_folder], spark)
    assert "execution_id" in capsys.readouterr().out


def test_loaded_fact_table_is_queryable_with_sql(spark, odd_folder, tmp_path):
    lake_path = str(tmp_path / "lake")
    output_path = str(tmp_path / "answer")
    main(
        [
            "load-fact",
            "--lake",
            lake_path,
            "--inputs",
            odd_folder,
            "--batch-id",
            "run-1",
        ],
        spark,
    )
    main(
        [
            "sql",
            "SELECT * FROM gold.fact_money_in",
            "--lake",
            lake_path,
            "--output",
            output_path,
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(output_path).toArrow(),
        query_duckdb(odd_folder, FACT_FULL_LOAD),
    )


def test_daily_run_uses_config_and_rebuild_applies_new_quality_rule(
    spark, lake, inputs, run, tmp_path
):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    next_year_payment = payment_text("T1", "12,50", transaction_date="2026-03-01")
    upload(landing, "a.json", next_year_payment, payment_text("T2", "900"))
    upload(
        landing,
        "c.json",
        payment_text("T2", transaction_method="TAP"),
        source=DETAIL_FEED,
    )
    chargeback = {
        "chargeback_id": "B1",
        "amount": 5,
        "cardholder": "Ann",
        "raised_at": "2025-01-01",
    }
    upload(landing, "b.json", json.dumps(chargeback), "{", source="chargebacks")
    run(
        "daily",
        "--landing",
        landing.path,
        "--config",
        EXAMPLE_CONFIG_PATH,
        "--batch-id",
        "day-1",
    )

    assert rows(read_star_schema(lake), "amount", "day_name") == [
        (12.5, "Sunday"),
        (900, "Thursday"),
    ]
    assert rows(lake.table(REVENUE_SUMMARY).read(), "revenue_usd") == [(12.5,), (900,)]
    silver_path, quarantine_path = (
        lake.folder(layer, "chargebacks") for layer in ("silver", "quarantine")
    )
    assert rows(spark.read.parquet(silver_path), "amount", "cardholder_masked") == [
        (5, "A**")
    ]
    assert rows(spark.read.parquet(quarantine_path), "failed_rules") == [("corrupt",)]
    assert lake.table(UPLOADS_CONFIG.quarantine).read().isEmpty()

    run(
        "ingest-events",
        "--stream",
        inputs("stream_records", *events(payment_text("T3", "700"))),
    )
    strict_config = tmp_path / "stricter.toml"
    expected_rows = rows(read_serving_table(lake, FACT).where("amount < 500"))
    strict_config.write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace(
            "too_old =", 'large = "amount < 500D"\nold ='
        )
    )
    run("rebuild-lake", "--config", strict_config, "--batch-id", "rebuild-1")
    assert (
        rows(read_serving_table(lake, FACT))
        == rows(lake.table(FACT).read())
        == expected_rows
    )
    assert rows(lake.table(REVENUE_SUMMARY).read(), "revenue_usd") == [(12.5,)]
    for spec, transaction_id in {
        UPLOADS_CONFIG.quarantine: "T2",
        UPLOADS_CONFIG.withdrawn_events: "T3",
    }.items():
        assert rows(lake.table(spec).read(), "transaction_id", "failed_rules") == [
            (transaction_id, "large")
        ]


def test_redrive_recovers_only_dead_letters_fixed_by_correction(lake, inputs, run):
    stream_path = inputs(
        "stream_records", *events(payment_text("T1", "1,5"), payment_text("T2", "x"))
    )
    run("ingest-events", "--stream", stream_path)
    run("redrive-events", "--batch-id", "uncorrected")
    assert read_silver_payments(lake).isEmpty()
    for command in ("redrive-events", "rebuild-silver"):
        run(command, "--config", EXAMPLE_CONFIG_PATH, "--batch-id", command)
        assert rows(read_silver_payments(lake), "transaction_id", "amount") == [
            ("T1", 1.5)
        ]


def test_nightly_run_feeds_serving_tables_stream_consumers_and_governed_sql(
    lake, inputs, run, capsys
):
    inputs("card_money_in", *(payment(f"T{n}", 100 + n) for n in range(10)))
    inputs("company_profiles", ("K1", "Kiosk", None, "EMEA", None))
    inputs("access_grants", ("ann", None, "EMEA"))
    run(
        "extend-calendar",
        "--first",
        "2024-12-31",
        "--last",
        "2025-01-01",
        "--batch-id",
        "early",
    )
    run("nightly", "--batch-id", "night-1")
    assert read_serving_table(lake, FACT).count() == 10
    date_counts_df = read_serving_table(lake, DIM_DATE).groupBy("added_by").count()
    assert rows(date_counts_df) == [("early", 2), ("night-1", 364)]

    stream_path = inputs(
        "stream_records", *events(payment_text("T1"), payment_text("T2", "9000,5"))
    )
    main(["learn-baselines", "--lake", lake.root], lake.spark)
    run("enrich-events", "--stream", stream_path, "--config", EXAMPLE_CONFIG_PATH)
    run("alert-events", "--stream", stream_path, "--config", EXAMPLE_CONFIG_PATH)
    run("watch-quality", "--stream", stream_path, "--config", EXAMPLE_CONFIG_PATH)
    assert rows(lake.table(STREAM_QUALITY).read(), "rows_checked", "rows_failed") == [
        (2, 0)
    ]
    assert rows(lake.table(ENRICHED_EVENTS).read(), "company_name") == [("Kiosk",)] * 2
    assert rows(lake.table(PAYMENT_ALERTS).read(), "transaction_id") == [("T2",)]

    sql = """SELECT company_name, count(*) AS n
             FROM gold_fact_money_in JOIN gold_dim_company USING (company_id) GROUP BY ALL"""
    run(
        "sql-as",
        sql,
        "--persona",
        "analyst",
        "--principal",
        "ann",
        "--config",
        EXAMPLE_CONFIG_PATH,
    )
    assert "|K****|10|" in capsys.readouterr().out.replace(" ", "")
