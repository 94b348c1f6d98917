"""Integration tests for loading uploaded files into Bronze and Silver, using synthetic data."""

import json
from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from tests.support import (
    list_data_files,
    january,
    make_master_data,
    payment_text,
    physical_plan,
    rows,
    table,
    upload,
)
from tillhouse.jobs.bronze import NewUploads, ingest_new_files, reprocess_days
from tillhouse.jobs.daily import run_daily_batch
from tillhouse.jobs.discovery import discover_schemas, source_view_name
from tillhouse.jobs.progress import Watermarks
from tillhouse.jobs.serving import read_serving_table
from tillhouse.jobs.silver import (
    rebuild_from_bronze,
    load_uploads_to_silver,
    read_silver_payments,
)
from tillhouse.model import (
    ACCOUNT_FEED,
    BRONZE,
    CARD_FEED,
    DETAIL_FEED,
    FACT,
    INGESTED_FILES,
)
from tillhouse.plans.silver_sources import (
    CARD_PAYMENTS,
    UPLOADS_CONFIG,
    DECIMAL_COMMA_UPLOADS_CONFIG,
)
from tillhouse.sources.landing import LandingTable, LandingFolder
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Table


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing"))


def test_bronze_preserves_all_records_and_fields_using_per_file_headers(lake, landing):
    upload(landing, "a+b 1%.csv", "amount,tip", "1.50,2", "amount,tip", "  ", "1,2,3")
    upload(landing, "b.csv", "tip,amount", '"x,""y""",')
    upload(landing, "header only.csv", "amount")
    upload(landing, "c.json", '{"amount":1.50,"app":{"v": 1.0}}', "", '{"amount":')
    ingest_new_files(lake, landing, "run-1")
    bronze_df = lake.table(BRONZE).read()
    assert rows(
        bronze_df, "source_file_name", "amount", "corrupt_record", "other_fields"
    ) == [
        ("a+b 1%.csv", "1.50", None, {"tip": "2"}),
        ("a+b 1%.csv", "amount", None, {"tip": "tip"}),
        ("a+b 1%.csv", None, "1,2,3", None),
        ("b.csv", None, None, {"tip": 'x,"y"'}),
        ("c.json", "1.50", None, {"app": '{"v": 1.0}'}),
        ("c.json", None, '{"amount":', None),
    ]
    assert all(
        file.endswith(".snappy.parquet")
        for file in list_data_files(lake.table(BRONZE).path)
    )


def test_large_csv_is_split_across_partitions_with_shared_header(
    spark, landing, staging
):
    upload(
        landing, "large.csv", "number,text", *(f"{n},some text" for n in range(5000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        records_df = landing.records(staging).where("kind = 'data'")
        actual = records_df.selectExpr(
            "int(fields['number'])", "spark_partition_id()"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(number for number, _ in actual) == list(range(5000))
    assert len({partition_id for _, partition_id in actual}) > 5


def test_ingestion_is_idempotent_when_run_fails_before_logging_files(lake, landing):
    ingest_new_files(lake, landing, "nothing landed yet")
    upload(landing, "first.json", "{}")
    ingest_new_files(lake, landing, "run-1")
    files_before = list_data_files(lake.table(BRONZE).path)
    upload(landing, "same day.json", "{}")
    ingest_new_files(lake, landing, "run-2")
    assert files_before < list_data_files(lake.table(BRONZE).path)

    def fail_on_ingestion_log(target, df, original_append=Table.append):
        if target.spec == INGESTED_FILES:
            raise OSError("stopped")
        original_append(target, df)

    upload(landing, "stopped.json", "{}")
    with patch.object(Table, "append", fail_on_ingestion_log), pytest.raises(OSError):
        ingest_new_files(lake, landing, "run-3")
    ingest_new_files(lake, landing, "run-4")
    assert rows(lake.table(BRONZE).read(), "source_file_name", "batch_id") == [
        ("first.json", "run-1"),
        ("same day.json", "run-2"),
        ("stopped.json", "run-4"),
    ]


def test_reprocessing_reads_and_overwrites_only_requested_partitions(lake, landing):
    upload(landing, "a.json", "{}", day=1)
    upload(landing, "b.json", "{}", day=2)
    ingest_new_files(lake, landing, "run-1")
    files_before = list_data_files(lake.table(BRONZE).path)
    upload(landing, "late.json", "{}", day=2)
    upload(landing, "unreadable.json.gz", "not compressed at all", day=1)
    for _ in range(2):
        reprocess_days(lake, landing, date(2025, 1, 2), date(2025, 1, 3), "run-2")
    actual = rows(lake.table(BRONZE).read(), "source_file_name", "batch_id")
    assert actual == [("a.json", "run-1"), ("b.json", "run-2"), ("late.json", "run-2")]
    assert files_before & list_data_files(lake.table(BRONZE).path) == {
        f for f in files_before if "day=01" in f
    }


def test_new_field_becomes_typed_column_in_source_view(spark, lake, landing):
    upload(landing, "a.csv", "amount,code,paid", "1,007,2025-01-01")
    discover_schemas(lake, landing)
    ingest_new_files(lake, landing, "run-1")
    upload(landing, "b.json", '{"amount":1.5,"gift":true,"Gift":null}', day=2)
    discover_schemas(lake, landing)
    after_retry_df = discover_schemas(lake, landing)
    assert rows(
        after_retry_df, "field_name", "file_count", "status", "inferred_type"
    ) == [
        ("Gift", 1, "added", "string"),
        ("amount", 2, "original", "decimal(38,18)"),
        ("code", 1, "original", "string"),
        ("gift", 1, "added", "boolean"),
        ("paid", 1, "original", "date"),
    ]
    ingest_new_files(lake, landing, "run-2")
    lake.table(BRONZE).register()
    assert rows(
        spark.table(source_view_name(lake, CARD_FEED)), "amount", "code", "paid", "gift"
    ) == [
        (1, "007", date(2025, 1, 1), None),
        (1.5, None, None, True),
    ]


def test_silver_retry_quarantines_each_record_once_and_masks_payer(
    spark, lake, landing
):
    codes_df = make_master_data(spark).lookup_codes
    invalid_record = payment_text("T1", " -5 ", version=3, currency="x")
    upload(landing, "a.json", payment_text("T1"), invalid_record)
    ingest_new_files(lake, landing, "run-1")
    with patch.object(Watermarks, "advance", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_uploads_to_silver(lake, codes_df, "run-1")
    load_uploads_to_silver(lake, codes_df, "retry")

    (quarantined_row,) = lake.table(UPLOADS_CONFIG.quarantine).read().collect()
    assert (quarantined_row.failed_rules, quarantined_row.batch_id) == (
        "negative,unknown_currency",
        "retry",
    )
    assert json.loads(quarantined_row.original_record)["amount"] == " -5 "
    assert rows(
        lake.table(UPLOADS_CONFIG.scores).read(), "rows_checked", "rows_failed"
    ) == [(2, 1)]
    (valid_row,) = spark.read.parquet(lake.folder("silver", CARD_FEED)).collect()
    assert (valid_row.amount, valid_row.payer_masked) == (100, "**********2222")
    assert "0000-1111" not in str(valid_row)


def test_rebuild_with_corrected_rule_releases_quarantined_rows_and_is_idempotent(
    spark, lake, landing
):
    codes_df = make_master_data(spark).lookup_codes
    upload(landing, "a.json", payment_text("T1"), payment_text("T2", "12,50"))
    ingest_new_files(lake, landing, "run-1")
    load_uploads_to_silver(lake, codes_df, "run-1")
    rebuild_from_bronze(lake, codes_df, "run-2", DECIMAL_COMMA_UPLOADS_CONFIG)
    assert rows(read_silver_payments(lake), "transaction_id", "amount") == [
        ("T1", 100),
        ("T2", 12.5),
    ]
    assert lake.table(UPLOADS_CONFIG.quarantine).read().isEmpty()
    rebuilt_rows = rows(read_silver_payments(lake))
    rebuild_from_bronze(lake, codes_df, "run-3", DECIMAL_COMMA_UPLOADS_CONFIG)
    assert rows(read_silver_payments(lake)) == rebuilt_rows


def test_load_after_rebuild_does_not_requarantine_reprocessed_records(
    spark, lake, landing
):
    codes_df = make_master_data(spark).lookup_codes
    upload(landing, "a.json", payment_text("T1", "ten"))
    ingest_new_files(lake, landing, "run-1")
    load_uploads_to_silver(lake, codes_df, "run-1")
    reprocess_days(lake, landing, date(2025, 1, 1), date(2025, 1, 1), "repair")
    rebuild_from_bronze(lake, codes_df, "repair")
    load_uploads_to_silver(lake, codes_df, "run-2")
    assert rows(lake.table(UPLOADS_CONFIG.quarantine).read(), "batch_id") == [
        ("repair",)
    ]


def test_incremental_daily_run_loads_late_files_and_ignores_stale_versions(
    spark, lake, landing
):
    unaffected_payments = (payment_text(f"B{n}", paid=20) for n in range(60))
    upload(
        landing,
        "a.json",
        payment_text("T1", version=9),
        payment_text("T2"),
        *unaffected_payments,
    )
    run_daily_batch(lake, landing, make_master_data(spark), "exec-1")

    late_payments = payment_text("T1", "1", version=8), payment_text("late", version=1)
    upload(landing, "b.json", *late_payments, day=2, source=ACCOUNT_FEED)
    header = "transaction_id,transaction_method,update_date"
    detail_lines = header, "T2,WIRE,2025-01-01", "T9,,2025-01-01"
    upload(landing, "c.csv", *detail_lines, day=2, source=DETAIL_FEED)
    run_daily_batch(lake, landing, make_master_data(spark), "exec-2")

    rebuilt_df = read_serving_table(lake, FACT).where("etl_batch_id = 'exec-2'")
    columns = "transaction_id", "transaction_source", "amount", "transaction_method"
    assert rows(rebuilt_df, *columns) == [
        ("T1", "CARD", 100, None),
        ("T2", "CARD", 100, "WIRE"),
        ("late", "ACCOUNT", 100, None),
    ]
    assert read_serving_table(lake, FACT).count() == 63


def test_folder_and_table_readers_strip_byte_order_mark(spark, landing, staging):
    files = {
        "a.csv": ["\ufefftransaction_id", "T1"],
        "b.json": ['\ufeff{"transaction_id":"T2"}'],
    }
    landing_rows = []
    for name, lines in files.items():
        upload(landing, name, *lines)
        landing_rows += [
            (name, line_no, CARD_FEED, january(1), line)
            for line_no, line in enumerate(lines, 1)
        ]
    for reader in (landing, LandingTable(table(spark, "landing_lines", *landing_rows))):
        records_df = reader.records(staging).where("kind = 'data'")
        assert rows(records_df, "fields.transaction_id") == [("T1",), ("T2",)]


def test_schema_discovery_registers_all_fields_of_wide_record(spark, lake, landing):
    record = {f"a{number}": number for number in range(1000)} | {
        "transaction_id": "T1",
        "z": 2,
    }
    upload(landing, "wide.json", json.dumps(record))
    discover_schemas(lake, landing)
    ingest_new_files(lake, landing, "run-1")
    view_df = spark.table(source_view_name(lake, CARD_FEED))
    assert set(record) < set(view_df.columns) and rows(
        view_df, "transaction_id", "z"
    ) == [("T1", 2)]


def test_valid_rows_from_unknown_source_are_preserved_in_unrouted_table(
    spark, lake, landing
):
    upload(landing, "a.json", payment_text("T1"), source="wallet")
    ingest_new_files(lake, landing, "run-1")
    load_uploads_to_silver(lake, make_master_data(spark).lookup_codes, "run-1")
    (unrouted_row,) = lake.table(UPLOADS_CONFIG.unrouted).read().collect()
    assert (
        unrouted_row.source_system,
        json.loads(unrouted_row.original_record)["amount"],
    ) == ("wallet", "100")
    assert (
        lake.table(UPLOADS_CONFIG.quarantine).read().isEmpty()
        and read_silver_payments(lake).isEmpty()
    )


def test_schema_evolution_adds_silver_columns_that_survive_rewrites(
    spark, lake, landing
):
    def upload_and_load(name, config, *lines):
        upload(landing, name, *lines)
        discover_schemas(lake, landing)
        ingest_new_files(lake, landing, name)
        load_uploads_to_silver(lake, make_master_data(spark).lookup_codes, name, config)

    upload_and_load(
        "a.json", UPLOADS_CONFIG, payment_text("old"), payment_text("corrected")
    )
    edge_case_fields = {
        "order": " 7 ",
        "origin": "web",
        "Memo ": "personal",
        "1 st": "",
    }
    ties = [payment_text("tied", order=order) for order in ("b", None, "a")]
    upload_and_load(
        "b.json",
        replace(UPLOADS_CONFIG, adds_new_fields=True),
        payment_text("new", **edge_case_fields),
        *ties,
    )
    upload_and_load(
        "c.json",
        UPLOADS_CONFIG,
        payment_text("corrected", version=3, order="9", ignored="x"),
    )

    card_table = lake.table(CARD_PAYMENTS.spec)
    assert [name[:7] for name in card_table.added_columns[1:]] == ["order", "origin_"]
    assert rows(spark.table(card_table.name), "transaction_id", "order", "origin") == [
        ("corrected", "9", "batch"),
        ("new", "7", "batch"),
        ("old", None, "batch"),
        ("tied", "a", "batch"),
    ]


def test_run_lists_landing_folder_once_and_scans_only_partitions_with_new_files(
    lake, landing
):
    upload(landing, "a.json", "{}", day=1)
    ingest_new_files(lake, landing, "run-1")
    upload(landing, "b.csv", "amount", "1", day=2)
    scans = []

    def scan_spy(folder, file_format, days, original_scan=LandingFolder._scan):
        df = original_scan(folder, file_format, days)
        scans.append((file_format, len(df.inputFiles())))
        return df

    with patch.object(LandingFolder, "_scan", scan_spy), Staging(lake.spark) as staging:
        new_uploads = NewUploads(lake, landing, staging)
        discover_schemas(lake, new_uploads)
        ingest_new_files(lake, new_uploads, "run-2")
        assert scans == [("binaryFile", 2), ("text", 1)]
        # The CSV lines are already staged, so only the JSON file scan remains in the plan.
        assert physical_plan(landing.records(staging)).count("FileScan text") == 1
