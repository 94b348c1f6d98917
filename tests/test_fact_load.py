"""Tests for the incremental fact load, using hand-computed expected results."""

import random
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import (
    list_data_files,
    detail,
    make_feeds,
    january,
    payment,
    make_quote,
    rows,
)
from tillhouse.jobs.fact_load import LoadOptions, load_fact, reprice_fact
from tillhouse.jobs.progress import Watermarks
from tillhouse.jobs.summaries import refresh_revenue_summary
from tillhouse.jobs.warehouse import set_up_warehouse
from tillhouse.model import (
    INITIAL_WATERMARK,
    CONTROL_TABLE_NAMES,
    FACT,
    FACT_CHANGES,
    FACT_REJECTS,
    FACT_VALUE_COLUMNS,
    REPRICINGS,
    REVENUE_SUMMARY,
    WATERMARKS,
)
from tillhouse.plans.fact import current_payments
from tillhouse.sources import tables
from tillhouse.sources.tables import Table

QUOTES = [
    make_quote("EUR", "1.1", day=2),
    make_quote("EUR", "1.2", day=5),
    make_quote("JPY", "0.00675", day=2),
    make_quote("CHF", "0.95", day=2, into="EUR"),
]


def stored(lake, *columns):
    """Return the given fact table columns, keyed by transaction ID."""
    return {
        row[0]: row[1:]
        for row in rows(lake.table(FACT).read(), "transaction_id", *columns)
    }


def marks(lake):
    watermarks = dict(
        rows(lake.table(WATERMARKS).read(), "table_name", "last_update_date")
    )
    return [watermarks[name] for name in CONTROL_TABLE_NAMES]


def test_initial_load_converts_latest_versions_at_as_of_exchange_rate(spark, lake):
    card = [
        payment("in dollars"),
        payment("corrected", 40, "EUR", paid=4, version=4),
        payment("corrected", 50, "EUR", paid=4, version=6),
        payment("no cross rate", 10, "CHF"),
    ]
    account = [
        payment("quoted later that day", 10, "EUR", paid=5, version=5),
        payment("before any quote", 10, "EUR", paid=1),
        payment("rounded", 3, "JPY"),
    ]
    load_fact(lake, make_feeds(spark, card, account, quotes=QUOTES), "run-1")
    assert stored(lake, "amount_usd", "exchange_rate_date") == {
        "in dollars": (100, date(2025, 1, 2)),
        "corrected": (55, date(2025, 1, 2)),
        "no cross rate": (None, None),
        "quoted later that day": (12, date(2025, 1, 5)),
        "before any quote": (None, None),
        "rounded": (Decimal("0.0203"), date(2025, 1, 2)),
    }
    assert marks(lake) == [january(6), january(5), INITIAL_WATERMARK]
    assert spark.table(lake.table(FACT).name).count() == 6


@pytest.mark.parametrize("bystanders", [1, 200])
def test_incremental_load_upserts_only_changed_payments(spark, lake, bystanders):
    card = [
        payment(name, version=6)
        for name in ("changed", "detailed", "overtaken", "spoilt")
    ]
    card += [
        payment("moved", paid=1),
        *(payment(f"B{n}", paid=20) for n in range(bystanders)),
    ]
    details = [detail("changed")]
    load_fact(lake, make_feeds(spark, card, details=details), "run-1")
    surrogate_keys = stored(lake, "fact_money_in_sk")
    files = list_data_files(lake.table(FACT).path)

    card += [
        payment("changed", 120, version=7, category=None),
        payment("moved", paid=2, version=7),
        payment("spoilt", 1, version=7, customer=None),
        payment("at the mark", version=6),
        payment("tied", 1, version=7),
    ]
    account = [payment("overtaken", 70, version=5), payment("tied", 2, version=7)]
    details += [detail("detailed", "WIRE", version=7), detail("orphan", version=7)]
    load_fact(
        lake,
        make_feeds(spark, card, account, details),
        "run-2",
        LoadOptions(log_changes=True),
    )

    fact_rows = stored(
        lake, "amount", "company_category", "transaction_method", "update_date"
    )
    assert {
        txn_id: row for txn_id, row in fact_rows.items() if not txn_id.startswith("B")
    } == {
        "changed": (120, None, "TAP", january(7)),
        "detailed": (100, "FOOD", "WIRE", january(6)),
        "overtaken": (70, "FOOD", None, january(5)),
        "spoilt": (100, "FOOD", None, january(6)),
        "moved": (100, "FOOD", None, january(7)),
        "tied": (2, "FOOD", None, january(7)),
    }
    assert stored(lake, "fact_money_in_sk") == surrogate_keys | {
        "tied": (len(surrogate_keys) + 1,)
    }
    assert lake.table(FACT).read().count() == len(surrogate_keys) + 1
    assert files & list_data_files(lake.table(FACT).path) == {
        f for f in files if "day=20" in f
    }
    assert rows(
        lake.table(FACT_REJECTS).read(), "transaction_id", "reason", "etl_batch_id"
    ) == [
        ("orphan", "orphan_detail", "run-2"),
        ("spoilt", "missing_value", "run-2"),
    ]
    rejected_row = (
        lake.table(FACT_REJECTS).read().where("transaction_id = 'spoilt'").first()
    )
    assert (
        '"transaction_date":"2025-01-02T09:00:00.000000"'
        in rejected_row.original_record
    )
    assert lake.table(FACT_CHANGES).read().where("etl_batch_id = 'run-2'").count() == 7


def test_insert_only_load_appends_to_partition_and_retry_adds_no_duplicates(
    spark, lake
):
    card = [payment("old")]
    load_fact(lake, make_feeds(spark, card), "run-1")
    files = list_data_files(lake.table(FACT).path)

    card.append(payment("new", version=3))
    with patch.object(Watermarks, "advance", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_fact(lake, make_feeds(spark, card), "run-2")
    assert files < list_data_files(lake.table(FACT).path)
    load_fact(lake, make_feeds(spark, card), "retry")
    assert rows(
        lake.table(FACT).read(), "fact_money_in_sk", "transaction_id", "etl_batch_id"
    ) == [
        (1, "old", "run-1"),
        (2, "new", "retry"),
    ]


def test_empty_load_updates_only_run_timestamp_and_lookback_loads_late_rows(
    spark, lake
):
    card = [payment("on time", version=9)]
    load_fact(lake, make_feeds(spark, card), "run-1")
    files = list_data_files(lake.table(FACT).path)
    watermarks = rows(lake.table(WATERMARKS).read())

    late_feeds = make_feeds(
        spark, [*card, payment("late", version=7), payment("too late", version=6)]
    )
    load_fact(lake, late_feeds, "run-2")
    assert list_data_files(lake.table(FACT).path) == files
    for before, after in zip(
        watermarks, rows(lake.table(WATERMARKS).read()), strict=True
    ):
        assert before[:2] == after[:2] and before[2] < after[2]

    load_fact(lake, late_feeds, "run-3", LoadOptions(lookback=timedelta(days=3)))
    assert stored(lake, "fact_money_in_sk") == {"on time": (1,), "late": (2,)}
    assert marks(lake)[0] == january(9)


@pytest.mark.parametrize(
    "stop_at", [(Table, "_overwrite_units"), (Watermarks, "advance")]
)
def test_failed_load_is_safe_to_retry(spark, lake, stop_at):
    card = [payment("moved", paid=1), payment("kept", paid=2)]
    load_fact(lake, make_feeds(spark, card), "run-1")
    refresh_revenue_summary(lake, "run-1")
    surrogate_keys = stored(lake, "fact_money_in_sk")

    card += [payment(txn_id, paid=2, version=3) for txn_id in ("moved", "new", None)]
    with patch.object(*stop_at, side_effect=OSError("stopped")), pytest.raises(OSError):
        load_fact(lake, make_feeds(spark, card), "run-2")
    assert marks(lake)[0] == january(2)

    load_fact(lake, make_feeds(spark, card), "retry")
    refresh_revenue_summary(lake, "retry")
    assert stored(lake, "fact_money_in_sk") == surrogate_keys | {"new": (3,)}
    assert rows(lake.table(FACT_REJECTS).read(), "reason", "etl_batch_id") == [
        ("null_id", "retry")
    ]
    assert rows(lake.table(REVENUE_SUMMARY).read()) == [
        (20250102, "FOOD", 3, 0, 300, "retry")
    ]
    assert not list(Path(lake.root).rglob("*.pending"))


def test_incremental_loads_of_in_order_data_match_full_load(spark, lake):
    choice = random.Random(1).choice
    ids = [f"T{number}" for number in range(300)]
    days = range(1, 31)

    def generate_payments():
        currencies = ["USD", "EUR", "CHF"]
        return [
            payment(
                choice(ids),
                choice(days),
                choice(currencies),
                choice(days[:8]),
                version=choice(days),
            )
            for _ in range(250)
        ]

    details = [
        detail(choice(ids), fee=choice(days), version=choice(days)) for _ in range(200)
    ]
    feeds = make_feeds(spark, generate_payments(), generate_payments(), details, QUOTES)
    for cutoff in (january(12), january(30), None):
        load_fact(lake, feeds.as_seen_at(cutoff), "run")
    assert rows(lake.table(FACT).read(), *FACT_VALUE_COLUMNS) == rows(
        current_payments(feeds)
    )


def test_repricing_is_idempotent_and_preserves_keys_and_watermarks(spark, lake):
    card = [
        payment("euros", 10, "EUR"),
        payment("huge", 9 * 10**13, "EUR"),
        payment("dollars"),
    ]
    load_fact(
        lake, make_feeds(spark, card, quotes=[make_quote("EUR", "1", day=1)]), "run-1"
    )
    keys_and_versions = stored(lake, "fact_money_in_sk", "update_date")
    watermarks = marks(lake)
    for batch_id in ("reprice-1", "reprice-2"):
        reprice_fact(
            lake,
            make_feeds(spark, quotes=[make_quote("EUR", "2", day=2)]).quotes,
            batch_id,
        )
    assert stored(lake, "amount_usd", "etl_batch_id") == {
        "euros": (20, "reprice-1"),
        "huge": (9 * 10**13, "run-1"),
        "dollars": (100, "run-1"),
    }
    assert rows(lake.table(REPRICINGS).read(), "old_amount_usd", "new_amount_usd") == [
        (10, 20)
    ]
    assert (stored(lake, "fact_money_in_sk", "update_date"), marks(lake)) == (
        keys_and_versions,
        watermarks,
    )


def test_fact_and_watermark_stay_consistent_when_source_changes_mid_run(
    spark, lake, tmp_path
):
    def write_source(row):
        pq.write_table(
            make_feeds(spark, [row]).card.toArrow(),
            tmp_path / "card",
            compression="none",
        )

    def extract_then_update_source(*args, original_extract=Watermarks.extract):
        extracts = original_extract(*args)
        write_source(payment("T1", 2, version=9))
        return extracts

    write_source(payment("T1", 1, version=3))
    live_feeds = replace(
        make_feeds(spark), card=spark.read.parquet(str(tmp_path / "card"))
    )
    with patch.object(Watermarks, "extract", extract_then_update_source):
        load_fact(lake, live_feeds, "run-1")
    assert (stored(lake, "amount"), marks(lake)[0]) == ({"T1": (1,)}, january(3))
    load_fact(lake, live_feeds, "run-2")
    assert (stored(lake, "amount"), marks(lake)[0]) == ({"T1": (2,)}, january(9))


def test_empty_load_does_not_read_fact_files(spark, lake):
    feeds = make_feeds(spark, [payment("T1")])
    load_fact(lake, feeds, "run-1")
    for file in Path(lake.table(FACT).path).rglob("*.parquet"):
        file.write_text("spoilt on purpose, so that reading it would fail")
    load_fact(lake, feeds, "run-2")


def test_update_rewrites_only_affected_key_block_without_table_repair(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "BLOCK_KEYS", 100)
    fact = lake.table(FACT)
    card = [payment(f"T{n}", paid=n % 2 + 1) for n in range(1000)]
    load_fact(lake, make_feeds(spark, card), "run-1")
    files_before = list_data_files(fact.path)
    assert len(files_before) <= 12

    card += [payment("T7", 5, version=3), payment("new", paid=3, version=3)]
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        load_fact(lake, make_feeds(spark, card), "run-2")
    new_file_metadata = (
        pq.read_metadata(f"{fact.path}/{file}")
        for file in list_data_files(fact.path) - files_before
    )
    assert sum(metadata.num_rows for metadata in new_file_metadata) <= 101
    assert "REPAIR" not in str(sql_spy.call_args_list)
    assert spark.table(fact.name).selectExpr("count(*)", "sum(amount)").first() == (
        1001,
        100_005,
    )


def test_retry_logs_each_change_once_with_old_values_from_first_attempt(spark, lake):
    options = LoadOptions(log_changes=True)
    card = [payment("changed")]
    load_fact(lake, make_feeds(spark, card), "run-1")
    card += [payment("changed", 120, version=3), payment("new", version=3)]
    with patch.object(Watermarks, "advance", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_fact(lake, make_feeds(spark, card), "run-2", options)
    load_fact(
        lake,
        make_feeds(spark, [*card, payment("changed", 130, version=4)]),
        "run-2",
        options,
    )
    changes_df = lake.table(FACT_CHANGES).read()
    assert rows(
        changes_df, "transaction_id", "action", "old_amount_usd", "new_amount_usd"
    ) == [
        ("changed", "update", 100, 130),
        ("new", "insert", None, 100),
    ]


def test_warehouse_setup_creates_only_missing_tables_and_watermarks(spark, lake):
    set_up_warehouse(lake)
    control_table = lake.table(WATERMARKS)
    watermark_df = control_table.read().where(
        f"table_name = '{CONTROL_TABLE_NAMES[0]}'"
    )
    control_table.overwrite(
        watermark_df.selectExpr(
            "table_name", "'2025-01-05' last_update_date", "last_run_ts"
        )
    )
    set_up_warehouse(lake)
    assert (marks(lake), control_table.read().count()) == (
        [january(5), INITIAL_WATERMARK, INITIAL_WATERMARK],
        3,
    )
    gold_tables_df = spark.sql(f"SHOW TABLES IN {lake.catalog_schema('gold')}").where(
        "NOT isTemporary"
    )
    assert rows(gold_tables_df, "tableName") == [("dim_date",), ("fact_money_in",)]


def test_rejects_batch_id_exceeding_max_length(spark, lake):
    with pytest.raises(ValueError, match="100 characters"):
        load_fact(lake, make_feeds(spark), "x" * 101)
