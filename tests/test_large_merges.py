"""Tests that merges into large tables copy unchanged rows without shuffling them."""

from datetime import date
from unittest.mock import patch

import pytest

from tests.support import (
    detail,
    make_feeds,
    payment,
    physical_plan,
    make_quote,
    rows,
    detect_shuffles,
    written_plans,
)
from tillhouse.jobs import fact_load
from tillhouse.jobs.fact_load import LoadOptions, load_fact, reprice_fact
from tillhouse.jobs.progress import Watermarks
from tillhouse.jobs.summaries import refresh_revenue_summary
from tillhouse.model import FACT, FACT_CHANGES, REVENUE_SUMMARY
from tillhouse.operators import merge
from tillhouse.operators.bitmaps import bitmap_anti_join
from tillhouse.operators.layout import sortable_splits
from tillhouse.session import create_small_dataframe
from tillhouse.sources import tables
from tillhouse.sources.tables import Field, Table, TableSpec

pytestmark = pytest.mark.usefixtures("as_if_large")

FIELDS = Field("id"), Field("written", "date"), Field("version", "int")
NOTES = TableSpec("silver", "notes", FIELDS, key=("id",), by_day="written")
EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)

INITIAL_PAYMENTS = [
    payment("kept"),
    payment("moved"),
    payment("new fee"),
    payment("alone", paid=1),
]
INCREMENTAL_PAYMENTS = [
    payment("moved", 7, paid=3, version=3),
    payment("alone", 8, paid=1, version=3),
    payment("fresh", 9, paid=4, version=4),
]
DETAILS = [
    detail("moved"),
    detail("new fee", fee=5, version=3),
    detail("orphan", version=3),
]
EXPECTED_FACT_ROWS = [
    ("alone", 20250101, 8, None),
    ("fresh", 20250104, 9, None),
    ("kept", 20250102, 100, None),
    ("moved", 20250103, 7, 1),
    ("new fee", 20250102, 100, 5),
]


@pytest.fixture
def rewrites(monkeypatch):
    """Capture fact table rewrite plans, with broadcasts limited to one key or one bitmap."""
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 1)
    monkeypatch.setattr(merge, "KEYS_PER_BITMAP", 1)
    plans, replace_units = [], Table.replace_units

    def capture_plan(table, df, *args, **kwargs):
        if table.spec == FACT:
            plans.append(physical_plan(df))
        replace_units(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace_units", capture_plan)
    return plans


def read_fact_rows(lake):
    columns = "transaction_id", "transaction_date_sk", "amount_usd", "in_fee"
    return rows(lake.table(FACT).read(), *columns)


def test_each_load_attempt_shuffles_only_to_plan_changes(spark, lake):
    load_fact(lake, make_feeds(spark, INITIAL_PAYMENTS, details=DETAILS[:1]), "run-1")
    initial_keys = rows(lake.table(FACT).read(), "transaction_id", "fact_money_in_sk")
    incremental_feeds = make_feeds(
        spark, INITIAL_PAYMENTS + INCREMENTAL_PAYMENTS, details=DETAILS
    )
    with written_plans("fact_money_in_sk") as plans:
        for failure_point in ((Table, "_overwrite_units"), (Watermarks, "advance")):
            with patch.object(*failure_point, side_effect=OSError), pytest.raises(
                OSError
            ):
                load_fact(lake, incremental_feeds, "run-2")
        load_fact(lake, incremental_feeds, "run-2-retry")
    assert sum(detect_shuffles(plans)) == 3
    assert read_fact_rows(lake) == EXPECTED_FACT_ROWS
    assert set(initial_keys) < set(
        rows(lake.table(FACT).read(), "transaction_id", "fact_money_in_sk")
    )


@pytest.mark.parametrize("room", [0, 1, 2])
def test_merges_changes_exceeding_broadcast_limit(spark, lake, monkeypatch, room):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", room)
    monkeypatch.setattr(fact_load, "MAX_BROADCAST_IDS", room)
    load_fact(lake, make_feeds(spark, INITIAL_PAYMENTS, details=DETAILS[:1]), "run-1")
    incremental_feeds = make_feeds(
        spark, INITIAL_PAYMENTS + INCREMENTAL_PAYMENTS, details=DETAILS
    )
    load_fact(lake, incremental_feeds, "run-2", LoadOptions(log_changes=True))
    assert read_fact_rows(lake) == EXPECTED_FACT_ROWS
    assert rows(
        lake.table(FACT_CHANGES).read(), "transaction_id", "action", "old_amount_usd"
    ) == [
        ("alone", "update", 100),
        ("fresh", "insert", None),
        ("moved", "update", 100),
        ("new fee", "details_only", 100),
        ("orphan", "orphan", None),
    ]


def test_upsert_compacts_fragmented_partition(spark, lake, monkeypatch):
    monkeypatch.setattr(merge, "MAX_FILES_PER_UNIT", 3)
    notes = lake.table(NOTES)
    existing_rows = [("a", EVE, 1), ("b", EVE, 1), (None, EVE, 1)]
    for row in [*existing_rows, ("c", NEW_YEAR, 1)]:
        notes.append(create_small_dataframe(spark, [row], NOTES.schema))
    assert notes.file_counts([20241231, 20250101]) == {20241231: 3, 20250101: 1}
    merge.upsert(
        notes,
        create_small_dataframe(
            spark, [("a", EVE, 2), ("d", NEW_YEAR, 2)], NOTES.schema
        ),
    )
    assert notes.file_counts([20241231]) == {20241231: 1}
    assert dict(rows(notes.read(), "id", "version")) == {
        "a": 2,
        "b": 1,
        "c": 1,
        "d": 2,
        None: 1,
    }


def test_sortable_splits_restores_max_partition_bytes(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    with sortable_splits(spark):
        spark.conf.set(conf_key, "1g")
        with sortable_splits(spark):
            assert spark.conf.get(conf_key) == "1g"
        assert spark.conf.get(conf_key) == "1g"
    assert spark.conf.get(conf_key, None) is None


def test_bitmap_anti_join_removes_only_matching_keys(spark):
    removed_keys = [-4097, -1, 0, 63, 64, 4095, 4096, 2**40 + 1, 2**63 - 1]
    retained_keys = [-4096, -2, 1, 31, 62, 65, 127, 4097, 8192, 2**40, 2**63 - 2]
    target_df = create_small_dataframe(
        spark, [(key,) for key in [*removed_keys, *retained_keys, None]], "key bigint"
    )
    keys_df = create_small_dataframe(
        spark, [(key,) for key in [*removed_keys, *removed_keys, None]], "key bigint"
    )
    assert rows(bitmap_anti_join(target_df, keys_df, "key")) == [
        (key,) for key in [*retained_keys, None]
    ]


def test_corrections_exceeding_broadcast_limit_do_not_shuffle_fact(
    spark, lake, rewrites
):
    load_fact(lake, make_feeds(spark, INITIAL_PAYMENTS, details=DETAILS[:1]), "run-1")
    load_fact(
        lake,
        make_feeds(spark, INITIAL_PAYMENTS + INCREMENTAL_PAYMENTS, details=DETAILS),
        "run-2",
    )
    assert read_fact_rows(lake) == EXPECTED_FACT_ROWS

    fact = lake.table(FACT)
    existing_df = fact.read().withColumn(merge.OLD_UNIT, FACT.unit_key)
    deletes_df = existing_df.where("transaction_id IN ('alone', 'new fee')")
    merge.MergePlan(fact, existing_df.limit(0), deletes_df, looked_up=True).apply()
    assert read_fact_rows(lake) == EXPECTED_FACT_ROWS[1:-1]
    assert ["SortMergeJoin" in plan for plan in rewrites] == [False, False]


def test_change_log_is_written_without_shuffle(spark, lake):
    with written_plans("new_date_sk") as plans:
        load_fact(
            lake,
            make_feeds(spark, INITIAL_PAYMENTS),
            "run-1",
            LoadOptions(log_changes=True),
        )
    assert detect_shuffles(plans) == [False]
    assert rows(lake.table(FACT_CHANGES).read(), "action") == [("insert",)] * len(
        INITIAL_PAYMENTS
    )


def test_large_multi_block_load_retries_without_data_loss(spark, lake, rewrites):
    with patch.object(tables, "BLOCK_KEYS", 2), patch.object(
        merge, "KEYS_PER_BITMAP", 0
    ):
        load_fact(
            lake, make_feeds(spark, INITIAL_PAYMENTS, details=DETAILS[:1]), "run-1"
        )
        incremental_feeds = make_feeds(
            spark, INITIAL_PAYMENTS + INCREMENTAL_PAYMENTS, details=DETAILS
        )
        with patch.object(Watermarks, "advance", side_effect=OSError), pytest.raises(
            OSError
        ):
            load_fact(lake, incremental_feeds, "run-2")
        load_fact(lake, incremental_feeds, "retry")
    assert read_fact_rows(lake) == EXPECTED_FACT_ROWS
    assert ["SortMergeJoin" in plan for plan in rewrites] == [False, False]


def test_large_repricing_does_not_shuffle_change_log_or_fact(spark, lake, rewrites):
    card_payments = [
        payment("dollars"),
        payment("one euro", 1, "EUR"),
        payment("ten euros", 10, "EUR"),
    ]
    load_fact(lake, make_feeds(spark, card_payments), "run-1")
    with written_plans("new_rate") as plans:
        reprice_fact(
            lake,
            make_feeds(spark, quotes=[make_quote("EUR", "2", day=2)]).quotes,
            "reprice-1",
        )
    assert [row[2] for row in read_fact_rows(lake)] == [100, 2, 20]
    assert (
        detect_shuffles(plans)[1:]
        == ["SortMergeJoin" in plan for plan in rewrites]
        == [False]
    )


def test_revenue_summary_reflects_large_load(spark, lake, rewrites):
    for batch_id, card_payments in {
        "run-1": INITIAL_PAYMENTS,
        "run-2": INITIAL_PAYMENTS + INCREMENTAL_PAYMENTS,
    }.items():
        load_fact(lake, make_feeds(spark, card_payments), batch_id)
        refresh_revenue_summary(lake, batch_id)
    assert ["SortMergeJoin" in plan for plan in rewrites] == [False]
    revenue = rows(
        lake.table(REVENUE_SUMMARY).read(), "transaction_date_sk", "revenue_usd"
    )
    assert revenue == [(20250101, 8), (20250102, 200), (20250103, 7), (20250104, 9)]


def test_large_load_with_changed_details_only_does_not_shuffle_fact(
    spark, lake, rewrites
):
    options = LoadOptions(changed_details_only=True)
    load_fact(
        lake, make_feeds(spark, INITIAL_PAYMENTS, details=DETAILS[:1]), "run-1", options
    )
    load_fact(
        lake,
        make_feeds(spark, INITIAL_PAYMENTS + INCREMENTAL_PAYMENTS, details=DETAILS),
        "run-2",
        options,
    )
    assert read_fact_rows(lake) == [
        *EXPECTED_FACT_ROWS[:3],
        ("moved", 20250103, 7, None),
        EXPECTED_FACT_ROWS[4],
    ]
    assert ["SortMergeJoin" in plan for plan in rewrites] == [False]
