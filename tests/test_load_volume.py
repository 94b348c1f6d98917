"""Tests that a large load shuffles only the changed rows, not the full history."""

from unittest.mock import patch

import pytest

from tests.support import (
    detail,
    make_feeds,
    payment,
    physical_plan,
    rows,
    detect_shuffles,
    written_plans,
)
from tillhouse.jobs import fact_load
from tillhouse.jobs.fact_load import LoadOptions, load_fact
from tillhouse.model import FACT, FACT_REJECTS
from tillhouse.operators import bitmaps

pytestmark = pytest.mark.usefixtures("as_if_large")

HISTORICAL_IDS = [f"T{number}" for number in range(20)]


def run_incremental_load(spark, lake, options=LoadOptions()):
    """Load the history, then a batch that updates one payment and one fee and inserts a payment.

    Return the transaction IDs on the details side and the fact side of the second load's join.
    """
    card_payments = list(map(payment, HISTORICAL_IDS))
    details = list(map(detail, [*HISTORICAL_IDS, "new"]))
    load_fact(lake, make_feeds(spark, card_payments, details=details), "run-1", options)
    card_payments += [payment("T1", 7, version=3), payment("new", version=3)]
    details += [detail("T2", fee=5, version=3)]
    join_input_ids = []

    def capture_join_inputs(
        changed_df, details_df, existing_df, *args, original=fact_load.plan_changes
    ):
        join_input_ids.extend(
            {id for (id,) in rows(df, "transaction_id")}
            for df in (details_df, existing_df)
        )
        return original(changed_df, details_df, existing_df, *args)

    with patch.object(fact_load, "plan_changes", capture_join_inputs):
        load_fact(
            lake, make_feeds(spark, card_payments, details=details), "run-2", options
        )
    return join_input_ids


def rebuilt(lake):
    fact_df = lake.table(FACT).read()
    assert fact_df.count() == len(HISTORICAL_IDS) + 1
    return rows(
        fact_df.where("etl_batch_id = 'run-2'"), "transaction_id", "amount", "in_fee"
    )


@pytest.mark.parametrize(("room", "strays"), [(1 << 20, 3000), (1 << 14, 15_000)])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(
    spark, staging, monkeypatch, room, strays
):
    monkeypatch.setattr(bitmaps, "MAX_SIEVE_BITS", room)
    df = spark.range(40_000).selectExpr(
        "concat('T', id) AS key", "id % 2 = 0 AS is_wanted"
    )
    filtered_df = bitmaps.BitmapFilter(
        df.where("is_wanted").select("key"), 20_000, staging
    ).sift(df)
    assert detect_shuffles([physical_plan(filtered_df)]) == [False]
    counts = dict(rows(filtered_df.groupBy("is_wanted").count()))
    assert counts[True] == 20_000 and counts[False] < strays


def test_join_excludes_details_of_unchanged_payments(spark, lake):
    detail_ids, _ = run_incremental_load(spark, lake)
    assert detail_ids == {"T1", "T2", "new"}
    assert rebuilt(lake) == [("T1", 7, 1), ("T2", 100, 5), ("new", 100, 1)]


def test_initial_load_shuffles_each_feed_once_and_detects_orphans(spark, lake):
    details = [
        detail("paid", fee=2, version=3),
        detail("paid"),
        detail("orphan"),
        detail(None),
    ]
    with written_plans("action") as plans:
        load_fact(
            lake,
            make_feeds(spark, [payment("paid")], [payment("bare")], details * 2),
            "run-1",
        )
    assert [plan.count("FileScan") for plan in plans] == [3]
    fees = rows(lake.table(FACT).read(), "transaction_id", "in_fee")
    assert fees == [("bare", None), ("paid", 2)]
    rejects = rows(lake.table(FACT_REJECTS).read(), "transaction_id", "reason")
    assert rejects == [
        ("orphan", "orphan_detail"),
        (None, "null_id"),
        (None, "null_id"),
    ]


def test_join_excludes_unchanged_fact_rows(spark, lake):
    _, fact_ids = run_incremental_load(
        spark, lake, LoadOptions(changed_details_only=True)
    )
    assert fact_ids == {"T1", "T2"}
    assert rebuilt(lake) == [("T1", 7, None), ("T2", 100, 5), ("new", 100, None)]
