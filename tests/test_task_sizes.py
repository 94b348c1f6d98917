"""Tests that sort-heavy jobs scale the task count, not the task size, as their input grows."""

import re
from datetime import timedelta

import pytest

from tests.support import detail, make_feeds, payment, rows, written_plans
from tillhouse.jobs.fact_load import LoadOptions, load_fact
from tillhouse.jobs.reconciliation import reconcile_fact
from tillhouse.model import FACT

INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(autouse=True)
def eleven_partitions_needed(as_if_large, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.layout._STORED_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr("tillhouse.operators.layout._MAX_PARTITIONS", 11)


def get_id_partition_counts(plans):
    return set(
        re.findall(r"hashpartitioning\(transaction_id#\d+, (\d+)\)", "".join(plans))
    )


def test_reconciliation_scales_shuffle_partitions_with_input_size(spark, lake):
    load_fact(
        lake,
        make_feeds(spark, [payment("same"), payment("changed"), payment("gone")]),
        "run-1",
    )
    feeds = make_feeds(
        spark, [payment("same"), payment("changed", 7), payment("late", 8)]
    )
    with written_plans("differing_columns") as plans:
        drift_df = reconcile_fact(lake, feeds)
    assert (
        get_id_partition_counts(plans) == {"11"}
        and spark.conf.get(INITIAL_PARTITIONS_CONF, None) is None
    )
    assert rows(drift_df) == [
        ("changed", "different", "amount,amount_usd", 100, 7),
        ("gone", "extra", None, 100, None),
        ("late", "missing", None, None, 8),
    ]


def test_load_scales_shuffle_partitions_with_input_size(spark, lake):
    card_payments = [payment("old", version=1), payment("on time", version=9)]
    load_fact(lake, make_feeds(spark, card_payments), "run-1")
    late_feeds = make_feeds(
        spark,
        [*card_payments, payment("late", version=7)],
        details=[detail("old", version=9)],
    )
    with written_plans("transaction_id") as plans:
        load_fact(lake, late_feeds, "run-2", LoadOptions(lookback=timedelta(days=3)))
    assert (
        get_id_partition_counts(plans) == {"11"}
        and spark.conf.get(INITIAL_PARTITIONS_CONF, None) is None
    )
    assert rows(
        lake.table(FACT).read(), "transaction_id", "in_fee", "etl_batch_id"
    ) == [
        ("late", None, "run-2"),
        ("old", 1, "run-2"),
        ("on time", None, "run-2"),
    ]
