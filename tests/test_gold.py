"""Tests for dimension upserts and serving tables."""

import re
from datetime import datetime

from tests.support import (
    list_data_files,
    make_feeds,
    january,
    payment,
    physical_plan,
    rows,
    detect_shuffles,
    table,
    written_plans,
)
from tillhouse.jobs.dimensions import overwrite_dimension, upsert_customers
from tillhouse.jobs.fact_load import load_fact
from tillhouse.jobs.serving import (
    bucket_count,
    load_serving_tables,
    query_by_customer,
    refresh_serving_tables,
    read_serving_table,
    serving_table_name,
)
from tillhouse.model import DIM_CUSTOMER, DIM_CUSTOMER_KEYED, FACT
from tillhouse.plans.dimensions import build_customer_dimension
from tillhouse.plans.revenue import customer_totals


def profiles(spark, *versions):
    data = [
        (customer_id, *[None] * 4, segment, None, ts, january(9))
        for customer_id, segment, ts in versions
    ]
    return table(spark, "customer_profiles", *data)


def paid_in(month, transaction_id, version=2):
    row = payment(transaction_id, version=version)
    return *row[:2], datetime(2024, month, 15), *row[3:]


def test_customer_upsert_updates_only_when_version_is_strictly_newer(spark, lake):
    initial = [
        ("undated", "old", None),
        ("tied", "old", january(5)),
        ("ahead", "old", january(5)),
    ]
    upsert_customers(lake, profiles(spark, *initial), "run-1")
    dimension = lake.table(DIM_CUSTOMER_KEYED)
    surrogate_keys = dict(rows(dimension.read(), "customer_id", "customer_sk"))

    updates = [
        ("undated", "new", january(1)),
        ("tied", "new", january(5)),
        ("ahead", "new", None),
    ]
    for batch_id in ("run-2", "again"):
        upsert_customers(
            lake, profiles(spark, *updates, ("fresh", "new", None)), batch_id
        )
    assert rows(
        dimension.read(), "customer_id", "segment", "inserted_by", "written_by"
    ) == [
        ("ahead", "old", "run-1", "run-1"),
        ("fresh", "new", "run-2", "run-2"),
        ("tied", "old", "run-1", "run-1"),
        ("undated", "new", "run-1", "run-2"),
    ]
    assert dict(
        rows(dimension.read(), "customer_id", "customer_sk")
    ) == surrogate_keys | {"fresh": 4}


def test_serving_refresh_rewrites_only_changed_month_partitions(spark, lake):
    card = [paid_in(10, "kept"), paid_in(11, "moved")]
    load_fact(lake, make_feeds(spark, card), "run-1")
    refresh_serving_tables(lake, "run-1", [FACT])
    serving_path = lake.folder("serving", FACT.name)
    files = list_data_files(serving_path)

    load_fact(
        lake, make_feeds(spark, [*card, paid_in(12, "moved", version=3)]), "run-2"
    )
    refresh_serving_tables(lake, "run-2", [FACT])
    assert rows(read_serving_table(lake, FACT)) == rows(lake.table(FACT).read())
    assert [
        file.partition("/")[0] for file in files & list_data_files(serving_path)
    ] == ["month_key=202410"]


def test_large_fact_with_few_buckets_is_written_without_shuffle(
    spark, lake, monkeypatch
):
    monkeypatch.setattr("tillhouse.jobs.serving.MIN_UNSHUFFLED_BYTES", 0)
    card = [payment(f"T{n}", paid=1 + n % 2, customer=f"C{n % 25}") for n in range(100)]
    for batch_id, payments in {
        "run-1": card,
        "run-2": [*card, payment("T1", 5, version=3)],
    }.items():
        load_fact(lake, make_feeds(spark, payments), batch_id)
        with written_plans("customer_id") as plans:
            refresh_serving_tables(lake, batch_id, [FACT])
        assert detect_shuffles(plans) == [False]
    fact_df = lake.table(FACT).read()
    serving_df = read_serving_table(lake, FACT)
    assert rows(serving_df) == rows(fact_df)
    customer_counts_df = serving_df.groupBy("customer_id").count()
    assert "Exchange" not in physical_plan(customer_counts_df)
    assert rows(customer_counts_df) == rows(fact_df.groupBy("customer_id").count())


def query_customer_totals(lake, customers):
    """Load one payment per entry in ``customers`` and return the totals query's physical plan."""
    card = [
        payment(f"T{hash(str(n))}", customer=name) for n, name in enumerate(customers)
    ]
    load_fact(lake, make_feeds(lake.spark, card), "run-1")
    customers_df = profiles(
        lake.spark, *((name, "RETAIL", None) for name in set(customers))
    )
    overwrite_dimension(lake, DIM_CUSTOMER, build_customer_dimension(customers_df))
    load_serving_tables(lake, [FACT, DIM_CUSTOMER])
    customers_df = read_serving_table(lake, DIM_CUSTOMER).hint("merge")
    totals_df = query_by_customer(
        lake, lambda payments_df: customer_totals(payments_df, customers_df)
    )
    assert sum(row.payments for row in totals_df.collect()) == len(customers)
    return physical_plan(totals_df)


def test_query_by_customer_avoids_shuffle(lake):
    assert "Exchange" not in query_customer_totals(
        lake, [f"C{n % 500}" for n in range(2000)]
    )


def test_only_skewed_customer_is_shuffled_and_others_use_bucketed_scan(lake):
    plan = query_customer_totals(
        lake, [f"C{n % 500}" for n in range(2000)] + ["guest"] * 4000
    )
    final_plan = plan.partition("== Initial Plan ==")[0]
    assert final_plan.count("Exchange hashpartitioning(customer_id") == 1
    assert re.search(r"fact_money_in\[.*Bucketed: true", final_plan)
    skewed_df = lake.spark.table(serving_table_name(lake, FACT)).where("hot = 1")
    assert rows(skewed_df.groupBy("customer_id").count()) == [("guest", 4000)]


def test_bucket_count_grows_in_powers_of_two_with_fact_size():
    assert [bucket_count(gigabytes << 30) for gigabytes in (0, 9, 1000)] == [
        8,
        16,
        1024,
    ]
