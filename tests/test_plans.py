"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_feeds, january, payment, physical_plan, make_quote, rows
from tillhouse.jobs.fact_load import load_fact
from tillhouse.jobs.progress import Watermarks
from tillhouse.jobs.serving import read_fact_range
from tillhouse.operators.asof import asof_join
from tillhouse.plans.dimensions import star_join
from tillhouse.plans.fact import current_payments
from tillhouse.plans.pricing import price_in_usd, get_direct_quotes
from tillhouse.queries import access, audits, health, reports, uploads
from tillhouse.sources.inputs import PaymentFeeds, read_input


def test_watermark_filter_is_pushed_down_to_scan(spark, lake, odd_folder):
    card_df = read_input(spark, odd_folder, "card_money_in")
    extract = Watermarks(lake, ["card"]).extract({"card": card_df}, "update_date")[
        "card"
    ]
    assert re.search(
        r"PushedFilters: .*GreaterThan\(update_date", physical_plan(extract.rows)
    )


def test_versions_are_partially_deduplicated_before_single_shuffle(spark, odd_folder):
    plan = physical_plan(current_payments(PaymentFeeds.read(spark, odd_folder)))
    partial_limit_pattern = (
        r"Exchange hashpartitioning\((\w+).*\n.*(WindowGroupLimit).*Partial"
    )
    shuffles = re.findall(partial_limit_pattern, plan)
    assert shuffles == [("transaction_id", "WindowGroupLimit")] * 2
    assert plan.count("Exchange hashpartitioning") == 2


def test_rates_are_broadcast_only_within_row_limit(spark):
    quotes = [make_quote("EUR", 1, day=1), make_quote("EUR", 2, day=10)]
    feeds = make_feeds(spark, [payment("T1")], quotes=quotes)

    def get_join_plan(max_rows):
        day = F.to_date("transaction_date")
        rates_df = get_direct_quotes(feeds.quotes)
        return physical_plan(
            asof_join(feeds.card, rates_df, "currency", day, "quoted_at", max_rows)
        )

    assert "BroadcastHashJoin" in get_join_plan(
        10
    ) and "Broadcast" not in get_join_plan(9)


def test_outlier_quote_dates_do_not_shuffle_payments(spark):
    outliers = [
        ("EUR", "USD", Decimal(n), datetime(n, 1, 1), january(1)) for n in (1, 9999)
    ]
    card_payments = [
        payment("T1", currency="EUR", paid=1),
        payment("T2", currency="EUR", paid=20),
    ]
    feeds = make_feeds(
        spark, card_payments, quotes=[make_quote("EUR", 2, day=10), *outliers]
    )
    priced_df = price_in_usd(feeds.card, feeds.quotes, F.to_date("transaction_date"))
    assert not re.search(
        "Exchange hashpartitioning|SortMergeJoin", physical_plan(priced_df)
    )
    assert rows(priced_df, "transaction_id", "amount_usd") == [("T1", 100), ("T2", 200)]


def test_star_join_splits_skewed_guest_customer_partition(spark):
    # Lower the thresholds so that Spark treats a few megabytes as a large table.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    unskewed_keys = ("transaction_date_sk", "company_id", "currency")
    fact_df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS customer_id",
        *(f"id AS {name}" for name in unskewed_keys),
    )
    dimension_keys = ("date_sk", "customer_id", "company_id", "currency")
    joined_df = star_join(
        fact_df, *(session.range(100).toDF(name) for name in dimension_keys)
    )
    assert len(joined_df.collect()) == 60_000
    assert "SortMergeJoin(skew=true) [customer_id" in physical_plan(joined_df)


def test_read_fact_range_prunes_partitions(spark, lake, tmp_path):
    load_fact(
        lake,
        make_feeds(spark, [payment(f"T{day}", paid=day) for day in (1, 2, 3)]),
        "run-1",
    )
    for out_of_range_file in tmp_path.rglob("day=0[13]/*.parquet"):
        out_of_range_file.write_text("spoilt on purpose, so that reading it would fail")
    target_date = january(2).date()
    assert rows(
        read_fact_range(lake, target_date, target_date, ["CARD"]), "transaction_id"
    ) == [("T2",)]
    assert read_fact_range(
        lake, date(2024, 1, 1), date(2024, 12, 31), ["CARD"]
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        access.scientist_tokenized_view,
        access.tenant_revenue_by_principal,
        audits.orphan_details_aging,
        audits.watermark_missed_rows,
        health.operations_dashboard,
        reports.calendar_revenue_trend,
        reports.leading_customers_by_company,
        reports.star_revenue_rollup,
        uploads.bronze_schema_check,
    ],
)
def test_reports_avoid_cartesian_joins_and_python_workers(spark, odd_folder, query):
    plan = physical_plan(query(spark, odd_folder))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|ExistingRDD", plan)
