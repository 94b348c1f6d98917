"""Tests for approximate aggregations and models, checked against exact brute-force results."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import median

import numpy as np
import pytest

from tests.support import query_duckdb, assert_same_rows, rows
from tillhouse.plans import revenue
from tillhouse.plans.anomalies import fit_amount_model, score_amounts
from tillhouse.plans.segments import assign_segments, fit_segments
from tillhouse.queries import audits, health, reports
from tillhouse.queries.health_sql import TIMED_QUERIES
from tillhouse.queries.loads_sql import CURRENT_PAYMENTS
from tillhouse.session import create_small_dataframe


@pytest.fixture(scope="module", params=["odd_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(folder):
    return query_duckdb(folder, CURRENT_PAYMENTS).to_pylist()


def amounts_by_peer_group(payments):
    groups = defaultdict(list)
    for row in payments:
        if row["amount_usd"] is not None:
            groups[row["company_id"], row["transaction_source"]].append(
                row["amount_usd"]
            )
    return groups


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)
    assert (estimate == 0) == (exact == 0)


def assert_close_rank(estimate, values, quantile, tolerance):
    sorted_values, count = sorted(values), len(values)
    min_rank = max(math.floor((quantile - tolerance) * count), 1)
    max_rank = min(math.ceil((quantile + tolerance) * count), count)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_active_customer_estimates_are_within_five_percent(spark, folder, fact):
    def group_key(row):
        day = datetime.strptime(f"{row['transaction_date_sk']:08}", "%Y%m%d")
        return day, row["company_category"]

    payers = defaultdict(list)
    for row in fact:
        payers[group_key(row)].append(row["customer_id"])
    result = reports.active_customers_approx(spark, folder).collect()
    assert {group_key(row): row.payments for row in result} == {
        g: len(p) for g, p in payers.items()
    }
    for row in result:
        day, category = group_key(row)
        payers_30d = {
            payer
            for lag in range(30)
            for payer in payers[day - timedelta(lag), category]
        }
        assert_close_count(row.customers_day, len(set(payers[day, category])))
        assert_close_count(row.customers_30d, len(payers_30d))


def test_payment_size_quantiles_have_rank_error_within_half_percent(
    spark, folder, fact
):
    groups = amounts_by_peer_group(fact)
    result = reports.payment_size_quantiles_approx(spark, folder).collect()
    assert len(result) == len(groups)
    for row in result:
        amounts = groups[row.company_id, row.transaction_source]
        assert (row.payments, row.min_usd, row.max_usd) == (
            len(amounts),
            min(amounts),
            max(amounts),
        )
        for percentile in (50, 95, 99):
            assert_close_rank(
                row[f"p{percentile}_usd"], amounts, percentile / 100, 0.005
            )


def test_sketches_stay_accurate_for_groups_too_large_for_exact_mode(spark):
    count = 600_000
    payments_df = spark.range(1, count + 1).selectExpr(
        "'K1' AS company_id",
        "'CARD' AS transaction_source",
        "'FOOD' AS company_category",
        "20250101 + int(id % 2) AS transaction_date_sk",
        "string(id) AS customer_id",
        "CAST(id AS decimal(18,4)) AS amount_usd",
    )
    quantiles = revenue.payment_sizes(payments_df).first()
    for percentile in (50, 95, 99):
        assert_close_rank(
            quantiles[f"p{percentile}_usd"],
            range(1, count + 1),
            percentile / 100,
            0.005,
        )
    second_day = (
        revenue.estimate_active_customers(payments_df)
        .where("transaction_date_sk = 20250102")
        .first()
    )
    assert_close_count(second_day.customers_day, count / 2)
    assert_close_count(second_day.customers_30d, count)


def test_column_profiles_match_exact_statistics(spark, folder):
    result = audits.column_profile_approx(spark, folder).collect()
    tables = {
        name: query_duckdb(folder, f"FROM {name}")
        for name in {r.table_name for r in result}
    }
    assert len(result) == 23
    for row in result:
        column = tables[row.table_name][row.column_name]
        values = column.drop_null().to_pylist()
        max_length = max(map(len, values)) if isinstance(values[0], str) else None
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert row.max_length == max_length
        assert_close_count(row.approx_distinct, len(set(values)))


def test_rolling_latency_has_rank_error_within_one_percent(spark, folder):
    durations = defaultdict(list)
    for query in query_duckdb(folder, TIMED_QUERIES).to_pylist():
        durations[query["query_date"], query["query_class"]].append(
            query["duration_ms"]
        )
    result = health.query_latency_rolling_approx(spark, folder).collect()
    assert len(result) == len(durations)
    for row in result:
        days = (row.query_date - timedelta(lag) for lag in range(7))
        durations_7d = [
            duration for day in days for duration in durations[day, row.query_class]
        ]
        assert (row.queries, row.alarm) == (len(durations_7d), row.p95_ms > 30_000)
        assert_close_rank(row.p95_ms, durations_7d, 0.95, 0.01)


def test_anomaly_model_flags_top_two_percent_of_holdout_payments(spark, folder):
    result = reports.transaction_anomaly_model(spark, folder).toArrow()
    holdout_sql = f"""SELECT transaction_id, company_id, transaction_source, amount_usd
                FROM ({CURRENT_PAYMENTS})
                WHERE transaction_date_sk >= 20250110 AND amount_usd IS NOT NULL"""
    assert_same_rows(result, query_duckdb(folder, holdout_sql))
    ranked = sorted(
        result.to_pylist(), key=lambda r: (-r["anomaly_score"], r["transaction_id"])
    )
    num_flagged = math.ceil(len(ranked) / 50)
    assert [row["is_anomaly"] for row in ranked] == [
        i < num_flagged for i in range(len(ranked))
    ]
    assert all(math.isfinite(row["anomaly_score"]) for row in ranked)


def test_anomaly_model_detects_unseen_outliers(spark, sample_folder):
    training_sql = f"FROM ({CURRENT_PAYMENTS}) WHERE transaction_date_sk < 20250110"
    groups = amounts_by_peer_group(
        query_duckdb(sample_folder, training_sql).to_pylist()
    )
    medians = {
        group: median(amounts)
        for group, amounts in groups.items()
        if len(amounts) >= 10
    }
    outlier_flags = [
        row.is_anomaly
        for row in reports.transaction_anomaly_model(spark, sample_folder).collect()
        if 0
        < medians.get((row.company_id, row.transaction_source), 0) * 30
        <= row.amount_usd
    ]
    assert len(outlier_flags) >= 5
    assert sum(outlier_flags) >= 0.8 * len(outlier_flags)


def test_anomaly_model_handles_unknown_companies_and_zero_variance_history(
    spark, staging
):
    schema = "company_id string, transaction_source string, amount_usd decimal(18,4)"
    model = fit_amount_model(
        create_small_dataframe(spark, [("K1", "CARD", Decimal(10))] * 12, schema),
        staging,
    )
    new_rows = [
        ("K1", "CARD", 10),
        ("K2", "CARD", 10),
        ("K3", "CARD", 900),
        ("K4", "ACCOUNT", -5),
    ]
    payments_df = create_small_dataframe(
        spark, [(*group, Decimal(usd)) for *group, usd in new_rows], schema
    )
    scores = dict(
        rows(score_amounts(payments_df, model), "company_id", "anomaly_score")
    )
    assert scores["K1"] == scores["K2"] == 0 < scores["K3"]
    assert math.isfinite(scores["K4"])


def test_refunds_score_between_typical_payments_and_outliers(spark, staging):
    def make_payments(*amounts):
        schema = (
            "company_id string, transaction_source string, amount_usd decimal(18,4)"
        )
        return create_small_dataframe(
            spark, [("K1", "CARD", Decimal(usd)) for usd in amounts], schema
        )

    model = fit_amount_model(make_payments(*range(5, 16)), staging)
    ranked = rows(
        score_amounts(make_payments(300, -9000, 0, 12), model),
        "anomaly_score",
        "amount_usd",
    )
    assert [usd for _, usd in ranked] == [12, 0, -9000, 300]


def test_outlier_in_high_variance_feed_outranks_all_in_low_variance_feed(
    spark, staging
):
    def make_payments(*records):
        schema = (
            "company_id string, transaction_source string, amount_usd decimal(18,4)"
        )
        return create_small_dataframe(
            spark, [(*group, Decimal(usd)) for *group, usd in records], schema
        )

    history = [("K1", "CARD", 100)] * 11 + [
        ("K1", "ACCOUNT", 5**power) for power in range(11)
    ]
    new_rows = [
        ("K1", "CARD", 200),
        ("K2", "CARD", 10**9),
        ("K1", "ACCOUNT", 30 * 5**5),
    ]
    scored_df = score_amounts(
        make_payments(*new_rows), fit_amount_model(make_payments(*history), staging)
    )
    assert [
        row[1:] for row in rows(scored_df, "anomaly_score", *scored_df.columns[:3])
    ] == new_rows


def test_similar_but_distinct_customers_populate_all_five_segments(spark):
    customers_df = spark.range(90).selectExpr(
        "id % 3 + 1 AS payments",
        "100 * (id % 3 + 1) + id / 1e4 AS average_usd",
        "1D AS card_share",
    )
    cluster_ids = rows(
        assign_segments(customers_df, fit_segments(customers_df)), "cluster_id"
    )
    assert len(set(cluster_ids)) == 5


def test_segments_have_low_within_cluster_variance(spark, sample_folder):
    result = reports.customer_segment_clusters(spark, sample_folder).toArrow()
    features_sql = f"""SELECT customer_id, count(*) AS payments,
                           sum(amount_usd)::DOUBLE / count(*) AS average_usd,
                           avg((transaction_source = 'CARD')::INT) AS card_share
                    FROM ({CURRENT_PAYMENTS}) WHERE amount_usd > 0 GROUP BY ALL"""
    assert_same_rows(result, query_duckdb(sample_folder, features_sql))

    log_features = [np.log(result[name]) for name in ("payments", "average_usd")]
    labels = np.array(result["cluster_id"])
    features = np.column_stack([*log_features, result["card_share"]])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()


def test_segments_do_not_depend_on_partitioning(spark):
    customers_df = spark.range(300).selectExpr(
        "id % 7 + 1 AS payments",
        "double(id * id % 101 + 1) AS average_usd",
        "id % 3 / 2 AS card_share",
    )
    assert fit_segments(customers_df.coalesce(1)) == fit_segments(
        customers_df.repartition(5)
    )


def test_customers_with_identical_features_share_one_segment(spark):
    customers_df = spark.range(3).selectExpr(
        "2 AS payments", "0.1D AS average_usd", "1D AS card_share"
    )
    assert (
        rows(assign_segments(customers_df, fit_segments(customers_df)), "cluster_id")
        == [(0,)] * 3
    )
