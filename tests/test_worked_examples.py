"""Tests for dimensions, audits and health metrics against hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import make_feeds, january, payment, make_quote, rows, table
from tillhouse.model import INITIAL_WATERMARK
from tillhouse.operators.quality import find_dangling_references
from tillhouse.plans import dimensions, monitoring
from tillhouse.plans.access import filter_visible_payments
from tillhouse.plans.audits import compute_lookback_coverage
from tillhouse.plans.fact import current_payments
from tillhouse.plans.revenue import find_restatements
from tillhouse.session import create_small_dataframe

LOOKUP_CODES = [
    ("HOLIDAY", "2025-01-01", None, None),
    ("CURRENCY", "EUR", "Euro", "EMEA"),
]


def test_date_dimension_across_year_boundary(spark):
    codes_df = table(spark, "lookup_codes", *LOOKUP_CODES)
    dates_df = dimensions.build_date_dimension(
        codes_df, date(2024, 12, 29), date(2025, 1, 1)
    )
    assert rows(dates_df.drop("full_date")) == [
        (20241229, 2024, 4, 12, "December", 52, 29, 7, "Sunday", True, False),
        (20241230, 2024, 4, 12, "December", 1, 30, 1, "Monday", False, False),
        (20241231, 2024, 4, 12, "December", 1, 31, 2, "Tuesday", False, False),
        (20250101, 2025, 1, 1, "January", 1, 1, 3, "Wednesday", False, True),
    ]


def test_currency_dimension_combines_payments_quotes_and_lookup_codes(spark):
    payments = [
        payment("T", currency=code) for code in ("USD", "USD", "usd", "EURO", None)
    ]
    feeds = make_feeds(spark, payments, quotes=[make_quote("JPY", 1, day=1)])
    codes_df = table(spark, "lookup_codes", *LOOKUP_CODES)
    assert rows(
        dimensions.build_currency_dimension(feeds.card, feeds.quotes, codes_df)
    ) == [
        ("EUR", "Euro", "EMEA", True, False),
        ("JPY", None, None, False, False),
        ("USD", None, None, False, True),
        ("usd", None, None, False, True),
    ]


def test_star_join_keeps_payments_with_unmatched_dimension_keys(spark):
    key_schema = "transaction_date_sk int, customer_id string, company_id string, currency string"
    payments = [
        ("T1", 20250102, "C1", "K1", "EUR"),
        ("T2", 19700101, "c1", "K2", "XXX"),
    ]
    joined_df = dimensions.star_join(
        create_small_dataframe(spark, payments, f"id string, {key_schema}"),
        create_small_dataframe(
            spark, [(20250102, "Thursday")], "date_sk int, day_name string"
        ),
        create_small_dataframe(
            spark, [("C1", "APAC"), ("C2", "AMER")], "customer_id string, region string"
        ),
        create_small_dataframe(
            spark, [("K1", "LATAM")], "company_id string, region string"
        ),
        create_small_dataframe(
            spark, [("EUR", "Euro")], "currency string, currency_name string"
        ),
    )
    assert rows(
        joined_df,
        "id",
        "day_name",
        "customer_region",
        "company_region",
        "currency_name",
    ) == [
        ("T1", "Thursday", "APAC", "LATAM", "Euro"),
        ("T2", None, None, None, None),
    ]


def test_dangling_references_exclude_nulls_and_exact_matches(spark):
    customer_ids = ["C1", "c1", "c1", "K1", None]
    card_df = table(
        spark,
        "card_money_in",
        *(payment("T", customer=customer_id) for customer_id in customer_ids),
    )
    parents = {
        name: (f"{name}_id", create_small_dataframe(spark, [(parent_id,)], "id string"))
        for name, parent_id in {"customer": "C1", "company": "K1"}.items()
    }
    dangling_df = find_dangling_references(card_df, parents, F.count("*"))
    assert rows(dangling_df) == [("customer", "K1", 1), ("customer", "c1", 2)]


def test_principal_sees_granted_companies_and_regions_without_duplicates(spark):
    fact_df = create_small_dataframe(
        spark, [("K1",), ("K2",), ("K3",), ("K4",)], "company_id string"
    )
    company_rows = [("K1", "AMER"), ("K2", "AMER"), ("K3", None)]
    companies_df = create_small_dataframe(
        spark, company_rows, "company_id string, region string"
    )
    grant_rows = [
        ("a", "K1", "AMER"),
        ("a", "K4", None),
        ("b", None, None),
        (None, "K3", None),
    ]
    grants_df = table(spark, "access_grants", *grant_rows)
    assert rows(filter_visible_payments(fact_df, grants_df, companies_df, "a")) == [
        ("K1",),
        ("K2",),
        ("K4",),
    ]
    assert all(
        filter_visible_payments(fact_df, grants_df, companies_df, principal).isEmpty()
        for principal in "bA"
    )


def test_file_volume_flags_deviation_over_50_percent_from_trailing_7_day_average(spark):
    daily_counts = {**dict.fromkeys(range(1, 8), 2), 8: 3, 10: 3}
    uploads = [
        ("card", date(2025, 1, day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    files_df = create_small_dataframe(
        spark, uploads, "source_system string, arrival_date date"
    )
    actual = rows(
        monitoring.compute_file_volume(files_df),
        "arrival_date",
        "average_7d",
        "is_anomaly",
    )
    expected = [(None, False)] * 7 + [(2, False), (15 / 7, True), (13 / 7, True)]
    assert [row[1:] for row in actual] == expected


def test_job_health_pages_only_on_failure_combined_with_low_quality(spark):
    def make_run(run_id, job_name, status, rows_checked, rows_passed):
        return (
            run_id,
            1,
            job_name,
            1,
            january(2),
            None,
            status,
            rows_checked,
            rows_passed,
            None,
        )

    duplicate_run = make_run(1, "both", "TIMEOUT", 100, 80)
    other_runs = [
        make_run(2, "both", "SUCCEEDED", 900, None),
        make_run(3, "failed", "FAILED", 10, 9),
    ]
    runs_df = table(
        spark,
        "job_runs",
        duplicate_run,
        duplicate_run,
        *other_runs,
        make_run(4, "poor", None, 10, 1),
    )
    columns = "job_name", "attempts", "failures", "quality_score", "page"
    assert rows(monitoring.compute_job_health(runs_df), *columns) == [
        ("both", 2, 1, 0.8, True),
        ("failed", 1, 1, 0.9, False),
        ("poor", 1, 0, 0.1, False),
    ]


def test_lookback_coverage_counts_only_rows_strictly_within_window(spark):
    versions = [january(5), january(4), january(1), INITIAL_WATERMARK, None]
    schema = "table_name string, update_date timestamp_ntz, mark timestamp_ntz"
    missed_df = create_small_dataframe(
        spark, [("card", version, january(5)) for version in versions], schema
    )
    assert rows(compute_lookback_coverage(missed_df, [24, 25])) == [
        ("card", 24, 1, 5, 2, 0.2),
        ("card", 25, 2, 5, 2, 0.4),
    ]


def test_restatements_include_amount_and_date_corrections(spark):
    reported = [payment("same", paid=1), payment("corrected"), payment("moved", paid=3)]
    current = [
        payment("same", paid=1),
        payment("corrected", "99.5"),
        payment("moved", paid=4),
    ]
    result_df = find_restatements(
        *(current_payments(make_feeds(spark, card)) for card in (reported, current))
    )
    assert rows(result_df, "transaction_date_sk", "current_payments", "change_usd") == [
        (20250102, 1, Decimal("-0.5")),
        (20250103, 0, -100),
        (20250104, 1, 100),
    ]


def test_shard_load_reports_peak_bytes_per_second_and_deduplicates_redeliveries(spark):
    def make_record(sequence_number, partition_key, seconds, size):
        return (
            sequence_number,
            "s1",
            partition_key,
            january(2) + timedelta(seconds=seconds),
            None,
            "é" * (size // 2),
        )

    records = [
        make_record(1, "K1", 0.1, 30),
        make_record(2, "K2", 0.9, 20),
        make_record(3, "K2", 1, 30),
    ]
    result_df = monitoring.compute_shard_load(
        table(spark, "stream_records", *records, records[0]), 200
    )
    assert rows(result_df) == [("s1", date(2025, 1, 2), 3, 80, 50, 0.25, "K2", 0.625)]
