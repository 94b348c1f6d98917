"""Tests that consumer output is unaffected by micro-batch boundaries, redelivery or restarts.

All events are synthetic.
"""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    list_data_files,
    make_feeds,
    january,
    make_master_data,
    payment,
    payment_text,
    rows,
    table,
    upload,
)
from tillhouse.jobs.bronze import ingest_new_files
from tillhouse.jobs.models import write_baselines
from tillhouse.jobs.silver import (
    rebuild_from_bronze,
    load_uploads_to_silver,
    read_silver_payments,
)
from tillhouse.jobs.summaries import refresh_live_revenue
from tillhouse.model import LIVE_REVENUE
from tillhouse.plans.fact import current_payments
from tillhouse.sources.landing import LandingFolder
from tillhouse.streaming.enrichment import PAYMENT_ALERTS, alert_on_anomalies
from tillhouse.streaming.events import get_checkpoint_path, read_records
from tillhouse.streaming.ingest import (
    INGEST_CONSUMER,
    dead_letters,
    read_delivered_records,
    ingest_events,
)
from tillhouse.streaming.merge import merge_deliveries, replay_events
from tillhouse.streaming.monitors import (
    STREAM_LAG,
    STREAM_QUALITY,
    watch_lag,
    watch_quality,
)


def record(sequence_number, payload, hour=7, lag_seconds=1):
    arrived_at = january(26, hour) + timedelta(microseconds=sequence_number)
    return (
        sequence_number,
        "s1",
        "K1",
        arrived_at,
        arrived_at + timedelta(seconds=lag_seconds),
        payload,
    )


def publish_records(lake, *records):
    """Append the records to the topic as one file and return a stream with one batch per file."""
    topic_path = lake.folder("topic")
    table(lake.spark, "stream_records", *records).coalesce(1).write.parquet(
        topic_path, mode="append"
    )
    return read_records(lake.spark, topic_path, bytes_per_batch=1)


def publish_and_ingest(lake, *records):
    lookup_codes = make_master_data(lake.spark).lookup_codes
    ingest_events(
        lake, publish_records(lake, *records), lookup_codes, every=None
    ).awaitTermination()


def test_ingest_is_idempotent_when_checkpoint_commit_is_lost(lake):
    valid = record(1, payment_text("T1", app={"build": 7}))
    malformed = record(2, "{")
    publish_and_ingest(lake, valid, valid, malformed)
    for commit in Path(get_checkpoint_path(lake, INGEST_CONSUMER), "commits").iterdir():
        commit.unlink()
    next_record = record(3, payment_text("T2"), hour=8)
    publish_and_ingest(lake, next_record)

    assert [row[:6] for row in rows(read_delivered_records(lake))] == [
        valid,
        valid,
        next_record,
    ]
    assert rows(dead_letters(lake), "payload", "failed_rules") == [("{", "corrupt")]
    files = sorted(list_data_files(lake.folder("bronze", "events", "store=valid")))
    assert files[0].startswith("year=2025/month=01/day=26/hour=07/")
    assert all(file.endswith(".json.gz") for file in files)


def test_single_hour_batch_is_distributed_across_all_cores(spark, lake):
    publish_and_ingest(
        lake, *(record(number, payment_text(f"T{number}")) for number in range(500))
    )
    files = list_data_files(lake.folder("bronze", "events"))
    assert len(files) == spark.sparkContext.defaultParallelism
    assert (
        read_delivered_records(lake).select("transaction_id").distinct().count() == 500
    )


def test_merge_started_before_first_ingest_processes_later_events(lake):
    merge_query = merge_deliveries(lake, every="1 second")
    try:
        merge_query.processAllAvailable()
        publish_and_ingest(lake, record(1, payment_text("T1")), record(2, "{"))
        merge_query.processAllAvailable()
    finally:
        merge_query.stop()
    assert rows(read_silver_payments(lake), "transaction_id") == [("T1",)]


def test_correction_clears_old_date_despite_failure_before_summary_refresh(spark, lake):
    refresh_summary = partial(
        refresh_live_revenue, lake, make_master_data(spark).quotes
    )
    publish_and_ingest(lake, record(1, payment_text("T1", paid=1, version=5)))
    merge_deliveries(lake, None, after_batch=refresh_summary).awaitTermination()

    correction = record(2, payment_text("T1", "7", paid=2, version=6, currency="eur"))
    publish_and_ingest(
        lake, correction, record(3, payment_text("T1", paid=3, version=4))
    )
    with pytest.raises(StreamingQueryException):
        merge_deliveries(
            lake, None, after_batch=Mock(side_effect=OSError)
        ).awaitTermination()
    merge_deliveries(lake, None, after_batch=refresh_summary).awaitTermination()

    assert rows(read_silver_payments(lake), "transaction_date", "amount") == [
        (date(2025, 1, 2), 7)
    ]
    summary_df = lake.table(LIVE_REVENUE).read().drop("refreshed_by")
    assert rows(summary_df) == [(date(2025, 1, 2), "UNKNOWN", 1, 0, 14)]


def test_replay_skips_events_before_start_time(spark, lake):
    stream_df = publish_records(
        lake, *(record(0, payment_text(f"T{hour}"), hour) for hour in (6, 7, 8))
    )
    lookup_codes = make_master_data(spark).lookup_codes
    replay_events(
        lake, stream_df, lookup_codes, january(26, 7), "gap"
    ).awaitTermination()
    assert rows(read_silver_payments(lake), "transaction_id") == [("T7",), ("T8",)]


def test_rebuild_restores_superseded_streamed_and_replayed_versions(
    spark, lake, tmp_path
):
    lookup_codes = make_master_data(spark).lookup_codes
    landing = LandingFolder(spark, str(tmp_path / "in"))
    publish_and_ingest(lake, record(1, payment_text("T1", "1")))
    replay_df = publish_records(lake, record(2, payment_text("T2", "2")))
    merge_deliveries(lake, None).awaitTermination()
    replay_events(lake, replay_df, lookup_codes, january(1), "gap").awaitTermination()
    upload(landing, "a.json", payment_text("T1", "3", version=3, currency="EUR"))
    ingest_new_files(lake, landing, "run-1")
    load_uploads_to_silver(lake, lookup_codes, "run-1")
    assert rows(read_silver_payments(lake), "amount", "origin") == [
        (2, "stream"),
        (3, "batch"),
    ]

    rebuild_from_bronze(lake, lookup_codes.where("code = 'USD'"), "run-2")
    assert rows(read_silver_payments(lake), "amount", "origin") == [
        (1, "stream"),
        (2, "stream"),
    ]


def test_monitors_and_alerts_handle_late_and_duplicate_records(spark, lake):
    master_data = make_master_data(spark)
    outlier = record(1, payment_text("T1", "9000"))
    baseline_payments = [payment(f"T{n}", 100 + n) for n in range(10)]
    write_baselines(lake, current_payments(make_feeds(spark, baseline_payments)))
    publish_records(lake, outlier, record(2, payment_text("T2"), hour=9))
    stream_df = publish_records(lake, outlier, record(3, "{", lag_seconds=301))
    for consumer in [
        watch_lag(lake, stream_df),
        watch_quality(lake, stream_df, master_data.lookup_codes),
        alert_on_anomalies(lake, stream_df, master_data),
    ]:
        consumer.awaitTermination()
        assert len(consumer.recentProgress) >= 2

    assert rows(lake.table(STREAM_LAG).read()) == [
        ("s1", january(26, 7), 2, 0, 301_000, True),
        ("s1", january(26, 9), 1, 0, 1000, False),
    ]
    assert rows(lake.table(STREAM_QUALITY).read()) == [
        (january(26, 7), 3, 1, 1, 2 / 3, True),
        (january(26, 9), 1, 0, 0, 1.0, False),
    ]
    assert rows(lake.table(PAYMENT_ALERTS).read(), "sequence_number") == [(1,)]
