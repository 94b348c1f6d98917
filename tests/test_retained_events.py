"""Tests for reading streamed events back from Bronze during a rebuild."""

from tests.support import (
    january,
    make_master_data,
    payment_text,
    physical_plan,
    rows,
    table,
)
from tillhouse.streaming.events import parse_events, read_records
from tillhouse.streaming.ingest import ingest_events, read_retained_events


def test_valid_events_are_read_without_reparsing_json(spark, lake):
    # All payloads are synthetic, and the last one is deliberately truncated.
    payloads = [
        payment_text(
            " padded ", 14.6, memo={"nested": [1, "é"]}, channel="", currency="eur"
        ),
        payment_text("plain", company_category=None),
        payment_text("negative", "-1"),
        payment_text("cut off")[:40],
    ]
    records = [
        (n, "S1", "C1", january(2), january(2), payload)
        for n, payload in enumerate(payloads)
    ]
    records_df = table(spark, "stream_records", *records)
    topic_path = lake.folder("topic")
    records_df.write.parquet(topic_path)
    lookup_codes = make_master_data(spark).lookup_codes
    ingest_events(
        lake, read_records(spark, topic_path), lookup_codes, every=None
    ).awaitTermination()

    events_df = read_retained_events(lake)
    expected_df = parse_events(
        records_df.selectExpr("*", "sequence_number < 2 AS was_valid")
    )
    assert (events_df.columns, rows(events_df)) == (
        expected_df.columns,
        rows(expected_df),
    )
    assert "from_json" not in physical_plan(events_df.where("was_valid"))
