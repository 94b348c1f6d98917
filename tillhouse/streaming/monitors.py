"""Streaming monitors for consumer lag and data quality."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import to_date_key, period_start, timestamp_ntz_literal
from tillhouse.model import STREAM_DELIVERIES, STREAM_LAG, STREAM_QUALITY
from tillhouse.operators.merge import upsert
from tillhouse.operators.quality import has_failed_rule, quality_scores
from tillhouse.plans.monitoring import LAG_PERIOD_MINUTES, compute_consumer_lag
from tillhouse.plans.silver import Checks
from tillhouse.plans.silver_sources import EVENT_CHECKS
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake
from tillhouse.streaming.events import (
    rebalance_records,
    validate_events,
    start_foreach_batch,
)


def watch_lag(
    lake: Lake, records: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains consumer lag per shard and five-minute period.

    A record can be redelivered at any time, so tracking every record would require unbounded
    streaming state. Instead, delivery metadata is appended to a table, from which lag is
    recomputed for the periods affected by each micro-batch.
    """
    deliveries = lake.table(STREAM_DELIVERIES)
    arrived_at = F.col("arrived_at")
    period = period_start(arrived_at, LAG_PERIOD_MINUTES)

    def update_lag(batch_df: DataFrame, _: str) -> None:
        with Staging(lake.spark) as staging:
            batch_df = staging.freeze(batch_df)
            period_starts = sorted(
                start for (start,) in batch_df.select(period).distinct().collect()
            )
            if period_starts:
                deliveries.recover().append(batch_df)
                deliveries_df = deliveries.read(
                    {to_date_key(start) for start in period_starts}
                )
                in_range_df = deliveries_df.where(
                    reduce(or_, _build_time_range_filters(arrived_at, period_starts))
                )
                lag_df = compute_consumer_lag(
                    in_range_df.where(period.isin(batch_df.select(period)))
                )
                upsert(lake.table(STREAM_LAG), staging.freeze(lag_df))

    return start_foreach_batch(
        records.select(STREAM_DELIVERIES.columns),
        update_lag,
        lake,
        "lag_monitor",
        trigger_interval,
    )


def watch_quality(
    lake: Lake,
    records: DataFrame,
    lookup_codes: DataFrame,
    trigger_interval: str | None = None,
    checks: Checks = EVENT_CHECKS,
) -> StreamingQuery:
    """Start a query that maintains the hourly valid record rate. State is three counts per hour."""
    arrival_hour = period_start(F.col("arrived_at"), 60).alias("arrival_hour")
    corrupt_count = F.count_if(has_failed_rule("corrupt")).alias("rows_corrupt")
    scores_df = quality_scores(
        validate_events(rebalance_records(records), lookup_codes, checks),
        [arrival_hour],
        corrupt_count,
    )

    def upsert_scores(batch_df: DataFrame, _: str) -> None:
        with Staging(lake.spark) as staging:
            upsert(lake.table(STREAM_QUALITY), staging.freeze(batch_df))

    return start_foreach_batch(
        scores_df, upsert_scores, lake, "quality_monitor", trigger_interval
    )


def _build_time_range_filters(
    timestamp_col: Column, period_starts: Sequence[datetime]
) -> Iterator[Column]:
    """Yield one range predicate per day, spanning that day's periods, to enable file skipping."""
    for _, day_group in groupby(period_starts, datetime.date):
        starts = list(day_group)
        end = starts[-1] + timedelta(minutes=LAG_PERIOD_MINUTES)
        yield (timestamp_col >= timestamp_ntz_literal(starts[0])) & (
            timestamp_col < timestamp_ntz_literal(end)
        )
