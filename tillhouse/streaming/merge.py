"""Merge streamed payments into the same Silver tables as the daily uploads."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.jobs.silver import STREAM, merge_valid_rows
from tillhouse.model import REPLAYED_EVENTS
from tillhouse.plans.silver import Checks, clean
from tillhouse.plans.silver_sources import CARD_PAYMENTS, EVENT_CHECKS, PAYMENT_TABLES
from tillhouse.sources.inputs import filter_by_arrival_time
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake
from tillhouse.streaming.events import start_foreach_batch, get_valid_events
from tillhouse.streaming.ingest import dead_letters, read_delivery_stream

MERGE_INTERVAL = "1 hour"

_PAYMENT_FIELDS = [column.name for column in CARD_PAYMENTS.fields]

AfterBatchCallback = Callable[[str], None] | None


def merge_deliveries(
    lake: Lake,
    every: str | None = MERGE_INTERVAL,
    bytes_per_batch: int | None = None,
    after_batch: AfterBatchCallback = None,
    checks: Checks = EVENT_CHECKS,
) -> StreamingQuery:
    """Merge newly delivered Bronze files into Silver, keeping each payment's latest version.

    ``after_batch`` is called with each batch ID after the merge and before the checkpoint is
    committed. Use it to refresh data derived from Silver.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _merge_batch(lake, batch_df, batch_id)
        if after_batch:
            after_batch(batch_id)

    events = clean(read_delivery_stream(lake, bytes_per_batch), checks)
    return start_foreach_batch(
        events.select(_PAYMENT_FIELDS), process_batch, lake, "silver_merge", every
    )


def replay_events(
    lake: Lake,
    records: DataFrame,
    lookup_codes: DataFrame,
    since: datetime,
    replay_id: str,
    checks: Checks = EVENT_CHECKS,
) -> StreamingQuery:
    """Replay the retained stream into Silver, starting from arrival time ``since``.

    Records already in Silver have no effect. Each ``replay_id`` has its own checkpoint, so an
    interrupted replay can resume and the live merge is unaffected.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with Staging(lake.spark) as staging:
            valid_df = staging.freeze(batch_df)
            lake.table(REPLAYED_EVENTS).recover().append(valid_df)
            merge_valid_rows(lake, valid_df, PAYMENT_TABLES, STREAM, batch_id)

    events = get_valid_events(
        filter_by_arrival_time(records, since, None), lookup_codes, checks
    )
    events = events.select(*_PAYMENT_FIELDS, *REPLAYED_EVENTS.columns)
    return start_foreach_batch(
        events, process_batch, lake, f"replay_{replay_id}", every=None
    )


def redrive_dead_letters(
    lake: Lake, lookup_codes: DataFrame, batch_id: str, checks: Checks = EVENT_CHECKS
) -> None:
    """Revalidate the dead letters after a rule or lookup code list has been corrected.

    Records that now pass are merged into Silver. All dead letters are retained as an audit trail,
    so the redrive can be rerun after each further correction.
    """
    valid_df = get_valid_events(
        dead_letters(lake).drop("failed_rules"), lookup_codes, checks
    )
    _merge_batch(lake, valid_df, batch_id)


def _merge_batch(lake: Lake, events: DataFrame, batch_id: str) -> None:
    with Staging(lake.spark) as staging:
        valid_df = staging.freeze(events.select(_PAYMENT_FIELDS))
        merge_valid_rows(lake, valid_df, PAYMENT_TABLES, STREAM, batch_id)
