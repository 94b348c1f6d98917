"""Revenue summary tables, refreshed incrementally for the days that changed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.jobs.progress import ChangedDaysTracker
from tillhouse.jobs.silver import read_silver_payments
from tillhouse.model import FACT, LIVE_REVENUE, REVENUE_SUMMARY
from tillhouse.plans.pricing import price_in_usd
from tillhouse.plans.revenue import daily_revenue
from tillhouse.plans.silver_sources import PAYMENT_TABLES
from tillhouse.session import create_small_dataframe
from tillhouse.sources.tables import Lake, TableSpec


def refresh_revenue_summary(lake: Lake, batch_id: str) -> None:
    """Refresh daily revenue by category from the fact table."""

    def aggregate_days(days: list[int]) -> DataFrame:
        return daily_revenue(lake.table(FACT).read(days))

    _refresh_summary(lake, REVENUE_SUMMARY, [FACT], aggregate_days, batch_id)


def refresh_live_revenue(lake: Lake, quotes: DataFrame, batch_id: str) -> None:
    """Refresh daily revenue by category from Silver, ahead of the next fact load."""

    def aggregate_days(days: list[int]) -> DataFrame:
        priced_df = price_in_usd(
            read_silver_payments(lake, days), quotes, F.col("transaction_date")
        )
        return daily_revenue(priced_df, "transaction_date")

    _refresh_summary(
        lake,
        LIVE_REVENUE,
        [table.spec for table in PAYMENT_TABLES],
        aggregate_days,
        batch_id,
    )


def _refresh_summary(
    lake: Lake,
    summary_spec: TableSpec,
    source_specs: Sequence[TableSpec],
    aggregate_days: Callable[[list[int]], DataFrame],
    batch_id: str,
) -> None:
    """Fully recompute each day that the sources logged as changed since the last refresh.

    This makes the refresh idempotent, and a payment whose date changed counts only on its new date.
    """
    tracker = ChangedDaysTracker(lake, summary_spec.name, source_specs)
    if changed_days := list(tracker.last_writers):
        schema = "changed_day int, refreshed_by string"
        latest_batches_df = create_small_dataframe(
            lake.spark, list(tracker.last_writers.items()), schema
        )
        summary_df = aggregate_days(changed_days).join(
            latest_batches_df, summary_spec.day_key == F.col("changed_day")
        )
        lake.table(summary_spec).recover().replace_units(summary_df, changed_days)
    tracker.mark_as_handled(batch_id)
