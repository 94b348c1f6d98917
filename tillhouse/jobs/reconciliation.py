"""Reconcile the stored fact table against its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.model import FACT
from tillhouse.operators.layout import sortable_tasks
from tillhouse.plans.audits import find_fact_drift
from tillhouse.plans.fact import current_payments
from tillhouse.sources.inputs import PaymentFeeds
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Lake


def reconcile_fact(lake: Lake, feeds: PaymentFeeds) -> DataFrame:
    """Return payments that differ between the stored fact table and a full rebuild from ``feeds``.

    Both sides need a full sort, so the comparison runs eagerly with tasks sized for sorting.
    """
    drift_df = find_fact_drift(lake.table(FACT).read(), current_payments(feeds))
    with sortable_tasks(drift_df):
        return Staging(lake.spark, FACT.codec).freeze(drift_df)
