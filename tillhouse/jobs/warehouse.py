"""Idempotent warehouse setup, safe to rerun on a warehouse that is in use."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.model import (
    INITIAL_WATERMARK,
    CONTROL_TABLE_NAMES,
    DIM_DATE,
    FACT,
    WATERMARKS,
)
from tillhouse.session import create_small_dataframe
from tillhouse.sources.tables import Lake


def set_up_warehouse(lake: Lake) -> None:
    """Create the date dimension, fact and control tables if absent, and seed missing watermarks.

    Existing rows are never updated, duplicated or deleted.
    """
    for spec in (DIM_DATE, FACT, WATERMARKS):
        lake.table(spec).register(units=())
    watermark_table = lake.table(WATERMARKS).recover()
    names_df = (
        watermark_table.read()
        .select("table_name")
        .where(F.col("table_name").isin(*CONTROL_TABLE_NAMES))
    )
    existing_names = {name for (name,) in names_df.collect()}
    seed_rows = [
        (name, INITIAL_WATERMARK, None)
        for name in CONTROL_TABLE_NAMES
        if name not in existing_names
    ]
    if seed_rows:
        watermark_table.append(
            create_small_dataframe(lake.spark, seed_rows, WATERMARKS.schema)
        )
