"""Reconcile row counts from the landing zone through the layers of the data lake."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.merge import union_all
from tillhouse.operators.quality import split_quarantine

_IS_BALANCED = """landed_lines = skipped_lines + bronze_rows
               AND bronze_rows = quarantined_rows + superseded_rows + silver_rows"""


def reconcile_row_counts(
    landed_lines: DataFrame,
    validated_bronze: DataFrame,
    quarantine: DataFrame,
    silver: Mapping[str, DataFrame],
) -> DataFrame:
    """Count the rows in each layer per source in ``silver``, and check that the counts balance.

    Each count is computed independently, so a row dropped or duplicated in any layer shows up as
    an imbalance.
    """
    valid_df, _ = split_quarantine(validated_bronze)
    silver_rows = union_all(
        df.select(F.lit(name).alias("source_system")) for name, df in silver.items()
    )
    measures = {
        "landed_lines": (landed_lines, "1"),
        "skipped_lines": (landed_lines.where("kind <> 'data'"), "1"),
        "bronze_rows": (validated_bronze, "1"),
        "quarantined_rows": (quarantine, "1"),
        "superseded_rows": (
            valid_df.groupBy("source_system", "transaction_id").count(),
            "count - 1",
        ),
        "silver_rows": (silver_rows, "1"),
    }
    weighted_rows = union_all(
        df.selectExpr(
            "source_system", f"'{name}' AS measure", f"bigint({weight}) AS weight"
        )
        for name, (df, weight) in measures.items()
    )
    totals = (
        F.expr(f"sum(if(measure = '{name}', weight, 0)) AS {name}") for name in measures
    )
    return (
        weighted_rows.where(F.col("source_system").isin(*silver))
        .groupBy("source_system")
        .agg(*totals)
        .withColumn("balanced", F.expr(_IS_BALANCED))
    )
