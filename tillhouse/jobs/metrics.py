"""Evaluate data quality rules against tables and store the results as metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import RULE_RESULTS
from tillhouse.operators.quality import Rule, rule_results
from tillhouse.plans.audits import union_with_table_name
from tillhouse.sources.tables import Lake


def check_rules(
    lake: Lake, tables: Mapping[str, DataFrame], rules: Sequence[Rule], batch_id: str
) -> DataFrame:
    """Store and return one result per table and rule. Rerunning a batch replaces its results."""
    metrics_table = lake.table(RULE_RESULTS).recover()
    results_df = union_with_table_name(
        {name: rule_results(df, rules) for name, df in tables.items()}
    )
    is_current_run = (F.col("batch_id") == batch_id) & F.col("table_name").isin(*tables)
    other_results_df = metrics_table.read().where(~is_current_run)
    metrics_table.overwrite(
        other_results_df.unionByName(results_df.withColumn("batch_id", F.lit(batch_id)))
    )
    return metrics_table.read().where(is_current_run).drop("batch_id")
