"""Consecutive row numbering for large tables, without a global window.

Each partition numbers its own rows during staging. Per-partition counts then give the offsets that
make those numbers consecutive. Because the rows are staged, a task retry can never renumber them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.staging import Staging


def assign_surrogate_keys(
    df: DataFrame,
    key_col: str,
    is_new: Column,
    max_key: int,
    staging: Staging,
    order_by: Sequence[str] = (),
) -> tuple[DataFrame, int]:
    """Stage ``df`` and assign keys after ``max_key`` to new rows; existing rows keep theirs.

    Within a partition, keys increase in ``order_by`` order. Also returns the new maximum key.
    """
    sorted_df = df.sortWithinPartitions(is_new.desc(), *order_by)
    staged_df, row_number, new_count = _stage_with_row_numbers(
        sorted_df, is_new, staging
    )
    key = F.when(is_new, row_number + max_key).otherwise(F.col(key_col))
    return staged_df.withColumn(key_col, key).select(df.columns), max_key + new_count


def get_max_surrogate_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum surrogate key in use, or 0 if there is none."""
    return df.selectExpr(f"nvl(max({key_col}), 0)").first()[0]


def rank_rows(
    df: DataFrame, order_by: Sequence[Column], rank_col: str, staging: Staging
) -> tuple[DataFrame, int]:
    """Return ``df`` with a 1-based row number in ``order_by`` order, and the row count."""
    staged_df, row_number, count = _stage_with_row_numbers(
        df.orderBy(*order_by), F.lit(True), staging
    )
    return staged_df.select(*df.columns, row_number.alias(rank_col)), count


def _stage_with_row_numbers(
    df: DataFrame, condition: Column, staging: Staging
) -> tuple[DataFrame, Column, int]:
    """Number the rows matching ``condition``, which must be contiguous within each partition."""
    staged_df = staging.freeze(
        df.withColumns(
            {"_task": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    stats = (
        staged_df.where(condition)
        .groupBy("_task")
        .agg(F.min("_id"), F.count("*"))
        .collect()
    )
    offsets = [0] * (max((partition_id for partition_id, _, _ in stats), default=0) + 1)
    total_count = 0
    for partition_id, first_id, count in sorted(stats):
        offsets[partition_id] = total_count + 1 - first_id
        total_count += count
    row_number = F.expr(
        f"_id + get(array({', '.join(f'{offset}L' for offset in offsets)}), _task)"
    )
    return staged_df, row_number, total_count
