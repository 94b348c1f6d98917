"""Shard documents with best-fit-decreasing bin packing, co-locating identical texts.

A single task cannot hold all groups, so packing is hierarchical. Batches of bounded size are first
packed into intermediate bins called *parcels*, each a fraction of a shard. An oversized group gets
its own parcel. The parcels, whose count depends only on the shard count, are then packed into shards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.best_fit import best_fit_decreasing, fit_into
from tillhouse.llm.joins import HotKeySalter
from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.sources.staging import Staging

RECORD_OVERHEAD = 8
PARCELS = 16_384
BATCH_GROUPS = 20_000
ROWS_PER_RUN = 100_000

Packer = Callable[[Sequence[int]], list[int]]


def shard_documents(
    docs_df: DataFrame,
    *,
    shards: int | None = None,
    capacity: int | None = None,
    group: Column | None = None,
    carry: Sequence[Column | str] = ("text",),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``carry`` columns with its ``size``, ``shard`` and ``slot``.

    Pass exactly one of ``capacity`` and ``shards``. A ``capacity`` in bytes uses as few shards as
    best fit can find. A number of ``shards`` uses roughly the smallest capacity that fits, giving
    near-equal sizes. Shards, and the slots within each, are numbered consecutively from 0.

    A row's size is the UTF-8 length of its text plus ``RECORD_OVERHEAD``. Rows with the same
    ``group`` key (the text by default) share a shard, with nulls treated as empty strings. A group
    that exceeds the capacity gets its own shard, and with few groups the last shards may be empty.
    Null and duplicate ids get no special handling. Output columns overwrite ``carry`` columns of
    the same name. Empty input returns an empty DataFrame.
    """
    if (shards is None) == (capacity is None) or (shards or capacity or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or a positive capacity"
        )
    staging = Staging(docs_df.sparkSession)
    group_key = F.coalesce(
        (F.col("text") if group is None else group).cast("string"), F.lit("")
    )
    row_size = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + RECORD_OVERHEAD
    )
    rows_df = staging.freeze(
        docs_df.select(
            "doc_id",
            row_size.alias("size"),
            F.unhex(F.sha2(group_key, 256)).alias("item"),
            F.monotonically_increasing_id().alias("row"),
            F.struct("doc_id", *carry).alias("carried"),
        )
    )
    groups_df = staging.freeze(
        rows_df.groupBy("item").agg(
            F.sum("size").alias("size"), F.count("*").alias("count")
        )
    )
    total_bytes, num_rows = groups_df.selectExpr(
        "nvl(sum(size), 1)", "nvl(sum(count), 1)"
    ).first()
    if shards:
        capacity = -(-total_bytes // shards)
        packer = partial(fit_into, bins=shards)
    else:
        shards = -(-total_bytes // capacity)
        packer = partial(best_fit_decreasing, capacity=capacity)

    assignments_df = _pack_hierarchically(
        groups_df.select("item", "size"), shards, capacity, packer, staging
    )
    rows_df = HotKeySalter(groups_df, "item").join(
        rows_df, assignments_df.selectExpr("item", "int(bin) AS shard")
    )
    rows_df = _assign_slots(staging.freeze(rows_df), runs=-(-num_rows // ROWS_PER_RUN))
    result = F.col("carried")
    for name in ("size", "shard", "slot"):
        result = result.withField(name, F.col(name))
    return rows_df.select(result.alias("result")).select("result.*")


def _pack_hierarchically(
    items_df: DataFrame, shards: int, capacity: int, packer: Packer, staging: Staging
) -> DataFrame:
    """Recursively pack items into parcels, then shards, and return the final ``bin`` of each ``item``."""
    parcels_per_shard = max(PARCELS // shards, 1)
    parcel_packer = partial(
        best_fit_decreasing, capacity=-(-capacity // parcels_per_shard)
    )
    num_batches = max(-(-items_df.count() // BATCH_GROUPS), 1)
    packed_df = staging.freeze(_pack_batches(items_df, num_batches, parcel_packer))
    parcels_df = staging.freeze(
        packed_df.groupBy("bin").agg(F.sum("size")).toDF("item", "size")
    )
    # All but one parcel per batch are over half full, so the recursion eventually meets this bound.
    if parcels_df.count() <= 3 * parcels_per_shard * shards:
        assignments_df = _pack_batches(parcels_df, 1, packer)
    else:
        assignments_df = _pack_hierarchically(
            parcels_df, shards, capacity, packer, staging
        )
    assignments_df = assignments_df.selectExpr("item AS parcel", "bin")
    return (
        packed_df.selectExpr("item", "bin AS parcel")
        .join(assignments_df, "parcel")
        .select("item", "bin")
    )


def _pack_batches(items_df: DataFrame, num_batches: int, packer: Packer) -> DataFrame:
    def pack_batch(batch: pa.Table) -> Columns:
        batch = batch.sort_by("item")
        bins = (
            np.array(packer(batch["size"].to_pylist())) * num_batches
            + batch["batch"].to_numpy()
        )
        return {"item": batch["item"], "size": batch["size"], "bin": bins}

    batched_df = items_df.withColumn(
        "batch", F.pmod(F.xxhash64("item"), F.lit(num_batches))
    )
    schema = f"item {dict(items_df.dtypes)['item']}, size bigint, bin bigint"
    return map_groups(batched_df, ["batch"], pack_batch, schema)


def _assign_slots(rows: DataFrame, runs: int) -> DataFrame:
    """Number each shard's rows across ``runs`` hash buckets, so no task has to sort a whole shard."""
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)))
    run_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    offsets_df = (
        rows.groupBy("shard", "run")
        .count()
        .select("shard", "run", run_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", "run").orderBy("doc_id", "row")
    )
    return rows.join(offsets_df, ["shard", "run"]).withColumn(
        "slot", F.col("before") + row_number - 1
    )
