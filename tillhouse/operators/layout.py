"""Helpers for partitioning, task sizing and skew detection."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEGABYTE = 1024 * 1024

# By default, Spark scans a small table with only a few tasks and shuffles even a tiny one.
_SMALL_BYTES = 64 * MEGABYTE
_TINY_BYTES = MEGABYTE // 4
_MAX_SMALL_TABLE_TASKS = 32
_NUM_KEY_BUCKETS = 4096
_UNKNOWN_BYTES = 2**63 - 1
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SORTABLE_SPLIT_BYTES = 32 * MEGABYTE
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_STORED_BYTES_PER_PARTITION = 32 * MEGABYTE
_MAX_PARTITIONS = 32_768


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of the source tables of ``df`` without running a job."""
    return sum(_get_input_sizes(df))


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by ``partition_col``: one task for a small partition, many for a large one.

    Small tables skip the rebalance hint, which would send all their partitions to a single task
    that opens the output files sequentially.
    """
    if estimate_input_bytes(df) < _SMALL_BYTES:
        return df.repartition(
            min(task_slots(df), _MAX_SMALL_TABLE_TASKS), partition_col
        )
    return df.hint("rebalance", partition_col)


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Use file splits that a writer can sort in memory, unless the session sets a split size.

    Rows take about ten times as much space in a sort as in compressed Parquet.
    """
    with _temporary_conf_default(spark, _SPLIT_SETTING, _SORTABLE_SPLIT_BYTES):
        yield


@contextmanager
def sortable_tasks(df: DataFrame) -> Iterator[None]:
    """Size the input splits and shuffle partitions of ``df`` so that tasks can sort in memory.

    AQE coalesces small shuffle partitions, but lets uniformly oversized ones spill. The partition
    count therefore scales with the input size, with the session's setting as the minimum. Sources
    of unknown size are ignored.
    """
    spark = df.sparkSession
    input_bytes = sum(size for size in _get_input_sizes(df) if size < _UNKNOWN_BYTES)
    num_partitions = min(input_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    has_enough = num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    shuffle_conf = (
        nullcontext()
        if has_enough
        else _temporary_conf_default(spark, _PARTITIONS_SETTING, num_partitions)
    )
    with sortable_splits(spark), shuffle_conf:
        yield


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for a parallel scan, before expensive per-row work."""
    if _TINY_BYTES < estimate_input_bytes(df) < _SMALL_BYTES:
        return df.repartition(min(task_slots(df), _MAX_SMALL_TABLE_TASKS))
    return df


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny lookup table to one partition so that grouping it needs no shuffle."""
    return df.coalesce(1) if estimate_input_bytes(df) < _TINY_BYTES else df


def build_hot_key_filter(df: DataFrame, key: str, max_rows: int) -> Column | None:
    """Return a predicate matching every hot key and few others, or None if no key is hot.

    Rows are counted per hash bucket rather than per key to minimize the shuffle. A bucket is hot
    if its row count exceeds both ``max_rows`` and four times the average per bucket.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_NUM_KEY_BUCKETS))
    counts = dict(df.groupBy(bucket).count().collect())
    threshold = max(max_rows, 4 * sum(counts.values()) / _NUM_KEY_BUCKETS)
    hot_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def task_slots(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def _get_input_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, conf_key: str, value: int
) -> Iterator[None]:
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, value)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
