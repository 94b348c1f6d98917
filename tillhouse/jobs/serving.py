"""Serving tables for dashboards, and a view that combines them with the lake.

Payments and customers are bucketed identically by customer, so aggregations and joins on that key
avoid a shuffle. Payments are also partitioned by month, so a refresh rewrites only the months that
changed. Payments of the few hot customers that would skew a bucket are stored in a separate
partition.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Collection
from dataclasses import astuple, dataclass
from datetime import date, timedelta
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_date_key, month_key
from tillhouse.jobs.progress import ChangedDaysTracker
from tillhouse.model import FACT, STAR_SCHEMA_TABLES
from tillhouse.operators.layout import (
    MEGABYTE,
    repartition_for_write,
    estimate_input_bytes,
    sortable_splits,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.files import Location, literal_path
from tillhouse.sources.tables import Lake, TableSpec, create_schema, sql_string

BUCKET_BYTES = 1024 * MEGABYTE
MIN_BUCKETS, MAX_BUCKETS = 8, 65_536

# Skip the shuffle at this input size or more and this bucket count or fewer: each split has enough
# data for a file in every bucket.
MIN_UNSHUFFLED_BYTES = 8 * MEGABYTE
MAX_UNSHUFFLED_BUCKETS = 16

# A customer is a hot key if their row count exceeds this fraction of an average bucket.
HOT_KEY_BUCKET_FRACTION = 0.5

_LAYER = "serving"
_MONTH, _HOT = "month_key", "hot"
_LAYOUT_PROPERTY = "tillhouse.layout"
# Minimum support (fraction of all rows) that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4


@dataclass(frozen=True)
class _BucketLayout:
    """The bucket count and hot customers as of the last full load of the fact table."""

    buckets: int
    hot_customers: list[str]

    def place(self, payments_df: DataFrame) -> DataFrame:
        """Add the month and hot-key partition columns to payments."""
        is_hot = F.col("customer_id").isin(self.hot_customers).cast("int")
        return payments_df.withColumns(
            {_MONTH: month_key("transaction_date_sk"), _HOT: is_hot}
        )


def serving_table_name(lake: Lake, spec: TableSpec) -> str:
    """Return the catalog name of a Gold table's serving copy."""
    return f"{lake.catalog_schema(_LAYER)}.{spec.name}"


def read_serving_table(lake: Lake, spec: TableSpec) -> DataFrame:
    """Read a serving table without its partition columns."""
    return lake.spark.table(serving_table_name(lake, spec)).drop(_MONTH, _HOT)


def load_serving_tables(
    lake: Lake,
    tables: Collection[TableSpec] = STAR_SCHEMA_TABLES,
    start_date: date = date.min,
) -> None:
    """Overwrite serving tables from Gold, including only payments on or after ``start_date``."""
    create_schema(lake.spark, lake.catalog_schema(_LAYER), lake.folder(_LAYER))
    num_buckets = _required_bucket_count(lake)

    def load_table(spec: TableSpec) -> None:
        gold_table = lake.table(spec).recover()
        table_name = serving_table_name(lake, spec)
        if spec == FACT:
            df = gold_table.read_between(to_date_key(start_date), to_date_key(date.max))
            layout = _BucketLayout(num_buckets, _find_hot_customers(df, num_buckets))
            writer = layout.place(
                _repartition_by_bucket(df, num_buckets)
            ).write.partitionBy(_MONTH, _HOT)
            writer = writer.bucketBy(num_buckets, "customer_id").sortBy(*FACT.sort_by)
        elif spec.key == ("customer_id",):
            writer = _repartition_by_bucket(
                gold_table.read(), num_buckets
            ).write.bucketBy(num_buckets, "customer_id")
        else:
            writer = gold_table.read().write
        path = Location(lake.spark, lake.folder(_LAYER, spec.name)).absolute()
        writer.saveAsTable(
            table_name, "parquet", "overwrite", path=path, compression=spec.codec
        )
        if spec == FACT:
            # Enable dynamic partition overwrite so later writes replace only partitions with incoming rows.
            alter_prefix = f"ALTER TABLE {table_name} SET"
            layout_literal = sql_string(json.dumps(astuple(layout)))
            lake.spark.sql(
                f"{alter_prefix} SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
            )
            lake.spark.sql(
                f"{alter_prefix} TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = {layout_literal})"
            )

    with sortable_splits(lake.spark):
        run_in_parallel(lake.spark, *(partial(load_table, spec) for spec in tables))


def refresh_serving_tables(
    lake: Lake, batch_id: str, tables: Collection[TableSpec] = STAR_SCHEMA_TABLES
) -> None:
    """Reload the dimensions and any monthly fact partitions that changed since the last refresh.

    The fact table is fully loaded only on the first run or when its required bucket count changes.
    """
    tracker = ChangedDaysTracker(lake, _LAYER, [FACT])
    layout = _read_serving_layout(lake)
    if layout and layout.buckets == _required_bucket_count(lake):
        _reload_months(lake, {day // 100 for day in tracker.last_writers}, layout)
        tables = [spec for spec in tables if spec != FACT]
    load_serving_tables(lake, tables)
    tracker.mark_as_handled(batch_id)


def bucket_count(table_bytes: int) -> int:
    """Return a power-of-two bucket count that keeps the average bucket within ``BUCKET_BYTES``."""
    required_buckets = max(table_bytes / BUCKET_BYTES, MIN_BUCKETS)
    return min(2 ** math.ceil(math.log2(required_buckets)), MAX_BUCKETS)


def query_by_customer(lake: Lake, query: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``query`` on the serving fact table. It must process each customer independently.

    Spark reads each bucket in one task, with no shuffle. The hot customers' files are read in
    ordinary splits instead, and only their partial aggregates are shuffled.
    """
    result_df = query(
        lake.spark.table(serving_table_name(lake, FACT)).where(f"{_HOT} = 0")
    )
    if not _read_serving_layout(lake).hot_customers:
        return result_df
    path = literal_path(lake.folder(_LAYER, FACT.name))
    unbucketed_df = lake.spark.read.schema(FACT.schema).parquet(path)
    return result_df.unionByName(query(unbucketed_df.where(f"{_HOT} = 1")))


def create_history_view(
    lake: Lake, cutoff_date: date, view_name: str = "payment_history"
) -> None:
    """Create a temp view of serving payments from ``cutoff_date`` onward and earlier ones from Gold."""
    recent_df = read_serving_table(lake, FACT).where(
        F.col("transaction_date_sk") >= to_date_key(cutoff_date)
    )
    historical_df = lake.table(FACT).read_between(
        0, to_date_key(cutoff_date - timedelta(days=1))
    )
    recent_df.unionByName(historical_df).createOrReplaceTempView(view_name)


def read_fact_range(
    lake: Lake, start_date: date, end_date: date, sources: Collection[str]
) -> DataFrame:
    """Read stored payments for ``sources``, scanning only the days in the inclusive date range."""
    payments_df = lake.table(FACT).read_between(
        to_date_key(start_date), to_date_key(end_date)
    )
    return payments_df.where(F.col("transaction_source").isin(*sources))


def _repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition so each bucket has one write task, or several if it is skewed.

    The shuffle is only needed to avoid small files. It is skipped for large inputs with few
    buckets, where each task writes its input rows directly to their buckets.
    """
    if (
        num_buckets <= MAX_UNSHUFFLED_BUCKETS
        and estimate_input_bytes(df) >= MIN_UNSHUFFLED_BYTES
    ):
        return df
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.hash("customer_id"), F.lit(num_buckets))
    )
    return repartition_for_write(bucketed_df, "_bucket").drop("_bucket")


def _required_bucket_count(lake: Lake) -> int:
    return bucket_count(Location(lake.spark, lake.table(FACT).path).size())


def _find_hot_customers(payments_df: DataFrame, num_buckets: int) -> list[str]:
    """Return the customer ids that are hot keys.

    One pass finds a bounded set of candidates and a second counts them. Neither shuffles payment rows.
    """
    support = max(HOT_KEY_BUCKET_FRACTION / num_buckets, _MIN_SUPPORT)
    candidates = payments_df.freqItems(["customer_id"], support).first()[0]
    candidate_key = F.when(F.col("customer_id").isin(candidates), F.col("customer_id"))
    counts = dict(payments_df.groupBy(candidate_key).count().collect())
    threshold = support * sum(counts.values())
    return sorted(
        customer_id
        for customer_id, count in counts.items()
        if customer_id is not None and count > threshold
    )


def _read_serving_layout(lake: Lake) -> _BucketLayout | None:
    table_name = serving_table_name(lake, FACT)
    if not lake.spark.catalog.tableExists(table_name):
        return None
    layout_json = dict(
        lake.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
    ).get(_LAYOUT_PROPERTY)
    return layout_json and _BucketLayout(*json.loads(layout_json))


def _reload_months(lake: Lake, months: Collection[int], layout: _BucketLayout) -> None:
    if not months:
        return
    table_name = serving_table_name(lake, FACT)
    days = [100 * m + day for m in months for day in range(1, 32)]
    df = lake.table(FACT).read(days)
    with sortable_splits(lake.spark):
        layout.place(_repartition_by_bucket(df, layout.buckets)).write.insertInto(
            table_name, overwrite=True
        )
    written_partitions = layout.place(df).select(_MONTH, _HOT).distinct().collect()
    # Dynamic overwrite skips partitions with no incoming rows, so clear their stale data explicitly.
    expected_partitions = product(months, range(2 if layout.hot_customers else 1))
    for month, hot_flag in set(expected_partitions) - set(
        map(tuple, written_partitions)
    ):
        partition_clause = f"PARTITION ({_MONTH} = {month}, {_HOT} = {hot_flag})"
        empty_df = lake.table(FACT).read([])
        lake.spark.sql(
            f"INSERT OVERWRITE {table_name} {partition_clause} SELECT * FROM {{rows}}",
            rows=empty_df,
        )
