"""Ingest the event stream into hourly Bronze partitions, routing invalid records to dead letters.

Both outputs are partitions of one file sink, ``store=valid`` and ``store=dead_letters``, so a batch
is committed to both atomically and exactly once. Each record is stored with its raw payload and
with the payment fields as uncleaned strings, so that readers don't have to parse it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import with_hour_partitions
from tillhouse.functions.records import JSON_TIMESTAMP_OPTIONS
from tillhouse.model import REPLAYED_EVENTS
from tillhouse.operators.layout import task_slots
from tillhouse.plans.silver import Checks
from tillhouse.plans.silver_sources import EVENT_CHECKS
from tillhouse.session import create_small_dataframe
from tillhouse.sources.files import Location
from tillhouse.sources.tables import DAY_FOLDERS, Lake
from tillhouse.streaming.events import (
    RECORD_SCHEMA,
    create_bounded_reader,
    validate_events,
    parse_events,
    start,
)

DELIVERY_INTERVAL = "60 seconds"
INGEST_CONSUMER = "event_ingest"
# GZIP is not splittable, so cap the file size regardless of the backlog.
RECORDS_PER_FILE = 500_000

_VALID, _DEAD_LETTERS = "valid", "dead_letters"
_HOUR_PARTITION_COLUMNS = (*DAY_FOLDERS, "hour")
_SINK_PARTITION_COLUMNS = ("store", *_HOUR_PARTITION_COLUMNS)
_SINK_SCHEMA = RECORD_SCHEMA + "".join(
    f", {name} string"
    for name in (*EVENT_CHECKS.text, "failed_rules", *_SINK_PARTITION_COLUMNS)
)


def ingest_events(
    lake: Lake,
    records: DataFrame,
    lookup_codes: DataFrame,
    every: str | None = DELIVERY_INTERVAL,
    checks: Checks = EVENT_CHECKS,
) -> StreamingQuery:
    """Validate records and write them with their payloads as GZIP JSON, by arrival hour."""
    store_sql = f"if(failed_rules = '', '{_VALID}', '{_DEAD_LETTERS}') AS store"
    validated_df = validate_events(
        _repartition_by_arrival_time(records), lookup_codes, checks
    )
    raw_df = validated_df.selectExpr("original.*", "failed_rules", store_sql).drop(
        "corrupt_record"
    )
    writer = with_hour_partitions(raw_df, "arrived_at").writeStream.partitionBy(
        *_SINK_PARTITION_COLUMNS
    )
    writer = writer.options(
        path=_get_sink_path(lake), compression="gzip", **JSON_TIMESTAMP_OPTIONS
    )
    writer = writer.option("maxRecordsPerFile", RECORDS_PER_FILE)
    return start(writer.format("json"), lake, INGEST_CONSUMER, every)


def read_delivered_records(lake: Lake) -> DataFrame:
    """Read the valid records delivered so far, each with its ``partition_path``."""
    path_segments = (
        F.concat(F.lit(f"{name}="), name) for name in _HOUR_PARTITION_COLUMNS
    )
    return _read_store(lake, _VALID).withColumn(
        "partition_path", F.concat_ws("/", *path_segments)
    )


def dead_letters(lake: Lake) -> DataFrame:
    """Read the raw records that failed validation, with their ``failed_rules``."""
    return _read_store(lake, _DEAD_LETTERS).drop(*EVENT_CHECKS.text)


def read_retained_events(lake: Lake) -> DataFrame:
    """Read all delivered, failed and replayed records, with ``was_valid`` as of processing time.

    All have the fields from ``parse_events``. Delivered records reuse those stored in Bronze.
    """
    columns = REPLAYED_EVENTS.columns
    was_valid = F.lit(True).alias("was_valid")
    valid_df, failed_df = (
        _read_store(lake, store) for store in (_VALID, _DEAD_LETTERS)
    )
    replayed_df = lake.table(REPLAYED_EVENTS).recover().read().distinct()
    replayed_df = replayed_df.join(valid_df, "sequence_number", "left_anti")
    unparsed_df = replayed_df.select(*columns, was_valid).union(
        failed_df.select(*columns, F.lit(False))
    )
    parsed_df = valid_df.select(*columns, was_valid, *EVENT_CHECKS.text)
    return parsed_df.unionByName(parse_events(unparsed_df), allowMissingColumns=True)


def get_delivered_bytes(lake: Lake) -> int:
    """Return the total stored size of the valid and dead-letter records, in bytes."""
    paths = (
        f"{_get_sink_path(lake)}/store={store}" for store in (_VALID, _DEAD_LETTERS)
    )
    return sum(Location(lake.spark, path).size() for path in paths)


def read_delivery_stream(lake: Lake, bytes_per_batch: int | None = None) -> DataFrame:
    """Stream the valid records, reading each file once and only after it is committed."""
    Location(lake.spark, _get_sink_path(lake)).make_folder()
    reader = create_bounded_reader(lake.spark, _SINK_SCHEMA, bytes_per_batch)
    return (
        reader.json(_get_sink_path(lake))
        .where(F.col("store") == _VALID)
        .drop("failed_rules")
    )


def _repartition_by_arrival_time(records: DataFrame) -> DataFrame:
    """Range-partition a batch by arrival time into one evenly sized partition per core.

    This spreads parsing across all cores whatever the batch's time span, and each task writes to
    few hourly partitions. Only the last key can split duplicates of a record across tasks.
    """
    range_keys = "arrived_at", "sequence_number", F.spark_partition_id()
    return records.repartitionByRange(task_slots(records), *range_keys)


def _read_store(lake: Lake, store: str) -> DataFrame:
    if not Location(lake.spark, _get_sink_path(lake)).has_data():
        return create_small_dataframe(lake.spark, [], _SINK_SCHEMA)
    sink_df = lake.spark.read.schema(_SINK_SCHEMA).json(_get_sink_path(lake))
    return sink_df.where(F.col("store") == store)


def _get_sink_path(lake: Lake) -> str:
    return lake.folder("bronze", "events")
