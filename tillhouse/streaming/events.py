"""Read and validate the payment event stream, and start its consumers.

A record has the schema of ``stream_records``: an envelope and a JSON ``payload``. Any streaming
DataFrame with that schema is accepted, so a message broker can replace the file source.

No consumer uses an event-time watermark, because corrections must apply however late they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tillhouse.functions.records import prevent_inlining, parse_json_fields
from tillhouse.operators.layout import MEGABYTE
from tillhouse.plans.silver import Checks, clean_and_validate
from tillhouse.plans.silver_sources import EVENT_CHECKS
from tillhouse.sources.files import literal_path
from tillhouse.sources.inputs import INPUT_SCHEMAS
from tillhouse.sources.tables import Lake

RECORD_SCHEMA = INPUT_SCHEMAS["stream_records"]

# Maximum compressed input per core in a micro-batch. Any excess is deferred to the next batch.
BYTES_PER_TASK = 32 * MEGABYTE


def create_bounded_reader(
    spark: SparkSession, schema: str, max_bytes: int | None
) -> DataStreamReader:
    """Create a file stream reader that consumes the entire backlog in size-limited batches."""
    byte_limit = BYTES_PER_TASK * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema)
    return reader.option("maxBytesPerTrigger", min(max_bytes or byte_limit, byte_limit))


def read_records(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream records from a Parquet file, or from a folder as new files arrive."""
    reader = create_bounded_reader(spark, RECORD_SCHEMA, bytes_per_batch)
    # The file source accepts a single file only if its path is a glob pattern.
    folder, _, name = literal_path(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{folder or '.'}/{{{name}}}")


def parse_events(records: DataFrame) -> DataFrame:
    """Parse the payload into string columns. Set ``corrupt_record`` if it isn't one JSON object."""
    fields = parse_json_fields(F.col("payload"), needed=EVENT_CHECKS.text)
    return records.withColumn("fields", prevent_inlining(fields)).selectExpr(
        *records.columns,
        *(f"fields['{name}'] AS {name}" for name in EVENT_CHECKS.text),
        "if(fields IS NULL, payload, NULL) AS corrupt_record",
    )


def validate_events(
    records: DataFrame, lookup_codes: DataFrame, checks: Checks = EVENT_CHECKS
) -> DataFrame:
    """Return each record with its cleaned payload fields, ``original`` and ``failed_rules``."""
    return clean_and_validate(parse_events(records), checks, lookup_codes)


def get_valid_events(
    records: DataFrame, lookup_codes: DataFrame, checks: Checks = EVENT_CHECKS
) -> DataFrame:
    """Return the records that pass validation. The ingest job stores the rest as dead letters."""
    validated_df = validate_events(rebalance_records(records), lookup_codes, checks)
    # With a plain filter, codegen would fuse the rules and downstream operators into one method,
    # too large for the JVM to optimise. A generator that yields zero or one row splits it here.
    explode_if_valid = F.expr(
        "explode(filter(array(failed_rules), names -> names = ''))"
    )
    return validated_df.withColumn("failed_rules", explode_if_valid).drop(
        "original", "failed_rules"
    )


def rebalance_records(records: DataFrame) -> DataFrame:
    """Rebalance records, so that a hot shard or a large file isn't parsed by a single task."""
    return records.hint("rebalance")


def get_checkpoint_path(lake: Lake, consumer: str) -> str:
    """Return the checkpoint location for a consumer. Each consumer has its own."""
    return lake.folder("progress", consumer)


def start(
    writer: DataStreamWriter, lake: Lake, consumer: str, every: str | None
) -> StreamingQuery:
    """Start a consumer, or resume it from its checkpoint.

    If ``every`` is a trigger interval such as ``"60 seconds"``, the query keeps running. If it is
    None, the query processes the available data and then stops, which suits scheduled runs.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=get_checkpoint_path(lake, consumer)
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    lake: Lake,
    consumer: str,
    every: str | None,
) -> StreamingQuery:
    """Start a consumer that passes each micro-batch and its batch ID to ``process_batch``.

    The last batch is reprocessed after a failure, so ``process_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, epoch_id: process_batch(batch_df, f"{consumer}-{epoch_id}")
    )
    return start(writer, lake, consumer, every)
