"""Read and write Huffman-encoded token files, sorted by ``doc_id``.

A token folder contains three Parquet tables, written with Spark's standard commit protocol:

``documents``
    One row per document, sorted ascending within and across files: ``doc_id``, ``n_tokens``, the
    encoded ``payload``, the bit offset of each block (``checkpoints``), the partition id
    (``part``), and the document's token offset within that partition (``position``).
``parts``
    The global token offset (``part_start``) of each partition (``part``).
``code``
    A single row with the code length of each token id and the block size in tokens. It is written
    last and serves as the completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.huffman import HuffmanCode, compute_code_lengths
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    make_batch_udf,
    map_batches,
    slice_by_bytes,
)
from tillhouse.llm.tokens import ID_TYPE
from tillhouse.session import create_small_dataframe
from tillhouse.sources.files import literal_path
from tillhouse.sources.staging import Staging

MAX_VOCAB_SIZE = 1 << 22

_ENCODED_SCHEMA = "n_tokens bigint, payload binary, checkpoints array<bigint>"
_DOCUMENTS_SCHEMA = f"doc_id bigint, {_ENCODED_SCHEMA}, part int, position bigint"


def write_token_files(
    tokens_df: DataFrame,
    folder: str,
    *,
    max_code_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Write rows of ``doc_id`` and binary ``ids`` to a folder with no existing token files.

    The Huffman code is built from the frequencies of all token ids, and every id must be below
    ``MAX_VOCAB_SIZE``. Null ``ids`` are treated as an empty document, and a null ``doc_id`` sorts
    first. Rows with a duplicate ``doc_id`` are all written, ordered by payload hash. Empty input
    produces a folder that reads back as an empty DataFrame.
    """
    spark = tokens_df.sparkSession
    with Staging(spark) as staging:
        tokens_df = staging.freeze(
            tokens_df.select(F.col("doc_id").cast("bigint"), "ids"), codec="zstd"
        )
        code = HuffmanCode(
            compute_code_lengths(_count_token_ids(tokens_df), max_code_bits),
            block_tokens,
        )

        def encode(batch: pa.Array) -> Columns:
            ids = RaggedArray.from_arrow(batch, ID_TYPE)
            payload, checkpoints = code.encode(ids)
            return {
                "n_tokens": ids.lengths,
                "payload": payload.to_binary(),
                "checkpoints": checkpoints.to_lists(),
            }

        # Encode documents before sorting to reduce the shuffle size.
        encoded_df = tokens_df.select(
            "doc_id", make_batch_udf(encode, _ENCODED_SCHEMA)("ids").alias("coded")
        )
        sorted_df = encoded_df.select("doc_id", "coded.*").orderBy(
            "doc_id", F.xxhash64("payload")
        )
        docs_df = map_batches(
            sorted_df.withColumn("part", F.spark_partition_id()),
            _place,
            _DOCUMENTS_SCHEMA,
        )
        docs_df.write.parquet(f"{folder}/documents")

    sizes_df = (
        _read_encoded_documents(spark, folder)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    partition_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes_df.select("part", partition_offset.alias("part_start")).write.parquet(
        f"{folder}/parts"
    )
    code_row = code.lengths.tobytes(), code.block
    create_small_dataframe(
        spark, [code_row], "lengths binary, block int"
    ).write.parquet(f"{folder}/code")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``doc_id`` with its decoded binary ``ids`` and global token offset (``start``)."""
    code_lengths, block_tokens = spark.read.parquet(
        literal_path(f"{folder}/code")
    ).first()
    code = HuffmanCode(np.frombuffer(code_lengths, np.uint8), block_tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["payload"], 2 * SLICE_BYTES):
                rows = batch[row_slice]
                ids = code.decode(
                    RaggedArray.from_arrow(rows["payload"]),
                    rows["checkpoints"].flatten().to_numpy(),
                    rows["n_tokens"].to_numpy(),
                )
                yield {
                    "doc_id": rows["doc_id"],
                    "start": rows["start"],
                    "ids": ids.to_binary(),
                }

    # The parts table has one row per write task, so it is small enough to broadcast.
    parts_df = F.broadcast(spark.read.parquet(literal_path(f"{folder}/parts")))
    global_offset = F.col("part_start") + F.col("position")
    encoded_df = (
        _read_encoded_documents(spark, folder)
        .join(parts_df, "part")
        .withColumn("start", global_offset)
    )
    return map_batches(encoded_df, decode, "doc_id bigint, start bigint, ids binary")


def _read_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
        literal_path(f"{folder}/documents")
    )


def _count_token_ids(tokens_df: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(MAX_VOCAB_SIZE, np.int64)
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"], 4 * SLICE_BYTES):
                ids = RaggedArray.from_arrow(batch["ids"][row_slice], ID_TYPE).values
                if ids.max(initial=0) >= MAX_VOCAB_SIZE:
                    raise ValueError(f"Token ids must be below {MAX_VOCAB_SIZE}")
                slice_counts = np.bincount(ids)
                counts[: len(slice_counts)] += slice_counts
        seen_ids = np.flatnonzero(counts)
        yield {"id": seen_ids, "count": counts[seen_ids]}

    partial_counts_df = map_batches(
        tokens_df.select("ids"), count_partition, "id bigint, count bigint"
    )
    totals_table = partial_counts_df.groupBy("id").sum("count").toArrow()
    ids, totals = (column.to_numpy() for column in totals_table.columns)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    token_offset = 0
    for batch in batches:
        positions = token_offset + lengths_to_offsets(batch["n_tokens"].to_numpy())
        token_offset = positions[-1]
        yield dict(zip(batch.column_names, batch.columns), position=positions[:-1])
