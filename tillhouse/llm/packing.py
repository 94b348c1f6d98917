"""Pack tokenised documents into training sequences with little padding.

Documents are split into pieces that fit in a sequence. The pieces are hash-partitioned into batches
of bounded size, and each batch is bin-packed independently with Karmarkar-Karp differencing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.differencing import pack_windows
from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.llm.tokens import ID_BYTES, token_count
from tillhouse.sources.staging import Staging

DEFAULT_SEQUENCE_CAPACITY = 4096

_PLAN_COLUMNS = ("row", "start", "length", "sequence_id", "offset")


def pack_documents(
    tokens_df: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_CAPACITY,
    *,
    max_padding: float = 0.005,
    batch_pieces: int = 4096,
) -> DataFrame:
    """Pack rows of ``doc_id`` and binary ``ids`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Pieces are contiguous from
    offset 0, and every token is in exactly one piece. Sequence ids are unique but not consecutive.

    Documents longer than ``capacity`` are split. If packing whole pieces would leave a batch with
    a padding fraction above ``max_padding``, its shortest sequences are also split to fill the
    others. Set ``max_padding=1`` to disable this.

    Each row is treated as a separate document, even if its ``doc_id`` is null or duplicated. Rows
    with null or empty ``ids`` produce no pieces. Empty input returns an empty DataFrame.
    """
    docs_df = Staging(tokens_df.sparkSession).freeze(
        tokens_df.select("doc_id", "ids").withColumns(
            {"doc_tokens": token_count("ids"), "row": F.monotonically_increasing_id()}
        ),
        codec="zstd",
    )
    piece_starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(capacity))
    pieces_df = (
        docs_df.where("doc_tokens > 0")
        .select("row", "doc_tokens", F.explode(piece_starts).alias("start"))
        .withColumn(
            "length", F.least(F.col("doc_tokens") - F.col("start"), F.lit(capacity))
        )
    )
    num_batches = max(-(-pieces_df.count() // batch_pieces), 1)

    def plan_batch(batch: pa.Table) -> Columns:
        batch = batch.sort_by([("row", "ascending"), ("start", "ascending")])
        placements = list(_place(batch["length"].to_pylist(), capacity, max_padding))
        piece_idx, piece_offset, length, bin_idx, offset = np.array(
            placements, np.int64
        ).T
        row_id, start, batch_id = (
            batch[name].to_numpy()[piece_idx] for name in ("row", "start", "batch")
        )
        return dict(
            zip(
                _PLAN_COLUMNS,
                (
                    row_id,
                    start + piece_offset,
                    length,
                    bin_idx * num_batches + batch_id,
                    offset,
                ),
            )
        )

    # Pack on lengths only, so token ids are not shuffled until they are joined to the plan.
    batched_df = pieces_df.withColumn(
        "batch", F.pmod(F.xxhash64("row", "start"), F.lit(num_batches))
    )
    plan_df = map_groups(
        batched_df,
        ["batch"],
        plan_batch,
        ", ".join(f"`{name}` bigint" for name in _PLAN_COLUMNS),
    )
    piece_token_ids = _slice_token_ids(
        F.col("ids"), F.col("start"), F.col("length")
    ).alias("ids")
    return docs_df.join(plan_df.hint("shuffle_hash"), "row").select(
        "doc_id",
        "start",
        "length",
        piece_token_ids,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def build_sequences(
    pieces_df: DataFrame, capacity: int = DEFAULT_SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` and piece start ``offsets``.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little") * capacity)
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    return sequences_df.select(
        "sequence_id",
        _slice_token_ids(F.concat(ids, padding), F.lit(0), padded_length).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _slice_token_ids(ids: Column, start: Column, length: Column) -> Column:
    return F.substring(
        ids, (ID_BYTES * start + 1).cast("int"), (ID_BYTES * length).cast("int")
    )


def _place(
    sizes: Sequence[int], capacity: int, max_padding: float
) -> Iterator[tuple[int, ...]]:
    """Yield (piece index, offset in piece, length, bin index, offset in bin) for each fragment."""
    bins = pack_windows(sizes, capacity)
    num_bins, total_tokens = len(bins), sum(sizes)
    while (
        total_tokens <= (num_bins - 1) * capacity
        and total_tokens < (1 - max_padding) * num_bins * capacity
    ):
        num_bins -= 1
    unassigned = [
        (piece_idx, 0) for _, pieces in bins[:-num_bins] for piece_idx in pieces
    ]

    for bin_idx, (_, pieces) in enumerate(bins[-num_bins:]):
        offset = 0
        for piece_idx in sorted(pieces):
            yield piece_idx, 0, sizes[piece_idx], bin_idx, offset
            offset += sizes[piece_idx]
        while unassigned and offset < capacity:
            piece_idx, piece_offset = unassigned.pop()
            length = min(sizes[piece_idx] - piece_offset, capacity - offset)
            yield piece_idx, piece_offset, length, bin_idx, offset
            offset += length
            if piece_offset + length < sizes[piece_idx]:
                unassigned.append((piece_idx, piece_offset + length))
