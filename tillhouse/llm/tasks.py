"""Helpers for running NumPy code in Spark tasks on bounded-size slices of Arrow batches."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.texts import Texts

# Small enough for the arrays derived from one slice of text to fit in the CPU caches.
SLICE_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array]
TextSlices = Iterator[tuple[Texts, pa.RecordBatch]]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHIP_PACKAGE_LOCK = threading.Lock()


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size if it is not already set."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 8 * SLICE_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, unless it was loaded from an archive."""
    archive_path = Path(SparkFiles.getRootDirectory(), f"{_PACKAGE_DIR.name}-tasks.zip")
    with _SHIP_PACKAGE_LOCK:
        if archive_path.exists() or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(str(archive_path))


def sanitize_utf8(text_col: Column | str = "text") -> Column:
    """Replace invalid UTF-8 byte sequences with U+FFFD."""
    return F.make_valid_utf8(text_col).alias("text")


def slice_by_bytes(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``slice_bytes`` bytes each. Oversized rows are never split."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(column)]))


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array | Columns],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` as an Arrow UDF on a string or binary column. Mapping results become structs."""
    prepare_session(SparkSession.active())

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch, slice_bytes):
                result = func(batch[row_slice])
                yield (
                    result
                    if isinstance(result, pa.Array)
                    else _to_record_batch(result).to_struct_array()
                )

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for each filter on it.
    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def apply_text_udf(
    text_col: Column | str,
    func: Callable[[Texts], pa.Array | Columns],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute a column by applying ``func`` to batches of whole texts, without a shuffle."""
    text_udf = make_batch_udf(
        lambda batch: func(Texts.from_arrow(batch)), return_type, slice_bytes
    )
    return text_udf(sanitize_utf8(text_col))


def map_texts(
    df: DataFrame,
    func: Callable[[TextSlices], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of (texts, source rows) slices."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], slice_bytes)
        )
        return func((Texts.from_arrow(chunk["text"]), chunk) for chunk in chunks)

    return map_batches(df.withColumn("text", sanitize_utf8()), apply_to_slices, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an iterator of Arrow record batches."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: map(_to_record_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, keys: Iterable[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as a single Arrow table. The caller must bound the group size."""
    prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(dict(func(group))), schema
    )


def _to_record_batch(columns: Columns) -> pa.RecordBatch:
    return pa.record_batch(dict(columns))
