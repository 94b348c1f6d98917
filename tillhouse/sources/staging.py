"""Materialize intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_in_parallel, get_shared_folder
from tillhouse.sources.files import Location, literal_path


def create_temp_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    folder = Location(
        spark, f"{get_shared_folder(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.discard_on_exit()
    return folder


class Staging:
    """A temporary folder for the intermediate tables of one run.

    When used as a context manager, the folder is deleted on exit, even after a failure. Otherwise
    it is kept until the application ends, so callers can return lazily evaluated DataFrames.
    ``codec`` overrides the session's compression codec for all staged tables.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None):
        self._spark, self._codec = spark, codec
        self._folder = create_temp_folder(spark, "staging")

    def freeze(
        self, df: DataFrame, split_by: str | None = None, codec: str | None = None
    ) -> DataFrame:
        """Materialize ``df`` by writing it to Parquet and reading it back.

        Downstream steps then see the same rows, even if the source changes or executors are lost.
        Spark also gets accurate size statistics, so it broadcasts the result only if it is small.
        ``split_by`` partitions the output by that column to allow partition pruning. ``codec``
        overrides the default compression codec.
        """
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=split_by, compression=codec or self._codec)
        return self._spark.read.schema(df.schema).parquet(literal_path(path))

    def freeze_all(self, dfs: Iterable[DataFrame]) -> list[DataFrame]:
        """Materialize several DataFrames in parallel."""
        return run_in_parallel(self._spark, *(partial(self.freeze, df) for df in dfs))

    def release(self) -> None:
        """Delete the staging folder. DataFrames staged in it can no longer be read."""
        self._folder.discard()

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()
