"""Compaction of the small Parquet files produced by frequent writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.layout import MEGABYTE
from tillhouse.session import run_in_parallel, create_small_dataframe
from tillhouse.sources.files import WriteAheadRecord, Location, literal_path

# Limits the number of file paths held in memory per pass. Later passes compact the rest.
FILES_PER_PASS = 50_000


@dataclass(frozen=True)
class FileSizeConfig:
    """Files under ``small`` bytes are merged into files of about ``target`` bytes."""

    small: int = 64 * MEGABYTE
    target: int = 256 * MEGABYTE

    def __post_init__(self) -> None:
        if self.target < 2 * self.small:
            raise ValueError(
                "The target size must be at least twice the size that counts as small"
            )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file``, ``folder`` and ``size`` of a table's data files without opening them."""
    listing = spark.read.load(
        literal_path(path), format="binaryFile", recursiveFileLookup=True
    )
    return listing.selectExpr(
        "_metadata.file_path AS file",
        "regexp_replace(_metadata.file_path, '/[^/]*$', '') AS folder",
        "length AS size",
    )


def compact(
    spark: SparkSession,
    path: str,
    size_config: FileSizeConfig = FileSizeConfig(),
    files_per_pass: int = FILES_PER_PASS,
    codec: str = "zstd",
    sort_by: Sequence[str] = (),
) -> None:
    """Merge each partition's small files until at most one is left. Larger files aren't read.

    Merged files are fully written to a hidden staging directory before any file is swapped, and a
    later call completes an interrupted swap. Nothing is deleted: the replaced files are archived
    under ``_compaction``, which Spark ignores.
    """
    if Location(spark, f"{path}/_spark_metadata").exists():
        raise ValueError(
            f"{path} belongs to a streaming file sink, whose log names every file"
        )
    finish_compaction(spark, path)
    # Tiny files are mostly Parquet footer, so merged files may still be small and need another pass.
    while groups := _plan_compaction_pass(
        list_data_files(spark, path), size_config, files_per_pass
    ):
        work_dir = f"{path}/_compaction/{uuid.uuid4().hex}"
        merged_df = _read_file_groups(spark, groups).sortWithinPartitions(
            "merged_file", *sort_by
        )
        merged_df.write.parquet(
            f"{work_dir}/merged", partitionBy="merged_file", compression=codec
        )
        WriteAheadRecord(spark, f"{path}/_compaction").record(
            {"work": work_dir, "groups": groups}
        )
        finish_compaction(spark, path)


def finish_compaction(spark: SparkSession, path: str) -> None:
    """Replace the original files with the merged files, skipping moves that already completed."""

    def swap_files(group_id: int, files: list[str]) -> None:
        archive_dir = Location(spark, f"{plan['work']}/replaced/{group_id}")
        archive_dir.make_folder()
        for file in files:
            original = Location(spark, unquote(file))
            if original.exists():
                original.move_into(archive_dir.path)
        for merged_path in Location(
            spark, f"{plan['work']}/merged/merged_file={group_id}"
        ).children():
            Location(spark, merged_path).move_into(unquote(files[0]).rpartition("/")[0])

    wal_record = WriteAheadRecord(spark, f"{path}/_compaction")
    if plan := wal_record.unfinished():
        run_in_parallel(
            spark, *(partial(swap_files, *group) for group in enumerate(plan["groups"]))
        )
        wal_record.finish()


def _plan_compaction_pass(
    files_df: DataFrame, size_config: FileSizeConfig, max_files: int
) -> list[list[str]]:
    """Bin-pack each folder's small files, in name order, into groups of roughly equal size."""
    folder_window = Window.partitionBy("folder")
    total_bytes = F.sum("size").over(folder_window)
    preceding_bytes = F.sum("size").over(folder_window.orderBy("file")) - F.col("size")
    num_output_files = F.greatest(F.round(total_bytes / size_config.target), F.lit(1))
    bin_index = F.floor(preceding_bytes / total_bytes * num_output_files)
    selected_files = (
        files_df.where(F.col("size") < size_config.small)
        .withColumns({"peers": F.count("*").over(folder_window), "slot": bin_index})
        .where("peers > 1")
        .orderBy("folder", "file")
        .take(max(max_files, 2))
    )
    groups = groupby(selected_files, lambda row: (row.folder, row.slot))
    return [[row.file for row in group] for _, group in groups]


def _read_file_groups(spark: SparkSession, groups: list[list[str]]) -> DataFrame:
    """Read each file group into its own Spark partition, with the group ID in ``merged_file``."""
    assignments = [
        (file, group_id) for group_id, group in enumerate(groups) for file in group
    ]
    paths = (literal_path(unquote(file)) for file, _ in assignments)
    return (
        spark.read.parquet(*paths, mergeSchema=True)
        .withColumn("_file", F.col("_metadata.file_path"))
        .join(
            create_small_dataframe(spark, assignments, "_file string, merged_file int"),
            "_file",
        )
        .drop("_file")
        .repartitionById(len(groups), "merged_file")
    )
