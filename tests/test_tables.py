"""Tests for table storage layout and for recovery from interrupted writes without data loss."""

import shutil
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest

from tests.support import list_data_files, physical_plan, rows
from tillhouse.operators.merge import plan_latest_version_merge, upsert
from tillhouse.session import get_shared_folder, create_small_dataframe
from tillhouse.sources.staging import Staging
from tillhouse.sources.tables import Field, Lake, Table, TableSpec

NOTES = TableSpec(
    "silver",
    "notes",
    (
        Field("id", width=5),
        Field("written", "date"),
        Field("version", "int", default="1"),
    ),
    key=("id",),
    by_day="written",
    sort_by=("id",),
)
EVE = date(2024, 12, 31)
NEW_YEAR = date(2025, 1, 1)
STORED_ROWS = [("a", EVE, 1), ("b", NEW_YEAR, 1), ("c", NEW_YEAR, 1)]


@pytest.fixture
def notes(lake):
    table = lake.table(NOTES)
    table.append(create_small_dataframe(lake.spark, STORED_ROWS[::-1], NOTES.schema))
    return table


def test_date_partitions_are_zero_padded_with_one_sorted_compressed_file(notes):
    files = sorted(list_data_files(notes.path))
    partition_paths = [file.rpartition("/")[0] for file in files]
    assert partition_paths == ["year=2024/month=12/day=31", "year=2025/month=01/day=01"]
    parquet_file = pq.ParquetFile(f"{notes.path}/{files[1]}")
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert parquet_file.read()["id"].to_pylist() == ["b", "c"]


def test_upsert_rewrites_only_affected_partitions(spark, notes):
    files_before = list_data_files(notes.path)
    upsert(
        notes,
        create_small_dataframe(
            spark, [("b", NEW_YEAR, 2), ("d", NEW_YEAR, 1)], NOTES.schema
        ),
    )
    assert rows(notes.read(), "id", "version") == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        ("d", 1),
    ]
    assert files_before & list_data_files(notes.path) == {
        file for file in files_before if "year=2024" in file
    }


def test_upsert_and_compaction_handle_glob_characters_in_path(spark, tmp_path):
    notes = Lake(spark, str(tmp_path / "lake [eu]")).table(NOTES)
    for row in STORED_ROWS:
        notes.append(create_small_dataframe(spark, [row], NOTES.schema))
    upsert(notes, create_small_dataframe(spark, [("a", EVE, 2)], NOTES.schema))
    notes.compact()
    assert rows(notes.read()) == [("a", EVE, 2), *STORED_ROWS[1:]]
    assert len(list_data_files(f"{notes.path}/year=2025")) == 1


def test_moving_last_row_out_of_partition_leaves_no_stale_copy(spark, notes, staging):
    updates_df = create_small_dataframe(
        spark, [("a", NEW_YEAR, 2), ("b", EVE, 0)], NOTES.schema
    )
    plan_latest_version_merge(notes, updates_df, "version", staging).apply()
    assert rows(notes.read()) == [("a", NEW_YEAR, 2), *STORED_ROWS[1:]]


def test_small_batch_merge_does_not_shuffle_unchanged_rows(spark, notes, staging):
    unchanged_rows = [(f"n{number}", NEW_YEAR, 1) for number in range(3000)]
    notes.append(create_small_dataframe(spark, unchanged_rows, NOTES.schema))
    updates_df = create_small_dataframe(
        spark, [("a", NEW_YEAR, 2), ("b", EVE, 0), ("d", EVE, 1)], NOTES.schema
    )
    with patch.object(notes, "replace_units", wraps=notes.replace_units) as replace_spy:
        plan_latest_version_merge(notes, updates_df, "version", staging).apply()
    assert "LeftAnti, BuildRight" in physical_plan(replace_spy.call_args.args[0])
    upsert(notes, create_small_dataframe(spark, [("c", NEW_YEAR, 0)], NOTES.schema))
    merged_rows = [
        ("a", NEW_YEAR, 2),
        ("b", NEW_YEAR, 1),
        ("c", NEW_YEAR, 0),
        ("d", EVE, 1),
    ]
    assert rows(notes.read()) == merged_rows + sorted(unchanged_rows)


def test_inserts_and_stale_versions_do_not_rewrite_existing_files(
    spark, notes, staging
):
    files_before = list_data_files(notes.path)
    updates_df = create_small_dataframe(
        spark, [("d", NEW_YEAR, 1), ("a", EVE, 0), STORED_ROWS[1]], NOTES.schema
    )
    merge_plan = plan_latest_version_merge(notes, updates_df, "version", staging)
    merge_plan.apply()
    assert merge_plan.days == [20250101] and files_before < list_data_files(notes.path)
    assert rows(notes.read()) == [*STORED_ROWS, ("d", NEW_YEAR, 1)]


def test_date_filtered_read_lists_only_matching_month_partitions(notes):
    for january_df in (
        notes.read([20250101, 20300101]),
        notes.read_between(20250101, 20991231),
    ):
        assert rows(january_df) == STORED_ROWS[1:]
        assert len(january_df.inputFiles()) == 1
    assert notes.read([20250102]).isEmpty() and notes.read([]).isEmpty()


def test_recovers_partition_missing_after_interrupted_overwrite(notes):
    def delete_partition_and_fail(*_):
        shutil.rmtree(f"{notes.path}/year=2025")
        raise OSError("stopped")

    with patch.object(
        Table, "_overwrite_units", delete_partition_and_fail
    ), pytest.raises(OSError):
        notes.replace_units(notes.read([20250101]).where("id = 'b'"), [20250101])
    with pytest.raises(RuntimeError, match="recover"):
        notes.append(notes.read())
    assert rows(notes.recover().read()) == STORED_ROWS[:2]


def test_append_does_not_commit_temporary_files_from_killed_write(spark, notes):
    stale_task_dir = Path(
        notes.path, "_temporary/0/task_202501010000_0001_m_000000/year=2024"
    )
    shutil.copytree(Path(notes.path, "year=2024"), stale_task_dir)
    for file in list(stale_task_dir.rglob("part-*")):
        file.rename(file.with_name(f"killed-{file.name}"))
    notes.append(create_small_dataframe(spark, [("d", EVE, 1)], NOTES.schema))
    assert rows(notes.read(), "id") == [("a",), ("b",), ("c",), ("d",)]


def test_register_adds_table_to_catalog_with_varchar_lengths_and_defaults(spark, notes):
    notes.register()
    assert rows(spark.table(notes.name), *NOTES.columns) == STORED_ROWS
    ddl = spark.sql(f"SHOW CREATE TABLE {notes.name}").first()[0]
    assert "VARCHAR(5)" in ddl and "DEFAULT 1" in ddl


def test_staging_uses_shared_folder_and_cleans_up_after_failure(spark):
    with pytest.raises(OSError), Staging(spark) as staging:
        (file,) = staging.freeze(spark.range(1, numPartitions=1)).inputFiles()
        staged_path = Path(file.removeprefix("file://"))
        assert staged_path.exists() and staged_path.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
        raise OSError("stopped")
    assert not staged_path.parent.parent.exists()


def test_shared_folder_must_be_configured_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
