"""Tests that compaction rewrites files without changing the data."""

from itertools import count
from unittest.mock import patch

import pytest

from tests.support import list_data_files, make_feeds, payment, rows
from tillhouse.jobs.fact_load import load_fact
from tillhouse.jobs.upkeep import compact_lake
from tillhouse.model import FACT, LOAD_HISTORY
from tillhouse.sources.compaction import FileSizeConfig, compact
from tillhouse.sources.files import Location

FILE_SIZES = FileSizeConfig(small=20_000, target=80_000)


@pytest.fixture
def path(spark, tmp_path):
    """Write two partitions of four small files each, plus one large file in the first."""
    table_path = str(tmp_path / "a table")
    large_df = spark.range(3000).selectExpr("id", "md5(string(id)) AS text")
    small_df = large_df.limit(40).selectExpr(
        "*", "if(id % 2 = 0, 'a', 'b:c d') AS part"
    )
    small_df.repartition(4).write.parquet(table_path, partitionBy="part")
    large_df.coalesce(1).write.parquet(f"{table_path}/part=a", mode="append")
    return table_path


@pytest.mark.parametrize("files_per_pass", [5, 100])
def test_compaction_merges_small_files_and_skips_large_files(
    spark, path, files_per_pass
):
    expected_rows = rows(spark.read.parquet(path))
    files_before = list_data_files(path)
    compact(spark, path, FILE_SIZES, files_per_pass)
    files_after = list_data_files(path)
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        9,
        3,
        1,
    )
    assert rows(spark.read.parquet(path)) == expected_rows
    compact(spark, path, FILE_SIZES)
    assert list_data_files(path) == files_after


def fail_after_moves(max_moves):
    """Return a patch that makes file moves raise OSError after ``max_moves`` moves."""
    original_move = Location.move_into
    move_counter = count()

    def failing_move(file, folder):
        if next(move_counter) >= max_moves:
            raise OSError("stopped")
        original_move(file, folder)

    return patch.object(Location, "move_into", failing_move)


@pytest.mark.parametrize("moves_made", [2, 5])
def test_interrupted_compaction_is_recovered_on_next_run(spark, path, moves_made):
    expected_rows = rows(spark.read.parquet(path))
    with fail_after_moves(moves_made), pytest.raises(OSError):
        compact(spark, path, FILE_SIZES)
    compact(spark, path, FILE_SIZES)
    assert (rows(spark.read.parquet(path)), len(list_data_files(path))) == (
        expected_rows,
        3,
    )


def test_load_recovers_interrupted_compaction_before_reading_fact(spark, lake):
    card = [
        payment("T1", version=1),
        payment("T2", version=2),
        payment("T1", 7, version=3),
    ]
    load_fact(lake, make_feeds(spark, card[:1]), "run-1")
    load_fact(lake, make_feeds(spark, card[:2]), "run-2")
    with fail_after_moves(2), pytest.raises(OSError):
        compact_lake(lake)
    load_fact(lake, make_feeds(spark, card), "run-3")
    compact_lake(lake)
    assert rows(lake.table(FACT).read(), "fact_money_in_sk", "amount") == [
        (1, 7),
        (2, 100),
    ]
    assert len(list_data_files(lake.table(LOAD_HISTORY).path)) == 1
