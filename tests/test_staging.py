"""Tests for staging tables in the shared folder."""

import pytest

from tests.support import rows
from tillhouse.sources.staging import Staging


def test_staging_round_trips_rows_when_path_has_glob_characters(spark, shared):
    with Staging(spark) as staging:
        assert rows(staging.freeze(spark.range(2))) == [(0,), (1,)]


def test_failed_run_cleans_up_only_its_own_staging_tables(spark, shared):
    other_run_df = Staging(spark).freeze(spark.range(2))
    paths_before = set(shared.iterdir())
    with pytest.raises(RuntimeError), Staging(spark) as staging:
        staging.freeze(other_run_df)
        raise RuntimeError
    assert set(shared.iterdir()) == paths_before and other_run_df.count() == 2
