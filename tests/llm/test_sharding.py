"""Tests for document sharding with best-fit bin packing."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows
from tillhouse.llm import sharding
from tillhouse.llm.best_fit import best_fit_decreasing, fit_into
from tillhouse.llm.sharding import shard_documents

deterministic_settings = settings(derandomize=True, database=None)


def shard_sizes(sharded_df):
    """Return bytes per shard, asserting that slots are contiguous and duplicates share a shard."""
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_df.collect():
        assert row["size"] == len((row.text or "").encode()) + 8
        rows_by_shard[row.shard].append(row)
        shards_by_text[row.text or ""].add(row.shard)
    assert all(len(shard_ids) == 1 for shard_ids in shards_by_text.values())
    assert all(
        sorted(row.slot for row in shard) == [*range(len(shard))]
        for shard in rows_by_shard.values()
    )
    return [
        sum(row["size"] for row in rows_by_shard[shard_id])
        for shard_id in range(len(rows_by_shard))
    ]


@deterministic_settings
@given(st.lists(st.integers(1, 120), max_size=80))
def test_best_fit_decreasing_matches_linear_search(sizes):
    free_space, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidates = [
            (free, bin_id)
            for bin_id, free in enumerate(free_space)
            if free >= sizes[item]
        ]
        _, expected[item] = min(candidates, default=(100, len(free_space)))
        free_space += [] if candidates else [100]
        free_space[expected[item]] -= sizes[item]
    assert dict(enumerate(best_fit_decreasing(sizes, 100))) == expected


@deterministic_settings
@given(st.lists(st.integers(1, 10**6), max_size=40), st.integers(1, 9))
def test_fit_into_does_not_exceed_bin_count(sizes, num_bins):
    assert set(fit_into(sizes, num_bins)) <= set(range(num_bins))


def test_shards_are_balanced_with_multi_level_packing(spark, spread_out, monkeypatch):
    for name, value in {"PARCELS": 240, "BATCH_GROUPS": 6, "ROWS_PER_RUN": 700}.items():
        monkeypatch.setattr(sharding, name, value)
    texts = [f"{n % 5000} " * (n % 5000 % 40 + 1) for n in range(6000)]
    sizes = shard_sizes(shard_documents(documents(spark, texts), shards=6))
    assert len(sizes) == 6 and max(sizes) < 1.02 * min(sizes)
    assert sum(sizes) == sum(len(text) + 8 for text in texts)


def test_oversized_group_is_isolated_and_other_shards_are_balanced(spark):
    texts = ["hot text" if n % 3 == 0 else f"{n:08}" for n in range(3000)]
    assert shard_sizes(shard_documents(documents(spark, texts), shards=5)) == [
        16_000,
        *[8000] * 4,
    ]


def test_sharding_by_capacity_minimizes_shard_count(spark):
    docs = documents(spark, ["x" * (size - 8) for size in (60, 50, 40, 30, 10, 10)])
    sharded_df = shard_documents(docs, capacity=100, group=F.col("doc_id"), carry=[])
    assert rows(sharded_df, "doc_id", "shard") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_assigns_edge_case_rows_and_overwrites_conflicting_columns(spark):
    ids = [None, None, 1, 1, *range(len(EDGE_CASE_TEXTS) * 2 - 4)]
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2, ids))
    sharded_df = shard_documents(
        docs, shards=24, carry=["text", "shard", "row", "tags"]
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "shard",
        "row",
        "tags",
        "size",
        "slot",
    ]
    assert sum(shard_sizes(sharded_df)) == 2 * sum(
        len((text or "").encode()) + 8 for text in EDGE_CASE_TEXTS
    )
    assert shard_documents(docs.limit(0), shards=24).isEmpty()


@pytest.mark.parametrize("target", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_of_shards_or_capacity(spark, target):
    with pytest.raises(ValueError, match="either"):
        shard_documents(documents(spark, []), **target)
