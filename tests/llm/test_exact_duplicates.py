"""Tests for exact deduplication."""

import hashlib
import re
from unittest.mock import patch

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan, rows
from tillhouse.llm import exact_duplicates as module
from tillhouse.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates

TEXTS = ["a b", "ab", "a\tb ", " a\nb", "A b", "a b", None, "", "x", "x", "x", "y"]
IDS = [1, 2, 4, 3, 5, 6, 7, 8, None, 9, 9, None]
EXPECTED = [
    *[(1, 3, 4, False), (2, 3, 4, False), (3, 3, 4, True), (4, 3, 4, False)],
    *[(5, 5, 1, True), (6, 6, 1, True), (7, 7, 2, True), (8, 7, 2, False)],
    *[(9, 9, 3, False), (9, 9, 3, True), (None, 9, 3, False), (None, None, 1, True)],
]


def verdicts(docs):
    return rows(find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept")


def test_keeps_one_row_per_group_by_longest_text_then_smallest_id(spark):
    assert verdicts(with_conflicting_columns(documents(spark, TEXTS, IDS))) == EXPECTED


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    with patch.object(
        module, "_with_digest", lambda df: df.withColumn("digest", F.lit(b"1"))
    ):
        assert verdicts(documents(spark, TEXTS, IDS)) == EXPECTED
        assert drop_exact_duplicates(documents(spark, TEXTS, IDS)).count() == 6


def test_digest_covers_full_text(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "!"]
    expected = [
        hashlib.sha256("".join(split_words(text)).encode()).hexdigest()
        for text in texts
    ]
    actual = rows(
        find_exact_duplicates(documents(spark, texts)), "doc_id", "text_sha256"
    )
    assert actual == list(enumerate(expected))


def test_skewed_group_is_aggregated_without_python_udfs(spark, spread_out):
    text_expr = (
        "if(id % 3 = 0, concat('hot', repeat(' ', int(id % 7))), string(id)) AS text"
    )
    result = find_exact_duplicates(
        spark.range(9000).selectExpr("id AS doc_id", text_expr)
    )
    groups = result.groupBy("group_size").agg(
        F.count_if("kept"), F.min("keep_id"), F.count("*")
    )
    assert rows(groups) == [(1, 6000, 1, 6000), (3000, 1, 6, 3000)]
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", physical_plan(result))


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = with_conflicting_columns(documents(spark, TEXTS, IDS))
    deduped_df = drop_exact_duplicates(docs)
    input_rows = docs.collect()
    assert deduped_df.columns == docs.columns
    assert sorted(map(str, deduped_df.collect())) == sorted(
        str(input_rows[i]) for i in (3, 4, 5, 6, 9, 11)
    )


def test_drop_exact_duplicates_shuffles_corpus_once(spark, staging, spread_out):
    deduped_df = drop_exact_duplicates(staging.freeze(documents(spark, TEXTS, IDS)))
    assert len(deduped_df.collect()) == 6
    final_plan = physical_plan(deduped_df).partition("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text", final_plan)) == 1


def test_empty_input_returns_empty_output(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
