"""Tests for the text batch helpers, checked against pure Python implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import split_words
from tillhouse.llm.joins import HotKeySalter
from tillhouse.llm.tasks import slice_by_bytes, apply_text_udf
from tillhouse.llm.texts import Texts

text_batches = st.lists(st.none() | st.text("aB \n\x00é😀 ", max_size=40), max_size=8)


def decode_spans(spans):
    ends = spans.values + spans.sizes
    return [
        spans.source[start:end].tobytes().decode()
        for start, end in zip(spans.values, ends)
    ]


def has_same_grouping(hashes, values):
    return (
        len(set(zip(hashes, values, strict=True)))
        == len(set(hashes))
        == len(set(values))
    )


@settings(derandomize=True, database=None, deadline=None)
@given(text_batches)
def test_word_and_ngram_hashes_match_iff_values_match(batch):
    texts = Texts.from_arrow(pa.array(["sliced off", *batch], pa.string())[1:])
    expected = [split_words(text, lower=True) for text in batch]
    words = texts.lower_ascii().words
    assert words.lengths.tolist() == list(map(len, expected))
    assert decode_spans(words) == sum(expected, [])
    assert has_same_grouping(words.hashes.values, sum(expected, []))
    trigrams = [
        tuple(w[i : i + 3]) for w in expected if w for i in range(max(len(w) - 2, 1))
    ]
    assert has_same_grouping(words.hashes.windows(3).values, trigrams)
    letter_counts = [sum(map(str.isalpha, text or "")) for text in batch]
    assert texts.count(texts.starts_letter).tolist() == letter_counts


def test_long_word_hash_depends_on_every_position():
    words = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    hashes = Texts.from_arrow(pa.array([" ".join(words)])).words.hashes.values
    assert len(set(hashes)) == 100


def test_slice_by_bytes_covers_all_rows_without_splitting_any():
    column = pa.array(["ab", None, "cd", "x" * 50, "", "ef"])
    assert [(part.start, part.stop) for part in slice_by_bytes(column, 5)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
    assert not list(slice_by_bytes(column[:0]))


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    def count_characters(texts):
        return pa.array(texts.code_points.lengths)

    # Synthetic text with one deliberately invalid byte.
    invalid_utf8 = F.lit(b"a\xffb").cast("string")
    assert (
        spark.range(1)
        .select(apply_text_udf(invalid_utf8, count_characters, "bigint"))
        .first()[0]
        == 3
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, spread_out):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    key_counts_df = skewed_df.groupBy("key").count()
    joined_df = HotKeySalter(key_counts_df, "key").join(skewed_df, key_counts_df)
    partition_stats = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("count"))
        .collect()
    )
    assert sum(stats[2] for stats in partition_stats) == 10_000**2 + 20_000
    assert max(stats[1] for stats in partition_stats) < 6_000
