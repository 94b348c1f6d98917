"""Exact deduplication using only built-in Spark functions.

Texts are duplicates if they are identical after removing ASCII whitespace. Null text is treated as
empty. Each group keeps the text with the most code points, breaking ties by the smallest
``doc_id``, nulls last.

A first pass counts digests, so texts with a unique digest need no comparison. The rest are
aggregated in three stages. Each stage groups by the full content as well as the digest, so a hash
collision can never merge different texts:

1. Each task reduces its own duplicates to one row before the shuffle.
2. Those rows are aggregated by digest and salt. Large groups are spread over many salts.
3. The per-salt results are combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.joins import HotKeySalter
from tillhouse.sources.staging import Staging

WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    The digest is computed after removing whitespace. Exactly one row per group is kept, even if
    duplicate rows share an id. Empty input produces empty output.
    """
    staging = Staging(docs_df.sparkSession)
    rows = _with_digest(docs_df.select("doc_id", "text"))
    duplicate_counts_df = _find_duplicate_digests(rows, staging)
    salter = HotKeySalter(duplicate_counts_df, "digest")
    rows = staging.freeze(
        salter.join(rows, duplicate_counts_df, "left").select(
            "doc_id",
            "digest",
            F.monotonically_increasing_id().alias("row"),
            _text_length().alias("length"),
            F.when(F.col("count").isNotNull(), _normalized_text()).alias("content"),
        )
    )
    candidates_df = rows.where(F.col("content").isNotNull())
    canonical_df = _aggregate_duplicate_groups(candidates_df, salter, "row")
    duplicates_df = salter.join(
        candidates_df, canonical_df, also_on=["content"]
    ).select(
        "doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
        "digest",
    )
    unique_df = rows.where(F.col("content").isNull()).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1), F.lit(True), "digest"
    )
    return (
        duplicates_df.union(unique_df)
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, preserving all columns regardless of name or type.

    Ties on length and id are broken by row values, so the result never depends on read order.
    """
    quoted_columns = [f"`{name.replace('`', '``')}`" for name in docs_df.columns]
    other_columns = [name for name in quoted_columns if name.lower() != "`text`"]
    rows = _with_digest(
        docs_df.select("doc_id", "text", F.struct(*other_columns).alias("others"))
    )
    duplicate_counts_df = _find_duplicate_digests(rows, Staging(docs_df.sparkSession))
    salter = HotKeySalter(duplicate_counts_df, "digest")
    digests_df = duplicate_counts_df.select("digest")

    # Both joins need exactly the same input columns, so Spark shuffles the rows only once.
    full_row = F.struct("others", "text")
    candidates_df = salter.join(rows, digests_df, "left_semi").select(
        "others.doc_id",
        "digest",
        _normalized_text().alias("content"),
        _text_length().alias("length"),
        F.xxhash64(F.to_json(full_row)).alias("tiebreak"),
        full_row.alias("carried"),
    )
    canonical_df = _aggregate_duplicate_groups(
        candidates_df, salter, "tiebreak"
    ).select("carried.*")
    unique_df = salter.join(rows, digests_df, "left_anti").select("others", "text")
    return (
        unique_df.union(canonical_df).select("others.*", "text").select(*quoted_columns)
    )


def _normalized_text() -> Column:
    text = F.coalesce("text", F.lit(""))
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def _text_length() -> Column:
    return F.coalesce(F.char_length("text"), F.lit(0))


def _with_digest(rows: DataFrame) -> DataFrame:
    # Make the digest non-nullable so that Spark doesn't recompute it for a join's null filter.
    return rows.withColumn(
        "digest", F.coalesce(F.unhex(F.sha2(_normalized_text(), 256)), F.lit(b""))
    )


def _find_duplicate_digests(rows: DataFrame, staging: Staging) -> DataFrame:
    return staging.freeze(rows.groupBy("digest").count().where(F.col("count") > 1))


def _aggregate_duplicate_groups(
    candidates_df: DataFrame, salter: HotKeySalter, tiebreak: str
) -> DataFrame:
    """Return ``winner`` and ``group_size`` per content, plus the winner's ``carried`` if present."""
    rank = F.struct(
        (-F.col("length")).alias("brevity"),
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        tiebreak,
    )
    aggregations = [
        F.min("winner").alias("winner"),
        F.sum("group_size").alias("group_size"),
    ]
    if "carried" in candidates_df.columns:
        aggregations.append(F.min_by("carried", "winner").alias("carried"))
    # A key's rows share one salt per task, so Spark's partial aggregation is the map-side stage.
    return (
        salter.salted(candidates_df, F.spark_partition_id())
        .withColumns({"winner": rank, "group_size": F.lit(1)})
        .groupBy("digest", "salt", "content")
        .agg(*aggregations)
        .groupBy("digest", "content")
        .agg(*aggregations)
    )
