"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table
directory. All stages but the last are filters that pass every column through unchanged,
regardless of its name. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.exact_duplicates import drop_exact_duplicates
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import tokenize_and_pack, read_documents
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity
from tillhouse.sources.inputs import input_path
from tillhouse.sources.staging import Staging


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labeled documents and drop all documents scored as toxic.

    Null and empty texts are kept. Nothing is dropped unless both label classes are present.
    """
    labels = spark.read.parquet(input_path(sf_dir, "labels"))
    return drop_toxic(docs, fit_toxicity(docs, labels))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping one row: longest text, then smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate group, and all rows with a null ID or no words."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack each row, returning its pieces with token IDs and sequence positions.

    A null or empty text produces only the end token.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each.

    Each output is released as soon as the next is written, so at most two are stored at a time.
    """
    docs = read_documents(spark, sf_dir)
    previous_staging = None
    for _, stage in STAGES:
        staging = Staging(spark)
        docs = staging.freeze(stage(spark, docs, sf_dir), codec="zstd")
        if previous_staging:
            previous_staging.release()
        previous_staging = staging
    return docs
