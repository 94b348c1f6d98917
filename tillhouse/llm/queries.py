"""Queries that run each operator on a full corpus and return results compact enough to audit.

The corpus folder contains ``documents.parquet`` and ``labels.parquet``. Documents marked
``held_out`` are excluded from training, so their results show how well the models generalise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, toxicity
from tillhouse.llm.exact_duplicates import find_exact_duplicates
from tillhouse.llm.language import fit_language_model
from tillhouse.llm.likelihood import fit_likelihood_model
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import plan_cascade
from tillhouse.llm.sharding import shard_documents
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokens import TokenizerFile, token_count, token_ids
from tillhouse.sources.inputs import input_path
from tillhouse.sources.staging import create_temp_folder

TOKENIZER_FILENAME = "word_bpe_49k.json"
FILE_END_ID, SEQUENCE_END_ID = 1, 2
NUM_SHARDS = 24


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(input_path(folder, "documents"))


def held_out(num_folds: int, fold: int) -> Column:
    """Flag rows whose ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the toxicity probability and predicted label for each document."""
    docs_df = read_documents(spark, folder)
    is_held_out = held_out(3, 1)
    labels_df = spark.read.parquet(input_path(folder, "labels"))
    model = toxicity.fit_toxicity(docs_df, labels_df.where(~is_held_out))
    scores_df = docs_df.select("doc_id", is_held_out, model.score().alias("score"))
    return scores_df.withColumn(
        "predicted", (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicates(read_documents(spark, folder))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    round_trip_col = bpe.round_trip("text", TokenizerFile.read(TOKENIZER_FILENAME))
    return (
        read_documents(spark, folder)
        .select("doc_id", round_trip_col.alias("coded"))
        .select(
            "doc_id",
            token_count("coded.ids").alias("n_tokens"),
            F.sha2("coded.ids", 256).alias("ids_sha256"),
            F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps it."""
    return find_exact_duplicates(read_documents(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted language and confidence score for each document."""
    docs_df = read_documents(spark, folder)
    is_held_out = held_out(4, 2)
    prediction = fit_language_model(docs_df.where(~is_held_out)).identify()
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        is_held_out,
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.ambiguous",
    )


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the full model."""
    docs_df = read_documents(spark, folder)
    is_held_out = held_out(5, 1)
    model = fit_likelihood_model(docs_df.where(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs_df).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, then read them back and summarise the rows."""
    ids = token_ids("text", TokenizerFile.read(TOKENIZER_FILENAME), FILE_END_ID)
    output_path = create_temp_folder(spark, "tokens").path
    write_token_files(
        read_documents(spark, folder).select("doc_id", ids.alias("ids")), output_path
    )
    return read_token_files(spark, output_path).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    docs_df = read_documents(spark, folder)
    report_df = docs_df.select("doc_id", plan_cascade(docs_df).report().alias("report"))
    flag_cols = {
        "base_failed": F.expr("n_words < 50 OR 2 * n_repeat_words > n_words"),
        "kept": F.isnull("rejected_by"),
    }
    return (
        report_df.select("doc_id", "report.*")
        .withColumns(flag_cols)
        .drop("rejected_by")
    )


def tokenize_and_pack(docs_df: DataFrame) -> DataFrame:
    """Tokenise and pack documents, returning each piece with its ``ids`` and ``ids_crc32`` checksum."""
    ids = token_ids("text", TokenizerFile.read(TOKENIZER_FILENAME), SEQUENCE_END_ID)
    pieces_df = pack_documents(docs_df.select("doc_id", ids.alias("ids")))
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return tokenize_and_pack(read_documents(spark, folder)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return shard_documents(
        read_documents(spark, folder), shards=NUM_SHARDS, carry=[checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
