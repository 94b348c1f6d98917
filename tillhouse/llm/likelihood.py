"""Text scoring with a hashed maximum-entropy language model trained on the corpus.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
A null text has only the end token. Tokens are identified by a 64-bit hash.

The *base* model assigns a token seen ``c`` times the probability
``(c + 0.5) / (N + 0.5 * (V + 1))``, for ``N`` training tokens and vocabulary size ``V``. The full
model identifies each of the ``V`` tokens by its rank, both as context and as outcome, and has one
extra outcome for unknown tokens. It predicts the token's symbol (word class), then the token
within that symbol. The most frequent tokens each have their own symbol. All others, including
unknown tokens, use the symbol of their suffix. The model is a proper distribution, and equals the
base model before training.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.maxent import MaxEntModel
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    TextSlices,
    map_batches,
    map_texts,
    slice_by_bytes,
    apply_text_udf,
)
from tillhouse.llm.texts import TextSpans, Texts
from tillhouse.llm.word_tree import SYMBOLS
from tillhouse.operators.layout import task_slots
from tillhouse.operators.numbering import rank_rows
from tillhouse.sources.staging import Staging

_END = 0
_ENDINGS = 127
_UNKNOWN = SYMBOLS - 1
_COMMONEST = _UNKNOWN - _ENDINGS
_SLICES_PER_COUNT = 16
# Scoring creates many 64-bit intermediates per rank, so use smaller slices to fit the CPU caches.
_SCORED_BYTES = SLICE_BYTES // 4
_WEIGHT_BLOCKS, _LEARNERS_PER_SUM = 192, 256
_MAX_WEIGHTS_SENT_PER_TOKEN = 8


@dataclass(frozen=True, eq=False)
class LikelihoodModel:
    """A fitted language model for scoring texts by log-likelihood.

    ``vocabulary`` is a materialized table with the ``count`` and ``rank`` of every ``token``.
    ``frequent`` holds the top-ranked tokens, which are sent to every task.
    """

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: pd.Index
    maxent: MaxEntModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        The scores are the log10 probabilities of the whole text under the base and full models.
        Rows are scored independently, even with null or duplicate ids. Empty input returns no rows.
        """
        trained = self.maxent
        unknown_rank = self.distinct_tokens

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            maxent = trained.working_copy()
            log_probs = np.log10(trained.tree.shares)
            for ranks, batch in _read_ranks(batches, _SCORED_BYTES):
                is_known = ranks.values >= 0
                words = ranks.like(np.where(is_known, ranks.values, unknown_rank))
                runs = maxent.tree.runs(words.values)
                symbols = np.where(
                    is_known, maxent.tree.symbols[runs], _COMMONEST + ~ranks.values
                )
                base_score = words.total(log_probs[runs])
                log_lift = words.total(maxent.log_lifts(words, symbols)) / math.log(10)
                yield {
                    "doc_id": batch["doc_id"],
                    "n_tokens": words.lengths,
                    "n_known": words.count(is_known),
                    "base_score": base_score,
                    "score": np.minimum(base_score + log_lift, 0.0),
                }

        rows = self._encode(docs, F.col("doc_id"), Staging(docs.sparkSession))
        num_partitions = max(task_slots(rows), rows.rdd.getNumPartitions())
        id_type = docs.schema["doc_id"].dataType.simpleString()
        schema = "n_tokens bigint, n_known bigint, base_score double, score double"
        return map_batches(
            self._look_up(rows, num_partitions),
            score_partition,
            f"doc_id {id_type}, {schema}",
        )

    def _encode(
        self, docs: DataFrame, passthrough_col: Column, staging: Staging
    ) -> DataFrame:
        """Materialize each text as token ``ranks``, plus the ``rare`` tokens left to look up.

        Each rare token gets a negative placeholder rank: the bitwise complement of its suffix id.
        """
        frequent = self.frequent

        def encode(texts: Texts) -> Columns:
            lower = texts.lower_ascii()
            tokens = _tokens(lower)
            ranks = frequent.get_indexer(tokens.values)
            encoded_ranks = tokens.like(ranks.astype(np.int32))
            rare_indices = np.flatnonzero(ranks < 0)
            encoded_ranks.values[rare_indices] = ~_token_suffixes(lower, rare_indices)
            return {
                "ranks": encoded_ranks.to_binary(),
                "rare": tokens.where(ranks < 0).to_lists(),
            }

        encoded = apply_text_udf(
            "text", encode, "ranks binary, rare array<bigint>"
        ).alias("encoded")
        rows = (
            docs.select(passthrough_col, encoded)
            .select("*", "encoded.*")
            .drop("encoded")
        )
        return staging.freeze(
            rows.withColumn("row", F.monotonically_increasing_id()), codec="zstd"
        )

    def _look_up(self, rows: DataFrame, num_partitions: int) -> DataFrame:
        """Add a ``found`` column with the ranks of each row's rare tokens (-1 if unknown)."""
        # Join only the rare tokens. Frequent tokens would be hot keys and skew the join.
        # Pack position and rank into one bigint: Spark collects and sorts it faster than a struct.
        num_outcomes = F.lit(self.distinct_tokens + 1).cast("bigint")
        packed = F.col("place") * num_outcomes + F.coalesce(F.col("rank") + 1, F.lit(0))
        ordered_ranks = F.transform(
            F.sort_array(F.collect_list("placed")), lambda x: x % num_outcomes - 1
        )
        rare_ranks = (
            rows.select("row", F.posexplode("rare").alias("place", "token"))
            .join(self.vocabulary.select("token", "rank"), "token", "left")
            .select("row", packed.alias("placed"))
            .repartition(num_partitions, "row")
            .groupBy("row")
            .agg(ordered_ranks.alias("found"))
        )
        repartitioned = rows.drop("rare").repartition(num_partitions, "row")
        return repartitioned.join(
            rare_ranks.hint("merge"), "row", "left"
        ).sortWithinPartitions("row")


def fit_likelihood_model(
    docs: DataFrame, *, syncs: int = 2, frequent_tokens: int = 1 << 18
) -> LikelihoodModel:
    """Build the vocabulary and train for one epoch over all rows, including duplicates.

    The texts are split into ``syncs`` shards, processed in sequence. For each shard, all learners
    take gradient steps from the same weights, and Spark averages the results. At most
    ``frequent_tokens`` tokens are sent to the tasks and the rest are looked up with a join, which
    does not affect their ranks or features. Empty input produces an empty vocabulary.
    """
    texts = docs.select("text")
    partial_counts = map_texts(
        texts, _partial_counts, "token bigint, ending tinyint, count bigint"
    )
    agg_exprs = F.sum("count").alias("count"), F.min("ending").alias("ending")
    order = F.desc("count"), F.col("ending"), F.col("token")
    with Staging(docs.sparkSession) as staging:
        counts = staging.freeze(partial_counts.groupBy("token").agg(*agg_exprs))
        ranked, vocab_size = rank_rows(
            counts, order, "rank", Staging(docs.sparkSession)
        )
    vocabulary = ranked.withColumn("rank", F.col("rank") - 1)
    top_tokens = (
        vocabulary.where(F.col("rank") < frequent_tokens)
        .select("rank", "token")
        .toArrow()
    )
    frequent = pd.Index(top_tokens.sort_by("rank")["token"].to_numpy())
    num_tokens, maxent = _init_model_from_counts(vocabulary)
    model = LikelihoodModel(vocabulary, num_tokens, vocab_size, frequent, maxent)

    num_learners = _learner_count(
        num_tokens // max(syncs, 1), maxent.weights.size, task_slots(texts)
    )
    num_partitions = max(num_learners, task_slots(texts))
    shard_col = F.pmod(F.xxhash64("text"), F.lit(max(syncs, 1))).alias("share")
    with Staging(docs.sparkSession) as staging:
        rows = model._encode(texts, shard_col, staging)
        for shard in range(syncs):
            shard_rows = model._look_up(
                rows.where(F.col("share") == shard), num_partitions
            )
            maxent = _train(maxent, shard_rows.coalesce(num_learners))
            # The allocators would otherwise retain the memory used by the collected updates.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()
    return replace(model, maxent=maxent)


def _learner_count(tokens: int, weights: int, slots: int) -> int:
    """Return the number of parallel training tasks, independent of the input partition count.

    Each task returns a full weight table, so the task count scales with the token count. Idle
    cores add learners only while the data transferred stays proportional to the corpus size.
    """
    min_learners = max(tokens // weights, 1)
    return max(min_learners, min(slots, _MAX_WEIGHTS_SENT_PER_TOKEN * min_learners))


def _tokens(lower: Texts) -> RaggedArray:
    words = lower.words.hashes
    return words.like(words.values.view(np.int64)).append(_END)


def _token_suffixes(lower: Texts, positions: np.ndarray) -> np.ndarray:
    """Return the suffix ids of the tokens at ``positions``, using 0 for the end token."""
    words = lower.words
    end_positions = words.offsets[1:] + np.arange(len(words))
    row_indices = np.searchsorted(end_positions, positions)
    is_word = positions != end_positions[row_indices]
    word_indices = (positions - row_indices)[is_word]
    offsets = np.array([0, len(word_indices)])
    spans = TextSpans(
        words.values[word_indices], offsets, words.sizes[word_indices], words.source
    )
    suffixes = np.zeros(len(positions), np.int8)
    suffixes[is_word] = spans.endings(2).hashes.values % _ENDINGS
    return suffixes


def _init_model_from_counts(vocabulary: DataFrame) -> tuple[int, MaxEntModel]:
    """Return the training token count and an untrained model initialized from unigram counts.

    Tokens with the same count and symbol form a run of consecutive ranks, so only one row per run
    is collected.
    """
    rank = F.col("rank")
    symbol = F.when(rank < _COMMONEST, rank).otherwise(F.col("ending") + _COMMONEST)
    runs = vocabulary.groupBy("count", symbol.alias("symbol"))
    runs = runs.agg(F.count("*").alias("size"), F.min(rank).alias("start")).toArrow()
    counts, sizes, symbols = (
        np.append(runs.sort_by("start")[name].to_numpy(), unknown_value)
        for name, unknown_value in (("count", 0), ("size", 1), ("symbol", _UNKNOWN))
    )
    num_tokens = int(counts @ sizes)
    probs = (counts + 0.5) / (num_tokens + 0.5 * sizes.sum())
    return num_tokens, MaxEntModel.untrained(probs, sizes, symbols, num_tokens)


def _read_ranks(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[RaggedArray, pa.RecordBatch]]:
    """Yield resolved token ranks with each batch slice. Only unknown tokens remain negative."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["ranks"], size)
    ):
        encoded = RaggedArray.from_arrow(chunk["ranks"], "i4")
        rare_ranks = chunk["found"].flatten().to_numpy()
        ranks = encoded.values.astype(np.int64)
        rare_indices = np.flatnonzero(encoded.values < 0)
        ranks[rare_indices[rare_ranks >= 0]] = rare_ranks[rare_ranks >= 0]
        yield encoded.like(ranks), chunk


def _partial_counts(slices: TextSlices) -> Iterator[Columns]:
    def sum_by_token(
        tokens: np.ndarray, get_suffixes: Callable, counts: np.ndarray | None
    ) -> Columns:
        codes, unique_tokens = pd.factorize(tokens)
        positions = np.empty(len(unique_tokens), np.int64)
        positions[codes] = np.arange(len(codes))
        totals = np.bincount(codes, counts).astype(int)
        return {
            "token": unique_tokens,
            "ending": get_suffixes(positions),
            "count": totals,
        }

    def count_tokens(texts: Texts) -> Columns:
        lower = texts.lower_ascii()
        return sum_by_token(
            _tokens(lower).values,
            lambda positions: _token_suffixes(lower, positions),
            None,
        )

    for partials in batched(
        (count_tokens(texts) for texts, _ in slices), _SLICES_PER_COUNT
    ):
        tokens, suffixes, counts = (
            np.concatenate([cols[key] for cols in partials]) for key in partials[0]
        )
        yield sum_by_token(tokens, suffixes.take, counts)


def _train(start: MaxEntModel, rows: DataFrame) -> MaxEntModel:
    """Train a model per partition and update ``start`` in place to their token-weighted average."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = start.working_copy()
        grad_sq_sums = np.zeros(len(model.weights), np.float32)
        num_tokens = 0
        for ranks, _ in _read_ranks(batches):
            model.learn(ranks, grad_sq_sums)
            num_tokens += len(ranks.values)
        before, after = (m.weights.reshape(_WEIGHT_BLOCKS, -1) for m in (start, model))
        for block in range(_WEIGHT_BLOCKS if num_tokens else 0):
            yield _make_update_record(
                block, num_tokens, num_tokens * (after[block] - before[block])
            )

    def merge_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _make_update_record(block, *totals)
            for block, totals in _sum_updates(batches).items()
        )

    # Tree-aggregate by weight block so that each task reads only a fraction of the updates.
    schema = "block bigint, tokens bigint, change binary"
    learner_group = (F.spark_partition_id() / _LEARNERS_PER_SUM).cast("int")
    updates = map_batches(rows, train_partition, schema).withColumn(
        "team", learner_group
    )
    for keys in (["block", "team"], ["block"]):
        updates = map_batches(updates.repartition(*keys), merge_updates, schema)
    # Each block now appears once, so apply updates batch by batch to avoid copying the table.
    for batch in updates.toArrow().to_batches():
        for block, (tokens, change) in _sum_updates([batch]).items():
            start.weights.reshape(_WEIGHT_BLOCKS, -1)[block] += change / tokens
    # Remove this step's shuffle files now instead of waiting for JVM garbage collection.
    updates._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return start


def _make_update_record(block: int, tokens: int, change: np.ndarray) -> Columns:
    change = RaggedArray.from_matrix(change[None]).to_binary()
    return {"block": np.array([block]), "tokens": np.array([tokens]), "change": change}


def _sum_updates(
    batches: Iterable[pa.RecordBatch],
) -> dict[int, tuple[int, np.ndarray]]:
    """Sum the token counts and weight changes for each block."""
    sums = {}
    for batch in batches:
        changes = RaggedArray.from_arrow(batch["change"], "f4")
        token_counts = batch["tokens"].to_pylist()
        for row, block in enumerate(batch["block"].to_pylist()):
            tokens, change = sums.get(block, (0, 0))
            sums[block] = tokens + token_counts[row], change + changes[row]
    return sums
