"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic texts.

Words are lowercased sequences of letters. Those significantly more frequent in toxic texts are
*markers* and get their own token. Every other word backs off to a *grade*: a bucket for how strongly
the word or its stem is associated with the toxic class. Words in a grade share a token, so the
models learn a weight even for words seen once, while a text's topic and language can't outweigh
the few informative words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, mix64
from tillhouse.llm.calibration import fit_log_odds, sigmoid
from tillhouse.llm.joins import broadcast_if_small
from tillhouse.llm.kneser_ney import ClassBigramModels
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    TextSlices,
    map_texts,
    apply_text_udf,
)
from tillhouse.llm.texts import Texts
from tillhouse.sources.staging import Staging

TOXICITY_THRESHOLD = 0.7

# A marker must pass a G-test at p <= 0.001 and have 10x the relative document frequency in toxic texts.
_MIN_EVIDENCE, _MIN_LIFT = 10.83, 10.0
# Grades are log2 buckets of occurrence counts, so this many cover any sample size.
_GRADES, _STEM_BYTES = 32, 6
# Pseudo-count added to the text length to smooth the log-likelihood ratios of short texts.
_PRIOR_WORDS = 100
# Above this log-likelihood ratio, in nats per word, the margin grows only logarithmically.
_STRONG_RATIO = 0.005
_FINGERPRINTS, _FINGERPRINT_WORDS = 3, 5
_FOLDS, _MIN_CALIBRATION_EXAMPLES = 4, 10


@dataclass(frozen=True, eq=False)
class ClassCounts:
    """Non-toxic and toxic document frequencies per key. The last column is for unknown keys."""

    keys: pd.Index
    counts: np.ndarray

    @classmethod
    def gather(cls, counts_df: DataFrame) -> ClassCounts:
        keys, *counts = (column.to_numpy() for column in counts_df.toArrow().columns)
        return cls(
            pd.Index(keys), np.pad(np.array(counts, np.float32), [(0, 0), (0, 1)])
        )

    def of(self, keys: RaggedArray) -> np.ndarray:
        return self.counts.take(self.keys.get_indexer(keys.values), axis=1)


@dataclass(frozen=True, eq=False)
class ToxicLexicon:
    """Class counts for all toxicity-associated words and stems, and for example fingerprints.

    One occurrence in a non-toxic example cancels ``offset`` occurrences in toxic examples.
    """

    forms: ClassCounts
    examples: ClassCounts
    offset: float

    def grades(self, texts: Texts, term_hashes: RaggedArray) -> np.ndarray:
        """Return the log2 bucket of each word's net toxic count, or of its stem's if higher.

        A net count of zero gives grade 0. A training example is excluded from the counts when
        grading it or its near-duplicates, since words unique to it would otherwise leak its label.
        """
        duplicate_counts = self.examples.of(_minhash_fingerprints(texts)).reshape(
            2, -1, _FINGERPRINTS
        )
        self_counts = np.repeat(
            np.median(duplicate_counts, axis=2), term_hashes.lengths, axis=1
        )
        nontoxic, toxic = np.maximum(self.forms.of(term_hashes) - self_counts, 0)
        net_counts = np.maximum(toxic - self.offset * nontoxic, 0)
        net_counts = np.maximum(net_counts[::2], net_counts[1::2])
        return np.log2(1 + net_counts).astype(int) + (net_counts > 0)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Word-to-token mapping, per-class bigram models, and linear margin-to-log-odds calibration."""

    markers: pd.Index
    leanings: ToxicLexicon
    models: ClassBigramModels
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, assuming equal class priors.

        Null texts and texts without words score 0.
        """

        def score_batch(texts: Texts) -> pa.Array:
            margins = self._margins(texts)
            probabilities = sigmoid(
                self.slope * np.nan_to_num(margins) + self.intercept
            )
            return pa.array(np.where(np.isnan(margins), 0.0, probabilities))

        return apply_text_udf(text, score_batch, "double")

    def margin(self, text: Column | str = "text") -> Column:
        """Return the damped per-word log-likelihood ratio (toxic vs. non-toxic), or NaN if no words."""
        return apply_text_udf(
            text, lambda texts: pa.array(self._margins(texts)), "double"
        )

    def _margins(self, texts: Texts) -> np.ndarray:
        prev_tokens, tokens = _extract_bigrams(texts, self.markers, self.leanings)
        nontoxic_logp, toxic_logp = self.models.log_probabilities(
            prev_tokens.values, tokens.values
        ).T
        log_ratios = tokens.total(toxic_logp - nontoxic_logp) / (
            tokens.lengths + _PRIOR_WORDS
        )
        return np.where(
            tokens.lengths > 0, np.arcsinh(log_ratios / _STRONG_RATIO), np.nan
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 200_000,
    max_markers: int = 50_000,
    max_bigrams: int = 1_000_000,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labels are sampled by id hash and broadcast, so the corpus is never
    shuffled. The model keeps counts for all toxicity-associated words and stems in the sample. The
    top ``max_markers`` words get their own token, and the ``max_bigrams`` most frequent token
    bigrams are kept.

    Label rows containing nulls are ignored, and a document with conflicting labels is treated as
    toxic. Exact and near-duplicates count once. If no word is associated with toxicity, every text
    with words scores 0.5.
    """
    sample_df = F.broadcast(_sample_labels(labels_df, max_examples))
    labelled_df = docs_df.select("doc_id", "text").join(sample_df, "doc_id")
    with Staging(docs_df.sparkSession) as staging:
        examples_df = _deduplicate_examples(
            labelled_df.select("text", "toxic"), staging
        )

        def fit(train_df: DataFrame) -> ToxicityModel:
            markers = _select_marker_words(train_df, max_markers)
            lexicon = _build_toxic_lexicon(train_df)
            models = _fit_bigram_models(train_df, markers, lexicon, max_bigrams)
            return ToxicityModel(markers, lexicon, models)

        model = calibration_model = fit(examples_df)
        if model.leanings.forms.keys.empty:
            return model
        # Calibrate margins on a holdout set if it has enough examples of each class.
        is_holdout = F.pmod("content", F.lit(_FOLDS)) == 0
        if (
            min(_count_examples_per_class(examples_df.where(is_holdout)))
            >= _MIN_CALIBRATION_EXAMPLES
        ):
            calibration_model, examples_df = fit(
                examples_df.where(~is_holdout)
            ), examples_df.where(is_holdout)
        margins = staging.freeze(
            examples_df.select(calibration_model.margin().alias("margin"), "toxic")
        )
        margins = margins.dropna().limit(max_examples).toArrow()
    slope, intercept = fit_log_odds(
        margins["margin"].to_numpy(), margins["toxic"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept) if slope > 0 else model


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, with all columns. Rows are scored independently."""
    return docs_df.where(model.score() < threshold)


def _words(texts: Texts) -> RaggedArray:
    lowercased = texts.lower()
    word_hashes = lowercased.runs(lowercased.in_letter).hashes
    return word_hashes.like(word_hashes.values.view(np.int64))


def _hash_words_and_stems(texts: Texts) -> RaggedArray:
    """Return interleaved hashes: each word followed by its stem."""
    lowercased = texts.lower()
    words = lowercased.runs(lowercased.in_letter)
    hashes = words.hashes.values, ~words.beginnings(_STEM_BYTES).hashes.values
    return RaggedArray(
        np.stack(hashes, axis=1).ravel().view(np.int64), 2 * words.offsets
    )


def _minhash_fingerprints(texts: Texts) -> RaggedArray:
    shingles = texts.lower_ascii().words.hashes.append(0).windows(_FINGERPRINT_WORDS)
    min_hashes = [
        np.minimum.reduceat(shingles.values * (multiplier | 1), shingles.offsets[:-1])
        for multiplier in mix64(np.arange(_FINGERPRINTS))
    ]
    return RaggedArray.from_matrix(np.stack(min_hashes, axis=1).view(np.int64))


def _extract_bigrams(
    texts: Texts, markers: pd.Index, lexicon: ToxicLexicon
) -> tuple[RaggedArray, RaggedArray]:
    """Return the previous and current token id for each word.

    Ids are assigned to grades first, then markers, then the start-of-text token.
    """
    term_hashes = _hash_words_and_stems(texts)
    marker_idx = markers.get_indexer(term_hashes.values[::2])
    grades = lexicon.grades(texts, term_hashes)
    tokens = RaggedArray(
        np.where(marker_idx < 0, grades, _GRADES + marker_idx), term_hashes.offsets // 2
    )
    return tokens.previous(_GRADES + len(markers)), tokens


def _sample_labels(labels_df: DataFrame, limit: int) -> DataFrame:
    """Return one label for each of the ``limit`` ids with the smallest hashes.

    Most other rows are filtered out before the shuffle.
    """
    valid_df = labels_df.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    (num_ids,) = valid_df.select(F.approx_count_distinct("doc_id")).first()
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_by_id = valid_df.where(hash_fraction * num_ids <= 2 * limit).groupBy(
        "doc_id"
    )
    return (
        candidates_by_id.agg(F.max("toxic").alias("toxic"))
        .orderBy(hash_fraction, "doc_id")
        .limit(limit)
    )


def _deduplicate_examples(labelled_df: DataFrame, staging: Staging) -> DataFrame:
    """Deduplicate examples that share a label and a MinHash value.

    Otherwise every word of a heavily duplicated text would become a marker.
    """
    fingerprints = apply_text_udf(
        "text", lambda texts: _minhash_fingerprints(texts).to_lists(), "array<long>"
    )
    examples_df = staging.freeze(
        labelled_df.withColumns(
            {
                "content": F.xxhash64("text"),
                "row": F.monotonically_increasing_id(),
                "fingerprints": fingerprints,
            }
        )
    )
    retained_ids_df = staging.freeze(
        examples_df.select("toxic", "content", "row", F.posexplode("fingerprints"))
        .groupBy("toxic", "pos", "col")
        .agg(F.min(F.struct("content", "row"))["row"].alias("row"))
        .groupBy("row")
        .count()
        .where(F.col("count") == _FINGERPRINTS)
        .select("row")
    )
    return examples_df.join(broadcast_if_small(retained_ids_df), "row", "left_semi")


def _count_examples_per_class(examples_df: DataFrame) -> tuple[int, int]:
    return tuple(
        examples_df.select(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()
    )


def _count_slice_by_class(keys: RaggedArray, batch: pa.RecordBatch) -> Columns:
    """Count the occurrences of each key in the non-toxic and toxic rows of a slice."""
    codes, unique_keys = pd.factorize(keys.values)
    is_toxic = np.repeat(batch["toxic"].to_numpy(zero_copy_only=False), keys.lengths)
    nontoxic, toxic = (
        np.bincount(2 * codes + is_toxic, None, 2 * len(unique_keys)).reshape(-1, 2).T
    )
    return {"key": unique_keys, "ordinary": nontoxic, "toxic": toxic}


def _count_by_class(
    examples_df: DataFrame, extract_keys: Callable[[Texts], RaggedArray]
) -> DataFrame:
    def count_partition(slices: TextSlices) -> Iterator[Columns]:
        return (
            _count_slice_by_class(extract_keys(texts), batch) for texts, batch in slices
        )

    schema = "key bigint, ordinary bigint, toxic bigint"
    counts_df = map_texts(
        examples_df.select("text", "toxic"), count_partition, schema, 4 * SLICE_BYTES
    )
    return counts_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("ordinary", "toxic"))
    )


def _select_marker_words(examples_df: DataFrame, limit: int) -> pd.Index:
    class_sizes = _count_examples_per_class(examples_df)
    total_nontoxic, total_toxic = (F.lit(float(size)) for size in class_sizes)
    # Multiple-testing correction: larger samples test more words, so raise the threshold
    # to limit false positives.
    min_g_statistic = max(_MIN_EVIDENCE, 2 * math.log1p(sum(class_sizes) / 2))
    nontoxic = F.col("ordinary")
    toxic = F.col("toxic")

    def entropy(a: Column, b: Column) -> Column:
        total_term, *count_terms = (
            n * F.log(F.greatest(n, F.lit(1))) for n in (a + b, a, b)
        )
        return total_term - sum(count_terms)

    g_statistic = 2 * (
        entropy(total_nontoxic, total_toxic)
        - entropy(nontoxic, toxic)
        - entropy(total_nontoxic - nontoxic, total_toxic - toxic)
    )
    markers_df = (
        _count_by_class(examples_df, lambda texts: _words(texts).distinct())
        .where(toxic * total_nontoxic > _MIN_LIFT * nontoxic * total_toxic)
        .where(g_statistic >= min_g_statistic)
        .orderBy(g_statistic.desc(), "key")
        .limit(limit)
    )
    return pd.Index(markers_df.toArrow()["key"].to_numpy())


def _build_toxic_lexicon(examples_df: DataFrame) -> ToxicLexicon:
    total_nontoxic, total_toxic = _count_examples_per_class(examples_df)
    prior_odds = max(total_toxic, 1) / max(total_nontoxic, 1)
    # Weight each occurrence by its log-likelihood ratio under the minimum marker lift vs. no lift.
    nontoxic_weight = math.log((1 + _MIN_LIFT * prior_odds) / (1 + prior_odds))
    offset = nontoxic_weight / (math.log(_MIN_LIFT) - nontoxic_weight)
    # Include terms whose net toxic count is only positive once the graded example is excluded.
    is_candidate = F.col("toxic") > offset * F.greatest(F.col("ordinary") - 1, F.lit(0))
    term_counts_df = _count_by_class(
        examples_df, lambda texts: _hash_words_and_stems(texts).distinct()
    )
    return ToxicLexicon(
        ClassCounts.gather(
            term_counts_df.where(is_candidate & F.lit(total_nontoxic > 0))
        ),
        ClassCounts.gather(_count_by_class(examples_df, _minhash_fingerprints)),
        offset,
    )


def _fit_bigram_models(
    examples_df: DataFrame, markers: pd.Index, lexicon: ToxicLexicon, limit: int
) -> ClassBigramModels:
    vocab_size = _GRADES + len(markers) + 1

    def encode_bigrams(texts: Texts) -> RaggedArray:
        prev_tokens, tokens = _extract_bigrams(texts, markers, lexicon)
        return tokens.like(prev_tokens.values * vocab_size + tokens.values)

    count_desc = (F.col("ordinary") + F.col("toxic")).desc()
    top_bigrams = (
        _count_by_class(examples_df, encode_bigrams)
        .orderBy(count_desc, "key")
        .limit(limit)
        .toArrow()
    )
    bigrams, *counts = (column.to_numpy() for column in top_bigrams.columns)
    return ClassBigramModels.from_counts(vocab_size, bigrams, np.stack(counts, axis=1))
