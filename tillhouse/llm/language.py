"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. Each bit splits the languages into two groups and is
predicted by a binary naive Bayes classifier over hashed character n-grams. A text is assigned the
language whose codeword is nearest to the predicted bits, which tolerates a few bit errors.
Decoding is loss-weighted (Escalera et al., 2010): for each language, a bit is weighted by its
classifier's accuracy on that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.calibration import fit_log_odds
from tillhouse.llm.tasks import (
    SLICE_BYTES,
    Columns,
    TextSlices,
    map_texts,
    apply_text_udf,
)
from tillhouse.llm.texts import Texts, is_letter

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
NUM_BUCKETS = 1 << BUCKET_BITS

_SMOOTHING = 0.01
_MAX_EXHAUSTIVE_LANGUAGES, _CODE_TRIALS = 5, 200
_NGRAM_BATCH_SIZE = 1 << 16
_SLICE_BYTES = SLICE_BYTES // MAX_NGRAM_LENGTH
# A prime near 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``code`` (codewords) and ``trust`` (decoding weights) have one row per language. ``weights``
    has one row per n-gram bucket.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    trust: np.ndarray

    def identify(
        self, text: Column | str = "text", min_score_gap: float = 0.5
    ) -> Column:
        """Classify each text, returning a struct of ``lang``, ``score`` (0 to 1) and ``ambiguous``.

        A text is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties are
        broken alphabetically. The result is ``und`` and ambiguous, with a score of 0, if the text
        is null or has no letters, or if the model has no languages.
        """

        def predict(texts: Texts) -> Columns:
            labels = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
            scores = np.zeros((len(texts), len(self.languages) + 2))
            if self.languages:
                has_letters = (
                    texts.code_points.count(is_letter(texts.code_points.values)) > 0
                )
                log_odds = (
                    _mean_weights(texts, self.weights)[has_letters] + self.intercepts
                )
                scores[has_letters, : len(self.languages)] = self.decode(log_odds)
                labels[has_letters] = np.array(self.languages, object)[
                    scores[has_letters].argmax(axis=1)
                ]
            second, best = np.sort(scores)[:, -2:].T
            lang = pa.array(labels, pa.string())
            return {
                "lang": lang,
                "score": best,
                "ambiguous": best - second < min_score_gap,
            }

        schema = "lang string, score double, ambiguous boolean"
        return apply_text_udf(text, predict, schema, _SLICE_BYTES)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Convert per-bit log-odds to language scores using a softmax over negative distances."""
        distances = sum(
            np.logaddexp(0, -sign * log_odds) @ (self.trust * (self.code == sign)).T
            for sign in (1, -1)
        )
        scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return scores / scores.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, *, max_calibration_rows: int = 20_000
) -> LanguageModel:
    """Fit a classifier on all rows with a non-null ``text`` and ``lang``.

    Supports up to ``MAX_LANGUAGES`` languages. N-gram counts include duplicate rows. The per-bit
    log-odds and decoding weights are then calibrated on at most ``max_calibration_rows`` distinct
    texts, sampled evenly across languages.
    """
    labelled = docs.select("text", "lang").where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    lang_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The rows have more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return LanguageModel((), *np.zeros((4, 0)))
    languages = tuple(lang for lang, _ in lang_counts)
    lang_id = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    labelled = labelled.select("text", lang_id.cast("int").alias("language"))

    code = build_codewords(len(languages))
    counts = _count_ngrams(labelled, len(languages))
    probs = (
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + _SMOOTHING / NUM_BUCKETS
    )
    positive, negative = (
        (code == sign) / (code == sign).sum(axis=0) for sign in (1, -1)
    )
    weights = np.log((probs.T @ positive) / (probs.T @ negative)).astype(np.float32)

    fractions = [
        max_calibration_rows / len(languages) / size for _, size in lang_counts
    ]
    lang_ids, margins = _sample_margins(
        labelled, weights, fractions, max_calibration_rows
    )
    coeffs = [
        fit_log_odds(column, bit[lang_ids] > 0)
        for column, bit in zip(margins.T, code.T)
    ]
    slopes, intercepts = np.reshape(coeffs, (-1, 2)).T

    num_correct = np.ones(code.shape)
    np.add.at(
        num_correct, lang_ids, (margins * slopes + intercepts) * code[lang_ids] > 0
    )
    bit_weights = num_correct * code.shape[1] / num_correct.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, code, weights * slopes.astype(np.float32), intercepts, bit_weights
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one codeword of 1 and -1 values per language.

    Small language sets use an exhaustive code, with one bit per binary split. Larger sets use the
    random candidate code with the largest minimum Hamming distance.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (num_languages - 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    num_bits = int(np.ceil(10 * np.log2(num_languages)))
    balanced_code = np.tile(np.resize([1, -1], num_languages)[:, None], num_bits)
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(_CODE_TRIALS))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _hash_ngrams(texts: Texts) -> RaggedArray:
    """Hash the n-grams ending at each character to buckets, collapsing separators to one space."""
    characters = texts.lower().code_points.append(ord(" "))
    letter_mask = characters.like(is_letter(characters.values, accents=True))
    normalized = characters.like(
        (characters.values - ord(" ")) * letter_mask.values + ord(" ")
    )
    characters = normalized.where(
        letter_mask.values | letter_mask.previous(False).values
    )

    buckets = np.empty((len(characters.values), MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros_like(characters.values)
    for order in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += characters.values
        hashes *= _HASH_FACTOR
        buckets[:, order] = hashes >> (32 - BUCKET_BITS)
        characters = characters.previous(ord(" "))
    return RaggedArray(buckets.ravel(), MAX_NGRAM_LENGTH * characters.offsets)


def _mean_weights(texts: Texts, weights: np.ndarray) -> np.ndarray:
    ngrams = _hash_ngrams(texts)
    totals = np.zeros((len(texts), weights.shape[1]))
    ones = np.ones(_NGRAM_BATCH_SIZE, np.float32)
    for row, length in enumerate(ngrams.lengths):
        for start in range(0, length, _NGRAM_BATCH_SIZE):
            terms = weights.take(ngrams[row][start : start + _NGRAM_BATCH_SIZE], axis=0)
            totals[row] += ones[: len(terms)] @ terms
    return totals / np.maximum(ngrams.lengths, 1)[:, None]


def _count_ngrams(labelled: DataFrame, num_languages: int) -> np.ndarray:
    def count_partition(slices: TextSlices) -> Iterator[Columns]:
        counts: dict[int, np.ndarray] = {}
        for texts, rows in slices:
            ngrams, lang_ids = _hash_ngrams(texts), rows["language"].to_numpy()
            for lang_id in np.unique(lang_ids):
                buckets = np.concatenate(
                    [ngrams[row] for row in np.flatnonzero(lang_ids == lang_id)]
                )
                counts[lang_id] = counts.get(lang_id, 0) + np.bincount(
                    buckets, minlength=NUM_BUCKETS
                )
        for lang_id, bucket_counts in counts.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield {
                "cell": int(lang_id) * NUM_BUCKETS + nonzero,
                "count": bucket_counts[nonzero],
            }

    partial_counts = map_texts(
        labelled, count_partition, "cell bigint, count bigint", _SLICE_BYTES
    )
    cells, totals = partial_counts.groupBy("cell").sum("count").toArrow().columns
    counts = np.zeros(num_languages * NUM_BUCKETS, np.float32)
    counts[cells.to_numpy()] = totals.to_numpy()
    return counts.reshape(num_languages, NUM_BUCKETS)


def _sample_margins(
    labelled: DataFrame, weights: np.ndarray, fractions: list[float], limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample texts using per-language ``fractions`` and return language ids and per-bit margins."""

    def compute_margins(texts: Texts) -> pa.Array:
        return RaggedArray.from_matrix(_mean_weights(texts, weights)).to_lists()

    hashed = labelled.withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
    )
    sample = hashed.where(F.col("draw") < F.get(F.lit(fractions), "language")).select(
        "language",
        F.xxhash64("draw").alias("turn"),
        apply_text_udf("text", compute_margins, "array<double>"),
    )
    # Hash-based sampling selects all copies of a text or none, so duplicates could fill the sample.
    distinct = sample.dropDuplicates(["turn", "language"])
    lang_ids, _, margins = (
        distinct.orderBy("turn", "language").limit(limit).toArrow().columns
    )
    margins = (
        margins.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(lang_ids), weights.shape[1])
    )
    return lang_ids.to_numpy(), margins
