"""Tests for likelihood scores: unigram baseline against plain Python, full model on unseen text."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows
from tillhouse.llm import likelihood
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.likelihood import fit_likelihood_model
from tillhouse.llm.maxent import SYMBOLS, MaxEntModel


def tokens(text):
    return [*split_words(text, lower=True), None]


def patterned(seed):
    """Generate triples whose first word predicts the third, which only a skip-gram captures."""
    rng = random.Random(seed)
    triples = (
        f"open{n} noise{rng.randrange(60)} close{n}"
        for n in rng.choices(range(20), k=99)
    )
    return " ".join(triples)


def paired(seed, shift=0):
    """Generate pairs whose first word predicts the second, from 1,200 words sharing one suffix."""
    pair_ids = random.Random(seed).choices(range(600), k=100)
    return " ".join(f"ask{n}ing tell{(n + shift) % 600}ing" for n in pair_ids)


def test_base_scores_are_exact_for_frequent_rare_and_unknown_tokens(spark, spread_out):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(1)]
    docs = with_conflicting_columns(documents(spark, train_texts))
    model = fit_likelihood_model(docs, syncs=0, frequent_tokens=50)
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.train_tokens == counts.total()

    texts = [*EDGE_CASE_TEXTS, "never seen words", prose(99), prose(99), prose(98)]
    ids = [*range(len(EDGE_CASE_TEXTS) + 1), 50, 50, None]
    scored = rows(model.score(with_conflicting_columns(documents(spark, texts, ids))))
    for doc_id, text, row in zip(ids, texts, scored, strict=True):
        train_counts = [counts[token] for token in tokens(text)]
        expected = sum(
            math.log10((count + 0.5) / smoothed_total) for count in train_counts
        )
        assert row[:3] == (doc_id, len(train_counts), sum(map(bool, train_counts)))
        assert row[3] == pytest.approx(expected, rel=1e-10) and row[4] == pytest.approx(
            expected, rel=1e-5
        )


def test_probabilities_sum_to_one_for_arbitrary_weights():
    rng = np.random.default_rng(0)
    priors = rng.dirichlet(np.ones(SYMBOLS))
    model = MaxEntModel.untrained(priors)
    model.weights[:] = rng.normal(size=model.weights.shape)
    continuations = RaggedArray.from_matrix(
        np.array([[7, 200, symbol] for symbol in range(SYMBOLS)])
    )
    assert priors @ np.exp(model.log_lifts(continuations)[2::3]) == pytest.approx(
        1, abs=1e-5
    )


def test_training_learns_word_order(spark):
    model = fit_likelihood_model(documents(spark, map(patterned, range(1500))))
    words = patterned(-1).split()
    texts = [patterned(9999), " ".join(random.Random(0).sample(words, len(words)))]
    (*_, ordered_base, ordered_score), (*_, shuffled_base, shuffled_score) = rows(
        model.score(documents(spark, texts))
    )
    # Learning the three word classes gains 0.48 per word, and the skip-gram adds another 0.43.
    assert (ordered_score - ordered_base) / len(words) > 0.7
    assert shuffled_score < shuffled_base


def test_distinguishes_words_sharing_a_symbol_as_contexts_and_targets(spark):
    frequent_word_texts = [" ".join(f"common{n}" for n in range(200))] * 400
    model = fit_likelihood_model(
        documents(spark, [*map(paired, range(1500)), *frequent_word_texts])
    )
    texts = [paired(-1), paired(-1, shift=1)]
    (*_, matched_base, matched_score), (*_, shifted_base, shifted_score) = rows(
        model.score(documents(spark, texts))
    )
    assert ((matched_score - matched_base) - (shifted_score - shifted_base)) / 100 > 0.5


def test_probabilities_sum_to_one_with_large_word_classes():
    rng = np.random.default_rng(0)
    sizes = np.array([1] * 40 + [2, 16, 17, 300, 5000])
    symbols = np.array([3] + [130] * 43 + [9])
    priors = rng.dirichlet(np.ones(len(sizes))) / sizes
    model = MaxEntModel.untrained(priors, sizes, symbols, train_tokens=10_000)
    model.weights[:] = rng.normal(size=model.weights.shape)
    continuations = RaggedArray.from_matrix(
        np.array([[7, 200, word] for word in range(sizes.sum())])
    )
    log_lifts = model.log_lifts(continuations)[2::3]
    assert np.repeat(priors, sizes) @ np.exp(log_lifts) == pytest.approx(1, abs=1e-5)
    assert len(set(log_lifts)) > 0.99 * sizes.sum()
    assert (
        MaxEntModel.untrained(priors, sizes, symbols, 1_000_000).weights.size
        > model.weights.size
    )


def test_scores_do_not_depend_on_frequent_token_limit(spark):
    train_df = documents(spark, map(paired, range(100)))
    test_df = documents(spark, [paired(-1), f"never seen {paired(-2)}", None])
    low_limit_scores, high_limit_scores = (
        np.array(
            rows(
                fit_likelihood_model(train_df, syncs=1, frequent_tokens=limit).score(
                    test_df
                )
            )
        )
        for limit in (5, 10_000)
    )
    assert low_limit_scores == pytest.approx(high_limit_scores, rel=1e-6)


def test_small_corpus_uses_few_training_partitions_on_large_cluster(spark, monkeypatch):
    train_calls = []

    def fake_train(initial_model, texts):
        train_calls.append((texts.rdd.getNumPartitions(), texts.count()))
        return initial_model

    monkeypatch.setattr(likelihood, "task_slots", lambda _: 40)
    with patch.object(likelihood, "_train", fake_train):
        fit_likelihood_model(documents(spark, map(paired, range(100))), syncs=1)
    assert train_calls == [(8, 100)]


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = fit_likelihood_model(documents(spark, []))
    ((_, n_tokens, n_known, base_score, score),) = rows(
        model.score(documents(spark, ["two words"]))
    )
    assert (model.train_tokens, n_tokens, n_known) == (0, 3, 0)
    assert (base_score, score) == pytest.approx((0, 0), abs=1e-5)
    assert model.score(documents(spark, [])).isEmpty()
