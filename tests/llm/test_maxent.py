"""Tests that the MaxEnt model's optimizations reduce work without changing results."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from tests.llm.corpus import EDGE_CASE_TEXTS
from tillhouse.llm import likelihood, maxent, word_tree
from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.maxent import MaxEntModel
from tillhouse.llm.texts import Texts

SIZES = np.array([1] * 200 + [2, 17, 300, 5000])


def untrained():
    priors = np.full(len(SIZES), 1 / SIZES.sum())
    return MaxEntModel.untrained(
        priors, SIZES, np.arange(len(SIZES)) % 190, train_tokens=10**6
    )


def test_learn_matches_reference_adagrad():
    lengths = [0, 1, 2, 6000, 0, 3000]
    ranks = np.random.default_rng(0).zipf(1.2, sum(lengths)) % SIZES.sum()
    words = RaggedArray(ranks, lengths_to_offsets(lengths))
    model = untrained()
    reference = untrained()
    grad_sq_sums, expected_grad_sq_sums = np.zeros((2, len(model.weights)), np.float32)
    model.learn(words, grad_sq_sums)

    for _, weight_rows, nodes, target in reference._predictions(words):
        exp_logits = np.exp(
            reference.tree.priors[nodes] + reference.weights[weight_rows].sum(axis=0)
        )
        errors = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True)
            - np.eye(word_tree.BRANCHES)[target]
        )
        for feature_rows in weight_rows:
            unique_rows, inverse = np.unique(feature_rows, return_inverse=True)
            gradient = np.zeros((len(unique_rows), word_tree.BRANCHES))
            np.add.at(gradient, inverse, errors)
            expected_grad_sq_sums[unique_rows] += np.square(gradient).sum(axis=1)
            scales = np.sqrt(
                expected_grad_sq_sums[unique_rows] + maxent._PRIOR_EVIDENCE
            )
            reference.weights[unique_rows] -= (
                maxent._LEARNING_RATE * gradient / scales[:, None]
            )
    np.testing.assert_allclose(model.weights, reference.weights, atol=1e-4)
    np.testing.assert_allclose(
        grad_sq_sums, expected_grad_sq_sums, rtol=1e-3, atol=1e-4
    )


def test_scatter_add_is_used_only_for_duplicate_rows(monkeypatch):
    model = untrained()
    words = RaggedArray.from_matrix(
        np.random.default_rng(0).integers(200, size=(1, 500))
    )
    contexts = [
        indices
        for _, weight_rows, _, _ in model._predictions(words)
        for indices in weight_rows
    ]
    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(np, "add", add_spy)
    model.learn(words, np.zeros(len(model.weights), np.float32))
    rows_added = (
        sum(call.args[2].nbytes for call in add_spy.at.call_args_list)
        // model.weights[0].nbytes
    )
    assert rows_added == sum(len(indices) - len(set(indices)) for indices in contexts)


def test_working_copy_has_independent_cache_aligned_weights():
    model = untrained()
    model.weights[:] = np.random.default_rng(0).normal(size=model.weights.shape)
    weights = model.working_copy().weights
    assert weights.ctypes.data % 64 == 0 and not np.shares_memory(
        weights, model.weights
    )
    assert np.array_equal(weights, model.weights)


def test_runs_are_resolved_inside_and_outside_lookup_table(monkeypatch):
    monkeypatch.setattr(word_tree, "_LISTED_WORDS", 210)
    runs = untrained().tree.runs(np.arange(SIZES.sum()))
    assert np.array_equal(runs, np.repeat(np.arange(len(SIZES)), SIZES))


def test_suffixes_of_token_subset_match_full_computation():
    texts = Texts.from_arrow(
        pa.array([*EDGE_CASE_TEXTS, "a few more words"], pa.string())
    )
    suffixes = texts.words.endings(2).hashes.append(0).values % likelihood._ENDINGS
    for indices in (
        np.arange(len(suffixes)),
        np.arange(len(suffixes))[::-3],
        np.arange(0),
    ):
        assert np.array_equal(
            likelihood._token_suffixes(texts, indices), suffixes[indices]
        )
