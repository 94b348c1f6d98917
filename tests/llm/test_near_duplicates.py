"""Tests for near-duplicate detection, using brute-force pairwise comparison as the reference."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows
from tillhouse.llm import joins
from tillhouse.llm import near_duplicates as module
from tillhouse.llm.arrays import RaggedArray, mix64
from tillhouse.llm.components import connected_components
from tillhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.setsketch import estimate_jaccard, merge, sketch
from tillhouse.llm.tiles import SimilarityConfig
from tillhouse.session import create_small_dataframe


def brute_force_near_duplicates(texts):
    word_lists = [split_words(text, lower=True) for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in word_lists
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def make_adversarial_corpus():
    """Build texts above, below and exactly at the threshold, a long chain, and shared passages."""
    base, passage = prose(1, 150), prose(2, 80)
    chain = [f"w{i}" for i in range(400)]
    texts = [apply_random_edits(base, seed, seed % 9) for seed in range(150)]
    texts += [f"{passage} {prose(seed, seed % 40)}" for seed in range(100, 200)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 12)]
    for pair_id, shift in enumerate([10, 11] * 10):
        words = [f"pair{pair_id}x{i}" for i in range(85)]
        texts += [" ".join(words[:74]), " ".join(words[shift : shift + 74])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " and more",
        base.upper(),
    ]
    random.Random(0).shuffle(texts)
    return texts


def make_sketches(starts, size):
    return sketch(RaggedArray.from_matrix(mix64(np.add.outer(starts, np.arange(size)))))


def test_merged_sketches_equal_sketch_of_union():
    assert (merge(*make_sketches([0, 300], 500)) == make_sketches([0], 800)).all()


@pytest.mark.parametrize(
    ("shift", "size"), [(0, 700), (100, 700), (0, 525), (350, 700), (700, 9)]
)
def test_jaccard_estimates_are_unbiased_and_no_worse_than_minhash(shift, size):
    starts = 10_000 * np.arange(400)
    left = make_sketches(starts, 700)
    right = make_sketches(starts + shift, size)
    estimates = estimate_jaccard(left, right, np.array(700), np.array(size))
    overlap = min(700 - shift, size)
    true_jaccard = overlap / (700 + size - overlap)
    assert estimates.mean() == pytest.approx(true_jaccard, abs=0.005)
    assert (
        estimates.std()
        <= 1.1 * np.sqrt(true_jaccard * (1 - true_jaccard) / 256) + 0.002
    )


def test_groups_match_brute_force(spark):
    texts = make_adversarial_corpus()
    result = find_near_duplicates(with_conflicting_columns(documents(spark, texts)))
    assert rows(result) == brute_force_near_duplicates(texts)


def test_groups_match_brute_force_with_tiling_and_salting(
    spark, spread_out, monkeypatch
):
    monkeypatch.setattr(module, "BLOCK_SETS", 16)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    texts = make_adversarial_corpus()
    assert rows(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_near_duplicates(texts)


def test_treats_duplicate_ids_as_one_document_and_keeps_null_ids(spark):
    texts = [prose(1), prose(1), prose(1), prose(2), prose(2), prose(1), None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, [2, 2, 5, 5, 7, None, 8, 9])
    )
    deduped_df = drop_near_duplicates(docs)
    input_rows = docs.collect()
    assert sorted(map(str, deduped_df.collect())) == sorted(
        str(input_rows[i]) for i in (0, 1, 5, 6, 7)
    )


def test_empty_input_returns_empty_output(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_shuffled_path_forms_one_connected_component(spark, staging):
    path = random.Random(0).sample(range(-5, 35), 40)
    edges = create_small_dataframe(
        spark, [*pairwise(path), (50, 50), (51, None), (61, 60)], "a int, b int"
    )
    expected = [(node, -5) for node in sorted(path)] + [(60, 60), (61, 60)]
    assert rows(connected_components(edges, staging)) == expected


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="reliably"):
        SimilarityConfig(percent=50)
