"""Tests for the toxicity classifier. All texts and insults are synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    apply_random_edits,
    insulting,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.kneser_ney import ClassBigramModels
from tillhouse.llm.toxicity import TOXICITY_THRESHOLD, drop_toxic, fit_toxicity
from tillhouse.session import create_small_dataframe

DUPLICATED_TOXIC_TEXT = insulting(999)
XFAIL_RARE_INSULTS = pytest.mark.xfail(
    reason="Insults seen twice share a grade with harmless words, so some texts are missed",
    strict=True,
)


def labels(spark, label_rows):
    return create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on clean, toxic and edge-case texts, plus 300 near-duplicates of a toxic text."""
    clean = [*map(prose, range(400)), *EDGE_CASE_TEXTS]
    toxic = [
        *map(insulting, range(400, 500)),
        *(apply_random_edits(DUPLICATED_TOXIC_TEXT, n, 1) for n in range(300)),
    ]
    label_rows = [
        *enumerate([0] * len(clean) + [1] * len(toxic)),
        (None, 1),
        (0, None),
        (1, 0),
    ]
    docs = with_conflicting_columns(documents(spark, clean + toxic))
    return fit_toxicity(docs.union(docs.limit(5)), labels(spark, label_rows))


def test_class_models_are_normalized_and_back_off_to_shared_counts():
    bigrams = np.array([0, 1, 3, 5])
    counts = np.array([[9, 4], [0, 2], [0, 2], [1, 0]])
    models = ClassBigramModels.from_counts(3, bigrams, counts)
    for prev_token in range(3):
        probs = np.exp(models.log_probabilities(np.full(3, prev_token), np.arange(3)))
        assert probs.sum(axis=0) == pytest.approx([1, 1])
    # Token 1 is unseen in class 0, so two backoff weights scale its shared probability, 1.5 / 5.5.
    unseen_prob = np.exp(models.log_probabilities(np.array([0]), np.array([1])))[0, 0]
    assert unseen_prob == pytest.approx(0.75 / 9 * 0.75 * 1.5 / 5.5)


def test_classifies_unseen_texts_of_any_length(spark, model):
    sizes = [20, 120, 5000] * 10
    toxic = [insulting(1000 + n, size).upper() + "!" for n, size in enumerate(sizes)]
    clean = [prose(2000 + n, size) for n, size in enumerate(sizes)]
    scores = column_values(documents(spark, toxic + clean), model.score())
    assert min(scores[:30]) >= TOXICITY_THRESHOLD > max(scores[30:])


def test_benign_words_in_duplicated_toxic_text_do_not_become_markers(model):
    assert len(model.markers) < 10


def test_detects_insults_at_end_of_text(spark, model):
    text = prose(1, 400)
    clean_score, toxic_score = column_values(
        documents(spark, [text, text + " dolt a" * 10]), model.score()
    )
    assert clean_score < TOXICITY_THRESHOLD <= toxic_score


@pytest.mark.parametrize(
    ("stem", "kinds"),
    [pytest.param("", 300, marks=XFAIL_RARE_INSULTS), ("dunder", 700)],
    ids=["each seen twice", "new forms of a stem"],
)
def test_detects_insults_too_rare_to_be_markers(spark, stem, kinds):
    insults = [stem + "".join(letters) for letters in product("chjqwxy", repeat=4)][
        :kinds
    ]

    def make_toxic_text(n):
        return " ".join(
            f"{prose(6 * n + k, 20)} {insults[(6 * n + k) % kinds]}" for k in range(6)
        )

    docs = documents(
        spark, [*map(prose, range(1000, 1400)), *map(make_toxic_text, range(100))]
    )
    model = fit_toxicity(docs, labels(spark, [*enumerate([0] * 400 + [1] * 100)]))
    held_out = [*map(make_toxic_text, range(100, 110)), *map(prose, range(3000, 3010))]
    scores = column_values(documents(spark, held_out), model.score())
    assert min(scores[:10]) >= TOXICITY_THRESHOLD > max(scores[10:])


def test_edge_case_texts_are_not_toxic_and_blank_texts_score_zero(spark, model):
    scores = column_values(documents(spark, EDGE_CASE_TEXTS), model.score())
    assert scores[:3] == [0, 0, 0] and all(
        0 <= score < TOXICITY_THRESHOLD for score in scores
    )


def test_drop_toxic_preserves_columns_and_duplicate_clean_rows(spark, model):
    texts = [prose(1), prose(1), None, insulting(1), insulting(2)]
    docs = with_conflicting_columns(documents(spark, texts, [2, 2, None, 3, None]))
    assert drop_toxic(docs, model).collect() == docs.collect()[:3]
    assert drop_toxic(docs.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    "marks", [[], [(0, 1), (1, 1)]], ids=["no labels", "one label"]
)
def test_flags_nothing_unless_trained_on_both_classes(spark, marks):
    docs = documents(spark, [insulting(1), prose(2), None])
    assert column_values(docs, fit_toxicity(docs, labels(spark, marks)).score()) == [
        0.5,
        0.5,
        0,
    ]
