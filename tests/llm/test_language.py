"""Tests for language identification, using synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.language import LanguageModel, build_codewords, fit_language_model
from tillhouse.session import create_small_dataframe


def generate_language_text(language, seed, num_words=60):
    """Generate text from 30 language-specific syllables drawn from a shared alphabet."""
    rng = random.Random(language)
    return prose(
        seed, num_words, ["".join(rng.choices("abcdefghiклмé", k=2)) for _ in range(30)]
    )


def train_language_model(spark, records):
    docs = create_small_dataframe(spark, records, "lang string, text string")
    return fit_language_model(
        with_conflicting_columns(docs.withColumn("doc_id", F.lit(None).cast("long")))
    )


def examples(languages):
    return [
        (lang, generate_language_text(lang, seed))
        for lang in languages
        for seed in range(30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "unlabelled"),
        ("aa", None),
        ("bb", ""),
        *[("aa", generate_language_text("aa", 1))] * 300,
    ]
    return train_language_model(spark, examples(["aa", "bb", "cc", "dd"]) + edge_cases)


@pytest.mark.parametrize(
    ("languages", "wrong_bits"), [(4, 1), (5, 3), (12, 5), (100, 8)]
)
def test_decode_corrects_bit_errors(languages, wrong_bits):
    codewords = build_codewords(languages)
    noisy_scores = 3.0 * codewords
    noisy_scores[:, :wrong_bits] *= -1
    decoded = LanguageModel((), codewords, None, None, np.ones(codewords.shape)).decode(
        noisy_scores
    )
    assert decoded.argmax(axis=1).tolist() == list(range(languages))


@pytest.mark.parametrize("count", [2, 9])
def test_identifies_language_of_unseen_texts(spark, count):
    languages = [f"l{i}" for i in range(count)]
    docs = documents(
        spark,
        [generate_language_text(lang, 100 + i) for i, lang in enumerate(languages * 5)],
    )
    predictions = column_values(
        docs, train_language_model(spark, examples(languages)).identify()
    )
    assert [row.lang for row in predictions] == languages * 5
    assert not any(row.ambiguous for row in predictions)


def test_classifies_full_text_and_flags_even_language_mix_as_ambiguous(spark, model):
    mixed_texts = [
        f"{generate_language_text('aa', 1, n)} {generate_language_text('bb', 2, 400 - n)}"
        for n in range(20, 400, 2)
    ]
    predictions = column_values(documents(spark, mixed_texts), model.identify())
    assert (predictions[0].lang, predictions[0].ambiguous, predictions[-1].lang) == (
        "bb",
        False,
        "aa",
    )
    assert any(row.ambiguous for row in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́", "ª"]
    for text, row in zip(
        texts, column_values(documents(spark, texts), model.identify())
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang in model.languages and 0 < row.score <= 1
        else:
            assert row == ("und", 0, True)
    assert documents(spark, []).select(model.identify()).isEmpty()


def test_handles_zero_one_and_two_tied_languages(spark):
    def fit_and_predict(*records):
        return column_values(
            documents(spark, ["words"]), train_language_model(spark, records).identify()
        )[0]

    assert fit_and_predict() == ("und", 0, True)
    assert fit_and_predict(("xx", "some text")) == ("xx", 1, False)
    assert fit_and_predict(("yy", "some text"), ("xx", "some text")) == (
        "xx",
        0.5,
        True,
    )
