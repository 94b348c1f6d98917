"""Tests for quality rules and their evaluation order."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.quality import (
    QUALITY_RULES,
    Cascade,
    Rule,
    drop_low_quality,
    order_by_rejection_rate,
    plan_cascade,
)

# Synthetic texts, each keyed by the one rule it violates.
LOW_QUALITY_TEXTS = {
    "under_50_words": prose(1, 49),
    "repeated_phrases": f"{prose(2, 30)} {prose(2, 30)} {prose(3, 59)}",
    "repeated_lines": prose(4, 200) + "\nmenu" * 4,
    "many_symbols": prose(5).replace(" ", " | "),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "odd_word_length": " ".join(prose(seed, 9).replace(" ", "") for seed in range(60)),
    "shouting": prose(6).upper(),
}


def statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a a a a",
        "x y",
        "x y",
        "p q r",
        "p q r",
    ]
    reports = column_values(documents(spark, texts).coalesce(1), Cascade().report())
    assert [report[:5] for report in reports] == list(map(statistics, texts))


@pytest.mark.parametrize(
    "rules", [QUALITY_RULES, QUALITY_RULES[::-1]], ids=["forwards", "backwards"]
)
def test_rules_reject_violations_in_any_order_and_accept_boundary_values(spark, rules):
    half_repeated = f"{prose(2, 30)} {prose(3, 60)} {prose(2, 30)}"
    cyrillic = prose(7, syllables=[a + b for a in "бвгдж" for b in "аеиоу"])
    docs = documents(
        spark, [*LOW_QUALITY_TEXTS.values(), prose(1, 50), half_repeated, cyrillic]
    )
    assert column_values(docs.coalesce(1), Cascade(rules).rejected_by()) == [
        *LOW_QUALITY_TEXTS,
        *[None] * 3,
    ]


def test_cascade_short_circuits_after_first_rejection(spark):
    def require_long_texts(texts):
        return np.zeros(len(texts), bool) if texts.lengths.min() > 100 else None

    cascade = Cascade([QUALITY_RULES[0], Rule("later", require_long_texts)])
    docs = documents(spark, ["short", prose(1), None]).coalesce(1)
    assert column_values(docs, cascade.rejected_by()) == [
        QUALITY_RULES[0].name,
        None,
        QUALITY_RULES[0].name,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    # Rule 1 rejects nearly the same texts as rule 0 at a lower cost, and rule 3 rejects none.
    rejection_masks = np.array([0b011, 0b001, 0b100, 0])
    counts = np.array([50, 1, 10, 100])
    assert order_by_rejection_rate(rejection_masks, counts, [2.0, 1.0, 5.0, 0.1]) == [
        1,
        2,
        0,
        3,
    ]


def test_plan_cascade_puts_the_only_rejecting_rule_first(spark):
    docs = documents(spark, [prose(seed).upper() for seed in range(200)])
    assert plan_cascade(docs, sample_rows=50).rules[0].name == "shouting"
    assert plan_cascade(docs.limit(0)).rules == QUALITY_RULES


def test_drop_low_quality_preserves_columns_and_valid_duplicates(spark):
    texts = [prose(1), prose(1), EDGE_CASE_TEXTS[-1], None, ""]
    docs = with_conflicting_columns(documents(spark, texts, [2, 2, None, 3, 4]))
    assert drop_low_quality(docs).collect() == docs.collect()[:3]
    assert drop_low_quality(docs.limit(0)).isEmpty()
