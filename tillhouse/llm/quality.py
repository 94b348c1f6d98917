"""Quality rules, run as a cascade: a text meets a rule only if it has passed all before it.

Words are the runs of characters between ASCII white space. A null text has none. Every row is
judged alone and on its whole text, so ids, repeats and other columns make no difference.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix64, concat_ranges
from tillhouse.llm.tasks import Columns, TextSlices, map_texts, apply_text_udf
from tillhouse.llm.texts import Texts, between, is_space

SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 3

# The rules that reject a sampled text are noted as the bits of one integer.
_MAX_RULES = 63


def n_words(texts: Texts) -> np.ndarray:
    return texts.words.lengths


def word_chars(texts: Texts) -> np.ndarray:
    """The code points in words."""
    return texts.count(texts.starts_character & ~is_space(texts.values))


def n_symbols(texts: Texts) -> np.ndarray:
    return texts.count(
        np.logical_or.reduce([texts.values == symbol for symbol in SYMBOLS])
    )


def n_dup_lines(texts: Texts) -> np.ndarray:
    """The lines that have a word and equal an earlier line."""
    return texts.lines.lengths - texts.lines.hashes.distinct().lengths


def n_repeat_words(texts: Texts) -> np.ndarray:
    """The words in phrases that occur more than once, the first occurrence included."""
    words = texts.words
    phrases = words.hashes.windows(PHRASE_WORDS)
    keys = phrases.values + np.repeat(mix64(np.arange(len(texts))), phrases.lengths)
    order = np.argsort(keys)
    same = np.flatnonzero(np.diff(keys[order]) == 0)
    first_words = concat_ranges(words.offsets[:-1], phrases.lengths)[
        order[np.append(same, same + 1)]
    ]
    covered = np.zeros(len(words.values), bool)
    for step in range(PHRASE_WORDS):
        covered[first_words + step] = True
    return words.count(covered)


TEXT_STAT_FUNCTIONS = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)


@dataclass(frozen=True)
class Rule:
    """``rejects`` says for each text of a batch whether it breaks the rule."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def _odd_word_length(texts: Texts) -> np.ndarray:
    characters = word_chars(texts)
    words = n_words(texts)
    return (characters < 2 * words) | (characters > 20 * words)


def _shouting(texts: Texts) -> np.ndarray:
    return 2 * texts.count(between(texts.values, "A", "Z")) > texts.count(
        texts.starts_letter
    )


QUALITY_RULES = (
    Rule("under_50_words", lambda texts: n_words(texts) < 50),
    Rule("repeated_phrases", lambda texts: 2 * n_repeat_words(texts) > n_words(texts)),
    Rule("repeated_lines", lambda texts: 2 * n_dup_lines(texts) > texts.lines.lengths),
    Rule("many_symbols", lambda texts: 4 * n_symbols(texts) > n_words(texts)),
    Rule(
        "few_letters",
        lambda texts: 2 * texts.count(texts.starts_letter) < word_chars(texts),
    ),
    Rule("odd_word_length", _odd_word_length),
    Rule("shouting", _shouting),
)


@dataclass(frozen=True)
class Cascade:
    """Rules in the order to try them. The order decides what it costs, never what is kept."""

    rules: Sequence[Rule] = QUALITY_RULES

    def rejected_by(self, text: Column | str = "text") -> Column:
        """The name of the first rule that a text breaks, or null if it is kept."""
        return apply_text_udf(text, self._first_broken, "string")

    def report(self, text: Column | str = "text") -> Column:
        """A struct of ``rejected_by`` and all ``STATISTICS``, also those of rejected texts."""

        def measure(texts: Texts) -> Columns:
            measured = {
                statistic.__name__: statistic(texts)
                for statistic in TEXT_STAT_FUNCTIONS
            }
            return measured | {"rejected_by": self._first_broken(texts)}

        fields = [f"{statistic.__name__} bigint" for statistic in TEXT_STAT_FUNCTIONS]
        return apply_text_udf(text, measure, ", ".join([*fields, "rejected_by string"]))

    def _first_broken(self, texts: Texts) -> pa.Array:
        broken = np.full(len(texts), None, object)
        rows = np.arange(len(texts))
        for rule in self.rules:
            rejected = rule.rejects(texts)
            broken[rows[rejected]] = rule.name
            if rejected.all():
                break
            if rejected.any():
                rows = rows[~rejected]
                texts = Texts.from_arrow(texts.to_binary().filter(~rejected))
        return pa.array(broken, pa.string())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = QUALITY_RULES,
    *,
    sample_rows: int = 2_000,
    seed: int = 0,
) -> Cascade:
    """Time every rule on about ``sample_rows`` texts, and order them by rejections per second.

    A rule is credited only with the texts that the rules before it let through. Rules that reject
    nothing more follow by cost. Without any rows they stay in the order given.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(f"A cascade takes at most {_MAX_RULES} rules")
    costs = [f"cost{at}" for at in range(len(rules))]

    def trial(parts: TextSlices) -> Iterator[Columns]:
        for texts, _ in parts:
            verdicts = np.zeros(len(texts), np.int64)
            seconds = np.zeros((len(rules), len(texts)))
            for at, rule in enumerate(rules):
                started = time.thread_time()
                # A new batch has no words cached, so each rule pays for all that it needs.
                verdicts |= (
                    rule.rejects(Texts(texts.values, texts.offsets)).astype(np.int64)
                    << at
                )
                seconds[at] = (time.thread_time() - started) / len(texts)
            yield {"verdicts": verdicts} | dict(zip(costs, seconds))

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed
    )
    schema = ", ".join(["verdicts bigint", *(f"{name} double" for name in costs)])
    outcomes = map_texts(sample, trial, schema).groupBy("verdicts")
    found = outcomes.agg(F.count("*"), *map(F.sum, costs)).toArrow()
    verdicts, counts, *seconds = (column.to_numpy() for column in found.columns)
    order = order_by_rejection_rate(
        verdicts, counts, [spent.sum() for spent in seconds]
    )
    return Cascade(tuple(rules[at] for at in order))


def order_by_rejection_rate(
    verdicts: np.ndarray, counts: np.ndarray, costs: Sequence[float]
) -> list[int]:
    """The rules' numbers, best first, given how many texts each set of rules rejected."""
    order = []
    left = sorted(range(len(costs)), key=costs.__getitem__)
    while left:
        yields = [counts @ (verdicts >> at & 1) / max(costs[at], 1e-9) for at in left]
        order.append(left.pop(int(np.argmax(yields))))
        counts = np.where(verdicts >> order[-1] & 1, 0, counts)
    return order


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = QUALITY_RULES
) -> DataFrame:
    """The rows that pass every rule, with all their columns. A null or empty text is too short."""
    return docs.where(plan_cascade(docs, rules).rejected_by().isNull())
