"""Per-class interpolated Kneser-Ney bigram models that back off to shared counts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

DISCOUNT = 0.75


@dataclass(frozen=True, eq=False)
class ClassBigramModels:
    """Log-probability tables for token ids below ``size``, with one column per class.

    Probability mass discounted from a class's bigrams is redistributed by its continuation counts
    (the number of distinct tokens preceding each token). Those in turn back off to counts pooled
    across all classes, so a token unseen in one class gets its probability from the others.
    """

    size: int
    bigrams: pd.Index
    seen: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    @classmethod
    def from_counts(
        cls, size: int, bigrams: np.ndarray, counts: np.ndarray
    ) -> ClassBigramModels:
        """Fit from one row of ``counts`` per distinct bigram, keyed as ``previous * size + token``."""
        previous, token = np.divmod(bigrams, size)

        def sum_by_key(keys: np.ndarray, terms: np.ndarray) -> np.ndarray:
            return np.stack(
                [np.bincount(keys, column, size) for column in terms.T], axis=1
            )

        pooled_probs = (np.bincount(token, minlength=size) + 0.5) / (
            len(bigrams) + 0.5 * size
        )
        context_counts = sum_by_key(token, counts > 0)
        discounted, backoff_weight = _apply_discount(
            context_counts, context_counts.sum(axis=0), (context_counts > 0).sum(axis=0)
        )
        continuation = discounted + backoff_weight * pooled_probs[:, None]

        totals = sum_by_key(previous, counts)
        distinct_counts = sum_by_key(previous, counts > 0)
        discounted, backoff_weight = _apply_discount(
            counts, totals[previous], distinct_counts[previous]
        )
        seen = discounted + backoff_weight * continuation[token]
        _, backoff = _apply_discount(totals, totals, distinct_counts)
        return cls(
            size, pd.Index(bigrams), np.log(seen), np.log(backoff), np.log(continuation)
        )

    def log_probabilities(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return ``log P(token | previous)``, with one row per token and one column per class."""
        indices = self.bigrams.get_indexer(previous * self.size + token)
        result = self.backoff.take(previous, axis=0) + self.continuation.take(
            token, axis=0
        )
        result[indices >= 0] = self.seen.take(indices[indices >= 0], axis=0)
        return result


def _apply_discount(
    counts: np.ndarray, total: np.ndarray, distinct_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted probabilities and the backoff weight for the lower-order model."""
    divisor = np.maximum(total, 1)
    backoff_weight = np.where(total > 0, DISCOUNT * distinct_counts / divisor, 1.0)
    return np.maximum(counts - DISCOUNT, 0) / divisor, backoff_weight
