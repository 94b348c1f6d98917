"""SetSketch (Ertl, 2021): MinHash values quantised to 16 bits on a logarithmic scale.

Each register stores the minimum of one exponentially distributed hash over a set, rounded to a
power of ``BASE``. The fraction of equal registers in two sketches approximates Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import RaggedArray, mix64

NUM_REGISTERS = 256
BASE = 1.001
RATE = 20.0

_HASH_MULTIPLIERS = (mix64(np.arange(NUM_REGISTERS)) >> 32).astype(np.uint32) | 1
_BISECTION_STEPS = 12


def sketch(hash_sets: RaggedArray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets produce all zeros."""
    elements = (hash_sets.values >> 32).astype(np.uint32)
    non_empty = hash_sets.lengths > 0
    starts = hash_sets.offsets[:-1][non_empty]
    min_hashes = np.empty((NUM_REGISTERS, len(starts)), np.uint32)
    hashed = np.empty_like(elements)
    for register, multiplier in enumerate(_HASH_MULTIPLIERS):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=hashed),
            starts,
            out=min_hashes[register],
        )
    # The uniform-to-exponential transform is monotonic, so only the minima need converting.
    exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / RATE
    registers = np.zeros((len(hash_sets), NUM_REGISTERS), "<u2")
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 0xFFFF
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard similarity of each pair, given sketches and set sizes.

    The counts of greater, smaller and equal registers are multinomial. Their log-likelihood is
    concave in the similarity, so the maximum is found by bisecting on the sign of its derivative.
    """
    num_greater = (left > right).sum(axis=-1)
    num_smaller = (left < right).sum(axis=-1)
    num_equal = NUM_REGISTERS - num_greater - num_smaller
    size_fraction = left_size / (left_size + right_size)
    low = np.zeros(num_equal.shape)
    high = low + np.minimum(left_size, right_size) / np.maximum(left_size, right_size)
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        p_greater, dp_greater = _prob_register_greater(size_fraction, mid)
        p_smaller, dp_smaller = _prob_register_greater(1 - size_fraction, mid)
        mismatch_slope = (
            num_greater * dp_greater / p_greater + num_smaller * dp_smaller / p_smaller
        )
        is_increasing = mismatch_slope > num_equal * (dp_greater + dp_smaller) / (
            1 - p_greater - p_smaller
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return (low + high) / 2


def _prob_register_greater(
    size_fraction: np.ndarray, similarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probability that a set has the greater register, and its derivative in ``similarity``.

    ``size_fraction`` is that set's size divided by the sum of both set sizes.
    """
    step = (BASE - 1) / BASE
    log_arg = 1 - step * (size_fraction - (1 - size_fraction) * similarity)
    return -np.log(log_arg) / np.log(BASE), -step * (1 - size_fraction) / (
        log_arg * np.log(BASE)
    )
