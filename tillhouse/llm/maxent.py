"""A maximum-entropy next-word model with hashed features and a class-factored softmax.

The model predicts a word's class, then the word within that class. Large classes are factored
further in a ``WordTree``, so prediction cost is logarithmic in the vocabulary size. Every softmax
sums the weights of the bigram, trigram and skip-gram features of the preceding words. The levels
that predict the symbol also use these three features over symbols, which generalize to unseen
words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64
from tillhouse.llm.word_tree import (
    BRANCHES,
    DIGIT_BITS,
    LEAF,
    SYMBOL_LEVELS,
    SYMBOLS,
    WordTree,
)

# Each context type has its own table. Word tables grow with the square root of the corpus size.
_NUM_CONTEXTS = 3
_SYMBOL_ROWS, _WORD_ROWS_PER_ROOT = 1 << 15, 32

_WORDS_PER_STEP = 4096
_LEARNING_RATE = 0.5
# Acts as the initial AdaGrad accumulator value, which damps updates to rarely seen weight rows.
_PRIOR_EVIDENCE = 10.0
_ONES = np.ones(BRANCHES, np.float32)
# Viewing a row as a single element lets NumPy copy it in one operation.
_ROW_DTYPE = np.dtype(f"V{_ONES.nbytes}")
_PRECOMPUTED_HASHES = mix64(np.arange(2 * BRANCHES * SYMBOLS))
_STEP_POSITIONS = np.arange(_WORDS_PER_STEP, dtype=np.int32)
_ROW_OFFSETS = BRANCHES * np.arange(_WORDS_PER_STEP)
_PAIR_INDICES = np.arange(_WORDS_PER_STEP * BRANCHES // 2).reshape(_WORDS_PER_STEP, -1)


@dataclass(frozen=True, eq=False)
class MaxEntModel:
    """``weights`` has one row per hashed (context, node) pair and one column per branch."""

    tree: WordTree
    weights: np.ndarray

    @classmethod
    def untrained(
        cls,
        probs: np.ndarray,
        sizes: np.ndarray | None = None,
        symbols: np.ndarray | None = None,
        train_tokens: int = 0,
    ) -> MaxEntModel:
        """Create a model that assigns each word its run's probability, regardless of context.

        ``sizes`` and ``symbols`` default to one word and a distinct symbol per run.
        """
        sizes = np.ones(len(probs), int) if sizes is None else sizes
        symbols = np.arange(len(probs)) if symbols is None else symbols
        num_rows = _NUM_CONTEXTS * (
            _SYMBOL_ROWS + _WORD_ROWS_PER_ROOT * (math.isqrt(train_tokens) + 1)
        )
        return cls(
            WordTree.from_runs(probs, sizes, symbols),
            np.zeros((num_rows, BRANCHES), "f4"),
        )

    def working_copy(self) -> MaxEntModel:
        """Return a copy with weights aligned so that each row occupies exactly one cache line."""
        weights = _allocate_aligned_rows(len(self.weights))
        weights[:] = self.weights
        return replace(self, weights=weights)

    def log_lifts(
        self, words: RaggedArray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's conditional log-probability minus its unigram log-probability.

        ``symbols`` gives each word's symbol when used as context, and defaults to its tree symbol.
        """
        lifts = np.zeros(len(words.values))
        buffers = _ScratchBuffers()
        for positions, rows, nodes, target in self._predictions(words, symbols):
            odds = self._odds(rows, nodes, buffers)
            target_probs = odds.ravel()[_ROW_OFFSETS[: len(target)] + target] / (
                odds @ _ONES
            )
            lifts[positions] += (
                np.log(target_probs)
                - self.tree.priors.ravel()[BRANCHES * nodes + target]
            )
        return lifts

    def learn(self, words: RaggedArray, grad_sq_sums: np.ndarray) -> None:
        """Take AdaGrad steps in place, summing each row's squared gradients in ``grad_sq_sums``."""
        weights = self.weights.view(_ROW_DTYPE)
        buffers = _ScratchBuffers()
        # Accumulator entries just read are in cache, so use them as scratch space until write-back.
        scratch = grad_sq_sums.view(f"i{grad_sq_sums.itemsize}")
        for _, rows, nodes, target in self._predictions(words):
            errors = self._odds(rows, nodes, buffers)
            errors *= _repeat_per_branch(1 / (errors @ _ONES))
            errors.ravel()[_ROW_OFFSETS[: len(target)] + target] -= 1
            # Iterate in reverse, as the most recently read rows are the most likely to be cached.
            for context_rows in reversed(rows):
                prev_sq_sums = grad_sq_sums[context_rows]
                first_indices, gradient = _sum_by_row(
                    context_rows, errors, scratch, buffers
                )
                unique_rows = context_rows[first_indices]
                sq_sums = prev_sq_sums[first_indices]
                sq_sums += (
                    np.square(gradient, out=buffers.spare[: len(unique_rows)]) @ _ONES
                )
                grad_sq_sums[unique_rows] = sq_sums
                gradient *= _repeat_per_branch(
                    -_LEARNING_RATE / np.sqrt(sq_sums + _PRIOR_EVIDENCE)
                )
                gradient += _take_rows(self.weights, unique_rows, buffers.spare)
                weights.put(unique_rows, gradient.view(_ROW_DTYPE))

    def _odds(
        self, rows: list[np.ndarray], nodes: np.ndarray, buffers: _ScratchBuffers
    ) -> np.ndarray:
        logits = _take_rows(self.tree.priors, nodes, buffers.odds)
        for context_rows in rows:
            logits += _take_rows(self.weights, context_rows, buffers.spare)
        return np.exp(logits.clip(-40, 40, out=logits), out=logits)

    def _predictions(
        self, words: RaggedArray, symbols: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield word positions, weight rows, nodes and target branches per step and tree level."""
        runs = self.tree.runs(words.values)
        paths = self.tree.paths(words.values, runs)
        symbols = self.tree.symbols[runs] if symbols is None else symbols
        word_contexts = _hash_contexts(words.like(mix64(words.values)))
        symbol_contexts = _hash_contexts(words.like(_PRECOMPUTED_HASHES[symbols]))
        word_rows = len(self.weights) // _NUM_CONTEXTS - _SYMBOL_ROWS
        children = self.tree.children.ravel()
        for start in range(0, len(paths), _WORDS_PER_STEP):
            step = slice(start, start + _WORDS_PER_STEP)
            path = paths[step]
            word_ctx = word_contexts[:, step]
            symbol_ctx = symbol_contexts[:, step]
            positions = np.arange(start, start + len(path))
            nodes = np.full(len(positions), self.tree.root)
            bits = 0
            while len(positions):
                # Runs of equal size share nodes, so weights are keyed by the node's path prefix.
                prefix = path & (1 << bits) - 1 | 1 << bits
                prefix = (
                    _PRECOMPUTED_HASHES[prefix.view(np.int64)]
                    if 2 << bits <= len(_PRECOMPUTED_HASHES)
                    else mix64(prefix)
                )
                rows = _features_to_rows(
                    word_ctx ^ prefix, _NUM_CONTEXTS * _SYMBOL_ROWS, word_rows
                )
                if bits < SYMBOL_LEVELS * DIGIT_BITS:
                    rows += _features_to_rows(symbol_ctx ^ prefix, 0, _SYMBOL_ROWS)
                target = (path >> bits & BRANCHES - 1).view(np.int64)
                yield positions, rows, nodes, target
                nodes = children[BRANCHES * nodes + target].astype(int)
                bits = bits + DIGIT_BITS
                # No word reaches a leaf before traversing all the symbol levels.
                if bits >= SYMBOL_LEVELS * DIGIT_BITS:
                    (non_leaf,) = (nodes != LEAF).nonzero()
                    positions = positions[non_leaf]
                    path = path[non_leaf]
                    nodes = nodes[non_leaf]
                    word_ctx = word_ctx.take(non_leaf, axis=1)


class _ScratchBuffers:
    """Preallocated arrays, reused at every step so that they stay in the CPU cache."""

    def __init__(self):
        self.odds, self.sums, self.spare, cells = map(
            _allocate_aligned_rows, [_WORDS_PER_STEP] * 4
        )
        self.cells = cells.view(_PAIR_INDICES.dtype)


def _hash_contexts(hashes: RaggedArray) -> np.ndarray:
    """Return 64-bit hashes of the bigram, trigram and skip-gram contexts of each hashed value."""
    bigram, trigram, skipgram = contexts = np.empty(
        (_NUM_CONTEXTS, len(hashes.values)), np.uint64
    )
    starts = hashes.offsets[:-1][hashes.lengths > 0]
    for lagged, source in (bigram, hashes.values), (skipgram, bigram):
        lagged[1:] = source[:-1]
        lagged[starts] = 0
    np.multiply(skipgram, GOLDEN_RATIO_64, out=trigram)
    trigram += bigram
    return contexts


def _features_to_rows(features: np.ndarray, offset: int, size: int) -> list[np.ndarray]:
    """Hash features to row indices, using one ``size``-row table per type from ``offset`` on."""
    features *= GOLDEN_RATIO_64
    features >>= 32
    features *= size
    features >>= 32
    return [
        rows + (offset + table * size)
        for table, rows in enumerate(features.view(np.int64))
    ]


def _sum_by_row(
    rows: np.ndarray, errors: np.ndarray, scratch: np.ndarray, buffers: _ScratchBuffers
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the sum of its errors.

    Most rows occur once per step, so each sum starts from the first error and only duplicates are
    added. Overwrites ``scratch[rows]``.
    """
    positions = _STEP_POSITIONS[: len(rows)]
    # The last write to a repeated index wins, so assign in reverse to keep the first position.
    scratch[rows[::-1]] = positions[::-1]
    first_seen = scratch[rows]
    is_first = first_seen == positions
    (first_indices,), (dup_indices,) = is_first.nonzero(), (~is_first).nonzero()
    sums = _take_rows(errors, first_indices, buffers.sums)
    if len(dup_indices):
        group_ids = np.empty_like(positions)
        group_ids[first_indices] = _STEP_POSITIONS[: len(first_indices)]
        # View the errors as complex numbers to add two floats at a time.
        cells = _take_rows(
            _PAIR_INDICES, group_ids.take(first_seen[dup_indices]), buffers.cells
        )
        dup_errors = _take_rows(errors, dup_indices, buffers.spare).view(np.complex64)
        np.add.at(sums.view(np.complex64).ravel(), cells.ravel(), dup_errors.ravel())
    return first_indices, sums


def _repeat_per_branch(factors: np.ndarray) -> np.ndarray:
    """Repeat each factor across a full row. NumPy broadcasting is slower for rows this short."""
    return factors.repeat(BRANCHES).reshape(-1, BRANCHES)


def _take_rows(matrix: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Copy ``rows``, which must be in bounds, to ``out``. Clip mode avoids NumPy's buffering."""
    return matrix.take(rows, axis=0, out=out[: len(rows)], mode="clip")


def _allocate_aligned_rows(count: int) -> np.ndarray:
    """Allocate an uninitialized matrix with one column per branch and cache-line-aligned rows."""
    buffer = np.empty((count + 1) * BRANCHES, np.float32)
    start = -buffer.ctypes.data % _ROW_DTYPE.itemsize // buffer.itemsize
    return buffer[start : start + count * BRANCHES].reshape(count, BRANCHES)
