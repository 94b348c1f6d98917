"""A hierarchical word-class tree with one leaf per vocabulary word.

The first two levels select one of ``SYMBOLS`` symbols, and deeper levels select a word within that
symbol. Words with the same symbol and probability form a *run*. A Huffman tree encodes the path to
the run, and the digits of the word's offset within the run encode the rest. Storage therefore
scales with the number of runs rather than the number of words.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

DIGIT_BITS = 4
BRANCHES = 1 << DIGIT_BITS
SYMBOL_LEVELS = 2
SYMBOLS = BRANCHES**SYMBOL_LEVELS
LEAF = -1
_LISTED_WORDS = 1 << 18


@dataclass(frozen=True, eq=False)
class WordTree:
    """An array-backed vocabulary tree with word ids assigned consecutively by run.

    Each node has a row in ``children`` and a row of child log-probabilities in ``priors``. The root
    is the last node. Each run stores its per-word probability (``shares``), symbol (``symbols``),
    first word id (``starts``), bit-packed path (``prefixes``) and path length (``prefix_bits``).
    """

    children: np.ndarray
    priors: np.ndarray
    shares: np.ndarray
    symbols: np.ndarray
    starts: np.ndarray
    prefixes: np.ndarray
    prefix_bits: np.ndarray

    @classmethod
    def from_runs(
        cls, word_probs: np.ndarray, sizes: np.ndarray, symbols: np.ndarray
    ) -> WordTree:
        """Build a tree from each run's per-word probability, word count and symbol."""
        children, node_weights = [], []
        prefixes, prefix_bits = np.zeros((2, len(sizes)), np.uint64)

        def add_node(weights: list[float], child_ids: list[int]) -> int:
            node_weights.append([*weights, *[0] * (BRANCHES - len(weights))])
            children.append([*child_ids, *[LEAF] * (BRANCHES - len(child_ids))])
            return len(children) - 1

        @cache
        def build_balanced_tree(size: int) -> int:
            child_sizes = [
                len(range(digit, size, BRANCHES)) for digit in range(BRANCHES)
            ]
            return (
                add_node(child_sizes, list(map(build_balanced_tree, child_sizes)))
                if size > 1
                else LEAF
            )

        def merge(subtrees: list[tuple]) -> tuple[float, list[int], int]:
            """Merge subtrees, each a (probability, runs, root id) tuple, under a new parent node."""
            weights, runs, child_ids = (
                [subtree[field] for subtree in subtrees] for field in range(3)
            )
            for digit, child_runs in enumerate(runs):
                prefixes[child_runs] = prefixes[child_runs] << DIGIT_BITS | digit
                prefix_bits[child_runs] += DIGIT_BITS
            return (
                sum(weights),
                [run for child_runs in runs for run in child_runs],
                add_node(weights, child_ids),
            )

        def build_huffman_tree(symbol: int) -> tuple[float, list[int], int]:
            runs = np.flatnonzero(symbols == symbol).tolist()
            heap = sorted(
                (word_probs[run] * sizes[run], [run], build_balanced_tree(sizes[run]))
                for run in runs
            )
            while len(heap) > 1:
                num_children = (len(heap) - 2) % (BRANCHES - 1) + 2
                heapq.heappush(
                    heap, merge([heapq.heappop(heap) for _ in range(num_children)])
                )
            return heap[0] if heap else (0.0, [], LEAF)

        level = list(map(build_huffman_tree, range(SYMBOLS)))
        for _ in range(SYMBOL_LEVELS):
            level = [
                merge(level[i : i + BRANCHES]) for i in range(0, len(level), BRANCHES)
            ]
        if (prefix_bits + np.log2(sizes)).max() > 64:
            raise OverflowError("The path to a word does not fit into 64 bits")
        clipped_weights = np.maximum(node_weights, 1e-20)
        priors = np.log(
            clipped_weights / clipped_weights.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        starts = lengths_to_offsets(sizes)[:-1]
        return cls(
            np.array(children, np.int32),
            priors,
            word_probs,
            symbols,
            starts,
            prefixes,
            prefix_bits,
        )

    @property
    def root(self) -> int:
        return len(self.children) - 1

    def runs(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's run, using a lookup table for low ids and binary search for the rest."""
        runs = self._listed_runs.take(word_ids, mode="clip").astype(np.int64)
        lookup_misses = np.flatnonzero(word_ids >= _LISTED_WORDS)
        runs[lookup_misses] = (
            np.searchsorted(self.starts, word_ids[lookup_misses], "right") - 1
        )
        return runs

    def paths(self, word_ids: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Return each word's bit-packed root-to-leaf path, with the first branch in the lowest bits."""
        offsets_in_run = (word_ids - self.starts[runs]).astype(np.uint64)
        return self.prefixes[runs] | offsets_in_run << self.prefix_bits[runs]

    @cached_property
    def _listed_runs(self) -> np.ndarray:
        sizes = np.diff(np.minimum(self.starts, _LISTED_WORDS), append=_LISTED_WORDS)
        return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
