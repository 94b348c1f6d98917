"""Length-limited canonical Huffman codes with vectorised batch encoding and decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

# A code must fit in a single 32-bit read, starting at any bit offset within a byte.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused symbols get 0."""
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"{len(used)} symbols can't have codes of at most {max_bits} bits"
        )
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)

    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    # A symbol's code length is the number of levels at which it is selected.
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(used) - 2, 1)
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[used[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


@dataclass(frozen=True, eq=False)
class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by symbol.

    Rows are encoded in blocks of ``block`` symbols. Each block can be decoded independently from
    its checkpoint, the bit offset at which it starts.
    """

    lengths: np.ndarray
    block: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each ``_width``-bit pattern to the symbol whose code is its prefix."""
        symbols = np.argsort(self.lengths, kind="stable")[
            np.count_nonzero(self.lengths == 0) :
        ]
        pattern_counts = 1 << (self._width - self.lengths[symbols].astype(np.int64))
        return np.resize(
            np.repeat(symbols.astype("<u4"), pattern_counts), 1 << self._width
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        symbols, first_patterns = np.unique(self._table, return_index=True)
        codes = np.zeros(max(len(self.lengths), 1), np.uint64)
        codes[symbols] = first_patterns.astype(np.uint64) << (64 - self._width)
        return codes

    def encode(self, rows: RaggedArray) -> tuple[RaggedArray, RaggedArray]:
        """Return the encoded bytes and block checkpoints of each row."""
        lengths = self.lengths.take(rows.values)
        if not lengths.all():
            raise ValueError("A symbol has no code")
        bit_offsets = lengths_to_offsets(lengths.astype(np.int64))
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[rows.offsets]) + 7) // 8)
        starts = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[rows.offsets])[:-1], rows.lengths
        )

        # A code may straddle two consecutive 32-bit words.
        shifted_codes = self._codes.take(rows.values) >> (starts & 31).view(np.uint64)
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(word_pairs, starts >> 5, shifted_codes)
        words = (word_pairs >> 32 | np.roll(word_pairs, 1)).astype(">u4")
        payload = RaggedArray(words.view(np.uint8)[: byte_offsets[-1]], byte_offsets)

        blocks = self._blocks(rows.lengths)
        block_bit_offsets = starts[rows.offsets[blocks.owners] + blocks.values]
        return payload, blocks.like(block_bit_offsets - 8 * byte_offsets[blocks.owners])

    def decode(
        self, payload: RaggedArray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> RaggedArray:
        """Decode ``counts`` symbols per row, advancing all blocks by one symbol per iteration."""
        blocks = self._blocks(counts)
        sizes = np.minimum(counts[blocks.owners] - blocks.values, self.block)
        longest_first = np.argsort(-sizes, kind="stable")
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        bit_offsets = (8 * payload.offsets[blocks.owners] + checkpoints)[longest_first]
        symbol_offsets = lengths_to_offsets(sizes)[longest_first]

        padded = np.concatenate([payload.values, np.zeros(4, np.uint8)])
        words = np.ndarray(len(payload.values) + 1, ">u4", padded, strides=(1,)).astype(
            "u4"
        )
        symbols = np.empty(sizes.sum(), "<u4")
        for step, num_active in enumerate(active_counts):
            active_offsets = bit_offsets[:num_active]
            window = words.take(active_offsets >> 3) << (active_offsets & 7).astype(
                np.uint32
            )
            decoded = self._table.take(window >> (32 - self._width))
            symbols[symbol_offsets[:num_active] + step] = decoded
            active_offsets += self.lengths.take(decoded)
        return RaggedArray(symbols, lengths_to_offsets(counts))

    def _blocks(self, counts: np.ndarray) -> RaggedArray:
        """Return the starting symbol index of each block, given each row's symbol count."""
        block_counts = -(-counts // self.block)
        return RaggedArray(
            self.block * concat_ranges(0, block_counts),
            lengths_to_offsets(block_counts),
        )
