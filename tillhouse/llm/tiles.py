"""Pairwise shingle set comparison within a *tile*: a bounded LSH bucket subset held by one task.

Each row of a tile has a ``side``. If both sides are present, only cross-side pairs are compared;
otherwise all pairs are. Rows with the same ``label`` are already in the same connected component
and are not compared. A tile produces at most one output row per input row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.setsketch import NUM_REGISTERS, estimate_jaccard
from tillhouse.llm.tasks import Columns, slice_by_bytes
from tillhouse.llm.texts import Texts

# Four 16-bit registers pack into one 64-bit integer, as does a bitmask with one bit per band.
REGISTERS_PER_BAND = 4
NUM_BANDS = NUM_REGISTERS // REGISTERS_PER_BAND

# Maximum probability that a pair exactly at the similarity threshold shares too few bands.
_MAX_FALSE_NEGATIVE_RATE = 1e-6
# How far a Jaccard estimate may fall below the threshold, in standard deviations.
_ESTIMATE_MARGIN = 5.0
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and Jaccard similarity threshold (``percent``) for matching texts."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100 or not self.min_shared_bands:
            raise ValueError(
                f"{NUM_BANDS} bands of {REGISTERS_PER_BAND} can't reliably find {self}"
            )

    @cached_property
    def min_shared_bands(self) -> int:
        """High-probability lower bound on the number of bands shared by two similar sets."""
        p_match = (self.percent / 100) ** REGISTERS_PER_BAND
        binomial_pmf = (
            math.comb(NUM_BANDS, k) * p_match**k * (1 - p_match) ** (NUM_BANDS - k)
            for k in range(NUM_BANDS)
        )
        return sum(cdf <= _MAX_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf))

    @cached_property
    def min_estimate(self) -> float:
        """High-probability lower bound on the Jaccard estimate for two similar sets."""
        jaccard = self.percent / 100
        return (
            jaccard
            - _ESTIMATE_MARGIN * math.sqrt(jaccard * (1 - jaccard) / NUM_REGISTERS)
            - 1 / NUM_REGISTERS
        )

    def shingles(self, texts: Texts) -> RaggedArray:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        return texts.lower_ascii().words.hashes.windows(self.words).distinct()


def screen(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Find candidate pairs from sketches and return their rows with the ``partners`` to verify.

    A pair can collide in many buckets, so it is only processed in the first matching band enabled
    in both rows' ``use`` bitmasks. Set ``band`` to 0 to process every pair in the tile.
    """
    set_ids, labels, sizes, sides, band_masks = (
        tile[name].to_numpy()
        for name in ("set_id", "label", "n_shingles", "side", "use")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(-1, NUM_BANDS)
    registers = bands.view("<u2")
    earlier_mask = np.int64((1 << tile["band"][0].as_py()) - 1)

    rank = sides if sides.min() != sides.max() else np.arange(len(tile))
    pairs = np.argwhere((rank[:, None] < rank) & (labels[:, None] != labels))
    candidates = [pairs[:0]]
    for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
        batch = pairs[start : start + _PAIR_BATCH_SIZE]
        left, right = batch.T
        shared_mask = np.packbits(bands[left] == bands[right], bitorder="little").view(
            "<i8"
        )
        has_min_bands = (
            np.bitwise_count(shared_mask.view("<u8")) >= similarity.min_shared_bands
        )
        batch = batch[
            has_min_bands
            & (shared_mask & band_masks[left] & band_masks[right] & earlier_mask == 0)
        ]
        if len(batch):
            left, right = batch.T
            estimates = estimate_jaccard(
                registers[left], registers[right], sizes[left], sizes[right]
            )
            candidates.append(batch[estimates >= similarity.min_estimate])

    pairs = np.concatenate(candidates)
    row_indices = np.unique(pairs)
    offsets = np.append(np.searchsorted(pairs[:, 0], row_indices), len(pairs))
    columns = {
        name: tile[name].take(row_indices) for name in ("tile", "set_id", "label")
    }
    return columns | {"partners": RaggedArray(set_ids[pairs[:, 1]], offsets).to_lists()}


def verify(tile: pa.Table, similarity: SimilarityConfig) -> Columns:
    """Verify candidates by exact Jaccard similarity and return spanning forest edges between labels."""
    text = tile["text"].combine_chunks()
    batches = [
        similarity.shingles(Texts.from_arrow(text[rows]))
        for rows in slice_by_bytes(text)
    ]
    codes, unique_shingles = pd.factorize(
        np.concatenate([batch.values for batch in batches])
    )
    shingle_sets = RaggedArray(
        codes, lengths_to_offsets(np.concatenate([batch.lengths for batch in batches]))
    )
    set_ids = pd.Index(tile["set_id"].to_numpy())
    labels = tile["label"].to_numpy()

    components = labels.copy()
    in_current_set = np.zeros(len(unique_shingles), bool)
    for row, partner_ids in enumerate(tile["partners"].to_numpy()):
        if not len(partner_ids):
            continue
        partner_rows = set_ids.get_indexer(partner_ids)
        partner_rows = partner_rows[
            (partner_rows >= 0) & (components[partner_rows] != components[row])
        ]
        partner_sets = shingle_sets.take(partner_rows)
        in_current_set[shingle_sets[row]] = True
        intersection = partner_sets.count(in_current_set[partner_sets.values])
        in_current_set[shingle_sets[row]] = False
        union = shingle_sets.lengths[row] + partner_sets.lengths - intersection
        linked = components[
            np.append(
                partner_rows[100 * intersection >= similarity.percent * union], row
            )
        ]
        components[np.isin(components, linked)] = linked.min()
    is_relabelled = components != labels
    return {"label": labels[is_relabelled], "linked": components[is_relabelled]}
