"""Vectorised operations on batches of UTF-8 texts and their word and line spans."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def between(codes: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the codes in an inclusive ASCII range. ``codes`` must be unsigned."""
    return codes - ord(first) <= ord(last) - ord(first)


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the control codes from tab to carriage return."""
    return (codes == ord(" ")) | between(codes, "\t", "\r")


def is_letter(codes: np.ndarray, accents: bool = False) -> np.ndarray:
    """Return a mask of letter code points, including combining marks if ``accents`` is set."""
    categories = ("L", "M") if accents else "L"
    mask = between(codes | 0x20, "a", "z")
    non_ascii_idx = np.flatnonzero(codes >= 0x80)
    lookup = np.bincount(codes[non_ascii_idx]) > 0
    unique_codes = np.flatnonzero(lookup)
    lookup[unique_codes] = [
        unicodedata.category(chr(code)).startswith(categories) for code in unique_codes
    ]
    mask[non_ascii_idx] = lookup[codes[non_ascii_idx]]
    return mask


class Texts(RaggedArray):
    """A batch of texts stored as rows of UTF-8 bytes."""

    @cached_property
    def words(self) -> TextSpans:
        """Word spans, delimited by ASCII whitespace."""
        return self.runs(~is_space(self.values))

    @cached_property
    def lines(self) -> TextSpans:
        """Non-blank line spans, delimited by line feeds."""
        lines = self.runs(self.values != ord("\n"))
        start_word, end_word = np.searchsorted(
            self.words.values, [lines.values, lines.values + lines.sizes]
        )
        non_blank = lines.where(end_word > start_word)
        return TextSpans(
            non_blank.values,
            non_blank.offsets,
            lines.sizes[end_word > start_word],
            self.values,
        )

    @cached_property
    def starts_character(self) -> np.ndarray:
        """Mask of the bytes that start a code point."""
        return self.values & 0xC0 != 0x80

    @cached_property
    def in_letter(self) -> np.ndarray:
        """Mask of the bytes that belong to a letter or combining mark, in any script."""
        mask = between(self.values | 0x20, "a", "z")
        non_ascii_idx = np.flatnonzero(self.values >= 0x80)
        non_ascii = Texts(self.values[non_ascii_idx], np.array([0, len(non_ascii_idx)]))
        letter_mask = is_letter(non_ascii.code_points.values, accents=True)
        mask[non_ascii_idx] = letter_mask[np.cumsum(non_ascii.starts_character) - 1]
        return mask

    @cached_property
    def starts_letter(self) -> np.ndarray:
        return self.in_letter & self.starts_character

    @cached_property
    def code_points(self) -> RaggedArray:
        codes = np.frombuffer(self.values.tobytes().decode().encode("utf-32-le"), "<u4")
        return RaggedArray(codes, lengths_to_offsets(self.count(self.starts_character)))

    def lower_ascii(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        is_upper = between(self.values, "A", "Z")
        return Texts(
            self.values + is_upper * np.uint8(ord("a") - ord("A")), self.offsets
        )

    def lower(self) -> Texts:
        return Texts.from_arrow(pc.utf8_lower(self.to_binary().view(pa.string())))

    def runs(
        self, mask: np.ndarray, split_points: np.ndarray | None = None
    ) -> TextSpans:
        """Return each text's maximal runs of bytes selected by ``mask``, split before ``split_points``."""
        padded = np.concatenate([[False], mask, [False]])
        before, after = padded[:-1], padded[1:]
        is_boundary = before != after
        is_boundary[self.offsets] = True
        if split_points is not None:
            is_boundary[split_points] = True
        starts = np.flatnonzero(is_boundary & after)
        ends = np.flatnonzero(is_boundary & before)
        return TextSpans(
            starts, np.searchsorted(starts, self.offsets), ends - starts, self.values
        )


@dataclass(frozen=True, eq=False)
class TextSpans(RaggedArray):
    """Byte spans within each text. ``values`` holds their start offsets in ``source``."""

    sizes: np.ndarray
    source: np.ndarray

    def beginnings(self, max_bytes: int) -> TextSpans:
        """Return the prefix of each span, up to ``max_bytes`` long."""
        return TextSpans(
            self.values, self.offsets, np.minimum(self.sizes, max_bytes), self.source
        )

    def endings(self, max_bytes: int) -> TextSpans:
        """Return the suffix of each span, up to ``max_bytes`` long."""
        sizes = np.minimum(self.sizes, max_bytes)
        return TextSpans(
            self.values + self.sizes - sizes, self.offsets, sizes, self.source
        )

    @cached_property
    def hashes(self) -> RaggedArray:
        """A 64-bit hash of each span's full contents, read in 8-byte blocks."""
        padded = np.concatenate([self.source, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.source) + 1, "<u8", padded, strides=(1,))

        def load_blocks(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

        hashes = (
            load_blocks(self.values, self.sizes)
            + self.sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(self.sizes > 8)
        extra_blocks = (self.sizes[long_idx] - 1) // 8
        span_idx = np.repeat(long_idx, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = load_blocks(
            self.values[span_idx] + byte_offsets, self.sizes[span_idx] - byte_offsets
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(blocks ^ mix64(byte_offsets)), lengths_to_offsets(extra_blocks)[:-1]
        )
        return self.like(mix64(hashes))
