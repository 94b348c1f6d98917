"""Bitmap encodings for key sets that are too large to broadcast directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.staging import Staging

SIEVE_BITS_PER_KEY, MAX_SIEVE_BITS = 8, 1 << 28
_PAGE_BITS = 1 << 15


def bitmap_anti_join(rows: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Return the ``rows`` whose integer ``key_col`` is not in ``keys_df`` (an exact anti join).

    The keys are broadcast as bitmap pages of 64 64-bit words to avoid shuffling ``rows``.
    """
    page = F.shiftright(key_col, 12)
    word = f"int(shiftright({key_col}, 6) & 63)"
    bit = f"int({key_col} & 63)"
    pages_df = (
        keys_df.dropna(subset=[key_col])
        .groupBy(page.alias("_page"), F.expr(f"{word} AS _word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit})) AS _bits"))
        .groupBy("_page")
        .agg(F.expr("map_from_entries(collect_list((_word, _bits))) AS _used"))
        .selectExpr(
            "_page",
            "transform(sequence(0, 63), at -> try_element_at(_used, at)) _words",
        )
    )
    joined_df = rows.join(F.broadcast(pages_df), page == F.col("_page"), "left")
    return joined_df.where(f"nvl(bit_get(_words[{word}], {bit}), 0) = 0").select(
        rows.columns
    )


class BitmapFilter:
    """A staged bitmap of about ``count`` hashed keys, used to prefilter a table before a join.

    Like a Bloom filter, it has no false negatives but a few false positives, which the join drops.
    Once the bitmap reaches its maximum size, more keys only raise the false positive rate.
    """

    def __init__(self, keys_df: DataFrame, count: int, staging: Staging):
        num_bits = min(max(SIEVE_BITS_PER_KEY * count, _PAGE_BITS), MAX_SIEVE_BITS)
        slot = F.pmod(F.xxhash64(*keys_df.columns), F.lit(num_bits)) + 1
        self._page = F.bitmap_bucket_number(slot)
        self._bit = F.bitmap_bit_position(slot)
        pages = keys_df.select(
            self._page.alias("_page"), self._bit.alias("_bit")
        ).groupBy("_page")
        pages = pages.agg(F.bitmap_construct_agg("_bit").alias("_bytes"))
        # An array is read in place, whereas a binary page would be copied for every row.
        word_sql = "bigint(conv(hex(substring(_bytes, 8 * at + 1, 8)), 16, -10))"
        array_sql = f"transform(sequence(0, {_PAGE_BITS // 64 - 1}), at -> {word_sql}) AS _words"
        self._pages = staging.freeze(pages.selectExpr("_page", array_sql))

    def sift(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to those that might match a key, without a shuffle."""
        word = F.col("_words")[F.shiftright(self._bit, 6).cast("int")]
        # Words are big-endian, so reverse the byte order in the bit index.
        bit = self._bit.bitwiseAND(63).bitwiseXOR(56).cast("int")
        is_bit_set = (self._page == F.col("_page")) & (F.bit_get(word, bit) == 1)
        return rows.join(F.broadcast(self._pages), is_bit_set, "left_semi")
