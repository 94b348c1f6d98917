"""Tests for sequence packing: every token is placed exactly once, with little padding."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import packed, with_conflicting_columns
from tests.support import rows
from tillhouse.llm.differencing import pack_windows, partition
from tillhouse.llm.packing import build_sequences, pack_documents
from tillhouse.session import create_small_dataframe


def make_tokens_df(spark, records):
    return with_conflicting_columns(
        create_small_dataframe(spark, records, "doc_id bigint, ids binary")
    )


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and len(piece.ids) == 4 * piece.length > 0
        )
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


def test_differencing_outperforms_greedy_on_classic_example():
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [total for total, _ in partition([8, 7, 6, 5, 4], 3)] == [8, 11, 11]
    assert [
        len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15, 10)
    ] == [2, 3, 4]


@settings(derandomize=True, database=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_pack_windows_assigns_each_item_once_within_capacity(sizes):
    windows = pack_windows(sizes, 50)
    assert sorted(item for _, items in windows for item in items) == list(
        range(len(sizes))
    )
    assert all(
        total == sum(sizes[item] for item in items) <= 50 for total, items in windows
    )


def test_pieces_reconstruct_documents_and_fill_sequences(spark, spread_out):
    rng = random.Random(0)
    sizes = [
        1,
        127,
        128,
        129,
        256,
        50_000,
        *(int(rng.expovariate(0.02)) + 1 for _ in range(2000)),
    ]
    tokens_by_doc = {i: packed(range(i, i + size)) for i, size in enumerate(sizes)}
    pieces = pack_documents(
        make_tokens_df(spark, [*tokens_by_doc.items()]), 128, batch_pieces=500
    ).collect()

    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert 4 * piece.start == len(reconstructed[piece.doc_id])
        assert piece.doc_tokens == sizes[piece.doc_id]
        reconstructed[piece.doc_id] += piece.ids
    lengths = sequence_lengths(pieces)
    assert reconstructed == tokens_by_doc and max(lengths) == 128
    assert sum(lengths) > 0.99 * 128 * len(lengths)


@pytest.mark.parametrize(("max_padding", "sequences"), [(1, 100), (0, 65)])
def test_documents_over_half_capacity_are_split_only_to_meet_max_padding(
    spark, max_padding, sequences
):
    tokens_df = make_tokens_df(spark, [(i, packed([i] * 65)) for i in range(100)])
    lengths = sequence_lengths(
        pack_documents(tokens_df, 100, max_padding=max_padding).collect()
    )
    assert (len(lengths), sum(lengths)) == (sequences, 6500)


def test_packs_null_and_duplicate_doc_ids_and_skips_empty_documents(spark):
    records = [
        (1, packed([5, 6])),
        (1, packed([5, 6])),
        (None, packed([7])),
        (2, b""),
        (3, None),
    ]
    pieces = pack_documents(make_tokens_df(spark, records), 8)
    assert rows(pieces, "doc_id", "ids") == records[:3]
    assert rows(build_sequences(pieces, 8, pad_id=9), "ids", "n_tokens", "offsets") == [
        (packed([5, 6, 5, 6, 7, 9, 9, 9]), 5, [0, 2, 4])
    ]
    assert pack_documents(make_tokens_df(spark, [])).isEmpty()


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces = pack_documents(make_tokens_df(spark, [(1, packed(range(12)))]), 8)
    assert rows(build_sequences(pieces, 8), "ids") == [
        (packed(range(8)),),
        (packed(range(8, 12)),),
    ]
