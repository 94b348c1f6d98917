"""Tests for Huffman coding and lossless token file round trips."""

from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.corpus import packed, with_conflicting_columns
from tests.support import rows
from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.huffman import HuffmanCode, compute_code_lengths
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.session import create_small_dataframe

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


def make_tokens_df(spark, records):
    return with_conflicting_columns(
        create_small_dataframe(spark, records, "doc_id bigint, ids binary")
    )


@deterministic_settings
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_length):
    def satisfies_kraft_inequality(lengths):
        return sum(0.5 ** int(length) for length in lengths) <= 1

    candidates = filter(
        satisfies_kraft_inequality,
        product(range(1, max_length + 1), repeat=len(counts)),
    )
    lengths = compute_code_lengths(np.array(counts), max_length)
    assert satisfies_kraft_inequality(lengths) and lengths.max() <= max_length
    assert lengths @ counts == min(np.array(list(candidates)) @ counts)


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=30), max_size=5), st.integers(1, 9)
)
def test_encoding_round_trips_with_max_length_codes(sequences, block_size):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), 25), block_size)
    symbols = RaggedArray.from_arrow(
        pa.array(map(packed, sequences), pa.binary()), "<u4"
    )
    payload, checkpoints = code.encode(symbols)
    decoded = code.decode(payload, checkpoints.values, symbols.lengths)
    assert decoded.to_lists().to_pylist() == sequences


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 1, 0, 3, 3], np.uint8), block=2)
    payload, checkpoints = code.encode(
        RaggedArray.from_matrix(np.array([[1, 0, 3, 4, 0]]))
    )
    assert (payload[0].tolist(), checkpoints[0].tolist()) == (
        [0b01011011, 0b11000000],
        [0, 3, 9],
    )
    assert code.decode(payload, np.array([3]), np.array([2])).values.tolist() == [3, 4]
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, int), 2)


def test_token_files_store_all_rows_sorted_by_doc_id(spark, tmp_path, spread_out):
    rng = np.random.default_rng(0)
    output_dir = str(tmp_path / "token files [1]")
    sizes = [*rng.integers(0, 600, 300), 1_000_000]
    ids = [packed(rng.zipf(1.3, size) % 70_000) for size in sizes]
    records = [
        *zip(rng.permutation(len(ids)).tolist(), ids),
        (None, packed([5])),
        (-3, None),
    ]
    records += [records[0], (records[1][0], packed([1, 2]))]
    write_token_files(make_tokens_df(spark, records), output_dir)

    actual = rows(read_token_files(spark, output_dir), "start", "doc_id", "ids")
    expected = [(doc_id, ids or b"") for doc_id, ids in records]
    assert sorted((row[1:] for row in actual), key=str) == sorted(expected, key=str)
    offsets = lengths_to_offsets([len(row[2]) // 4 for row in actual])[:-1]
    assert [row[0] for row in actual] == offsets.tolist()

    files = sorted(Path(output_dir, "documents").glob("*.parquet"))
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_ids == [row[1] for row in actual] == [None, *sorted(stored_ids[1:])]
    assert len(files) > 1 and sum(file.stat().st_size for file in files) < 1.2 * sum(
        sizes
    )


@pytest.mark.parametrize("content", [[], [(1, b"")], [(1, packed([7] * 999))]])
def test_empty_and_single_symbol_inputs_round_trip(spark, tmp_path, content):
    write_token_files(make_tokens_df(spark, content), str(tmp_path))
    assert rows(read_token_files(spark, str(tmp_path)), "doc_id", "ids") == content


def test_write_does_not_overwrite_existing_files(spark, tmp_path):
    write_token_files(make_tokens_df(spark, [(1, packed([1, 2]))]), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_tokens_df(spark, []), str(tmp_path))
