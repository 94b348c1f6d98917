"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column_values,
    documents,
    packed,
    with_conflicting_columns,
)
from tillhouse.llm import bpe, tokens
from tillhouse.llm.prefix_trie import TrieEncoder
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokens import TokenizerFile, token_ids
from tillhouse.session import create_small_dataframe

TEXT_FRAGMENTS = [
    *"aeinstAZ'.,!-/<|>1 \n\t ̸́éßİΣ語😀",
    "'ll",
    "<|endoftext|>",
    "ing",
    "the",
]


def make_edge_case_texts():
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *(char * n for char in "a!ñ" for n in range(1, 40)),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    tokenizer_file, texts = TokenizerFile.read(name), make_edge_case_texts()
    reference = tokenizer_file.load()
    vocabulary = sorted(reference.get_vocab())
    texts += [
        " ".join(vocabulary[start::20]).replace("</w>", "") for start in range(20)
    ]
    encoded = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    expected = [
        (packed(e.ids), reference.decode(e.ids, skip_special_tokens=False))
        for e in encoded
    ]

    docs = with_conflicting_columns(documents(spark, texts)).repartition(2)
    assert column_values(docs, bpe.round_trip("text", tokenizer_file)) == expected
    assert column_values(docs, token_ids("text", tokenizer_file)) == [
        ids for ids, _ in expected
    ]


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer_file = TokenizerFile.read("byte_bpe_50k.json")
    texts = EDGE_CASE_TEXTS[:-1]
    decoded_col = bpe.decode(bpe.encode("text", tokenizer_file), tokenizer_file)
    actual = column_values(documents(spark, texts).coalesce(1), decoded_col)
    assert actual == [text or "" for text in texts]
    assert documents(spark, []).select(decoded_col).isEmpty()


def test_null_and_unknown_ids_decode_to_empty_string(spark, tokenizer):
    records = [(0, None), (1, packed([0, 4_000_000_000, 49407]))]
    df = create_small_dataframe(spark, records, "doc_id int, ids binary").coalesce(1)
    assert column_values(df, bpe.decode("ids", tokenizer)) == ["", "! <|endoftext|>"]


def test_shared_prefix_is_encoded_once(monkeypatch):
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}
    encoder = TrieEncoder(vocabulary, [("b", "c"), ("a", "b")])
    calls = []
    original = encoder._last_token
    monkeypatch.setattr(
        encoder, "_last_token", lambda *args: calls.append(1) or original(*args)
    )
    actual = encoder.encode(["ab", "abc", "aba", "ab"])
    assert (actual, len(calls)) == ({"ab": [4], "abc": [0, 3], "aba": [4, 0]}, 4)


def test_cache_eviction_and_truncation_config_do_not_change_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_CHUNKS", 5)
    truncation = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    tokenizer_file = TokenizerFile(
        json.dumps(json.loads(tokenizer.content) | {"truncation": truncation})
    )
    encoder = tokens._get_cached_encoder(tokenizer_file)
    reference = tokenizer.load()
    for text in make_edge_case_texts()[len(EDGE_CASE_TEXTS) :][:200]:
        ids = encoder.encode(Texts.from_arrow(pa.array([text])))
        assert (
            ids.values.tolist() == reference.encode(text, add_special_tokens=False).ids
        )
