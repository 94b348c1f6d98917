"""Byte-level BPE encoding and decoding that matches the output of the ``tokenizers`` library.

Encoding uses the library only for normalisation and pre-tokenisation. The distinct words of a batch
are then inserted into a trie, so that shared prefixes are encoded once.

These are plain column functions: they need no shuffle and are unaffected by document ids, duplicate
rows and other columns. Null text encodes to no tokens, and null ids decode to an empty string.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.prefix_trie import TrieEncoder
from tillhouse.llm.tasks import Columns, make_batch_udf, apply_text_udf
from tillhouse.llm.texts import Texts
from tillhouse.llm.tokens import (
    ENCODING_SLICE_BYTES,
    ID_TYPE,
    ChunkEncoder,
    TokenizerFile,
)

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(text: Column | str, tokenizer: TokenizerFile) -> Column:
    """Encode the full text to binary token ids. Special tokens are recognised but never added."""

    def encode_batch(texts: Texts) -> pa.Array:
        return _codec(tokenizer).encode(texts).to_binary()

    return apply_text_udf(text, encode_batch, "binary", ENCODING_SLICE_BYTES)


def decode(ids: Column | str, tokenizer: TokenizerFile) -> Column:
    """Decode token ids to text, keeping special tokens and skipping out-of-vocabulary ids."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        return _codec(tokenizer).decode(RaggedArray.from_arrow(batch, ID_TYPE))

    return make_batch_udf(decode_batch, "string")(ids)


def round_trip(text: Column | str, tokenizer: TokenizerFile) -> Column:
    """Encode and decode in one pass, returning a struct of token ``ids`` and ``decoded`` text."""

    def round_trip_batch(texts: Texts) -> Columns:
        ids = _codec(tokenizer).encode(texts)
        return {"ids": ids.to_binary(), "decoded": _codec(tokenizer).decode(ids)}

    return apply_text_udf(
        text, round_trip_batch, "ids binary, decoded string", ENCODING_SLICE_BYTES
    )


class _Codec:
    def __init__(self, file: TokenizerFile):
        spec = json.loads(file.content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
            raise ValueError("Only plain byte-level BPE models are supported")
        if any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError("Added tokens must match exactly as they are written")

        tokenizer = file.load()
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        self._names = pa.array(
            map(tokenizer.id_to_token, range(vocab_size + 1)), pa.string()
        )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._at_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._trie = TrieEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self.encode = ChunkEncoder(file, self._encode_chunks).encode

    def decode(self, ids: RaggedArray) -> pa.Array:
        tokens = self._names.take(ids.values.clip(max=len(self._names) - 1))
        offsets = ids.where(tokens.is_valid().to_numpy(zero_copy_only=False)).offsets
        rows = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(rows, " ")
        return pa.array(map(self._decoder.decode, rows.to_pylist()), pa.string())

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        pre_tokenized = [self._words(chunk) for chunk in chunks]
        words = {
            word for chunk in pre_tokenized for word in chunk if isinstance(word, str)
        }
        ids_by_word = self._trie.encode(words) | {
            token: [token] for token in self._added.values()
        }
        return [
            [token for word in chunk for token in ids_by_word[word]]
            for chunk in pre_tokenized
        ]

    def _words(self, chunk: str) -> list[str | int]:
        """Pre-tokenise a chunk into words, replacing added tokens with their ids."""
        words: list[str | int] = []
        for index, part in enumerate(self._at_added.split(chunk)):
            if index % 2:
                words.append(self._added[part])
            elif part:
                part = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
        return words


@lru_cache(maxsize=1)
def _codec(file: TokenizerFile) -> _Codec:
    """Return one codec per worker process, so that its cache is reused across tasks."""
    return _Codec(file)
