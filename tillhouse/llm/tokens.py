"""Tokenize full texts, matching the output of the ``tokenizers`` library without special tokens.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that
training jobs read. Spark can take its length, slice it and hash it without deserializing it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.arrays import RaggedArray, lengths_to_offsets
from tillhouse.llm.tasks import SLICE_BYTES, apply_text_udf
from tillhouse.llm.texts import Texts, between, is_space

ID_TYPE, ID_BYTES = "<u4", 4
MAX_REMEMBERED_CHUNKS = 600_000
ENCODING_SLICE_BYTES = 2 * SLICE_BYTES

_CHUNKS_AT_ONCE = 10_000

# Pipeline config of a tokenizer that drops whitespace and splits letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a ``tokenizer.json``, serialized to executors so they need no local copy."""

    content: str

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))

    def load(self) -> Tokenizer:
        """Build a ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def encodes_words_alone(self) -> bool:
        """Whether encoding words and trailing punctuation separately matches full-text encoding."""
        config = json.loads(self.content)
        added_tokens = config["added_tokens"]
        contents = [token["content"].encode() for token in added_tokens]
        pretokenized = _pretokenize(Texts.from_arrow(pa.array(contents, pa.binary())))
        return (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not any(
                token["single_word"] or token["normalized"] for token in added_tokens
            )
            and not any(content.isalpha() for content in contents)
            and pretokenized.values.to_pylist() == contents
        )


class ChunkEncoder:
    """Encodes texts by their distinct words, keeping the token ids in a bounded cache.

    ``encode_chunks`` maps a list of strings to their token ids. If the tokenizer can't encode words
    independently, the callback receives full texts and nothing is cached.
    """

    def __init__(
        self,
        tokenizer_file: TokenizerFile,
        encode_chunks: Callable[[list[str]], Sequence[Sequence[int]]],
    ):
        self._by_word = tokenizer_file.encodes_words_alone
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> RaggedArray:
        if not self._by_word:
            return self._encoded(texts.to_binary().to_pylist())
        if len(self._known) > MAX_REMEMBERED_CHUNKS:
            # Frequent words tend to be cached first, so evict the newest quarter of the entries.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        chunks = _pretokenize(texts)
        dict_encoded = chunks.values.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self._known.get, unique_chunks)), pa.binary())
        cache_misses = unique_chunks[ids.is_null().to_numpy(zero_copy_only=False)]
        new_ids = self._encoded(cache_misses).to_binary()
        self._known.update(zip(cache_misses, new_ids.to_numpy(zero_copy_only=False)))

        ids = pc.replace_with_mask(ids, ids.is_null(), new_ids)
        ids_by_chunk = RaggedArray.from_arrow(ids.take(dict_encoded.indices), ID_TYPE)
        return RaggedArray(
            ids_by_chunk.values, ids_by_chunk.offsets[chunks.offsets.to_numpy()]
        )

    def _encoded(self, chunks: Sequence[bytes]) -> RaggedArray:
        batches = map(list, batched(map(bytes.decode, chunks), _CHUNKS_AT_ONCE))
        ids = [
            chunk_ids for batch in batches for chunk_ids in self._encode_chunks(batch)
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return RaggedArray(
            np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(lengths)
        )


def token_ids(
    text: Column | str, tokenizer_file: TokenizerFile, end_id: int | None = None
) -> Column:
    """Encode text as binary token ids, appending ``end_id`` if given. Null text is treated as empty."""

    def encode(texts: Texts) -> pa.Array:
        ids = _get_cached_encoder(tokenizer_file).encode(texts)
        return (ids if end_id is None else ids.append(end_id)).to_binary()

    return apply_text_udf(text, encode, "binary", ENCODING_SLICE_BYTES)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a binary column, or 0 for null."""
    return F.coalesce((F.octet_length(ids) / ID_BYTES).cast("bigint"), F.lit(0))


@lru_cache(maxsize=1)
def _get_cached_encoder(tokenizer_file: TokenizerFile) -> ChunkEncoder:
    """Return one encoder per worker process, so its cache is reused across tasks."""
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizer_file.load()
    tokenize = tokenizer.model.tokenize

    def encode_texts(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_words(words: list[str]) -> list[list[int]]:
        # Fast path for words of ASCII letters: normalization and pre-tokenization would only
        # lowercase them, at twice the cost of the model itself.
        ascii_alpha_mask = [word.isascii() and word.isalpha() for word in words]
        fallback_ids = iter(
            encode_texts(
                [
                    word
                    for word, is_alpha in zip(words, ascii_alpha_mask)
                    if not is_alpha
                ]
            )
        )
        return [
            (
                [token.id for token in tokenize(word.lower())]
                if is_alpha
                else next(fallback_ids)
            )
            for word, is_alpha in zip(words, ascii_alpha_mask)
        ]

    return ChunkEncoder(
        tokenizer_file,
        encode_words if tokenizer_file.encodes_words_alone else encode_texts,
    )


def _pretokenize(texts: Texts) -> pa.ListArray:
    """Split each text on whitespace and where punctuation (``!`` to ``/``) follows an ASCII letter."""
    data = texts.values
    non_space = ~is_space(texts.values)
    split_points = (
        np.flatnonzero(
            between(data[:-1] | 0x20, "a", "z") & between(data[1:], "!", "/")
        )
        + 1
    )
    spans = texts.runs(non_space, split_points)
    chunks = RaggedArray(data[non_space], lengths_to_offsets(spans.sizes)).to_binary()
    return pa.ListArray.from_arrays(pa.array(spans.offsets, pa.int32()), chunks)
