"""Small test corpora. All texts are synthetic, including the low-quality and toxic ones."""

from __future__ import annotations

import random
import re
import struct
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import create_small_dataframe

INSULTS = ("dolt", "nitwit", "blockhead")

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "kept",
        "digest",
        "content",
        "count",
        "salt",
        "salts",
        "length",
        "row",
        "others",
    ),
    *(
        "component_id",
        "n_shingles",
        "size",
        "shard",
        "slot",
        "start",
        "toxic",
        "language",
        "a.`b",
    ),
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def prose(seed: int, words: int = 120, syllables: Sequence[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def insulting(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), max(2, words // 40)):
        tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{seed}"
    return " ".join(tokens)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "one two three",
    "a b a b a b a b\nsame line\n \nsame line\nsame line\r\n \n",
    "no break spaces\x1cand\x85controls\x00here",
    "ÉCOLE école école İstanbul ΟΔΟΣ straße J̌ ǅ",
    "日本語のテキスト。😀👩‍👩‍👧 ١٢٣ ½",
    "it's we'RE don't--stop... a.̸b c≮ $5.00|#tag",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "12345 67890 !!!",
    "a" * 20_001,
    prose(0, 250_000),
]


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
):
    texts = list(texts)
    records = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return create_small_dataframe(spark, records, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    extra_cols = {
        name: F.when(F.col("doc_id") % 2 == 0, name)
        for name in CONFLICTING_COLUMN_NAMES
    }
    return docs.withColumns(
        extra_cols | {"tags": F.create_map(F.lit("kind"), F.lit("made up"))}
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def packed(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def column_values(docs: DataFrame, column) -> list:
    """Collect the values of a column, ordered by `doc_id`."""
    return [value for _, value in sorted(docs.select("doc_id", column).collect())]
