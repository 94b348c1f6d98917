"""Fixtures for the tokenizer and for Spark settings that simulate large tables."""

import pytest

from tillhouse.llm.queries import TOKENIZER_FILENAME
from tillhouse.llm.tokens import TokenizerFile


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    """Return a function that encodes a text to reference token IDs using `tokenizers`."""
    reference_tokenizer = tokenizer.load()
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture
def spread_out(spark):
    """Disable automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
