"""Masking and tokenization of PII columns. Nulls are preserved, and masks preserve string length."""

from __future__ import annotations

import hashlib
import logging
import os
import secrets
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_small_dataframe

SECRET_CONF_KEY = "spark.tillhouse.token.secret"
SECRET_ENV_VAR = "TILLHOUSE_TOKEN_SECRET"
_MISSING_SECRET_MESSAGE = (
    f"Tokens need a secret: set {SECRET_CONF_KEY} or ${SECRET_ENV_VAR}"
)

# Block size of SHA-256 and the inner and outer pads of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)

Tokenizer = Callable[[Column], Column]


def mask_all(text: Column) -> Column:
    """Mask every character."""
    return _asterisks(F.length(text))


def keep_initial(text: Column) -> Column:
    """Mask all but the first character. Single-character values are fully masked."""
    masked = F.concat(F.substring(text, 1, 1), _asterisks(F.length(text) - 1))
    return F.when(F.length(text) > 1, masked).otherwise(mask_all(text))


def keep_last_four(text: Column) -> Column:
    """Mask all but the last four characters. Values of four or fewer are fully masked."""
    masked = F.concat(_asterisks(F.length(text) - 4), F.substring(text, -4, 4))
    return F.when(F.length(text) > 4, masked).otherwise(mask_all(text))


def keep_domain(email: Column) -> Column:
    """Mask everything before the last ``@``, or the whole value if it has no ``@``."""
    domain = F.concat(F.lit("@"), F.substring_index(email, "@", -1))
    masked = F.concat(_asterisks(F.length(email) - F.length(domain)), domain)
    return F.when(email.contains("@"), masked).otherwise(mask_all(email))


# Masking function for each PII category that a column can be tagged with.
MASKS: dict[str, Callable[[Column], Column]] = {
    "name": keep_initial,
    "email": keep_domain,
    "number": keep_last_four,
    "birth_date": F.year,
    "free_text": mask_all,
}


def get_token_secret(spark: SparkSession) -> str | None:
    """Return the tokenization secret from the Spark conf, falling back to the environment."""
    return spark.conf.get(SECRET_CONF_KEY, None) or os.environ.get(SECRET_ENV_VAR)


@cache
def throwaway_secret() -> str:
    """Return a random per-process secret. Use it only for results that are not persisted."""
    logging.getLogger(__name__).warning(
        "%s. Until then they differ from run to run.", _MISSING_SECRET_MESSAGE
    )
    return secrets.token_hex(32)


def make_tokenizer(spark: SparkSession, secret: str | None = None) -> Tokenizer:
    """Return a function that maps a column to 44-character HMAC-SHA-256 tokens.

    Tokens are deterministic for a given secret, so tokenized columns still work as join keys. The
    HMAC key is passed as a scalar subquery because a literal would leak into query plans and event
    logs.
    """
    secret = secret or get_token_secret(spark)
    if not secret:
        raise ValueError(_MISSING_SECRET_MESSAGE)
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_keys = [
        bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        for pad in _HMAC_PADS
    ]
    keys_df = create_small_dataframe(
        spark, [padded_keys], "inside binary, outside binary"
    ).select(F.struct("*"))

    def digest(key_field: str, message: Column) -> Column:
        return F.unhex(F.sha2(F.concat(keys_df.scalar()[key_field], message), 256))

    def tokenize(value: Column) -> Column:
        return F.base64(
            digest("outside", digest("inside", value.cast("string").cast("binary")))
        )

    return tokenize


def _asterisks(count: Column) -> Column:
    return F.repeat(F.lit("*"), count)
