"""Plain and keyed SHA-256 digests, and integers derived from them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    sha2,
    shiftrightunsigned,
    unhex,
    when,
    xxhash64,
)

from cloakroom.functions.secret import Secret


def short_digest(text: str) -> str:
    """Return a 16-character hex digest for use in database, view or folder names."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def encode_utf8(value: Column) -> Column:
    """Return the UTF-8 bytes of the value cast to a string."""
    return value.cast("string").cast("binary")


def pseudonym(value: Column) -> Column:
    """Return the lowercase hex SHA-256 of the exact text. It is unkeyed, so open to dictionary attacks."""
    return sha2(encode_utf8(value), 256)


def hmac_pseudonym(spark: SparkSession, value: Column, secret: Secret) -> Column:
    """Return the lowercase hex HMAC-SHA-256 of the exact text. A dictionary attack requires the secret."""
    inner_pad, outer_pad = secret.hmac_pads(spark)
    return sha2(
        concat(outer_pad, unhex(sha2(concat(inner_pad, encode_utf8(value)), 256))), 256
    )


def digest_to_long(digest: Column, salt: int = 0) -> Column:
    """Derive a 60-bit integer, as unpredictable as the digest and independent for each ``salt``. Preserves nulls.

    Rehashing the digest is much cheaper than parsing its hex digits.
    """
    return when(digest.isNotNull(), shiftrightunsigned(xxhash64(lit(salt), digest), 4))
