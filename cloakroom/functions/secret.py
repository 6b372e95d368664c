"""Pass secrets to executors without exposing them in query plans or logs."""

from __future__ import annotations

import base64
import hashlib
import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, SparkSession

HMAC_BLOCK_BYTES = 64
HMAC_INNER_PAD = 0x36
HMAC_OUTER_PAD = 0x5C


def redacted_literal(spark: SparkSession, value: bytes | str | list[str]) -> Column:
    """Return a constant column whose value is hidden from printed query plans.

    Spark includes literals in ``explain()``, error messages and the event log. For a scalar subquery
    over a single-row table, it prints only the column name.
    """
    return spark.createDataFrame(pa.table({"constant": [value]})).scalar()


class Secret:
    """A seed, HMAC secret or master key whose value is redacted when printed."""

    def __init__(self, value: bytes | str):
        if not value:
            raise ValueError("a secret must not be empty")
        self._value = value.encode() if isinstance(value, str) else bytes(value)

    def __repr__(self) -> str:
        return "Secret(...)"

    @classmethod
    def random(cls) -> Secret:
        """Generate a random secret, for results that do not need to be reproducible."""
        return cls(secrets.token_bytes(32))

    def derive(self, spark: SparkSession, purpose: str) -> Column:
        """Derive an independent 32-byte subkey for ``purpose``, as a binary constant."""
        return redacted_literal(
            spark, hmac.digest(self._value, purpose.encode(), "sha256")
        )

    def hmac_pads(self, spark: SparkSession) -> tuple[Column, Column]:
        """Return the inner and outer HMAC-SHA-256 key blocks (RFC 2104) as binary constants."""
        key = (
            self._value
            if len(self._value) <= HMAC_BLOCK_BYTES
            else hashlib.sha256(self._value).digest()
        )
        padded_key = key.ljust(HMAC_BLOCK_BYTES, b"\0")
        inner_pad, outer_pad = (
            bytes(byte ^ pad for byte in padded_key)
            for pad in (HMAC_INNER_PAD, HMAC_OUTER_PAD)
        )
        return redacted_literal(spark, inner_pad), redacted_literal(spark, outer_pad)

    def as_key(self, spark: SparkSession) -> Column:
        """Return the secret as a Fernet key in URL-safe base64."""
        if len(self._value) != 32:
            raise ValueError("an encryption key must be 32 bytes long")
        return redacted_literal(spark, base64.urlsafe_b64encode(self._value).decode())
