"""Fernet encryption using Spark built-ins, so that keys and plaintext never reach a Python worker.

A key is a 16-byte signing key followed by a 16-byte AES key. A token is the version byte 0x80, an 8-byte
Unix timestamp, a 16-byte IV, the AES-128-CBC ciphertext and an HMAC-SHA-256 over those fields. Both are encoded
as padded URL-safe base64. Each expression is defined once, in SQL, and shared by the DataFrame and SQL APIs.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    conv,
    expr,
    length,
    lit,
    log,
    sequence,
    struct,
    substring,
    timestamp_add,
    transform,
    translate,
    unbase64,
    when,
)

from cloakroom.functions.secret import HMAC_BLOCK_BYTES, HMAC_INNER_PAD, HMAC_OUTER_PAD

TOKEN_PREFIX = "gAAAAA"

_KEY_PATTERN = r"\A[A-Za-z0-9_-]{43}=\z"
_SHORTEST_TOKEN_BYTES = 1 + 8 + 16 + 16 + 32

# Use the JVM's secure RNG: rand() and uuid() are seeded generators whose seed is part of the query plan.
_RANDOM_UUID_SQL = "reflect('java.util.UUID', 'randomUUID')"
_RANDOM_DIGEST_SQL = (
    f"sha2(concat({_RANDOM_UUID_SQL}, {_RANDOM_UUID_SQL}, {_RANDOM_UUID_SQL}), 256)"
)


def _bind_once(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once. A random IV must not be generated twice."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _base64url_encode(data: str) -> str:
    return rf"replace(replace(replace(base64({data}), '\r\n'), '+', '-'), '/', '_')"


def _base64url_decode(text: str) -> str:
    return f"try_to_binary(replace(replace({text}, '-', '+'), '_', '/'), 'base64')"


def _hmac_sql(key_bytes: str, message: str) -> str:
    """Build SQL for the HMAC of ``message``. Spark only XORs integers, so the signing key is read as two longs."""

    def build_key_block(pad: int) -> str:
        mask = int.from_bytes(bytes([pad] * 8))
        padding = bytes([pad] * (HMAC_BLOCK_BYTES - 16)).hex()
        first, second = (
            f"lpad(hex(halves[{half}] ^ {mask}L), 16, '0')" for half in (0, 1)
        )
        return f"unhex({first} || {second}) || X'{padding}'"

    halves = ", ".join(
        f"bigint(conv(hex(substr({key_bytes}, {start}, 8)), 16, -10))"
        for start in (1, 9)
    )
    inner_hash = f"unhex(sha2({build_key_block(HMAC_INNER_PAD)} || {message}, 256))"
    return _bind_once(
        "halves",
        f"array({halves})",
        f"unhex(sha2({build_key_block(HMAC_OUTER_PAD)} || {inner_hash}, 256))",
    )


def _generate_key_sql() -> str:
    return _base64url_encode(f"unhex({_RANDOM_DIGEST_SQL})")


def _encrypt_sql(text: str, key: str) -> str:
    # aes_encrypt generates the IV with a secure RNG and prepends it to the ciphertext.
    body = (
        "X'80' || unhex(lpad(hex(unix_seconds(current_timestamp())), 16, '0'))"
        f" || aes_encrypt(binary({text}), substr(key_bytes, 17), 'CBC', 'PKCS')"
    )
    token = _bind_once(
        "body", body, _base64url_encode(f"body || {_hmac_sql('key_bytes', 'body')}")
    )
    return (
        f"CASE WHEN {text} IS NULL THEN NULL"
        f" WHEN {key} RLIKE r'{_KEY_PATTERN}' THEN {_bind_once('key_bytes', _base64url_decode(key), token)}"
        " ELSE raise_error('cannot encrypt without a usable key') END"
    )


def _try_decrypt_sql(token: str, key: str) -> str:
    # Validate the encoding explicitly: the decoder also accepts '+', '/', whitespace and missing padding.
    is_valid = (
        f"length(raw) >= {_SHORTEST_TOKEN_BYTES} AND NOT contains({token}, '+') AND NOT contains({token}, '/')"
        f" AND octet_length({token}) = (length(raw) + 2) div 3 * 4"
        f" AND endswith({token}, repeat('=', pmod(-length(raw), 3)))"
        f" AND substr(raw, -32) = {_hmac_sql('key_bytes', 'substr(raw, 1, length(raw) - 32)')}"
    )
    decrypted_bytes = "try_aes_decrypt(substr(raw, 10, length(raw) - 41), substr(key_bytes, 17), 'CBC', 'PKCS')"
    text = f"CASE WHEN {is_valid} THEN try_validate_utf8(string({decrypted_bytes})) END"
    return (
        f"CASE WHEN startswith({token}, '{TOKEN_PREFIX}') AND {key} RLIKE r'{_KEY_PATTERN}'"
        f" THEN {_bind_once('key_bytes', _base64url_decode(key), _bind_once('raw', _base64url_decode(token), text))} END"
    )


def _decrypt_sql(token: str, key: str) -> str:
    error_sql = f"CASE WHEN {token} IS NOT NULL THEN raise_error('token does not open under its key') END"
    return f"coalesce({_try_decrypt_sql(token, key)}, {error_sql})"


def _apply_sql(body: str, value: Column, key: Column) -> Column:
    """Evaluate a SQL expression with ``arg.value`` and ``arg.key`` bound to the given columns."""
    arguments = struct(
        value.cast("string").alias("value"), key.cast("string").alias("key")
    )
    return call_function("transform", array(arguments), expr(f"arg -> {body}"))[0]


def random_digest() -> Column:
    """Generate 256 secure random bits as hex, different for each row and each evaluation."""
    return expr(_RANDOM_DIGEST_SQL)


def generate_key() -> Column:
    """Generate a new key for each row and each evaluation. Store keys before encrypting anything with them."""
    return expr(_generate_key_sql())


def is_valid_key(key: Column) -> Column:
    """Check whether the key is 32 bytes in padded URL-safe base64. Returns false for null."""
    return key.isNotNull() & key.rlike(_KEY_PATTERN)


def looks_like_token(value: Column) -> Column:
    """Check whether the value has the Fernet token prefix. Full validation requires the key."""
    return value.startswith(TOKEN_PREFIX)


def encrypt(text: Column, key: Column) -> Column:
    """Encrypt text into a new token, preserving nulls. Fails the query if the key is invalid."""
    return _apply_sql(_encrypt_sql("arg.value", "arg.key"), text, key)


def try_decrypt(token: Column, key: Column) -> Column:
    """Decrypt a token with no TTL check. Returns null unless it is well formed, authentic and contains UTF-8."""
    return _apply_sql(_try_decrypt_sql("arg.value", "arg.key"), token, key)


def decrypt(token: Column, key: Column) -> Column:
    """Like `try_decrypt`, but fails the query if a non-null value cannot be decrypted."""
    return _apply_sql(_decrypt_sql("arg.value", "arg.key"), token, key)


def peel(token: Column, key: Column) -> Column:
    """Decrypt nested tokens until decryption fails, returning ``struct(layers, content)``.

    Base64 makes each encryption layer a third longer than the one it wraps, so the length bounds the
    number of layers and a single pass over the table is enough.
    """
    max_layers = log(4 / 3, coalesce(length(token), lit(0)) + 2).cast("int")
    initial_state = struct(lit(0).alias("layers"), token.alias("content"))

    def decrypt_layer(state: Column, layer: Column) -> Column:
        decrypted = array(
            when(state["layers"] == layer - 1, try_decrypt(state["content"], key))
        )
        next_state = transform(
            decrypted,
            lambda text: when(
                text.isNotNull(), struct(layer.alias("layers"), text.alias("content"))
            ),
        )
        return coalesce(next_state[0], state)

    return aggregate(sequence(lit(1), max_layers), initial_state, decrypt_layer)


def issued_at(token: Column) -> Column:
    """Extract the token's timestamp as a TIMESTAMP_NTZ in UTC. Only meaningful if the token can be decrypted."""
    header = unbase64(translate(substring(token, 1, 12), "-_", "+/"))
    epoch_seconds = conv(F.hex(substring(header, 2, 8)), 16, 10).cast("bigint")
    return timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def register_sql_functions(spark: SparkSession) -> None:
    """Register temporary SQL functions for key generation, encryption, and strict and lenient decryption."""
    definitions = {
        "generate_key()": _generate_key_sql(),
        "generate_key_using_fernet()": _generate_key_sql(),
        "encrypt_val(clear_text STRING, key_text STRING)": _encrypt_sql(
            "clear_text", "key_text"
        ),
        "decrypt_val(token STRING, key_text STRING)": _decrypt_sql("token", "key_text"),
        "try_decrypt_val(token STRING, key_text STRING)": _try_decrypt_sql(
            "token", "key_text"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS STRING RETURN {body}"
        )
