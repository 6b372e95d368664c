"""Tests for Fernet tokens and keys. All keys are published examples or test-only values."""

import base64
import datetime
import time

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from cloakroom.functions import fernet
from tests.helpers import collect_rows
from tests.plain_fernet import (
    is_usable,
    make_test_key,
    encrypt_token,
    sign_token,
    unseal,
)

# Test vector from the Fernet specification.
EXAMPLE_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
EXAMPLE_TOKEN = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="

VALUE_KEY_SCHEMA = "value string, key string"


def apply(frame, function, pairs):
    return [
        row[0]
        for row in frame(VALUE_KEY_SCHEMA, pairs)
        .select(function(col("value"), col("key")))
        .collect()
    ]


def test_both_implementations_match_spec_test_vector(frame):
    assert encrypt_token("hello", EXAMPLE_KEY, 499162800) == EXAMPLE_TOKEN
    assert unseal(EXAMPLE_TOKEN, EXAMPLE_KEY) == "hello"
    assert apply(frame, fernet.decrypt, [(EXAMPLE_TOKEN, EXAMPLE_KEY)]) == ["hello"]
    issued_at_df = frame("value string", [(EXAMPLE_TOKEN,)]).select(
        fernet.issued_at(col("value")).alias("at")
    )
    assert collect_rows(issued_at_df) == [
        {"at": datetime.datetime(1985, 10, 26, 8, 20)}
    ]


@settings(max_examples=8, deadline=None, database=None)
@for_all(
    st.lists(
        st.tuples(st.text(), st.binary(min_size=32, max_size=32)),
        min_size=10,
        max_size=30,
    )
)
def test_arbitrary_text_round_trips_between_implementations(frame, cases):
    pairs = [(text, base64.urlsafe_b64encode(key).decode()) for text, key in cases]
    plaintexts, keys = map(list, zip(*pairs))
    assert list(map(unseal, apply(frame, fernet.encrypt, pairs), keys)) == plaintexts
    assert (
        apply(
            frame,
            fernet.decrypt,
            [(encrypt_token(text, key), key) for text, key in pairs],
        )
        == plaintexts
    )


def test_encrypt_handles_block_boundaries_long_text_and_edge_case_keys(frame):
    byte_patterns = (
        bytes(8),
        b"\xff" * 8,
        b"\x80" + bytes(7),
        b"\x7f" + b"\xff" * 7,
        b"\x36" * 8,
        b"\x5c" * 8,
    )
    keys = [base64.urlsafe_b64encode(pattern * 4).decode() for pattern in byte_patterns]
    pairs = [("x" * size, key) for size in (0, 15, 16, 31, 32) for key in keys] + [
        ("ş\n" * 20_000, EXAMPLE_KEY)
    ]
    for (text, key), token in zip(pairs, apply(frame, fernet.encrypt, pairs)):
        assert unseal(token, key) == text


@pytest.mark.parametrize("eliminate", [True, False])
def test_same_plaintext_yields_unique_valid_tokens_with_current_timestamp(
    spark, configure, eliminate
):
    configure({"spark.sql.subexpressionElimination.enabled": eliminate})
    tokens = {
        row[0]
        for row in spark.range(500)
        .select(fernet.encrypt(lit("same"), lit(EXAMPLE_KEY)))
        .collect()
    }
    assert len(tokens) == 500
    assert {unseal(token, EXAMPLE_KEY) for token in tokens} == {"same"}
    assert int.from_bytes(base64.urlsafe_b64decode(tokens.pop())[1:9]) == pytest.approx(
        time.time(), abs=120
    )


def test_try_decrypt_returns_null_for_invalid_tokens_and_keys(frame):
    raw = base64.urlsafe_b64decode(EXAMPLE_TOKEN)
    bit_flipped = [
        base64.urlsafe_b64encode(raw[:i] + bytes([raw[i] ^ 1]) + raw[i + 1 :]).decode()
        for i in range(73)
    ]
    truncated = [EXAMPLE_TOKEN[:length] for length in range(len(EXAMPLE_TOKEN))]
    misencoded = [
        EXAMPLE_TOKEN.replace("_", "/"),
        EXAMPLE_TOKEN + "\n",
        EXAMPLE_TOKEN.replace("J6", "J 6"),
        "gAAAAAé",
    ]
    signed_malformed = [sign_token(raw[:end], EXAMPLE_KEY) for end in (9, 25, 40)] + [
        encrypt_token(b"\xff", EXAMPLE_KEY)
    ]
    pairs = [
        (token, EXAMPLE_KEY)
        for token in bit_flipped + truncated + misencoded + signed_malformed
    ]
    pairs += [
        (EXAMPLE_TOKEN, key)
        for key in (make_test_key(1), EXAMPLE_KEY[:-1], EXAMPLE_KEY + "\n", "", None)
    ]
    assert set(apply(frame, fernet.try_decrypt, pairs)) == {None}


def test_strict_functions_raise_on_bad_keys_and_propagate_nulls(frame):
    with pytest.raises(PySparkException, match="does not open"):
        apply(frame, fernet.decrypt, [(EXAMPLE_TOKEN, make_test_key(1))])
    with pytest.raises(PySparkException, match="usable key"):
        apply(frame, fernet.encrypt, [("text", "revoked")])
    for function in (fernet.encrypt, fernet.decrypt):
        assert apply(frame, function, [(None, EXAMPLE_KEY), (None, None)]) == [
            None,
            None,
        ]


def test_peel_decrypts_any_number_of_layers(frame):
    values = [""]
    for _ in range(20):
        values.append(encrypt_token(values[-1], EXAMPLE_KEY))
    decrypted = apply(
        frame, fernet.peel, [(value, EXAMPLE_KEY) for value in [None, *values]]
    )
    assert decrypted == [(0, None), *((layers, "") for layers in range(21))]


def test_generated_keys_are_unique_across_rows_and_runs(spark):
    keys_df = spark.range(1000).select(fernet.generate_key())
    generated_keys = [row[0] for _ in range(2) for row in keys_df.select("*").collect()]
    assert len(set(generated_keys)) == 2000
    assert all(map(is_usable, generated_keys))


def test_sql_functions_round_trip(spark):
    fernet.register_sql_functions(spark)
    statement = """
        SELECT *, decrypt_val(token, key) AS text, try_decrypt_val(token, generate_key()) AS with_other_key
        FROM (SELECT *, encrypt_val(string(id), key) AS token FROM (SELECT id, generate_key() AS key FROM range(50)))
    """
    rows = collect_rows(spark.sql(statement))
    assert len({row["key"] for row in rows}) == 50
    for row in rows:
        assert row["text"] == unseal(row["token"], row["key"]) == str(row["id"])
        assert row["with_other_key"] is None
