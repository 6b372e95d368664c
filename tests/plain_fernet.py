"""Pure-Python Fernet implementation, written from the published specs to verify Spark's tokens independently."""

from __future__ import annotations

import base64
import hmac
import random
import re
from functools import cache


def _gf_multiply(a: int, b: int) -> int:
    product = 0
    while b:
        product ^= a if b & 1 else 0
        a = (a << 1) ^ (0x11B if a & 0x80 else 0)
        b = b >> 1
    return product


def _compute_sbox_entry(byte: int) -> int:
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    product = inverse ^ inverse << 1 ^ inverse << 2 ^ inverse << 3 ^ inverse << 4
    return (product ^ product >> 8 ^ 0x63) & 0xFF


_SBOX = bytes(map(_compute_sbox_entry, range(256)))
_INVERSE_SBOX = bytes(map(_SBOX.index, range(256)))
_GF_MULTIPLICATION_TABLES = {
    factor: [_gf_multiply(byte, factor) for byte in range(256)]
    for factor in (1, 2, 3, 9, 11, 13, 14)
}


def _xor(left: bytes, right: bytes) -> bytes:
    return (int.from_bytes(left) ^ int.from_bytes(right)).to_bytes(len(left))


@cache
def _expand_key(key: bytes) -> list[bytes]:
    expanded, round_constant = key, 1
    while len(expanded) < 176:
        word = expanded[-4:]
        if len(expanded) % 16 == 0:
            word = _xor(
                (word[1:] + word[:1]).translate(_SBOX), bytes([round_constant, 0, 0, 0])
            )
            round_constant = _gf_multiply(round_constant, 2)
        expanded += _xor(word, expanded[-16:-12])
    return [expanded[start : start + 16] for start in range(0, 176, 16)]


def _shift_rows(state: bytes, step: int) -> bytes:
    return bytes(state[index * step % 16] for index in range(16))


def _mix_columns(state: bytes, factors: tuple[int, ...]) -> bytes:
    a, b, c, d = (_GF_MULTIPLICATION_TABLES[factor] for factor in factors)
    columns = (state[start : start + 4] * 2 for start in range(0, 16, 4))
    return bytes(
        a[col[i]] ^ b[col[i + 1]] ^ c[col[i + 2]] ^ d[col[i + 3]]
        for col in columns
        for i in range(4)
    )


def _encrypt_block(block: bytes, key: bytes) -> bytes:
    initial_key, *round_keys, final_key = _expand_key(key)
    state = _xor(block, initial_key)
    for round_key in round_keys:
        state = _xor(
            _mix_columns(_shift_rows(state.translate(_SBOX), 5), (2, 3, 1, 1)),
            round_key,
        )
    return _xor(_shift_rows(state.translate(_SBOX), 5), final_key)


def _decrypt_block(block: bytes, key: bytes) -> bytes:
    initial_key, *round_keys, final_key = _expand_key(key)
    state = _shift_rows(_xor(block, final_key), 13).translate(_INVERSE_SBOX)
    for round_key in reversed(round_keys):
        state = _shift_rows(
            _mix_columns(_xor(state, round_key), (14, 11, 13, 9)), 13
        ).translate(_INVERSE_SBOX)
    return _xor(state, initial_key)


def make_test_key(seed: int) -> str:
    """Generate a deterministic Fernet key for testing only."""
    return base64.urlsafe_b64encode(random.Random(seed).randbytes(32)).decode()


def is_usable(key: str | None) -> bool:
    return key is not None and re.fullmatch("[A-Za-z0-9_-]{43}=", key) is not None


def sign_token(body: bytes, key: str) -> str:
    return base64.urlsafe_b64encode(
        body + hmac.digest(base64.urlsafe_b64decode(key)[:16], body, "sha256")
    ).decode()


def encrypt_token(
    plaintext: str | bytes,
    key: str,
    timestamp: int = 1_600_000_000,
    iv: bytes = bytes(range(16)),
) -> str:
    data = plaintext.encode() if isinstance(plaintext, str) else plaintext
    padding = 16 - len(data) % 16
    data += bytes([padding] * padding)
    body = b"\x80" + timestamp.to_bytes(8) + iv
    for start in range(0, len(data), 16):
        body += _encrypt_block(
            _xor(data[start : start + 16], body[-16:]),
            base64.urlsafe_b64decode(key)[16:],
        )
    return sign_token(body, key)


@cache
def unseal(token: str | None, key: str | None) -> str | None:
    """Return the token's plaintext, or None if verification or decryption fails."""
    if token is None or not token.startswith("gAAAAA") or not is_usable(key):
        return None
    try:
        body = base64.urlsafe_b64decode(token)[:-32]
        if len(body) < 41 or len(body) % 16 != 9 or sign_token(body, key) != token:
            return None
        aes_key = base64.urlsafe_b64decode(key)[16:]
        block_offsets = range(25, len(body), 16)
        data = b"".join(
            _xor(_decrypt_block(body[i : i + 16], aes_key), body[i - 16 : i])
            for i in block_offsets
        )
        has_valid_padding = 1 <= data[-1] <= 16 and data.endswith(data[-1:] * data[-1])
        return data[: -data[-1]].decode() if has_valid_padding else None
    except ValueError:
        return None
