"""Realistic fake values for personal data, generated deterministically from numbers.

When seeded with a keyed digest of the original value, equal inputs map to equal fakes on every executor,
with no shared lookup table and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
)

from cloakroom.errors import SourceError
from cloakroom.functions.digests import digest_to_long, encode_utf8
from cloakroom.functions.secret import redacted_literal

# Reserved example domains (RFC 2606), so mail sent to a fake address never reaches a real person.
MAIL_DOMAINS = ("example.com", "example.org", "example.net")

NATIONAL_ID_COUNT = 898 * 99 * 9_999
PHONE_COUNT = 800 * 800 * 10_000
MAX_WORDS = 200_000

_HALF_BITS = 31
_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class NameWords:
    """Word lists for fake names, sorted so that results do not depend on the source table's row order."""

    first: list[str]
    last: list[str]

    @classmethod
    def from_table(cls, words: DataFrame, max_words: int = MAX_WORDS) -> NameWords:
        """Load the vocabulary from ``word`` and ``word_kind`` ('first' or 'last') columns.

        The vocabulary is sent to every task, so ``max_words`` limits its size.
        """
        rows = words.select("word_kind", "word").take(max_words + 1)
        if len(rows) > max_words:
            raise SourceError(
                f"the list of name words has over {max_words} rows; raise max_words to use it"
            )
        first, last = (
            sorted({word for kind, word in rows if kind == target_kind and word})
            for target_kind in ("first", "last")
        )
        if not first or not last:
            raise SourceError(
                "fake names need at least one 'first' and one 'last' word"
            )
        return cls(first, last)


def _pick(choices: Column, num_choices: int, number: Column) -> Column:
    return get(choices, (number % num_choices).cast("int"))


def _mixed_radix_digits(number: Column, *bases: int) -> list[Column]:
    """Return the mixed-radix digits of a number, least significant first."""
    digits, place_value = [], 1
    for base in bases:
        digits.append(
            call_function("div", number, lit(place_value).cast("bigint")) % base
        )
        place_value *= base
    return digits


def _format_dashed(
    first: Column, second: Column, third: Column, middle_width: int
) -> Column:
    groups = ((first, 3), (second, middle_width), (third, 4))
    start, middle, end = (
        lpad(group.cast("string"), width, "0") for group, width in groups
    )
    return concat(start, lit("-"), middle, lit("-"), end)


def national_id(number: Column) -> Column:
    """Generate a ``ddd-dd-dddd`` ID with no all-zero group and a first group below 900, excluding 666.

    Results are unique for numbers below `NATIONAL_ID_COUNT`.
    """
    area, group, serial = (
        digit + 1 for digit in _mixed_radix_digits(number, 898, 99, 9_999)
    )
    return _format_dashed(
        area + (area >= 666).cast("int"), group, serial, middle_width=2
    )


def phone(number: Column) -> Column:
    """Generate a ``ddd-ddd-dddd`` phone number. Results are unique for numbers below `PHONE_COUNT`."""
    area, exchange, line = _mixed_radix_digits(number, 800, 800, 10_000)
    return _format_dashed(area + 200, exchange + 200, line, middle_width=3)


def build_email_address(local_part: Column, number: Column) -> Column:
    """Build an email address at the reserved domain selected by ``number``."""
    return concat(
        local_part, lit("@"), _pick(lit(list(MAIL_DOMAINS)), len(MAIL_DOMAINS), number)
    )


class FakeFormatter:
    """Generates each type of fake value from a hex digest, preserving nulls."""

    def __init__(self, spark: SparkSession, words: NameWords):
        # As plain literals, the word lists would make printed query plans unreadable.
        self._word_lists = [
            (redacted_literal(spark, choices), len(choices))
            for choices in (words.first, words.last)
        ]

    def name(self, digest: Column, separator: str = " ") -> Column:
        """Generate a first and last name joined by ``separator``."""
        first, last = (
            _pick(*words, digest_to_long(digest, salt))
            for salt, words in enumerate(self._word_lists)
        )
        return concat(first, lit(separator), last)

    def email(self, digest: Column) -> Column:
        """Generate an email address such as ``first.last4711@example.org``."""
        return self._address(
            digest, (digest_to_long(digest, 2) % 10_000).cast("string")
        )

    def unique_email(self, digest: Column) -> Column:
        """Generate an email address that embeds 128 bits of the digest, so it can be used as a join key."""
        return self._address(digest, concat(lit("."), substring(digest, 33, 32)))

    def national_id(self, digest: Column) -> Column:
        return _format_once(digest_to_long(digest), national_id)

    def phone(self, digest: Column) -> Column:
        return _format_once(digest_to_long(digest), phone)

    def _address(self, digest: Column, suffix: Column) -> Column:
        return build_email_address(
            concat(lower(self.name(digest, ".")), suffix), digest_to_long(digest, 3)
        )


def _format_once(number: Column, formatter: Callable[[Column], Column]) -> Column:
    """Apply ``formatter``, evaluating ``number`` only once.

    This also stops codegen from turning a wide projection into a single method too large to compile.
    """
    return transform(array(number), formatter)[0]


def fake_id(subject_id: Column, seed: Column) -> Column:
    """Map an ID to a positive integer unrelated to its magnitude or sort order.

    Billions of IDs would collide under a 63-bit hash, so IDs in [-2**61, 2**61) are permuted onto
    [1, 2**62] with a keyed Feistel network. Only IDs outside that range are hashed, to values
    above 2**62.
    """
    half_mask = (1 << _HALF_BITS) - 1
    domain_size = 1 << 2 * _HALF_BITS

    def keyed_hash(round_num: Column, value: Column) -> Column:
        return digest_to_long(
            sha2(concat(seed, encode_utf8(concat_ws(":", round_num, value))), 256)
        )

    def apply_feistel_round(state: Column, round_num: Column) -> Column:
        left = shiftright(state, _HALF_BITS)
        right = state.bitwiseAND(half_mask)
        return shiftleft(right, _HALF_BITS) + left.bitwiseXOR(
            keyed_hash(round_num, right).bitwiseAND(half_mask)
        )

    number = subject_id.cast("bigint")
    permuted = aggregate(
        sequence(lit(1), lit(_FEISTEL_ROUNDS)),
        number + domain_size // 2,
        apply_feistel_round,
    )
    in_domain = (number >= -domain_size // 2) & (number < domain_size // 2)
    return (
        when(in_domain, permuted).when(
            ~in_domain, domain_size + keyed_hash(lit(0), number)
        )
        + 1
    )
