"""Column expressions for normalizing, matching and masking text."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    repeat,
    right,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

# Letters with no Unicode decomposition to ASCII, and their closest ASCII equivalents.
_TRANSLITERATION_SOURCE = "ıđłøабвгдеёжзийклмнопрстуфхцчшщыэюя"
_TRANSLITERATION_TARGET = "idloabvgdeejziyklmnoprstufhccssieua"

_ACCENTED_TO_ASCII = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if (base := unicodedata.normalize("NFD", letter)[0]) in string.ascii_lowercase
}


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, so that the result is locale-independent."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters, giving the canonical form for comparing email addresses."""
    return lower_ascii(trim(text))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null so that they never match in a join."""
    return nullif(text, lit(""))


def romanize(text: Column) -> Column:
    """Lowercase text, strip accents and transliterate Cyrillic to Latin for fuzzy name matching."""
    without_marks = regexp_replace(lower(text), r"\p{M}+", "")
    return translate(
        without_marks,
        "".join(_ACCENTED_TO_ASCII) + _TRANSLITERATION_SOURCE,
        "".join(_ACCENTED_TO_ASCII.values()) + _TRANSLITERATION_TARGET,
    )


def tokenize_name(name: Column) -> Column:
    """Split a name into romanized words, dropping quoted nicknames and reordering "Last, First" to "First Last"."""
    without_nickname = regexp_replace(romanize(name), r'"[^"]*"', " ")
    reordered = regexp_replace(without_nickname, r"\A([^,]*+),([^,]*+)\z", "$2 $1")
    return regexp_extract_all(reordered, lit(r"\p{L}+"), 0)


def delete_char_at(text: Column, position: Column) -> Column:
    """Delete the character at the 1-based ``position``. Position 0 leaves the text unchanged."""
    return concat(left(text, position - 1), substr(text, position + 1))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return when(matches(text, pattern), text)


def escape_regex(text: Column) -> Column:
    """Return a regular expression that matches ``text`` literally."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def is_national_id(text: Column) -> Column:
    """Check whether the text is exactly eleven ASCII digits."""
    return matches(text, "[0-9]{11}")


def mail_domain(email: Column) -> Column:
    """Return the normalized domain, or null unless the address contains exactly one '@'."""
    return substring_index(
        normalize_text(null_unless_matches(email, "[^@]*+@[^@]*+")), "@", -1
    )


def last_four(text: Column) -> Column:
    """Mask all but the last four code points with asterisks. Text with four or fewer is fully masked."""
    length = F.length(text)
    visible_length = when(length > 4, 4).otherwise(0)
    return concat(
        repeat(lit("*"), length - visible_length), right(text, visible_length)
    )
