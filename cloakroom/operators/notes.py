"""Redact or replace PII in free-text notes, which column-level anonymization would miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
    zip_with,
)

from cloakroom.functions.text import normalize_text, escape_regex, lower_ascii, matches
from cloakroom.operators.anonymization import Anonymizer

# Listed in replacement order: email comes first because it may contain the name.
OWN_VALUE_PLACEHOLDERS = {
    "email": "[EMAIL]",
    "name_": "[NAME]",
    "telnr": "[PHONE]",
    "tcnumber": "[ID]",
}
MIN_OWN_VALUE_LENGTH = 5

# Patterns that match each PII column's values in free text, tolerating typos and a missing leading zero.
_CONTACT_PATTERNS = {
    "email": (
        r"(?<![\p{L}\p{M}\w.%+-])[\p{L}\p{M}\w.%+-]++"
        r"(?:@++| at (?=\p{L})| ?[(\[]at[)\]] ?)[\p{L}\w-]++(?:\.[\p{L}\w-]++)++"
    ),
    "telnr": (
        r"(?<![0-9])(?:\+[0-9]{11,12}|[0-9]{12}|(?:[0-9]{4}|\([0-9]{4}\))[ .-][0-9]{4}[ .-][0-9]{4})(?![0-9])"
    ),
    "tcnumber": r"(?<![0-9])(?:[0-9]{10,11}|[0-9]{3}[ .-][0-9]{4}[ .-][0-9]{4})(?![0-9])",
}


def scrub_own_values(records: DataFrame) -> DataFrame:
    """Replace each record's own identifiers in its note with placeholders, and count the replacements.

    Values match as literal substrings, even inside words. Matching is case-insensitive for ASCII letters only.
    """
    notes = records.filter(col("note").isNotNull()).withColumn("replacements", lit(0))
    for name, placeholder in OWN_VALUE_PLACEHOLDERS.items():
        value = trim(name)
        pattern = when(
            length(value) >= MIN_OWN_VALUE_LENGTH,
            concat(lit("(?i)"), escape_regex(value)),
        )
        segments = coalesce(split("note", pattern), array("note"))
        notes = notes.withColumn("pieces", segments).withColumns(
            {
                "note": array_join("pieces", placeholder),
                "replacements": col("replacements") + size("pieces") - 1,
            }
        )
    return notes.select("record_id", "note", "replacements")


def replace_contact_values(records: DataFrame, anonymizer: Anonymizer) -> DataFrame:
    """Replace every email address, national id and phone number in each note with a fake, regardless of owner.

    The record's own values are also matched literally, whatever their format. A value maps to the same fake as it
    does in a column, so an anonymized note still refers to the right customer.
    """
    combined_pattern = concat_ws(
        "|",
        lit("|".join(_CONTACT_PATTERNS.values())),
        *map(_own_value_pattern, _CONTACT_PATTERNS),
    )
    notes = records.filter(col("note").isNotNull()).withColumn(
        "pattern", combined_pattern
    )
    extracted = notes.select(
        "record_id",
        *_CONTACT_PATTERNS,
        posexplode(regexp_extract_all("note", "pattern", 0)),
    )
    value = col("col")
    candidates = [
        when(
            normalize_text(value) == normalize_text(col(name)),
            _contact_struct(name, col(name)),
        )
        for name in _CONTACT_PATTERNS
    ]
    candidates += [
        when(matches(value, pattern), _contact_struct(name, value))
        for name, pattern in _CONTACT_PATTERNS.items()
    ]
    classified = extracted.select(
        "record_id", "pos", inline(array(coalesce(*candidates)))
    )
    by_kind = classified.withColumns(
        {name: when(col("kind") == name, col("value")) for name in _CONTACT_PATTERNS}
    )

    fake = struct("pos", coalesce(*_CONTACT_PATTERNS).alias("fake"))
    fakes = (
        anonymizer.anonymize(by_kind)
        .groupBy("record_id")
        .agg(sort_array(collect_list(fake)).alias("fakes"))
    )
    unmatched_segments = split("note", col("pattern"))
    segments = zip_with(
        unmatched_segments, "fakes.fake", lambda text, value: concat_ws("", text, value)
    )
    has_matches = col("fakes").isNotNull()
    return notes.join(fakes, "record_id", "left").select(
        "record_id",
        when(has_matches, array_join(segments, ""))
        .otherwise(col("note"))
        .alias("note"),
        when(has_matches, size("fakes")).otherwise(0).alias("replacements"),
    )


def _own_value_pattern(name: str) -> Column:
    """Return a regex for the record's value in column ``name``, or null if it is too short or not in the note."""
    value = normalize_text(col(name))
    is_in_note = (length(value) >= MIN_OWN_VALUE_LENGTH) & lower_ascii(
        col("note")
    ).contains(value)
    return when(is_in_note, concat(lit("(?i:"), escape_regex(value), lit(")")))


def _contact_struct(kind: str, value: Column) -> Column:
    return struct(lit(kind).alias("kind"), value.alias("value"))
