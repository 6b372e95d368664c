"""Replacement of PII columns with deterministic fake values.

The remaining columns can still re-identify a customer; `cloakroom.operators.risk` measures that risk.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    octet_length,
    raise_error,
    sha2,
    substring,
    when,
)

from cloakroom.functions.digests import pseudonym, encode_utf8
from cloakroom.functions.fakes import NameWords, FakeFormatter, fake_id
from cloakroom.functions.secret import Secret
from cloakroom.functions.text import null_if_empty
from cloakroom.operators.skew import skew_join
from cloakroom.schema import PERSONAL_COLUMNS, column, find_column, require_column
from cloakroom.sources.landing import LandingFiles, field, has_field

PERSONAL_RULES = {
    "name_": "name",
    "email": "email",
    "tcnumber": "national_id",
    "telnr": "phone",
}

# For tables that are joined with each other: fake ids and email addresses never collide.
LINKED_RULES = {**PERSONAL_RULES, "id": "id", "email": "unique_email"}

_FORMATTERS = {
    "name": FakeFormatter.name,
    "email": FakeFormatter.email,
    "unique_email": FakeFormatter.unique_email,
    "national_id": FakeFormatter.national_id,
    "phone": FakeFormatter.phone,
}
FAKE_KINDS = (*_FORMATTERS, "id")


def applicable_rules(df: DataFrame, rules: Mapping[str, str]) -> dict[str, str]:
    """Return the rules whose column exists in ``df``."""
    return {name: kind for name, kind in rules.items() if find_column(df, name)}


@dataclasses.dataclass(frozen=True)
class Anonymizer:
    """Maps the same input to the same fake value in any table, batch or run that uses the same seed.

    Anyone who knows the seed can test guessed inputs against the fake values. The seed is random by default.
    """

    words: NameWords
    seed: Secret = dataclasses.field(default_factory=Secret.random)

    def anonymize(
        self,
        df: DataFrame,
        rules: Mapping[str, str] | None = None,
        scope: str | None = None,
        fake_nulls: bool = False,
        keep_originals: bool = False,
    ) -> DataFrame:
        """Replace columns with fake values in a single projection, preserving all rows and other columns.

        ``rules`` maps columns to `FAKE_KINDS`, and naming a missing column is an error. By default
        all PII columns present are replaced. Each value of the ``scope`` column gets an independent
        mapping. Nulls are preserved unless ``fake_nulls`` is set; null ids are always preserved.
        ``keep_originals`` adds each replaced value, in plaintext, as ``original_<column>``.
        """
        rules = applicable_rules(df, PERSONAL_RULES) if rules is None else rules
        kinds = {require_column(df, name): kind for name, kind in rules.items()}
        if unknown := set(kinds.values()) - set(FAKE_KINDS):
            raise ValueError(
                f"unknown kinds of fake {sorted(unknown)}; choose from {FAKE_KINDS}"
            )

        formatter = FakeFormatter(df.sparkSession, self.words)
        digests, replacements = {}, {}
        for i, (name, kind) in enumerate(kinds.items()):
            if kind == "id":
                replacements[name] = fake_id(column(name), col("_seed"))
            else:
                digests[f"_digest_{i}"] = _keyed_digest(
                    kind, column(name), scope, fake_nulls
                )
                replacements[name] = _FORMATTERS[kind](formatter, col(f"_digest_{i}"))
        originals = {
            f"original_{name}": column(name) for name in kinds if keep_originals
        }
        seeded = df.withColumn("_seed", self.seed.derive(df.sparkSession, "fakes"))
        return (
            seeded.withColumns(originals | digests)
            .withColumns(replacements)
            .drop("_seed", *digests)
        )

    def anonymize_landing(
        self, landing: LandingFiles, keep_originals: bool = False
    ) -> DataFrame:
        """Read a landing folder's records with all their columns and anonymize them with `anonymize_by_file`."""
        return self.anonymize_by_file(
            landing.records(**filled_personal_columns()), keep_originals
        )

    def anonymize_by_file(
        self, records: DataFrame, keep_originals: bool = False
    ) -> DataFrame:
        """Anonymize records read with `filled_personal_columns`, using a separate mapping for each file.

        A PII column present in a file gets a fake value in every row, which also hides which were empty. A column
        missing from the file stays null. ``keep_originals`` adds the source values as ``original_<column>``.
        """
        originals = {
            f"original_{name}": null_if_empty(col(name))
            for name in PERSONAL_COLUMNS
            if keep_originals
        }
        return self.anonymize(records.withColumns(originals), scope="file_name")


def filled_personal_columns() -> dict[str, Column]:
    """Return a landing row's PII columns with nulls as empty strings. Columns missing from its file stay null."""
    return {
        name: when(has_field(name), coalesce(field(name), lit("")))
        for name in PERSONAL_COLUMNS
    }


def _keyed_digest(
    kind: str, value: Column, scope: str | None, fake_nulls: bool
) -> Column:
    """Return a keyed digest of the value. The scope is length-prefixed to keep the encoding unambiguous."""
    prefix = (
        []
        if scope is None
        else [concat_ws(":", octet_length(encode_utf8(column(scope))), column(scope))]
    )
    text = concat(lit("="), value.cast("string"))
    message = concat(
        lit(f"{kind}:"), *prefix, coalesce(text, lit("")) if fake_nulls else text
    )
    return sha2(concat("_seed", encode_utf8(message)), 256)


def apply_replacement_map(
    df: DataFrame,
    replacements: DataFrame,
    columns: Sequence[str],
    reverse: bool = False,
) -> DataFrame:
    """Replace the columns with fake values from a stored map, or restore the originals if ``reverse`` is set.

    An unmapped value fails the query, because it must be neither passed through nor lost.
    """
    source, target = ("fake", "original") if reverse else ("original", "fake")
    for name in columns:
        col_name = require_column(df, name)
        lookup = (
            replacements.filter(col("field_name") == name)
            .select(source, target)
            .toDF(col_name, "_replacement")
        )
        unmapped = when(
            column(col_name).isNotNull(),
            raise_error(f"the replacement map lacks a value of {name}"),
        )
        joined = skew_join(df, lookup, col_name, "left")
        df = joined.withColumn(col_name, coalesce("_replacement", unmapped)).drop(
            "_replacement"
        )
    return df


def sample_subjects(df: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return all rows for approximately ``fraction`` of the customers, rounded to a multiple of 1/256.

    Sampling depends only on a hash of the id, so every table and every later load selects the same customers.
    """
    first_byte = conv(substring(pseudonym(col("id")), 1, 2), 16, 10).cast("int")
    return df.filter(first_byte < round(fraction * 256))
