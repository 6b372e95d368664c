"""Anonymized table copies for test environments, and persisted mappings from original to fake values."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    raise_error,
    sha2,
    when,
)

from cloakroom.functions import fakes
from cloakroom.functions.digests import encode_utf8
from cloakroom.functions.secret import Secret
from cloakroom.operators.anonymization import (
    LINKED_RULES,
    Anonymizer,
    applicable_rules,
    sample_subjects,
)
from cloakroom.operators.skew import with_running_total
from cloakroom.schema import find_column
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.tables import Table, Warehouse

# A prime that divides none of the domain sizes below, so modular multiplication by it is a permutation.
_PERMUTATION_MULTIPLIER = 387_420_499

# Column name -> (size of its fake value domain, function that formats an index in that domain as a fake value).
MAPPED_COLUMNS: dict[str, tuple[int, Callable[[Column], Column]]] = {
    "email": (
        10**15,
        lambda index: fakes.build_email_address(concat(lit("user"), index), index),
    ),
    "tcnumber": (fakes.NATIONAL_ID_COUNT, fakes.national_id),
    "telnr": (fakes.PHONE_COUNT, fakes.phone),
}


def write_anonymized_copies(
    tables: Mapping[str, DataFrame], target: Warehouse, anonymizer: Anonymizer
) -> None:
    """Write a copy of each table with ids and personal columns anonymized and notes nulled, keeping join keys consistent."""
    for name, df in tables.items():
        anonymized_df = anonymizer.anonymize(
            _nullify_notes(df), applicable_rules(df, LINKED_RULES)
        )
        target.table(name).save(anonymized_df, replace_schema=True)


def write_anonymized_samples(
    tables: Mapping[str, DataFrame],
    target: Warehouse,
    anonymizer: Anonymizer,
    share: float,
) -> None:
    """Write each table's rows for the same sampled fraction (``share``) of customers, anonymized and with notes nulled."""
    for name, df in tables.items():
        target.table(name).save(
            anonymizer.anonymize(_nullify_notes(sample_subjects(df, share))),
            replace_schema=True,
        )


def _nullify_notes(df: DataFrame) -> DataFrame:
    """Set the ``note`` column to null, if present, because free text can contain anyone's personal data."""
    note_column = find_column(df, "note")
    return df.withColumn(note_column, lit(None).cast("string")) if note_column else df


def extend_replacement_map(replacement_map: Table, df: DataFrame, run_no: int) -> Table:
    """Append a mapping for each email, national id and phone number in ``df`` that is not mapped yet.

    New values are ordered randomly and assigned the next serial numbers, each of which maps to a unique fake
    value. This avoids collisions without retries, and a fake value reveals only the run in which its original
    first appeared. The job fails when a column's fake values are exhausted.
    """
    spark = replacement_map.spark
    values = create_map(
        *(part for name in MAPPED_COLUMNS for part in (lit(name), col(name)))
    )
    originals_df = (
        df.select(explode(values).alias("field_name", "original")).dropna().distinct()
    )
    next_serials = dict.fromkeys(MAPPED_COLUMNS, 1)
    if replacement_map.recover().exists():
        existing_df = replacement_map.read()
        originals_df = originals_df.join(
            existing_df, ["field_name", "original"], "left_anti"
        )
        next_serials.update(
            existing_df.groupBy("field_name")
            .agg(F.max("serial") + 1)
            .take(len(MAPPED_COLUMNS))
        )

    sort_key = sha2(
        concat(Secret.random().derive(spark, "lot"), encode_utf8(col("original"))), 256
    )
    first_serial = _select_by_field_name(
        {name: lit(serial) for name, serial in next_serials.items()}
    )
    with ScratchDir(spark, "replacements") as scratch:
        randomized_df = originals_df.withColumn("lot", sort_key)
        ranked_df = with_running_total(
            randomized_df, "place", lit(1), ["field_name"], ["lot"], scratch
        )
        entries_df = _with_fake_values(
            ranked_df.withColumns(
                {"serial": first_serial + col("place"), "first_run": lit(run_no)}
            )
        )
        return replacement_map.append(
            entries_df.select("field_name", "original", "fake", "first_run", "serial")
        )


def _with_fake_values(entries_df: DataFrame) -> DataFrame:
    domain_size = _select_by_field_name(
        {name: lit(size) for name, (size, _) in MAPPED_COLUMNS.items()}
    )
    permuted_index = (
        col("serial").cast("decimal(20,0)") * _PERMUTATION_MULTIPLIER % domain_size
    ).cast("bigint")
    exhausted_error = raise_error(concat(lit("no fakes are left for "), "field_name"))
    fake_index = when(col("serial") <= domain_size, permuted_index).otherwise(
        exhausted_error
    )
    fake_value = _select_by_field_name(
        {
            name: formatter(col("number"))
            for name, (_, formatter) in MAPPED_COLUMNS.items()
        }
    )
    return entries_df.withColumn("number", fake_index).withColumn("fake", fake_value)


def _select_by_field_name(values: Mapping[str, Column]) -> Column:
    return coalesce(
        *(when(col("field_name") == name, value) for name, value in values.items())
    )
