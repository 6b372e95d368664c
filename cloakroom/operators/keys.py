"""Per-customer encryption key tables and the join that attaches keys to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring, when

from cloakroom.functions import fernet
from cloakroom.functions.digests import pseudonym
from cloakroom.functions.secret import Secret
from cloakroom.operators.skew import skew_join
from cloakroom.schema import (
    KEY_COLUMN,
    PREVIOUS_KEY_COLUMN,
    column,
    find_column,
    require_column,
)

ROW_KEY = "_key"
ROW_PREVIOUS_KEY = "_previous_key"


def distinct_subjects(df: DataFrame, subject_col: str = "id") -> DataFrame:
    """Return the distinct customer ids, including null if present."""
    return df.select(column(require_column(df, subject_col))).distinct()


def with_new_keys(subjects: DataFrame) -> DataFrame:
    """Add a newly generated key to each row. Keys are regenerated on every action until written to storage."""
    return subjects.withColumn(KEY_COLUMN, fernet.generate_key())


def usable_keys(keys: DataFrame) -> DataFrame:
    """Filter a key table to rows with a valid Fernet key."""
    return keys.filter(fernet.is_valid_key(col(KEY_COLUMN)))


def lookup_keys(batch: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the key table rows for the customers in a batch.

    For a small batch, the semi join only scans the key table, whereas an outer join would shuffle all of it.
    """
    return keys.join(distinct_subjects(batch), "id", "left_semi")


def join_keys(
    df: DataFrame,
    keys: DataFrame,
    subject_col: str = "id",
    how: str = "inner",
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Join each row to its customer's key as `ROW_KEY`, plus `ROW_PREVIOUS_KEY` during key rotation.

    ``carry`` lists additional columns to select from the key table. That table grows with the number of
    customers, so it gets no broadcast hint. Null ids never match.
    """
    key_columns = [column(subject_col), col(KEY_COLUMN).alias(ROW_KEY), *carry]
    if find_column(keys, PREVIOUS_KEY_COLUMN):
        key_columns.append(col(PREVIOUS_KEY_COLUMN).alias(ROW_PREVIOUS_KEY))
    return skew_join(df, keys.select(*key_columns), subject_col, how)


def drop_keys(df: DataFrame) -> DataFrame:
    """Drop the key columns added by `join_keys` so that keys do not leak into outputs."""
    return df.drop(ROW_KEY, ROW_PREVIOUS_KEY)


def rows_without_key(
    df: DataFrame, keys: DataFrame, subject_col: str = "id"
) -> DataFrame:
    """Return the rows that cannot be encrypted because their id is null or has no valid key."""
    return skew_join(
        df, usable_keys(keys).select(column(subject_col)), subject_col, "left_anti"
    )


def key_coverage(records: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the record count and key status for each id in either table."""
    entries = keys.select("id", KEY_COLUMN)
    shared_keys = (
        entries.groupBy(KEY_COLUMN)
        .agg(count("id").alias("holders"))
        .filter(col("holders") > 1)
    )
    key_flags = skew_join(entries, shared_keys, KEY_COLUMN, "left").select(
        "id",
        fernet.is_valid_key(col(KEY_COLUMN)).alias("usable"),
        col("holders").isNotNull().alias("shared"),
    )
    combined = records.select("id", lit(1).alias("record")).unionByName(
        key_flags, allowMissingColumns=True
    )
    stats_by_id = combined.groupBy("id").agg(
        count("record").alias("row_count"),
        F.max("usable").alias("usable"),
        F.max("shared").alias("shared"),
    )
    status = (
        when(col("id").isNull(), "no_id")
        .when(col("usable").isNull(), "missing")
        .when(~col("usable"), "malformed")
        .when(col("shared"), "shared")
        .when(col("row_count") == 0, "unused")
        .otherwise("ok")
    )
    return stats_by_id.select("id", "row_count", status.alias("status"))


def wrap_keys(keys: DataFrame, master_key: Secret) -> DataFrame:
    """Encrypt each customer's key with the master key and add a short digest for verification."""
    entries = keys.filter(col("id").isNotNull()).withColumn(
        "_master", master_key.as_key(keys.sparkSession)
    )
    return entries.select(
        "id",
        fernet.encrypt(col(KEY_COLUMN), col("_master")).alias("wrapped_key"),
        substring(pseudonym(col(KEY_COLUMN)), 1, 16).alias("key_check"),
    )


def unwrap_keys(wrapped_keys: DataFrame, master_key: Secret) -> DataFrame:
    """Decrypt a wrapped key table. A key is null if decryption or digest verification fails."""
    entries = wrapped_keys.withColumn(
        "_master", master_key.as_key(wrapped_keys.sparkSession)
    )
    decrypted = entries.withColumn(
        KEY_COLUMN, fernet.try_decrypt(col("wrapped_key"), col("_master"))
    )
    digest_matches = substring(pseudonym(col(KEY_COLUMN)), 1, 16) == col("key_check")
    return decrypted.select(
        "id", when(digest_matches, col(KEY_COLUMN)).alias(KEY_COLUMN)
    )
