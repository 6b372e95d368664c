"""Column-level encryption and decryption with per-customer keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true, coalesce, col

from cloakroom.errors import AlreadyProtectedError
from cloakroom.functions import fernet
from cloakroom.functions.secret import Secret
from cloakroom.operators.keys import (
    ROW_KEY,
    ROW_PREVIOUS_KEY,
    drop_keys,
    join_keys,
    lookup_keys,
    unwrap_keys,
    usable_keys,
)
from cloakroom.operators.skew import with_column_evaluated_once
from cloakroom.schema import column, quoted, require_column

# Column metadata flag, persisted with the table schema, that prevents double encryption on a rerun.
ENCRYPTED_METADATA_KEY = "encrypted"


def replace_columns(
    rows: DataFrame, exprs: dict[str, Column], **metadata: bool
) -> DataFrame:
    """Replace columns, preserving column order, and merge ``metadata`` into their existing metadata."""
    aliased = {
        name: expr.alias(name, metadata=rows.schema[name].metadata | metadata)
        for name, expr in exprs.items()
    }
    return rows.select(
        [aliased[name] if name in aliased else quoted(name) for name in rows.columns]
    )


def set_encrypted_columns(rows: DataFrame, tokens: dict[str, Column]) -> DataFrame:
    """Replace columns with tokens and mark them as encrypted."""
    return replace_columns(rows, tokens, **{ENCRYPTED_METADATA_KEY: True})


def get_encrypted_columns(
    rows: DataFrame, extra_columns: Sequence[str] = ()
) -> list[str]:
    """Return the columns marked as encrypted plus ``extra_columns``, such as those encrypted by other software."""
    extra = {require_column(rows, name) for name in extra_columns}
    return [
        field.name
        for field in rows.schema
        if field.name in extra or field.metadata.get(ENCRYPTED_METADATA_KEY)
    ]


def encrypt_columns(rows: DataFrame, columns: Sequence[str], key: Column) -> DataFrame:
    """Encrypt the columns with the per-row ``key``. Raise if any of them is already encrypted."""
    names = [require_column(rows, name) for name in columns]
    if already_encrypted := [
        name for name in get_encrypted_columns(rows) if name in names
    ]:
        raise AlreadyProtectedError(
            f"already encrypted: {', '.join(already_encrypted)}"
        )
    return set_encrypted_columns(
        rows, {name: fernet.encrypt(column(name), key) for name in names}
    )


def encrypt_table(
    rows: DataFrame,
    keys: DataFrame,
    columns: Sequence[str] = ("email",),
    subject: str = "id",
    drop_keyless: bool = False,
) -> DataFrame:
    """Encrypt the columns with the stored key of each row's customer. Nulls are preserved.

    A row without a usable key fails the query to prevent silent data loss. With ``drop_keyless`` such
    rows are dropped instead; use `rows_without_key` to find them.
    """
    joined = join_keys(
        rows, usable_keys(keys), subject, "inner" if drop_keyless else "left"
    )
    if not drop_keyless:
        joined = joined.filter(
            assert_true(col(ROW_KEY).isNotNull(), "a row has no usable key").isNull()
        )
    return drop_keys(encrypt_columns(joined, columns, col(ROW_KEY)))


def decrypt_token(df: DataFrame, name: str, strict: bool = False) -> Column:
    """Decrypt a token column of a DataFrame from `join_keys`. During key rotation, both keys are tried."""
    plaintext = (fernet.decrypt if strict else fernet.try_decrypt)(
        column(name), col(ROW_KEY)
    )
    if ROW_PREVIOUS_KEY not in df.columns:
        return plaintext
    return coalesce(fernet.try_decrypt(column(name), col(ROW_PREVIOUS_KEY)), plaintext)


def decrypt_table(
    rows: DataFrame,
    keys: DataFrame,
    columns: Sequence[str] = ("email",),
    subject: str = "id",
    strict: bool = True,
) -> DataFrame:
    """Remove one layer of encryption from the columns, keeping only rows whose customer is in the key table.

    A value that cannot be decrypted fails the query. If ``strict`` is false it becomes null instead, and an
    added ``failed`` column flags the row.
    """
    names = [require_column(rows, name) for name in columns]
    joined = join_keys(rows, keys, subject)
    non_null_count = sum(column(name).isNotNull().cast("int") for name in names)
    plaintexts = {name: decrypt_token(joined, name, strict) for name in names}
    decrypted = drop_keys(
        replace_columns(
            joined.withColumn("_filled", non_null_count),
            plaintexts,
            **{ENCRYPTED_METADATA_KEY: False},
        )
    )
    return (
        decrypted
        if strict
        else decrypted.withColumn("failed", non_null_count < col("_filled"))
    ).drop("_filled")


def decrypt_with_wrapped_keys(
    rows: DataFrame,
    wrapped_keys: DataFrame,
    master_key: Secret,
    columns: Sequence[str] = ("email",),
    strict: bool = True,
) -> DataFrame:
    """Run `decrypt_table` with a table of wrapped keys. Only the required keys are unwrapped, once each."""
    return decrypt_table(
        rows,
        unwrap_keys(lookup_keys(rows, wrapped_keys), master_key),
        columns,
        strict=strict,
    )


def with_decrypted_column(
    rows: DataFrame, keys: DataFrame, output: str, source: str = "email"
) -> DataFrame:
    """Decrypt ``source`` into the ``output`` column, keeping all rows. The value is null where decryption fails."""
    joined = join_keys(rows, keys, how="left")
    return drop_keys(
        with_column_evaluated_once(joined, output, decrypt_token(joined, source))
    )
