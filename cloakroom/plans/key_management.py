"""Issuing, rotating and wrapping the keys of a stored key table.

A key is always stored, and read back, before anything is encrypted under it. An unstored key would be
drawn anew whenever a lost task is run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count_if, lit, transform, when

from cloakroom.errors import DuplicateKeyError, SchemaMismatchError, VerificationError
from cloakroom.functions import fernet
from cloakroom.functions.secret import Secret
from cloakroom.operators.encryption import set_encrypted_columns, get_encrypted_columns
from cloakroom.operators.keys import (
    ROW_KEY,
    ROW_PREVIOUS_KEY,
    distinct_subjects,
    drop_keys,
    join_keys,
    unwrap_keys,
    with_new_keys,
    wrap_keys,
)
from cloakroom.schema import KEY_COLUMN, PREVIOUS_KEY_COLUMN, column
from cloakroom.sources.tables import Table

ISSUED_BY_COLUMN = "issued_by"
MALFORMED_KEY_COLUMN = "malformed_key"


def build_key_table(keys: Table, rows: DataFrame, subject: str = "id") -> Table:
    """Overwrites the key table with a fresh key for each distinct id of ``rows``.

    Tokens made under the old keys become unreadable; `issue_keys` keeps them.
    """
    return keys.save(with_new_keys(distinct_subjects(rows, subject)))


def check_one_key_per_id(keys: Table, subject: str = "id") -> None:
    """Raises if the table holds an id twice, which would double that customer's rows in every join."""
    if keys.exists():
        repeated = (
            keys.read()
            .groupBy(column(subject).alias("id"))
            .count()
            .filter(col("count") > 1)
            .first()
        )
        if repeated:
            raise DuplicateKeyError(
                f"{keys.sql_name} holds id {repeated.id} more than once"
            )


def issue_keys(
    keys: Table, rows: DataFrame, issuer: str = "load", subject: str = "id"
) -> Table:
    """Appends a fresh key for each distinct id of ``rows`` that has no entry, noting the ``issuer``.

    Existing entries are never touched, so a second run, or one after a stop, adds only what is missing.
    Text ids and numeric ids cannot share a table.
    """
    subjects = distinct_subjects(rows, subject)
    if keys.recover().exists():
        stored = keys.read().select(column(subject).alias("_stored"))
        if (stored.dtypes[0][1] == "string") != (subjects.dtypes[0][1] == "string"):
            raise SchemaMismatchError(
                f"the ids of {keys.sql_name} are of type {stored.dtypes[0][1]}"
            )
        same = column(subject).eqNullSafe(col("_stored"))
        # Narrowing the stored ids first spares a small batch the shuffle of the whole key table.
        subjects = subjects.join(
            stored.join(subjects, same, "left_semi"), same, "left_anti"
        )
    return keys.append(
        with_new_keys(subjects).withColumn(ISSUED_BY_COLUMN, lit(issuer))
    )


def extend_key_table(
    keys: Table, rows: DataFrame, issuer: str = "load", subject: str = "id"
) -> Table:
    """Checks the key table, then issues keys to the customers in ``rows`` who have none."""
    check_one_key_per_id(keys, subject)
    return issue_keys(keys, rows.filter(column(subject).isNotNull()), issuer, subject)


def ensure_usable_keys(keys: Table, rows: DataFrame, issuer: str) -> None:
    """Gives a fresh key to each customer in ``rows`` who has none or a malformed one. Usable keys never change."""
    extend_key_table(keys, rows, issuer)
    replace_malformed_keys(keys, issuer, rows)


def replace_malformed_keys(
    keys: Table, issuer: str, rows: DataFrame | None = None
) -> None:
    """Puts fresh keys in place of malformed ones: of all of them, or of those that ``rows`` need.

    The old text stays in the entry as `MALFORMED_KEY`, where it can be mended by hand and where an
    erasure removes it along with the key.
    """
    if not keys.recover().exists():
        return
    entries = keys.read()
    malformed = entries.filter(
        col("id").isNotNull() & ~fernet.is_valid_key(col(KEY_COLUMN))
    )
    if rows is not None:
        malformed = malformed.join(distinct_subjects(rows), "id", "left_semi")
    if not malformed.isEmpty():
        fresh = with_new_keys(
            malformed.withColumns(
                {MALFORMED_KEY_COLUMN: col(KEY_COLUMN), ISSUED_BY_COLUMN: lit(issuer)}
            )
        )
        keys.replace(
            entries.join(malformed, "id", "left_anti").unionByName(
                fresh, allowMissingColumns=True
            )
        )


def rotate_keys(
    keys: Table, tables: Sequence[Table], columns: Sequence[str] = ("email",)
) -> None:
    """Replaces every usable key, and encrypts the tokens of ``tables`` anew under the new ones.

    Name every table that holds tokens. Besides ``columns``, all columns marked as encrypted are renewed.
    Each table gains the column ``rotated``. A value that was encrypted several times comes out with one layer,
    since its inner ones could not be opened once the old key is gone.

    Until the last step each entry holds both keys and readers try both, so every token stays readable
    wherever the job stops. Run again, it carries on with the keys it had drawn.
    """
    if PREVIOUS_KEY_COLUMN not in keys.recover().read().columns:
        due = col("id").isNotNull() & fernet.is_valid_key(col(KEY_COLUMN))
        both = {
            PREVIOUS_KEY_COLUMN: when(due, col(KEY_COLUMN)),
            KEY_COLUMN: when(due, fernet.generate_key()).otherwise(col(KEY_COLUMN)),
        }
        keys.rewrite(lambda entries: entries.withColumns(both))
    for table in tables:
        table.rewrite(lambda rows: _reencrypt_tokens(rows, keys.read(), columns))
    keys.rewrite(lambda entries: entries.drop(PREVIOUS_KEY_COLUMN))


def _reencrypt_tokens(
    rows: DataFrame, keys: DataFrame, columns: Sequence[str]
) -> DataFrame:
    contents = {
        name: f"_content_{number}"
        for number, name in enumerate(get_encrypted_columns(rows, columns))
    }
    keyed = join_keys(rows, keys, how="left")
    opened = keyed.withColumns(
        {
            content: _decrypt_all_layers(column(name))
            for name, content in contents.items()
        }
    )
    tokens = {
        name: coalesce(fernet.encrypt(col(content), col(ROW_KEY)), column(name))
        for name, content in contents.items()
    }
    renewed = set_encrypted_columns(opened, tokens).withColumn(
        "rotated", coalesce(*contents.values()).isNotNull()
    )
    return drop_keys(renewed).drop(*contents.values())


def _decrypt_all_layers(token: Column) -> Column:
    """What a token holds beneath all layers of the old key, or under the new key if it is renewed already."""
    peeled = array(fernet.peel(token, col(ROW_PREVIOUS_KEY)))
    content = transform(
        peeled, lambda result: when(result["layers"] > 0, result["content"])
    )[0]
    return coalesce(content, fernet.try_decrypt(token, col(ROW_KEY)))


def wrap_key_table(keys: DataFrame, wrapped: Table, master: Secret) -> Table:
    """Stores the keys encrypted under a master key, and checks that every stored one unwraps."""
    wrapped.replace(wrap_keys(keys, master))
    lost = (
        unwrap_keys(wrapped.read(), master)
        .agg(count_if(col(KEY_COLUMN).isNull()))
        .first()[0]
    )
    if lost:
        raise VerificationError(f"{lost} keys in {wrapped.sql_name} do not unwrap")
    return wrapped
