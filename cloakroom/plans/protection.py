"""Jobs that turn plaintext customer rows into a pseudonymized, encrypted table and keep it up to date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, xxhash64

from cloakroom.errors import VerificationError
from cloakroom.operators.encryption import (
    decrypt_table,
    encrypt_table,
    get_encrypted_columns,
)
from cloakroom.operators.keys import rows_without_key
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.operators.skew import get_latest_by_key, skew_join
from cloakroom.plans.key_management import ensure_usable_keys, extend_key_table
from cloakroom.schema import PERSONAL_COLUMNS, column
from cloakroom.sources.landing import LandingFiles, text_field
from cloakroom.sources.scratch import cached
from cloakroom.sources.tables import Table


def encrypt_in_place(
    customers: Table,
    keys_df: DataFrame,
    quarantine: Table,
    columns: Sequence[str] = ("email",),
) -> Table:
    """Encrypt columns of an existing table. Rows without a valid key are moved to ``quarantine`` first.

    An already encrypted table is rejected before anything is written.
    """
    df = customers.recover().read()
    encrypted_df = encrypt_table(df, keys_df, columns, drop_keyless=True)
    # A rerun on the same rows overwrites its own part. Other tables, later loads and additional columns get new parts.
    quarantine.append(rows_without_key(df, keys_df), part=f"from_{customers.version()}")
    return customers.replace(encrypted_df)


def pseudonymize_and_encrypt(
    records_df: DataFrame,
    keys_df: DataFrame,
    columns: Sequence[str] = ("email",),
    subject: str = "id",
) -> DataFrame:
    """Return the records that have an id, pseudonymized and then encrypted with stored keys."""
    return encrypt_table(
        pseudonymize(records_df.filter(column(subject).isNotNull())),
        keys_df,
        columns,
        subject,
    )


def protect_records(
    records_df: DataFrame,
    customers: Table,
    keys: Table,
    quarantine: Table,
    columns: Sequence[str] = ("email",),
    subject: str = "id",
) -> Table:
    """Issue missing keys and write the pseudonymized records. The ``columns`` are encrypted before the first write.

    ``subject`` names the customer id column, which may be of any type. Records without an id are written to
    ``quarantine`` unchanged. A rerun preserves all keys and rebuilds both tables.
    """
    extend_key_table(keys, records_df, subject=subject)
    quarantine.save(records_df.filter(column(subject).isNull()), replace_schema=True)
    return customers.save(
        pseudonymize_and_encrypt(records_df, keys.read(), columns, subject),
        replace_schema=True,
    )


def protect_folder(
    folder: str,
    customers: Table,
    keys: Table,
    quarantine: Table,
    columns: Sequence[str] = ("email",),
    *,
    separator: str | None = None,
    text_id: str | None = None,
) -> Table:
    """Run `protect_records` on the files in a landing folder, caching the records so they are parsed only once.

    Customers are identified by the numeric ``id``, or by the exact string in the column named by ``text_id``. A file
    without that header is rejected before anything is written.
    """
    landing = LandingFiles.open(customers.spark, folder, separator=separator)
    subject = "id"
    id_columns = {}
    if text_id is not None:
        landing.require(text_id.lower())
        subject = landing.column_name(text_id.lower())
        id_columns[subject] = text_field(text_id.lower())
    with cached(landing.records(**id_columns)) as records_df:
        return protect_records(
            records_df, customers, keys, quarantine, columns, subject
        )


def verify_protected(
    records_df: DataFrame,
    customers: Table,
    keys: Table,
    columns: Sequence[str] = ("email",),
) -> None:
    """Raise unless the stored tokens decrypt to exactly the values of the input records that have an id.

    Each side is reduced to a count and a sum of row hashes, so no plaintext is shuffled or written.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        values = [
            concat(lit(f"{name}="), column(name).cast("string"))
            for name in ("id", *columns)
        ]
        return df.select(
            lit(sign).alias("sign"),
            xxhash64(*values).cast("decimal(20,0)").alias("hash"),
        )

    decrypted_df = decrypt_table(customers.read(), keys.read(), columns, strict=False)
    hashes_df = hash_rows(records_df.filter(col("id").isNotNull()), 1).union(
        hash_rows(decrypted_df, -1)
    )
    if any(hashes_df.agg(F.sum("sign"), F.sum(col("sign") * col("hash"))).first()):
        raise VerificationError(f"{customers.sql_name} does not decrypt to its input")


def merge_updates(
    customers: Table, keys: Table, updates_df: DataFrame, quarantine: Table
) -> Table:
    """Apply each customer's latest change: an upsert replaces all their rows with one, and a delete removes them.

    An upserted row records its ``update_id``. A change no newer than the one already merged is ignored, so
    replaying a batch is idempotent and leaves even the tokens unchanged. Deletes leave no tombstone, so
    batches must be merged in order. Changes without an id go to ``quarantine``.
    """
    quarantine.append_missing(
        updates_df.filter(col("id").isNull()).distinct(), ["update_id"]
    )
    existing_df = customers.recover().read()
    with cached(_get_pending_changes(updates_df, existing_df)) as pending_df:
        upserts_df = pending_df.filter(col("change_type") != "delete").select(
            "id", *PERSONAL_COLUMNS, "updated_at", "update_id"
        )
        ensure_usable_keys(keys, upserts_df, "merge")
        protected_df = pseudonymize_and_encrypt(
            upserts_df,
            keys.read(),
            get_encrypted_columns(existing_df.select(*PERSONAL_COLUMNS), ["email"]),
        )
        unchanged_df = skew_join(
            existing_df, pending_df.select("id"), "id", "left_anti"
        )
        return customers.replace(
            unchanged_df.unionByName(protected_df, allowMissingColumns=True)
        )


def _get_pending_changes(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each customer's latest change, unless it or a newer one has already been merged."""
    latest_df = get_latest_by_key(
        updates_df.filter(col("id").isNotNull()), "id", ["changed_at", "update_id"]
    )
    latest_df = latest_df.withColumnRenamed("changed_at", "updated_at")
    if "update_id" not in existing_df.columns:
        return latest_df
    version = struct("updated_at", "update_id")
    merged_versions_df = existing_df.filter(col("update_id").isNotNull()).select(
        "id", version.alias("merged")
    )
    return latest_df.join(merged_versions_df, "id", "left").filter(
        col("merged").isNull() | (version > col("merged"))
    )
