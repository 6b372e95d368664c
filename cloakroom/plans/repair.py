"""Jobs that repair a protected table. Decrypted values exist only within the task that encrypts or hashes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when, zeroifnull

from cloakroom.errors import AlreadyProtectedError
from cloakroom.functions import fernet
from cloakroom.functions.digests import hmac_pseudonym, pseudonym
from cloakroom.functions.secret import Secret
from cloakroom.functions.text import normalize_text, null_if_empty
from cloakroom.operators.encryption import (
    replace_columns,
    set_encrypted_columns,
    with_decrypted_column,
)
from cloakroom.operators.keys import (
    ROW_KEY,
    drop_keys,
    join_keys,
    lookup_keys,
    rows_without_key,
    usable_keys,
)
from cloakroom.operators.requests import get_erasure_ids
from cloakroom.operators.skew import skew_join
from cloakroom.plans.key_management import ensure_usable_keys
from cloakroom.schema import PSEUDONYM_COLUMN
from cloakroom.sources.scratch import ScratchDir, cached
from cloakroom.sources.tables import Table

# Column metadata key that marks pseudonyms generated with a secret.
KEYED_PSEUDONYM_TAG = "keyed"


def finish_encryption(customers: Table, keys_df: DataFrame, quarantine: Table) -> Table:
    """Encrypt the emails that are still plaintext, and record each row's ``outcome`` in the table.

    A plaintext email without a valid key is appended to ``quarantine`` before it is set to null.
    """
    df = customers.recover().read()
    email, key = col("email"), col(ROW_KEY)
    is_plaintext = email.isNotNull() & ~fernet.looks_like_token(email)

    missing_key_df = rows_without_key(df.filter(is_plaintext), keys_df).select(
        "record_id", "id", "email"
    )
    quarantine.append_missing(missing_key_df, ["record_id", "email"])

    outcome = (
        when(~is_plaintext, "kept")
        .when(key.isNotNull(), "encrypted")
        .otherwise("set_aside")
    )
    token = when(~is_plaintext, email).when(key.isNotNull(), fernet.encrypt(email, key))
    keyed_df = join_keys(df, usable_keys(keys_df), how="left").withColumn(
        "outcome", outcome
    )
    return customers.replace(
        drop_keys(set_encrypted_columns(keyed_df, {"email": token}))
    )


def remove_extra_encryption_layers(customers: Table, keys_df: DataFrame) -> Table:
    """Reduce repeatedly encrypted emails to one encryption layer, and record the original count in ``layers``."""
    email = col("email")
    key = col(ROW_KEY)
    layer_count = col("_peeled.layers")
    keyed_df = join_keys(customers.recover().read(), keys_df, how="left")
    decrypted_df = keyed_df.withColumn("_peeled", fernet.peel(email, key)).withColumn(
        "layers", layer_count
    )
    token = when(
        layer_count > 1, fernet.encrypt(col("_peeled.content"), key)
    ).otherwise(email)
    return customers.replace(
        drop_keys(set_encrypted_columns(decrypted_df, {"email": token})).drop("_peeled")
    )


def migrate_pseudonyms(
    customers: Table, keys_df: DataFrame, pseudonym_map: Table, secret: Secret
) -> DataFrame:
    """Replace each pseudonym with the HMAC of the normalized email, or null if the email cannot be decrypted.

    The distinct old-to-new mappings are written first, for consumers that still hold old pseudonyms. Returns the
    mapping for each record. An already migrated table is rejected, since a second migration would corrupt the map.
    """
    df = customers.recover().read()
    if df.schema[PSEUDONYM_COLUMN].metadata.get(KEYED_PSEUDONYM_TAG):
        raise AlreadyProtectedError(
            f"the pseudonyms of {customers.sql_name} are already keyed"
        )

    decrypted_email = col("_content")
    normalized_email = when(
        ~fernet.looks_like_token(decrypted_email),
        null_if_empty(normalize_text(decrypted_email)),
    )
    decrypted_df = with_decrypted_column(df, keys_df, "_content").withColumn(
        "_old", col(PSEUDONYM_COLUMN)
    )
    replacements = {
        PSEUDONYM_COLUMN: hmac_pseudonym(customers.spark, normalized_email, secret)
    }
    migrated_df = replace_columns(
        decrypted_df, replacements, **{KEYED_PSEUDONYM_TAG: True}
    ).drop("_content")
    with ScratchDir(customers.spark, "migration") as scratch:
        migrated_df = scratch.keep(migrated_df)
        changes_df = migrated_df.select("record_id", "_old", PSEUDONYM_COLUMN).toDF(
            "record_id", "old_pseudo_id", "new_pseudo_id"
        )
        changes_df = ScratchDir(customers.spark, "pseudonym-changes").keep(changes_df)
        pseudonym_map.save(changes_df.drop("record_id").dropna(how="all").distinct())
        customers.replace(migrated_df.drop("_old"))
    return changes_df


def recover_emails(
    customers: Table, keys: Table, source_df: DataFrame, requests_df: DataFrame
) -> Table:
    """Restore undecryptable emails by looking them up by pseudonym in the plaintext ``source_df`` and re-encrypting them.

    For each affected row, the ``recovery`` column is 'recovered', 'lost', or 'erased' (the customer requested
    erasure, so the email is not restored). It is null for other rows. Missing keys are issued first.
    """
    df = customers.recover().read()
    scratch = ScratchDir(customers.spark, "recovery")
    tokens_df = df.filter(fernet.looks_like_token(col("email"))).select(
        "record_id", "id", "email", PSEUDONYM_COLUMN
    )
    undecryptable_df = (
        with_decrypted_column(tokens_df, keys.recover().read(), "text")
        .filter(col("text").isNull())
        .drop("email", "text")
    )
    erasures_df = get_erasure_ids(requests_df).withColumn("erased", lit(True))
    undecryptable_df = scratch.keep_for_lookup(
        skew_join(undecryptable_df, erasures_df, "id", "left"), 112
    )

    plaintext_df = source_df.select(
        col("email").alias("source"), pseudonym(col("email")).alias(PSEUDONYM_COLUMN)
    )
    lookup_df = skew_join(
        plaintext_df,
        undecryptable_df.select(PSEUDONYM_COLUMN),
        PSEUDONYM_COLUMN,
        "left_semi",
    ).distinct()
    is_unrecoverable = col("id").isNull() | col("source").isNull()
    outcome = (
        when(col("erased"), "erased")
        .when(is_unrecoverable, "lost")
        .otherwise("recovered")
    )
    with cached(
        skew_join(undecryptable_df, lookup_df, PSEUDONYM_COLUMN, "left").withColumn(
            "_outcome", outcome
        )
    ) as outcomes_df:
        is_recovered = col("_outcome") == "recovered"
        ensure_usable_keys(keys, outcomes_df.filter(is_recovered), "recovery")
        token = when(is_recovered, fernet.encrypt(col("source"), col(ROW_KEY))).alias(
            "_token"
        )
        repairs_df = join_keys(
            outcomes_df, lookup_keys(outcomes_df, keys.read()), how="left"
        ).select("record_id", "_outcome", token)
        repairs_df = scratch.keep_for_lookup(
            repairs_df, 48 + zeroifnull(length("_token"))
        )

    repaired_df = set_encrypted_columns(
        skew_join(df, repairs_df, "record_id", "left"),
        {"email": coalesce("_token", "email")},
    )
    recovery_status = (
        coalesce("_outcome", "recovery")
        if "recovery" in df.columns
        else col("_outcome")
    )
    return customers.replace(
        repaired_df.withColumn("recovery", recovery_status).drop("_outcome", "_token")
    )
