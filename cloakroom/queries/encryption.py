"""Queries that encrypt, decrypt and repair customer tables and report on their Fernet tokens."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cloakroom.functions import fernet
from cloakroom.operators import encryption, masking, token_reports
from cloakroom.operators.keys import ROW_KEY, join_keys, rows_without_key, usable_keys
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.plans import protection, repair
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import KEY_COLUMN, PERSONAL_COLUMNS, PSEUDONYM_COLUMN

log = logging.getLogger(__name__)


def encrypt_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt the full note of each record that has a usable key, using the `fernet.encrypt` column function."""
    dataset = Dataset(spark, data_dir)
    joined_df = join_keys(
        dataset.read_spread("customer_records"),
        usable_keys(dataset.read("encryption_keys")),
    )
    return joined_df.select(
        "record_id", "id", fernet.encrypt(col("note"), col(ROW_KEY)).alias("note")
    )


def decrypt_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each protected row's stored email and its plaintext from `fernet.try_decrypt` (null on failure)."""
    dataset = Dataset(spark, data_dir)
    joined_df = join_keys(
        dataset.read_spread("protected_customers"),
        dataset.read("encryption_keys"),
        how="left",
    )
    plaintext = fernet.try_decrypt(col("email"), col(ROW_KEY))
    return joined_df.select(
        "record_id", "id", col("email").alias("token"), plaintext.alias("email")
    )


def encrypt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that have a usable key, with the email encrypted and all other columns unchanged."""
    dataset = Dataset(spark, data_dir)
    records = dataset.read_spread("customer_records")
    keys = dataset.read("encryption_keys")
    return encryption.encrypt_table(records, keys, drop_keyless=True)


def encrypt_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt all PII columns and the note. Drop records without a usable key and log their count."""
    dataset = Dataset(spark, data_dir)
    columns = (*PERSONAL_COLUMNS, "note")
    keys = dataset.read("encryption_keys")
    dropped_count = rows_without_key(dataset.read("customer_records"), keys).count()
    log.log(
        logging.WARNING if dropped_count else logging.INFO,
        "%d records have no usable key and are left out",
        dropped_count,
    )
    records = dataset.read_spread("customer_records").select(
        "record_id", "id", *columns, "segment", "balance"
    )
    return encryption.encrypt_table(records, keys, columns, drop_keyless=True)


def encrypt_table_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pseudonymized records to a table, then encrypt its emails in place."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.table("customers").save(
        pseudonymize(dataset.read_spread("customer_records"))
    )
    protection.encrypt_in_place(
        customers, dataset.read("encryption_keys"), dataset.table("rows_without_key")
    )
    return customers.read().select(
        "record_id", "id", *PERSONAL_COLUMNS, PSEUDONYM_COLUMN
    )


def protect_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate keys and write the protected records, then read back each id, decrypted email and pseudonym."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.table("customers")
    keys = dataset.table("encryption_keys")
    protection.protect_records(
        dataset.read_spread("customer_records"),
        customers,
        keys,
        dataset.table("rows_without_id"),
    )
    return encryption.decrypt_table(
        customers.read().select("record_id", "id", "email", PSEUDONYM_COLUMN),
        keys.read(),
    )


def decrypt_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the protected rows whose id is in the key table, with the email decrypted or marked as ``failed``."""
    dataset = Dataset(spark, data_dir)
    protected_df = dataset.read_spread("protected_customers").select(
        "record_id", "id", "email", PSEUDONYM_COLUMN
    )
    return encryption.decrypt_table(
        protected_df, dataset.read("encryption_keys"), strict=False
    )


def sql_decrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the same emails as `decrypt_table`, using a single SQL join of the protected and key tables."""
    dataset = Dataset(spark, data_dir)
    fernet.register_sql_functions(spark)
    dataset.read_spread("protected_customers").createOrReplaceTempView(
        "protected_customers"
    )
    dataset.read("encryption_keys").createOrReplaceTempView("encryption_keys")
    return spark.sql(
        f"SELECT id, try_decrypt_val(email, {KEY_COLUMN}) AS email, {PSEUDONYM_COLUMN}"
        " FROM protected_customers JOIN encryption_keys USING (id)"
    )


def merge_updates_into_protected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the protected table and return each row with its origin."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.stored_copy("protected_customers")
    keys = dataset.stored_copy("encryption_keys")
    protection.merge_updates(
        customers,
        keys,
        dataset.read("customer_updates"),
        dataset.table("updates_without_id"),
    )
    origin = when(col("update_id").isNull(), "stored").otherwise("update")
    row_id = coalesce("update_id", "record_id")
    return customers.read().select(
        origin.alias("origin"),
        row_id.alias("row_id"),
        "id",
        "name_",
        "email",
        PSEUDONYM_COLUMN,
    )


def finish_interrupted_encryption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt only the emails that are still plaintext in the protected table."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.stored_copy("protected_customers")
    repair.finish_encryption(
        customers,
        dataset.read("encryption_keys"),
        dataset.table("quarantined_addresses"),
    )
    return customers.read().select(
        "record_id", "id", "outcome", "email", PSEUDONYM_COLUMN
    )


def unwrap_repeated_encryption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce repeatedly encrypted emails to a single encryption layer, then decrypt each stored token once."""
    dataset = Dataset(spark, data_dir)
    keys = dataset.read("encryption_keys")
    customers = repair.remove_extra_encryption_layers(
        dataset.stored_copy("protected_customers", spread=True), keys
    )
    stored_df = customers.read().select("record_id", "id", "layers", "email")
    return encryption.with_decrypted_column(stored_df, keys, "email_read_back")


def recover_unreadable_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover corrupt emails from the plaintext records, then decrypt each recovered token with its stored key."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.stored_copy("protected_customers", spread=True)
    keys = dataset.stored_copy("encryption_keys")
    repair.recover_emails(
        customers,
        keys,
        dataset.read("customer_records"),
        dataset.read("privacy_requests"),
    )
    outcome = coalesce("recovery", lit("kept")).alias("outcome")
    recovered_token = when(col("recovery") == "recovered", col("email")).alias(
        "email_read_back"
    )
    stored_df = customers.read().select(
        "record_id", "id", outcome, "email", recovered_token
    )
    return encryption.with_decrypted_column(
        stored_df, keys.read(), "email_read_back", source="email_read_back"
    )


def audit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status of each stored token and its pseudonym, along with the token's issue timestamp."""
    dataset = Dataset(spark, data_dir)
    status_df = token_reports.with_token_status(
        dataset.read_spread("protected_customers"), dataset.read("encryption_keys")
    )
    return status_df.select("record_id", "id", "status", "issued_at")


def detect_changed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's incoming email as new, unchanged, reformatted or changed."""
    dataset = Dataset(spark, data_dir)
    return token_reports.detect_email_changes(
        *map(
            dataset.read, ("customer_records", "protected_customers", "encryption_keys")
        )
    )


def count_encrypted_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and customers per domain of the encrypted emails."""
    dataset = Dataset(spark, data_dir)
    return token_reports.count_email_domains(
        dataset.read_spread("protected_customers"), dataset.read("encryption_keys")
    )


def masked_views_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a masked ``customers_for_<role>`` view for each role and return their combined rows."""
    dataset = Dataset(spark, data_dir)
    protected_df = dataset.read_spread("protected_customers")
    keys = dataset.read("encryption_keys")
    policy = masking.read_policy(dataset.read("column_rules"))
    masking.register_role_views(protected_df, keys, policy)
    return masking.all_role_views(protected_df, keys, policy)
