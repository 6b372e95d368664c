"""Queries that generate, audit, rotate and wrap encryption keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cloakroom.functions.fernet import register_sql_functions
from cloakroom.operators.encryption import with_decrypted_column
from cloakroom.operators.keys import key_coverage, with_new_keys
from cloakroom.plans import key_management
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import KEY_COLUMN, PSEUDONYM_COLUMN


def generate_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random key for each protected row using the DataFrame API."""
    return with_new_keys(
        Dataset(spark, data_dir).read("protected_customers").select("record_id", "id")
    )


def sql_generate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a random key for each record using a single SQL statement."""
    register_sql_functions(spark)
    Dataset(spark, data_dir).read("customer_records").createOrReplaceTempView(
        "customer_records"
    )
    return spark.sql(
        f"SELECT record_id, id, generate_key() AS {KEY_COLUMN} FROM customer_records"
    )


def build_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one new key per distinct id in the records and return the key table."""
    dataset = Dataset(spark, data_dir)
    return key_management.build_key_table(
        dataset.table("encryption_keys"), dataset.read("customer_records")
    ).read()


def extend_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add keys for customers without one, and return each id with its existing or new key in separate columns."""
    dataset = Dataset(spark, data_dir)
    keys = key_management.extend_key_table(
        dataset.stored_copy("encryption_keys"), dataset.read("customer_records")
    )
    is_new = col(key_management.ISSUED_BY_COLUMN).isNotNull()
    key = col(KEY_COLUMN)
    entries = keys.read().filter(col("id").isNotNull())
    return entries.select(
        "id", when(~is_new, key).alias("kept_key"), when(is_new, key).alias("new_key")
    )


def audit_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each id's record count and key status: missing, malformed, shared, unused or ok."""
    dataset = Dataset(spark, data_dir)
    return key_coverage(
        dataset.read("customer_records"), dataset.read("encryption_keys")
    )


def rotate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate every customer's key and re-encrypt the stored tokens, then decrypt them with the new stored keys."""
    dataset = Dataset(spark, data_dir)
    keys = dataset.stored_copy("encryption_keys")
    customers = dataset.stored_copy("protected_customers", spread=True)
    key_management.rotate_keys(keys, [customers])
    decrypted_df = with_decrypted_column(
        customers.read(), keys.read(), "email_read_back"
    )
    return decrypted_df.select(
        "record_id", "id", "rotated", "email", "email_read_back", PSEUDONYM_COLUMN
    )


def wrap_key_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the key table encrypted with the master key (the SHA-256 hash of the master secret)."""
    dataset = Dataset(spark, data_dir)
    keys = dataset.read_spread("encryption_keys")
    return key_management.wrap_key_table(
        keys, dataset.table("wrapped_keys"), dataset.master_key()
    ).read()
