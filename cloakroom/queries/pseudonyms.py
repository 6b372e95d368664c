"""Queries that generate, track and audit pseudonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cloakroom.functions.secret import Secret
from cloakroom.operators import pseudonyms
from cloakroom.plans import repair
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import PSEUDONYM_COLUMN


def pseudonymize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records with an added column holding the SHA-256 hash of each email."""
    return pseudonyms.pseudonymize(Dataset(spark, data_dir).read("customer_records"))


def pseudonymize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the pseudonym column to a stored customer table in place."""
    customers = Dataset(spark, data_dir).stored_copy("customer_records", spread=True)
    return (
        customers.rewrite(pseudonyms.pseudonymize)
        .read()
        .select("record_id", "id", "email", PSEUDONYM_COLUMN)
    )


def keyed_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HMACs of each record's email and national id, which cannot be brute-forced without the secret."""
    dataset = Dataset(spark, data_dir)
    df = dataset.read("customer_records")
    secret = Secret(dataset.secret_text("pseudonyms"))
    for col_name in ("email", "tcnumber"):
        df = pseudonyms.pseudonymize(df, col_name, f"{col_name}_pseudonym", secret)
    return df.select("record_id", "id", "email_pseudonym", "tcnumber_pseudonym")


def migrate_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the protected table from unkeyed to keyed pseudonyms, and return each record's old and new value."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.stored_copy("protected_customers", spread=True)
    secret = Secret(dataset.secret_text("pseudonyms"))
    return repair.migrate_pseudonyms(
        customers,
        dataset.read("encryption_keys"),
        dataset.table("pseudonym_map"),
        secret,
    )


def pseudonym_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's pseudonym history, with validity intervals, from the change feed."""
    return pseudonyms.build_pseudonym_history(
        Dataset(spark, data_dir).read("customer_updates")
    )


def summarize_by_pseudonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count, time span and latest balance per pseudonym across the protected table and new records."""
    dataset = Dataset(spark, data_dir)
    return pseudonyms.summarize_pseudonyms(
        dataset.read("protected_customers"), dataset.read("customer_records")
    )


def audit_shared_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pseudonyms shared by multiple customer ids."""
    return pseudonyms.find_shared_pseudonyms(
        Dataset(spark, data_dir).read("customer_records")
    )


def audit_split_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple pseudonyms."""
    return pseudonyms.find_customers_with_multiple_pseudonyms(
        Dataset(spark, data_dir).read("customer_records")
    )


def audit_guessable_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored pseudonyms are vulnerable to a dictionary attack using known emails or the row's name."""
    dataset = Dataset(spark, data_dir)
    return pseudonyms.assess_dictionary_attack_risk(
        dataset.read_spread("protected_customers"), dataset.read("customer_records")
    )
