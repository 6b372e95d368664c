"""Queries on the landing folder of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cloakroom.learning import value_kinds
from cloakroom.operators import profiling
from cloakroom.operators.anonymization import filled_personal_columns
from cloakroom.operators.comparison import compare_landing
from cloakroom.operators.encryption import with_decrypted_column
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.plans.deidentification import deidentify
from cloakroom.plans.erasure import erase_from_folder
from cloakroom.plans.incremental_load import load_new_files
from cloakroom.plans.protection import protect_records, protect_folder
from cloakroom.plans.typed_load import load_typed, unpivot_typed_values
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from cloakroom.sources.landing import list_files, restore_folder

SECOND_DELIVERY_DATE = "20250201"


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load manifest: each file's name, size and path."""
    return list_files(spark, Dataset(spark, data_dir).landing_folder())


def landing_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's name and size, for path-independent reconciliation against the sender's manifest."""
    return list_landing_files(spark, data_dir).drop("path")


def read_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all files, with the union of their columns."""
    return Dataset(spark, data_dir).landing().records()


def ingest_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data rows of all files, resolving the standard customer columns from each file's header."""
    return Dataset(spark, data_dir).landing().standard_records()


def pseudonymize_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder into a table with the SHA-256 hash of each email, then query that table by name."""
    dataset = Dataset(spark, data_dir)
    customers = dataset.table("customers").save(
        pseudonymize(dataset.landing().records()), replace_schema=True
    )
    return spark.sql(
        f"SELECT file_name, id, name_, email, {PSEUDONYM_COLUMN} FROM {customers.sql_name}"
    )


def protect_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the key table and protected table for the folder, then decrypt each token with its stored key."""
    dataset = Dataset(spark, data_dir)
    keys = dataset.table("encryption_keys")
    customers = protect_folder(
        dataset.landing_folder(),
        dataset.table("customers"),
        keys,
        dataset.table("rows_without_id"),
    )
    stored_df = customers.read().select(
        "file_name", "id", "name_", "email", PSEUDONYM_COLUMN
    )
    return with_decrypted_column(stored_df, keys.read(), "email_read_back")


def protect_flagged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder with all PII columns encrypted, including non-standard ones detected from their values."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.landing()
    model = value_kinds.train(dataset.read("reviewed_values"))
    pii_columns = [*PERSONAL_COLUMNS, *value_kinds.personal_columns(landing, model)]
    tables = map(dataset.table, ("customers", "encryption_keys", "rows_without_id"))
    return protect_records(landing.records(), *tables, pii_columns).read()


def load_typed_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the folder with inferred types, and return each value of the cast columns with its stored type."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.landing()
    customers = dataset.table("customers")
    column_mapping = load_typed(landing, customers, dataset.table("ragged_lines"))
    return unpivot_typed_values(customers.read(), column_mapping)


def anonymize_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data rows and columns, with PII anonymized consistently within each file."""
    dataset = Dataset(spark, data_dir)
    return dataset.anonymizer().anonymize_landing(dataset.landing())


def anonymize_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same fake values as `anonymize_folder`, with each row's file name, id, city and segment."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.anonymizer()
        .anonymize_by_file(
            dataset.landing().standard_records(**filled_personal_columns())
        )
        .drop("balance")
    )


def build_landing_audit_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a restricted audit copy of the folder, and return its fake and original PII columns."""
    dataset = Dataset(spark, data_dir)
    audit_table = dataset.table("audit_copy").save(
        dataset.anonymizer().anonymize_landing(dataset.landing(), keep_originals=True)
    )
    return audit_table.read().select(
        "file_name",
        "id",
        *PERSONAL_COLUMNS,
        *(f"original_{name}" for name in PERSONAL_COLUMNS),
    )


def compare_anonymized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and anonymized values side by side, joined on file name and id."""
    dataset = Dataset(spark, data_dir)
    return compare_landing(dataset.landing(), dataset.anonymizer())


def run_deidentification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protect, anonymize and compare the landing data, and return row and id counts for the five outputs."""
    dataset = Dataset(spark, data_dir)
    return deidentify(
        spark,
        dataset.landing_folder(),
        f"{dataset.workspace}/outputs",
        dataset.anonymizer(),
    )


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and flag columns where a numeric cast would be lossy."""
    return profiling.infer_column_types(Dataset(spark, data_dir).landing())


def find_unprotected_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns outside the known PII columns that contain mostly emails, national ids or phone numbers."""
    return profiling.detect_unprotected_pii_columns(Dataset(spark, data_dir).landing())


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with a field count mismatch or invalid id, and report on each file's header and rows."""
    dataset = Dataset(spark, data_dir)
    landing = dataset.landing()
    dataset.table("quarantined_lines").save(profiling.find_invalid_rows(landing))
    return profiling.build_validation_report(landing)


def load_new_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load ledger after two incremental runs: files before `SECOND_DELIVERY_DATE`, then all files."""
    dataset = Dataset(spark, data_dir)
    folder = f"{dataset.workspace}/landing"
    ledger = dataset.table("load_ledger")
    is_first_delivery = col("file_name") < SECOND_DELIVERY_DATE
    for run_no, delivery_filter in enumerate(
        (is_first_delivery, ~is_first_delivery), start=1
    ):
        restore_folder(dataset.read("landing_lines").filter(delivery_filter), folder)
        load_new_files(folder, dataset.table("customers"), ledger, run_no)
    return ledger.read().select("file_name", "run_no", "copy_of", "rows_loaded")


def erase_from_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows matching erasure requests from the raw files, and return per-file row counts before and after."""
    dataset = Dataset(spark, data_dir)
    return erase_from_folder(
        spark, dataset.landing_folder(), dataset.read("privacy_requests")
    )
