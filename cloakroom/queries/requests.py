"""Queries that find, export and erase the data of individual customers."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cloakroom.operators import address_filter, linkage, requests
from cloakroom.operators.encryption import with_decrypted_column
from cloakroom.operators.near_duplicates import find_near_duplicate_customers
from cloakroom.operators.skew import skew_join
from cloakroom.plans import access, erasure, full_erasure
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN

RETENTION_CUTOFF = datetime.datetime(2023, 1, 1)
AUDIT_DAY = datetime.date(2025, 3, 20)


def find_requester_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to rows in the protected table by id or pseudonym, without using encryption keys."""
    dataset = Dataset(spark, data_dir)
    return requests.requester_rows(
        dataset.read("privacy_requests"), dataset.read("protected_customers")
    )


def export_subject_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one document per access request from all three customer tables and return the exported rows."""
    dataset = Dataset(spark, data_dir)
    sources = [
        access.SubjectDataSource(
            "customer_records", dataset.read("customer_records"), "record_id"
        ),
        access.SubjectDataSource(
            "protected_customers",
            dataset.read("protected_customers"),
            "record_id",
            encrypted=["email"],
        ),
        access.SubjectDataSource(
            "customer_updates",
            dataset.read("customer_updates"),
            "update_id",
            has_copies=True,
        ),
    ]
    requests_df = dataset.read("privacy_requests")
    keys_df = dataset.read("encryption_keys")
    export_dir = f"{dataset.workspace}/exports"
    unanswered_table = dataset.table("unanswered_requests")
    return access.export_subject_data(
        requests_df, sources, keys_df, export_dir, unanswered_table
    )


def erase_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and report whether each stored row can still be decrypted with the remaining keys."""
    dataset = Dataset(spark, data_dir)
    customer_table = dataset.stored_copy("protected_customers", spread=True)
    key_table = dataset.stored_copy("encryption_keys")
    erasure.erase_subjects(
        customer_table,
        key_table,
        dataset.read("privacy_requests"),
        dataset.table("requests_without_id"),
    )
    is_erased = col("erased").isNotNull().alias("erased")
    is_readable = col("content").isNotNull().alias("readable")
    decrypted_df = with_decrypted_column(
        customer_table.read(), key_table.read(), "content"
    )
    return decrypted_df.select(
        "record_id",
        "id",
        is_erased,
        *PERSONAL_COLUMNS,
        PSEUDONYM_COLUMN,
        "balance",
        is_readable,
    )


def erase_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase by email for requests without an id, and return each stored row with whether its id still has a key."""
    dataset = Dataset(spark, data_dir)
    customer_table = dataset.stored_copy("protected_customers")
    key_table = dataset.stored_copy("encryption_keys")
    ledger_table = dataset.table("erasure_ledger")
    unmatched_table = dataset.table("unmatched_requests")
    full_erasure.erase_by_email(
        customer_table,
        key_table,
        dataset.read("privacy_requests"),
        ledger_table,
        unmatched_table,
    )
    joined_df = skew_join(
        customer_table.read(),
        key_table.read().select("id", lit(True).alias("has_key")),
        "id",
        "left",
    )
    return joined_df.fillna(False).select(
        "record_id",
        "id",
        "erased",
        *PERSONAL_COLUMNS,
        PSEUDONYM_COLUMN,
        "balance",
        "has_key",
    )


def run_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all erasure requests to four tables and the landing directory, and return the receipts."""
    dataset = Dataset(spark, data_dir)
    table_names = (
        "protected_customers",
        "encryption_keys",
        "customer_records",
        "customer_updates",
    )
    customer_table, key_table, *plaintext_tables = map(dataset.stored_copy, table_names)
    stores = full_erasure.Stores(
        customer_table,
        key_table,
        plaintext_tables,
        {"landing_lines": dataset.landing_folder()},
    )
    ledger_table = dataset.table("erasure_ledger")
    receipt_table = dataset.table("erasure_receipts")
    return full_erasure.erase_from_all_stores(
        stores, dataset.read("privacy_requests"), ledger_table, receipt_table
    )


def audit_request_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return access and erasure requests that were answered late, or are unanswered and overdue as of `AUDIT_DAY`."""
    dataset = Dataset(spark, data_dir)
    return requests.find_overdue_requests(
        dataset.read("privacy_requests"), dataset.read("request_replies"), AUDIT_DAY
    )


def purge_inactive_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows and keys of customers inactive since `RETENTION_CUTOFF` and return the decision per customer."""
    dataset = Dataset(spark, data_dir)
    customer_table = dataset.stored_copy("protected_customers")
    key_table = dataset.stored_copy("encryption_keys")
    activity_df = dataset.read("customer_records")
    return erasure.purge_inactive(
        customer_table,
        key_table,
        activity_df,
        RETENTION_CUTOFF,
        dataset.table("purge_log"),
    ).read()


def audit_erasure_residue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records under other ids that would retain each erasure request's address in their email or note."""
    dataset = Dataset(spark, data_dir)
    return requests.count_residual_records(
        dataset.read("privacy_requests"), dataset.read("customer_records")
    )


def erased_address_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of erased email addresses, read it back and check each record against it."""
    dataset = Dataset(spark, data_dir)
    filter_dir = f"{dataset.workspace}/erased_addresses"
    emails_df = requests.get_erasure_emails(dataset.read("privacy_requests"))
    address_filter.write_filter(address_filter.build_filter(emails_df), filter_dir)
    flagged_df = address_filter.flag_blocked_emails(
        dataset.read("customer_records"), address_filter.read_filter(spark, filter_dir)
    )
    return flagged_df.select("record_id", "blocked")


def link_subject_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each id to its connected component, linking ids that share an email or national id."""
    return linkage.subject_groups(Dataset(spark, data_dir).read("customer_records"))


def trace_erasure_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each erasure request, return the linked ids that may be the same person and their distance in hops."""
    dataset = Dataset(spark, data_dir)
    return linkage.find_erasure_candidates(
        dataset.read("customer_records"), dataset.read("privacy_requests")
    )


def find_near_duplicate_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer pairs with the same birth date and names within an edit distance of two."""
    return find_near_duplicate_customers(
        Dataset(spark, data_dir).read("customer_records")
    )
