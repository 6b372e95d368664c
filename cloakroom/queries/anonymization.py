"""Queries that replace PII with fake values, in structured columns and free-text notes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cloakroom.operators import note_names, notes
from cloakroom.operators.anonymization import PERSONAL_RULES, apply_replacement_map
from cloakroom.plans import copies
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import PERSONAL_COLUMNS

_ROW_ID_COLUMNS = {
    "customer_records": "record_id",
    "customer_updates": "update_id",
    "privacy_requests": "request_id",
}


def _anonymize_column(dataset: Dataset, name: str) -> DataFrame:
    records = dataset.read("customer_records").select("record_id", name)
    return dataset.anonymizer().anonymize(
        records, {name: PERSONAL_RULES[name]}, fake_nulls=True
    )


def fake_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a fake name for each record. Equal inputs, including nulls, map to the same fake value."""
    return _anonymize_column(Dataset(spark, data_dir), "name_")


def fake_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a fake email at a reserved domain for each record, mapped consistently as in `fake_names`."""
    return _anonymize_column(Dataset(spark, data_dir), "email")


def fake_national_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a fake national id (ddd-dd-dddd) for each record, mapped consistently as in `fake_names`."""
    return _anonymize_column(Dataset(spark, data_dir), "tcnumber")


def fake_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a fake phone number (ddd-ddd-dddd) for each record, mapped consistently as in `fake_names`."""
    return _anonymize_column(Dataset(spark, data_dir), "telnr")


def anonymize_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize the change feed's PII columns, preserving all rows and all other columns."""
    dataset = Dataset(spark, data_dir)
    return dataset.anonymizer().anonymize(dataset.read("customer_updates"))


def anonymize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a test copy of the records with consistent fake PII and the original city, segment and balance."""
    dataset = Dataset(spark, data_dir)
    anonymized_df = dataset.anonymizer().anonymize(
        dataset.read_spread("customer_records")
    )
    return anonymized_df.select(
        "record_id", "id", *PERSONAL_COLUMNS, "city", "segment", "balance"
    )


def anonymize_keep_originals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit copy of the records with both fake and original values. Access to it must be restricted."""
    dataset = Dataset(spark, data_dir)
    records = dataset.read_spread("customer_records").select(
        "record_id", "id", *PERSONAL_COLUMNS
    )
    return dataset.anonymizer().anonymize(records, keep_originals=True)


def _read_deduplicated(dataset: Dataset, name: str) -> DataFrame:
    return (
        dataset.read_spread(name)
        if name == "customer_records"
        else dataset.read(name).distinct()
    )


def _read_stored_ids_and_emails(dataset: Dataset, table_names: list[str]) -> DataFrame:
    dfs = (
        dataset.table(name)
        .read()
        .select(lit(name), _ROW_ID_COLUMNS[name], "id", "email")
        for name in table_names
    )
    return reduce(DataFrame.union, dfs).toDF("source_table", "row_id", "id", "email")


def anonymize_linked_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write joinable test copies of records, updates and requests, and return their fake ids and emails."""
    dataset = Dataset(spark, data_dir)
    table_names = list(_ROW_ID_COLUMNS)
    copies.write_anonymized_copies(
        {name: _read_deduplicated(dataset, name) for name in table_names},
        dataset.warehouse,
        dataset.anonymizer(),
    )
    return _read_stored_ids_and_emails(dataset, table_names).withColumnsRenamed(
        {"id": "fake_id", "email": "fake_email"}
    )


def sample_subjects_for_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize and write all records and updates for a 10% customer sample, and return their ids and emails."""
    dataset = Dataset(spark, data_dir)
    table_names = ["customer_records", "customer_updates"]
    tables = {name: _read_deduplicated(dataset, name) for name in table_names}
    copies.write_anonymized_samples(
        tables, dataset.warehouse, dataset.anonymizer(), share=0.1
    )
    return _read_stored_ids_and_emails(dataset, table_names)


def maintain_replacement_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored original-to-fake mapping after one run on the records and a second on the change feed."""
    dataset = Dataset(spark, data_dir)
    replacements = dataset.table("replacements")
    for run_no, name in enumerate(("customer_records", "customer_updates"), start=1):
        copies.extend_replacement_map(replacements, dataset.read(name), run_no)
    return replacements.read().select("field_name", "original", "fake", "first_run")


def anonymize_with_replacement_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop names from the change feed and replace the remaining PII using a stored, reversible mapping."""
    dataset = Dataset(spark, data_dir)
    updates = dataset.read("customer_updates")
    replacements = copies.extend_replacement_map(
        dataset.table("replacements"), updates, run_no=1
    ).read()
    return apply_replacement_map(
        updates.drop("name_"), replacements, list(copies.MAPPED_COLUMNS)
    )


def scrub_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the customer's own email, name, phone number and national id in each note with placeholders."""
    return notes.scrub_own_values(Dataset(spark, data_dir).read("customer_records"))


def replace_contact_values_in_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace any email, national id or phone number in the notes with the same fake value used in the columns."""
    dataset = Dataset(spark, data_dir)
    return notes.replace_contact_values(
        dataset.read_spread("customer_records"), dataset.anonymizer()
    )


def replace_third_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace third-party names in the notes, including spelling variants, with consistent fake names."""
    dataset = Dataset(spark, data_dir)
    records = dataset.read_spread("customer_records")
    reviewed_values = dataset.read("reviewed_values")
    return note_names.replace_other_names(
        records, reviewed_values, dataset.anonymizer()
    )
