"""Queries that read, write, project, join and preview customer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cloakroom.functions.fernet import is_valid_key
from cloakroom.functions.text import normalize_text, mail_domain
from cloakroom.operators.comparison import compare, preview
from cloakroom.operators.keys import (
    ROW_KEY,
    distinct_subjects,
    drop_keys,
    join_keys,
    usable_keys,
)
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.operators.skew import get_latest_records
from cloakroom.queries.dataset import Dataset
from cloakroom.schema import KEY_COLUMN, PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from cloakroom.sources.formats import read_source, write_export

SEMICOLON_CSV = {"sep": ";", "multiLine": True, "lineSep": "\n"}
_EXPORT_OPTIONS = {"json": {}, "orc": {}, "csv": SEMICOLON_CSV}


def read_source_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the customer records through JSON Lines, ORC and CSV. Only CSV converts empty strings to null."""
    dataset = Dataset(spark, data_dir)
    records_df = dataset.read_spread("customer_records")
    output_columns = (
        "record_id",
        "id",
        *PERSONAL_COLUMNS,
        "birth_date",
        "balance",
        "updated_at",
        "note",
    )

    def round_trip(format: str) -> DataFrame:
        export_dir = f"{dataset.workspace}/{format}"
        options = _EXPORT_OPTIONS[format]
        write_export(records_df, export_dir, format, **options)
        reloaded_df = read_source(
            spark, export_dir, format, records_df.schema, **options
        )
        return reloaded_df.select(lit(format).alias("source_format"), *output_columns)

    return reduce(DataFrame.union, map(round_trip, _EXPORT_OPTIONS))


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed by path, merging the schemas of its Parquet files."""
    return read_source(
        spark,
        Dataset(spark, data_dir).path("customer_updates"),
        "parquet",
        mergeSchema=True,
    )


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ids, tokens and pseudonyms from the protected table by its catalog name, using Spark SQL."""
    customer_table = Dataset(spark, data_dir).stored_copy("protected_customers")
    return spark.sql(
        f"SELECT record_id, id, email, {PSEUDONYM_COLUMN} FROM {customer_table.sql_name}"
    )


def save_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the key table with only the well-formed keys and read it back."""
    dataset = Dataset(spark, data_dir)
    return (
        dataset.stored_copy("encryption_keys")
        .save(usable_keys(dataset.read("encryption_keys")))
        .read()
    )


def save_table_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the change feed, replacing the personal columns with a pseudonym, and read it back."""
    dataset = Dataset(spark, data_dir)
    pseudonymized_df = pseudonymize(dataset.read("customer_updates")).drop(
        *PERSONAL_COLUMNS
    )
    return (
        dataset.stored_copy("customer_updates")
        .save(pseudonymized_df, replace_schema=True)
        .read()
    )


def rewrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of the protected table in place without its plaintext personal columns and read it back."""
    customer_table = Dataset(spark, data_dir).stored_copy("protected_customers")
    return customer_table.rewrite(
        lambda df: df.drop("name_", "tcnumber", "telnr")
    ).read()


def select_personal_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id and personal columns of each record. All other columns are pruned from the scan."""
    return (
        Dataset(spark, data_dir)
        .read("customer_records")
        .select("id", *PERSONAL_COLUMNS)
    )


def select_all_with_key_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the protected rows that have a key table entry, plus the key length."""
    dataset = Dataset(spark, data_dir)
    return spark.sql(
        f"SELECT c.*, length(k.{KEY_COLUMN}) AS key_length FROM {{customers}} c JOIN {{keys}} k ON c.id = k.id",
        customers=dataset.read("protected_customers"),
        keys=dataset.read("encryption_keys"),
    )


def set_folded_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the email column and append the email domain."""
    records_df = Dataset(spark, data_dir).read("customer_records")
    email = col("email")
    return records_df.withColumns(
        {"email": normalize_text(email), "mail_domain": mail_domain(email)}
    )


def drop_key_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the protected rows to their encryption keys and return the matched rows with the key dropped."""
    dataset = Dataset(spark, data_dir)
    return drop_keys(
        join_keys(dataset.read("protected_customers"), dataset.read("encryption_keys"))
    )


def alias_original_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alias the personal columns with the ``original_`` prefix used in audit copies and comparisons."""
    records_df = Dataset(spark, data_dir).read("customer_records").alias("loaded")
    original_columns = (
        col(f"loaded.{name}").alias(f"original_{name}") for name in PERSONAL_COLUMNS
    )
    return records_df.select("loaded.record_id", *original_columns)


def join_record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose customer has a key table entry, flagging whether the key is valid."""
    dataset = Dataset(spark, data_dir)
    joined_df = join_keys(
        dataset.read("customer_records"), dataset.read("encryption_keys")
    )
    return joined_df.select(
        "record_id", "id", is_valid_key(col(ROW_KEY)).alias("key_usable")
    )


def join_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare name, national id and phone number between each customer's latest stored and loaded records."""
    dataset = Dataset(spark, data_dir)
    columns = ("name_", "tcnumber", "telnr")
    stored_df, loaded_df = (
        get_latest_records(dataset.read(name), *columns)
        for name in ("protected_customers", "customer_records")
    )
    return compare(stored_df, loaded_df, columns=columns, labels=("stored", "loaded"))


def distinct_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer ids, including null if present."""
    return distinct_subjects(Dataset(spark, data_dir).read("customer_records"))


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the personal columns of the first ten records."""
    records_df = Dataset(spark, data_dir).read("customer_records")
    return preview(
        records_df,
        ("record_id", "id", *PERSONAL_COLUMNS),
        count=10,
        order_by=["record_id"],
    )


def preview_masked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five protected rows as stored, to check that emails are masked."""
    protected_df = Dataset(spark, data_dir).read("protected_customers")
    return preview(
        protected_df,
        ("record_id", "id", "email", PSEUDONYM_COLUMN),
        order_by=["record_id"],
    )
