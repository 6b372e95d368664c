"""Queries that replay input tables through a streaming job in several micro-batches and return its output."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cloakroom.operators.encryption import with_decrypted_column
from cloakroom.queries.dataset import REPLAY_BATCHES, Dataset
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from cloakroom.sources.landing import list_files
from cloakroom.streaming import erasure, held_updates, updates
from cloakroom.streaming.landing import protect_arriving_files

_CHANGE_COLUMNS = ("update_id", "id", "change_type", "changed_at")


def stream_protect_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protect landing files as they are ingested, then decrypt each stored token with the final keys."""
    dataset = Dataset(spark, data_dir)
    landing_dir = dataset.landing_folder()
    key_table = dataset.stored_copy("encryption_keys")
    customer_table = dataset.table("customers")
    files_per_batch = (
        math.ceil(list_files(spark, landing_dir).count() / REPLAY_BATCHES) or 1
    )
    quarantine_table = dataset.table("rows_without_id")
    options = dataset.stream_options()
    protect_arriving_files(
        landing_dir,
        customer_table,
        key_table,
        quarantine_table,
        options,
        files_per_batch=files_per_batch,
    ).awaitTermination()
    stored_df = customer_table.read().select(
        "file_name", "id", "new_key", PSEUDONYM_COLUMN, "email"
    )
    return with_decrypted_column(stored_df, key_table.read(), "email_read_back")


def stream_encrypt_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated updates with emails encrypted in the stream; updates without a key are quarantined."""
    dataset = Dataset(spark, data_dir)
    update_stream = dataset.stream("customer_updates")
    key_table = dataset.stored_copy("encryption_keys")
    output_table = dataset.table("updates")
    updates.encrypt_updates(
        update_stream,
        key_table,
        output_table,
        dataset.table("held_updates"),
        dataset.stream_options(),
    ).awaitTermination()
    return output_table.read().select(
        *_CHANGE_COLUMNS, "held", PSEUDONYM_COLUMN, "email"
    )


def retry_held_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process updates, retry the quarantined ones and return each outcome: delivered, retried or held (missing id)."""
    dataset = Dataset(spark, data_dir)
    key_table = dataset.stored_copy("encryption_keys")
    output_table = dataset.table("updates")
    quarantine_table = dataset.table("held_updates")
    held_updates.deliver_or_quarantine(
        dataset.read("customer_updates"), key_table, output_table, quarantine_table
    )
    held_updates.retry_quarantined(key_table, output_table, quarantine_table)
    outcome = when(col("retried"), "retried").otherwise("delivered").alias("outcome")
    delivered_df = with_decrypted_column(
        output_table.read().select(
            *_CHANGE_COLUMNS, outcome, PSEUDONYM_COLUMN, "email"
        ),
        key_table.read(),
        "email_read_back",
    )
    quarantined_df = quarantine_table.read().select(
        *_CHANGE_COLUMNS, lit("held").alias("outcome")
    )
    return delivered_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_anonymize_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated updates, anonymized with fake values that are consistent across micro-batches."""
    dataset = Dataset(spark, data_dir)
    update_stream = dataset.stream("customer_updates")
    output_table = dataset.table("updates")
    updates.anonymize_updates(
        update_stream, dataset.anonymizer(), output_table, dataset.stream_options()
    ).awaitTermination()
    return output_table.read().select(*_CHANGE_COLUMNS, *PERSONAL_COLUMNS)


def stream_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update and pseudonym for each customer who is not deleted."""
    dataset = Dataset(spark, data_dir)
    state_table = dataset.table("customer_states")
    updates.upsert_customer_states(
        dataset.stream("customer_updates"), state_table, dataset.stream_options()
    ).awaitTermination()
    return updates.get_current_customers(state_table.read())


def stream_key_gap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily update counts: total, missing an id, missing an encryption key and late-arriving."""
    dataset = Dataset(spark, data_dir)
    update_stream = dataset.stream("customer_updates")
    key_table = dataset.stored_copy("encryption_keys")
    daily_counts_table = dataset.table("key_gaps")
    updates.monitor_key_gaps(
        update_stream, key_table, daily_counts_table, dataset.stream_options()
    ).awaitTermination()
    return daily_counts_table.read().drop("last_batch")


def stream_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete encryption keys as erasure requests arrive and return the log with one row per customer."""
    dataset = Dataset(spark, data_dir)
    request_stream = dataset.stream("privacy_requests")
    key_table = dataset.stored_copy("encryption_keys")
    log_table = dataset.table("erasure_log")
    protected_df = dataset.read("protected_customers")
    erasure.erase_on_request(
        request_stream, key_table, protected_df, log_table, dataset.stream_options()
    ).awaitTermination()
    return erasure.erasure_log(log_table.read())


def stream_updates_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each non-delete change to a customer within 30 days after their erasure request."""
    dataset = Dataset(spark, data_dir)
    update_stream = dataset.stream("customer_updates")
    request_stream = dataset.stream("privacy_requests")
    alert_table = dataset.table("alerts")
    erasure.alert_on_updates_after_erasure(
        update_stream, request_stream, alert_table, dataset.stream_options()
    ).awaitTermination()
    return alert_table.read()
