"""Streaming jobs for the customer change feed, where events may be late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from cloakroom.operators.anonymization import Anonymizer
from cloakroom.operators.encryption import encrypt_columns
from cloakroom.operators.keys import (
    ROW_KEY,
    drop_keys,
    join_keys,
    lookup_keys,
    rows_without_key,
    usable_keys,
)
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.operators.skew import get_latest_by_key
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from cloakroom.sources.scratch import cached
from cloakroom.sources.tables import Table
from cloakroom.streaming.runner import StreamOptions, deduplicate_stream, start


def encrypt_or_flag_updates(
    updates: DataFrame, keys: DataFrame, columns: Sequence[str] = ("email",)
) -> DataFrame:
    """Pseudonymize and encrypt updates. Rows without a usable key are flagged ``held`` and their PII is nulled."""
    joined_df = join_keys(updates, usable_keys(keys), how="left").withColumn(
        "held", col(ROW_KEY).isNull()
    )
    masked_df = joined_df.withColumns(
        {c: when(~col("held"), col(c)) for c in (*PERSONAL_COLUMNS, *columns)}
    )
    return drop_keys(encrypt_columns(pseudonymize(masked_df), columns, col(ROW_KEY)))


def encrypt_updates(
    updates: DataFrame,
    keys: Table,
    output: Table,
    quarantine: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Deduplicate updates, encrypt them with the keys current at batch time, and append them to ``output``.

    Updates without a usable key are also written unchanged to ``quarantine``, to be reprocessed by
    `held_updates.retry_quarantined`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(lookup_keys(batch_df, keys.read())) as batch_keys_df:
            quarantine.append(
                rows_without_key(batch_df, batch_keys_df), options.part(batch_id)
            )
            output.append(
                encrypt_or_flag_updates(batch_df, batch_keys_df), options.part(batch_id)
            )

    return start(
        deduplicate_stream(updates, "update_id", "changed_at", options),
        write_batch,
        options,
    )


def anonymize_updates(
    updates: DataFrame, anonymizer: Anonymizer, output: Table, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate updates, replace their PII with fake values, and append them to ``output``.

    Restart with the same seed to keep the fake values consistent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.append(anonymizer.anonymize(batch_df), options.part(batch_id))

    return start(
        deduplicate_stream(updates, "update_id", "changed_at", options),
        write_batch,
        options,
    )


def upsert_customer_states(
    updates: DataFrame, state_table: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert each customer's latest change into ``state_table``, without plaintext PII.

    Read the table with `get_current_customers`. Deletes leave a tombstone row marked ``deleted``, so an older
    change that arrives late cannot restore the customer. The upsert is idempotent, so the job needs no
    streaming state.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_table.upsert(batch_df, options.part(batch_id), _get_latest_changes)

    is_delete = col("change_type") == "delete"
    changes = pseudonymize(updates.filter(col("id").isNotNull())).select(
        "id",
        "update_id",
        "changed_at",
        when(~is_delete, col(PSEUDONYM_COLUMN)).alias(PSEUDONYM_COLUMN),
        is_delete.alias("deleted"),
    )
    return start(changes, write_batch, options)


def get_current_customers(states_df: DataFrame) -> DataFrame:
    """Return each customer's latest state from the output of `upsert_customer_states`, excluding deleted customers."""
    return _get_latest_changes(states_df).filter(~col("deleted")).drop("deleted")


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return get_latest_by_key(changes, "id", ["changed_at", "update_id"])


def key_gaps(updates: DataFrame, keys: DataFrame) -> DataFrame:
    """Return daily update counts: total, missing an id, missing a usable key, and more than 24 hours late."""
    is_late = col("received_at") > col("changed_at") + expr("INTERVAL 24 HOURS")
    id_counts_df = updates.groupBy(
        col("changed_at").cast("date").alias("change_day"), "id"
    ).agg(count("*").alias("changes"), count_if(is_late).alias("late"))
    has_id = col("id").isNotNull()
    change_count = col("changes")
    return (
        join_keys(id_counts_df, usable_keys(keys), how="left")
        .groupBy("change_day")
        .agg(
            F.sum(change_count).alias("update_count"),
            F.sum(when(~has_id, change_count).otherwise(0)).alias("no_id_count"),
            F.sum(
                when(has_id & col(ROW_KEY).isNull(), change_count).otherwise(0)
            ).alias("no_key_count"),
            F.sum("late").alias("late_count"),
        )
    )


def monitor_key_gaps(
    updates: DataFrame, keys: Table, daily_counts: Table, options: StreamOptions
) -> StreamingQuery:
    """Add each micro-batch's `key_gaps` counts to the running totals in ``daily_counts``.

    Each day's row records the last batch id it includes, so a replayed batch is not double-counted.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = key_gaps(batch_df, lookup_keys(batch_df, keys.read()))
        sums = [F.sum(c).alias(c) for c in counts_df.columns[1:]]
        counts_df = counts_df.withColumn("last_batch", lit(batch_id).cast("bigint"))
        if daily_counts.recover().exists():
            stored_df = daily_counts.read()
            new_df = counts_df.join(
                stored_df.filter(col("last_batch") >= batch_id),
                "change_day",
                "left_anti",
            )
            counts_df = (
                new_df.union(stored_df)
                .groupBy("change_day")
                .agg(*sums, F.max("last_batch").alias("last_batch"))
            )
        daily_counts.replace(counts_df)

    return start(
        deduplicate_stream(updates, "update_id", "changed_at", options),
        write_batch,
        options,
    )
