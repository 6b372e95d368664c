"""Quarantine and retry of updates whose customer has no usable encryption key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cloakroom.operators.keys import lookup_keys, rows_without_key
from cloakroom.plans.key_management import ensure_usable_keys
from cloakroom.sources.tables import Table
from cloakroom.streaming.updates import encrypt_or_flag_updates


def deliver_or_quarantine(
    updates: DataFrame, keys: Table, output: Table, quarantine: Table
) -> None:
    """Append each update in a stored feed once: encrypted to ``output``, or to ``quarantine`` if it has no usable key.

    Updates already in either table are skipped, so the job is idempotent.
    """

    def exclude_existing(df: DataFrame, table: Table) -> DataFrame:
        return (
            df.join(table.read(), "update_id", "left_anti")
            if table.recover().exists()
            else df
        )

    undelivered = exclude_existing(updates, output)
    quarantine.append(
        exclude_existing(
            rows_without_key(undelivered, keys.read()), quarantine
        ).distinct()
    )
    deliverable = exclude_existing(undelivered, quarantine).distinct()
    output.append(
        encrypt_or_flag_updates(deliverable, keys.read()).withColumn(
            "retried", lit(False)
        )
    )


def retry_quarantined(keys: Table, output: Table, quarantine: Table) -> None:
    """Ensure quarantined updates have usable customer keys, then append them to ``output`` flagged as ``retried``.

    An update is removed from quarantine only after it is written to the output, so an interruption neither
    loses nor duplicates updates. Updates with a null id remain quarantined.
    """
    retryable = quarantine.recover().read().filter(col("id").isNotNull())
    ensure_usable_keys(keys, retryable, "retry")
    retried = encrypt_or_flag_updates(
        retryable, lookup_keys(retryable, keys.read())
    ).withColumn("retried", lit(True))
    delivered = (
        output.append_missing(retried, ["update_id", "held"])
        .read()
        .filter(~col("held"))
    )
    quarantine.rewrite(lambda df: df.join(delivered, "update_id", "left_anti"))
