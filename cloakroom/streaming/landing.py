"""Streaming ingestion that pseudonymizes and encrypts CSV files from a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cloakroom.operators.encryption import encrypt_columns, get_encrypted_columns
from cloakroom.operators.keys import ROW_KEY, drop_keys, join_keys, lookup_keys
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.plans.key_management import (
    ISSUED_BY_COLUMN,
    check_one_key_per_id,
    issue_keys,
    replace_malformed_keys,
)
from cloakroom.sources.landing import LandingFiles, list_file_names
from cloakroom.sources.scratch import ScratchDir, cached
from cloakroom.sources.tables import Table
from cloakroom.streaming.runner import StreamOptions, start

_ISSUER = "stream"


def protect_arriving_files(
    folder: str,
    customers: Table,
    keys: Table,
    quarantine: Table,
    options: StreamOptions,
    columns: Sequence[str] = ("email",),
    files_per_batch: int = 1_000,
) -> StreamingQuery:
    """Pseudonymize and encrypt the rows of each new file and append them to ``customers``.

    Malformed keys are replaced once at startup. After that, keys are append-only and are written before
    the tokens that depend on them, so a replayed batch reuses the keys from its first attempt.
    ``new_key`` indicates whether this job issued the row's key. Rows with a null id go to ``quarantine``.
    Columns already encrypted in the table are encrypted in addition to ``columns``.
    """
    spark = customers.spark
    check_one_key_per_id(keys)
    replace_malformed_keys(keys, _ISSUER)
    already_encrypted = (
        get_encrypted_columns(customers.read()) if customers.exists() else []
    )

    def write_records(records: DataFrame, part: str) -> None:
        quarantine.append(records.filter(col("id").isNull()), part)
        valid_df = records.filter(col("id").isNotNull())
        issue_keys(keys, valid_df, _ISSUER)
        new_key = col(ISSUED_BY_COLUMN).eqNullSafe(_ISSUER).alias("new_key")
        keyed_df = join_keys(
            pseudonymize(valid_df),
            lookup_keys(valid_df, keys.read()),
            how="left",
            carry=[new_key],
        )
        columns_to_encrypt = {
            *map(str.lower, columns),
            *(name for name in already_encrypted if name in records.columns),
        }
        customers.append(
            drop_keys(
                encrypt_columns(keyed_df, sorted(columns_to_encrypt), col(ROW_KEY))
            ),
            part,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Deduplicate, because Spark repeats a batch's files if any file name contains a glob character.
        if file_names := sorted({row.file_name for row in batch.collect()}):
            with ScratchDir(spark, "batch") as scratch:
                with cached(
                    LandingFiles.open(spark, folder, file_names, scratch).records()
                ) as records:
                    write_records(records, options.part(batch_id))

    # Stream only the file names, at most files_per_batch per micro-batch; each batch scans its files' contents.
    file_stream = list_file_names(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
    )
    return start(file_stream, process_batch, options)
