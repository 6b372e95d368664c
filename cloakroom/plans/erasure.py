"""Jobs that erase customer data on request or when its retention period expires."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when

from cloakroom.errors import SourceError
from cloakroom.functions import fernet
from cloakroom.functions.delimited import BYTE_ORDER_MARK
from cloakroom.operators.encryption import replace_columns
from cloakroom.operators.requests import (
    email_match_key,
    get_erasure_emails,
    get_erasure_ids,
    filter_by_request_type,
)
from cloakroom.operators.skew import skew_join
from cloakroom.schema import PSEUDONYM_COLUMN, require_column
from cloakroom.sources.landing import LandingFiles, field
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.tables import Table, Transform
from cloakroom.sources.text_files import write_text_files

CLEARED_COLUMNS = ("name_", "tcnumber", "telnr", PSEUDONYM_COLUMN)

_BOM_BYTES = len(BYTE_ORDER_MARK.encode())


def delete_subjects(table: Table, ids_df: DataFrame) -> Table:
    """Permanently delete all rows with the given ids. On a key table, this crypto-shreds their tokens."""
    return table.amend(
        _make_id_filter(ids_df),
        lambda df: skew_join(df, ids_df.select("id"), "id", "left_anti"),
    )


def _make_id_filter(ids_df: DataFrame) -> Transform:
    return lambda df: skew_join(df, ids_df.select("id"), "id", "left_semi")


def erase_subjects(
    customers: Table, keys: Table, requests_df: DataFrame, unidentified: Table
) -> Table:
    """Delete the keys of customers who requested erasure, then set their other identifiers to null.

    The ``erased`` column is true for their rows and null for all others. Business values are retained, as are
    tokens, which cannot be decrypted in this table or any copy of it once the key is deleted.
    Erasure requests without an id are appended to ``unidentified``. Every step is idempotent.
    """
    ids_df = get_erasure_ids(requests_df)

    def nullify_identifiers(df: DataFrame) -> DataFrame:
        flagged_df = skew_join(df, ids_df.withColumn("_asked", lit(True)), "id", "left")
        is_retained = col("_asked").isNull()
        email = col("email")
        replacements = {
            require_column(df, name): when(is_retained, col(name))
            for name in CLEARED_COLUMNS
        }
        replacements[require_column(df, "email")] = when(
            is_retained | fernet.looks_like_token(email), email
        )
        is_erased = (
            coalesce("_asked", "erased") if "erased" in df.columns else col("_asked")
        )
        return (
            replace_columns(flagged_df, replacements)
            .withColumn("erased", is_erased)
            .drop("_asked")
        )

    unidentified.append_missing(
        filter_by_request_type(requests_df, "erase")
        .filter(col("id").isNull())
        .distinct(),
        ["request_id"],
    )
    delete_subjects(keys, ids_df)
    return customers.amend(_make_id_filter(ids_df), nullify_identifiers)


def purge_inactive(
    customers: Table,
    keys: Table,
    activity_df: DataFrame,
    cutoff: datetime.datetime,
    purge_log: Table,
) -> Table:
    """Delete the rows and keys of customers last updated before ``cutoff`` (UTC) across ``customers`` and ``activity_df``.

    The retention decision for each customer is written to ``purge_log`` before anything is deleted. If the log
    holds an incomplete purge for the same cutoff, that purge is resumed.
    """
    cutoff_tag = f"cutoff_{cutoff:%Y%m%d%H%M%S%f}"
    completed_tag = "carried_out"
    if not purge_log.has_tag(cutoff_tag) or purge_log.has_tag(completed_tag):
        purge_log.save(
            _compute_retention_decisions(
                customers.read(), keys.read(), activity_df, cutoff
            )
        ).tag(cutoff_tag)
    for table in (keys, customers):
        delete_subjects(table, purge_log.read().filter("purged"))
    purge_log.tag(completed_tag)
    return purge_log


def _compute_retention_decisions(
    df: DataFrame, keys_df: DataFrame, activity_df: DataFrame, cutoff: datetime.datetime
) -> DataFrame:
    combined_df = (
        df.select("id", "updated_at", lit(True).alias("stored"))
        .unionByName(activity_df.select("id", "updated_at"), allowMissingColumns=True)
        .unionByName(
            keys_df.select("id", lit(True).alias("keyed")), allowMissingColumns=True
        )
    )
    stats_df = combined_df.groupBy("id").agg(
        F.max("updated_at").alias("last_active"),
        count("stored").alias("rows"),
        count("keyed").alias("keys"),
    )
    is_expired = (
        col("last_active") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    ).eqNullSafe(True)
    return stats_df.filter(col("id").isNotNull() & (col("rows") > 0)).select(
        "id",
        "last_active",
        is_expired.alias("purged"),
        when(is_expired, col("rows")).otherwise(0).alias("rows_deleted"),
        (is_expired & (col("keys") > 0)).alias("key_deleted"),
    )


def erase_from_folder(
    spark: SparkSession, folder: str, requests_df: DataFrame
) -> DataFrame:
    """Remove lines that match an erasure request by id or email from the files in a landing folder.

    Each affected file is replaced atomically, with its remaining lines preserved byte for byte; other files are
    untouched. Returns per-file data row counts: before, removed, and after (recounted from the folder).
    """
    lines_df = _with_erased_flag(
        LandingFiles.open(spark, folder).parsed_lines, requests_df
    )
    counts_df = lines_df.groupBy("file_name").agg(
        count("fields").alias("rows_before"), count_if("erased").alias("rows_removed")
    )
    counts_df = ScratchDir(spark, "erasure").keep(counts_df)
    # Only file names are collected, and Spark needs those on the driver to plan a scan anyway.
    affected_files = [
        row.file_name
        for row in counts_df.filter(col("rows_removed") > 0)
        .select("file_name")
        .collect()
    ]
    if not affected_files:
        return counts_df.withColumn("rows_after", col("rows_before"))

    _rewrite_files(
        LandingFiles.open(spark, folder, affected_files), folder, requests_df
    )
    recount_df = LandingFiles.open(spark, folder, affected_files).headers.select(
        "file_name", "data_rows"
    )
    rows_after = coalesce("data_rows", "rows_before").alias("rows_after")
    return counts_df.join(recount_df, "file_name", "left").select(
        *counts_df.columns, rows_after
    )


def _rewrite_files(landing: LandingFiles, folder: str, requests_df: DataFrame) -> None:
    # The line reader strips the byte order mark, and the trailing newline may be missing. Any other size
    # difference means the file is compressed and must not be overwritten with uncompressed text.
    has_bom = col("unread_bytes").isin(_BOM_BYTES - 1, _BOM_BYTES)
    compressed_file = landing.headers.filter(
        ~has_bom & ~col("unread_bytes").isin(-1, 0)
    ).first()
    if compressed_file:
        raise SourceError(
            f"{folder}/{compressed_file.file_name} is compressed and has lines to erase; unpack it first"
        )
    bom_prefix = when(
        has_bom & (col("position") == col("first_position")), BYTE_ORDER_MARK
    ).otherwise("")
    retained_df = _with_erased_flag(landing.parsed_lines, requests_df).filter(
        ~col("erased")
    )
    write_text_files(
        retained_df.withColumn("line", concat(bom_prefix, "line")),
        folder,
        order=["block", "position"],
    )


def _with_erased_flag(lines_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    keyed_df = lines_df.select(
        "*", field("id").alias("id"), email_match_key(field("email"))
    )
    id_flagged_df = skew_join(
        keyed_df,
        get_erasure_ids(requests_df).withColumn("by_id", lit(True)),
        "id",
        "left",
    )
    flagged_df = skew_join(
        id_flagged_df,
        get_erasure_emails(requests_df).withColumn("by_address", lit(True)),
        "address",
        "left",
    )
    return flagged_df.withColumn("erased", coalesce("by_id", "by_address", lit(False)))
