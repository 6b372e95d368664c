"""Incremental loading of a landing folder, deduplicated by file name and content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, nullif, struct

from cloakroom.operators.profiling import compute_file_fingerprints
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.operators.skew import skew_join
from cloakroom.sources.formats import reporting_errors
from cloakroom.sources.landing import LandingFiles, list_file_names
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.tables import Table


def load_new_files(
    folder: str, customers: Table, ledger: Table, run_no: int | None = None
) -> Table:
    """Append the pseudonymized rows of files not yet in the ledger, and record those files in it.

    Files already in the ledger are not opened. A file with the same lines as an earlier one is recorded as a
    duplicate and skipped. Rows are written to a table part named after the ledger's last run, so output from
    an interrupted run is overwritten by the next. ``run_no`` defaults to the last run number plus one.
    """
    spark = customers.spark
    ledger_df = ledger.read() if ledger.recover().exists() else None
    with reporting_errors(folder):
        new_files_df = list_file_names(spark.read, folder)
    if ledger_df is not None:
        new_files_df = new_files_df.join(ledger_df, "file_name", "left_anti")
    # Only file names are collected, and Spark needs those on the driver to plan a scan anyway.
    file_names = [row.file_name for row in new_files_df.select("file_name").collect()]
    if not file_names:
        return ledger

    last_run = 0 if ledger_df is None else ledger_df.agg(F.max("run_no")).first()[0]
    run_no = last_run + 1 if run_no is None else run_no
    if run_no <= last_run:
        raise ValueError(f"run {run_no} does not come after run {last_run}")
    landing = LandingFiles.open(spark, folder, file_names)
    with ScratchDir(spark, "load") as scratch:
        fingerprints_df = scratch.keep(
            compute_file_fingerprints(landing, scratch)
        ).withColumn("run_no", lit(run_no))
        entries_df = scratch.keep(_flag_duplicate_files(fingerprints_df, ledger_df))
        records_df = skew_join(
            landing.records(),
            entries_df.filter(col("copy_of").isNull()),
            "file_name",
            "left_semi",
        )
        customers.append(
            pseudonymize(records_df).withColumn("run_no", lit(run_no)),
            part=f"after_run_{last_run}",
        )

        counts_df = (
            customers.read()
            .filter(col("run_no") == run_no)
            .groupBy("file_name")
            .count()
        )
        entries_df = entries_df.join(
            counts_df.toDF("file_name", "rows_loaded"), "file_name", "left"
        ).fillna(0)
        return ledger.replace(
            entries_df if ledger_df is None else ledger_df.unionByName(entries_df)
        )


def _flag_duplicate_files(
    new_files_df: DataFrame, ledger_df: DataFrame | None
) -> DataFrame:
    all_files_df = (
        new_files_df
        if ledger_df is None
        else new_files_df.unionByName(ledger_df.select(new_files_df.columns))
    )
    earliest_file = min_by("file_name", struct("run_no", "file_name")).alias("copy_of")
    matched_df = skew_join(
        new_files_df,
        all_files_df.groupBy("fingerprint").agg(earliest_file),
        "fingerprint",
    )
    return matched_df.withColumn("copy_of", nullif("copy_of", "file_name"))
