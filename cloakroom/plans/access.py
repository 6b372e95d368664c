"""Customer data exports for data subject access requests (DSARs)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, struct, to_json, xxhash64

from cloakroom.operators.encryption import with_decrypted_column
from cloakroom.operators.requests import filter_by_request_type
from cloakroom.operators.skew import get_shuffle_partitions, skew_join
from cloakroom.schema import PERSONAL_COLUMNS, column
from cloakroom.sources.formats import MICROSECOND_TIMESTAMP_OPTIONS
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.tables import Table

_TASK_COMMIT_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": 2,
    "maxRecordsPerFile": 0,
}


@dataclass(frozen=True)
class SubjectDataSource:
    """A source table of customer data, with its ``name``, row identifier column and encrypted columns."""

    name: str
    rows: DataFrame
    row_id: str
    encrypted: Sequence[str] = ()
    has_copies: bool = False


def get_access_request_rows(
    requests: DataFrame, sources: Sequence[SubjectDataSource], keys: DataFrame
) -> DataFrame:
    """Join access requests to source rows by id, returning each match's PII columns and the full row as JSON.

    Rows are matched before decryption, so other customers' tokens are never decrypted.
    """
    access_requests = (
        filter_by_request_type(requests, "access").select("request_id", "id").distinct()
    )

    def extract_rows(source: SubjectDataSource) -> DataFrame:
        matched = skew_join(source.rows, access_requests, "id")
        if source.has_copies:
            matched = matched.distinct()
        for name in source.encrypted:
            matched = with_decrypted_column(matched, keys, output=name, source=name)
        metadata_cols = ["request_id", lit(source.name).alias("source_table")]
        payload = struct(
            *metadata_cols, struct(*map(column, source.rows.columns)).alias("row")
        )
        json_line = to_json(
            payload, {**MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
        )
        return matched.select(
            *metadata_cols,
            col(source.row_id).alias("row_id"),
            *PERSONAL_COLUMNS,
            json_line.alias("line"),
        )

    return reduce(DataFrame.union, map(extract_rows, sources))


def export_subject_data(
    requests: DataFrame,
    sources: Sequence[SubjectDataSource],
    keys: DataFrame,
    output_dir: str,
    unmatched_table: Table,
    target_rows_per_file: int = 1_000_000,
) -> DataFrame:
    """Write a JSON Lines export for each access request and return the exported rows.

    ``output_dir`` must not already exist. Tasks write each export directly to its ``request_id=<id>`` partition
    directory, as one file or as several if it exceeds ``target_rows_per_file``. Access requests with no matching
    rows, including those without an id, are saved to ``unmatched_table``.
    """
    scratch = ScratchDir(requests.sparkSession, "export")
    matched = scratch.keep(get_access_request_rows(requests, sources, keys))
    file_counts = matched.groupBy("request_id").agg(
        ceil(count("*") / target_rows_per_file).alias("volumes")
    )
    file_bucket = pmod(xxhash64("row_id"), "volumes")
    (
        skew_join(
            matched,
            scratch.keep_for_lookup(file_counts.filter(col("volumes") > 1), 32),
            "request_id",
            "left",
        )
        .repartition(get_shuffle_partitions(matched), "request_id", file_bucket)
        .sortWithinPartitions("request_id", "source_table", "row_id")
        .select("request_id", "line")
        .write.options(**_TASK_COMMIT_OPTIONS)
        .partitionBy("request_id")
        .text(output_dir)
    )
    unmatched_table.save(
        filter_by_request_type(requests, "access")
        .distinct()
        .join(file_counts, "request_id", "left_anti")
    )
    return matched.drop("line")
