"""End-to-end pipeline from a landing folder to protected, anonymized and comparison tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cloakroom.functions.text import null_if_empty
from cloakroom.operators.anonymization import Anonymizer, filled_personal_columns
from cloakroom.operators.comparison import compare
from cloakroom.plans.key_management import check_one_key_per_id, issue_keys
from cloakroom.plans.protection import pseudonymize_and_encrypt, verify_protected
from cloakroom.schema import PERSONAL_COLUMNS
from cloakroom.sources.landing import LandingFiles
from cloakroom.sources.scratch import cached
from cloakroom.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

OUTPUTS = ("keys", "protected", "rejected", "anonymized", "comparison")


def deidentify(
    spark: SparkSession, input_folder: str, output_location: str, anonymizer: Anonymizer
) -> DataFrame:
    """Write the five `OUTPUTS` tables and return the row count and distinct id count of each.

    Each completed table is tagged with the input version. A rerun skips completed stages, or rebuilds
    everything if the input files have changed. Existing keys are preserved either way. The ``rejected`` and
    ``comparison`` tables contain plaintext and need the same protection as the input.
    """
    landing = LandingFiles.open(spark, input_folder)
    parsed_df = landing.records(**filled_personal_columns(), _position=col("position"))
    indexed_df = parsed_df.withColumns(
        {name: null_if_empty(col(name)) for name in PERSONAL_COLUMNS}
    )
    records_df = indexed_df.drop("_position")
    warehouse = Warehouse(spark, output_location)
    tables = {name: warehouse.table(name) for name in OUTPUTS}

    def write_keys(table: Table) -> None:
        check_one_key_per_id(table)
        issue_keys(table, records_df)

    def write_protected(table: Table) -> None:
        table.save(
            pseudonymize_and_encrypt(records_df, tables["keys"].read()),
            replace_schema=True,
        )
        verify_protected(records_df, table, tables["keys"])

    def write_rejected(table: Table) -> None:
        table.save(records_df.filter(col("id").isNull()), replace_schema=True)

    def write_anonymized(table: Table) -> None:
        table.save(
            anonymizer.anonymize_by_file(parsed_df.drop("_position")),
            replace_schema=True,
        )

    def write_comparison(table: Table) -> None:
        table.save(
            compare(
                indexed_df,
                tables["anonymized"].read(),
                on=("file_name", "id"),
                row_key="_position",
            )
        )

    stages = (
        write_keys,
        write_protected,
        write_rejected,
        write_anonymized,
        write_comparison,
    )
    with cached(parsed_df):
        _run_pending_stages(
            dict(zip(tables.values(), stages)), tag=f"input_{landing.version()}"
        )
    return reduce(
        DataFrame.union, (_counts(name, table) for name, table in tables.items())
    )


def _run_pending_stages(stages: dict[Table, Callable[[Table], None]], tag: str) -> None:
    """Run the first stage whose table lacks ``tag``, then all downstream stages, since they depend on it."""
    should_run = False
    for table, run_stage in stages.items():
        should_run = should_run or not table.has_tag(tag)
        if should_run:
            run_stage(table)
            table.tag(tag)
        log.info("%s %s", "stored" if should_run else "kept finished", table.sql_name)


def _counts(name: str, table: Table) -> DataFrame:
    return table.read().agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        count_distinct("id").alias("id_count"),
    )
