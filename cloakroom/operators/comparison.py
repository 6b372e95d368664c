"""Comparison of data before and after a transformation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from cloakroom.operators.anonymization import Anonymizer, filled_personal_columns
from cloakroom.operators.skew import tiled_join
from cloakroom.schema import PERSONAL_COLUMNS, column, require_column
from cloakroom.sources.landing import LandingFiles
from cloakroom.sources.scratch import ScratchDir


def preview(
    df: DataFrame,
    columns: Sequence[str] = (),
    count: int = 5,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return up to ``count`` rows to inspect: arbitrary ones, or the first by ``order_by`` without a full sort."""
    limited = (df.orderBy(*order_by) if order_by else df).limit(count)
    return limited.select(*columns) if columns else limited


def _prefix_columns(
    df: DataFrame, prefix: str, columns: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    return df.select(
        *key_columns,
        *(
            column(require_column(df, name)).alias(f"{prefix}_{name}")
            for name in columns
        ),
    )


def compare(
    original: DataFrame,
    changed: DataFrame,
    on: Sequence[str] = ("id",),
    columns: Sequence[str] = PERSONAL_COLUMNS,
    labels: tuple[str, str] = ("original", "anonymized"),
    row_key: str | None = None,
) -> DataFrame:
    """Join two versions of a dataset and return the join key followed by each column's values side by side.

    A key that occurs k times produces k squared rows, so prefer a unique join key. Rows with a null
    key are dropped. ``row_key`` names a column that distinguishes duplicate original rows, which
    lets a skewed key be spread across tasks.
    """
    left = _prefix_columns(
        original, labels[0], columns, [*on, *([row_key] if row_key else [])]
    )
    joined = tiled_join(
        left,
        _prefix_columns(changed, labels[1], columns, on),
        on,
        spread_by=left.columns,
    )
    return joined.select(
        *on, *(column(f"{label}_{name}") for name in columns for label in labels)
    )


def compare_landing(landing: LandingFiles, anonymizer: Anonymizer) -> DataFrame:
    """Join each record of a landing folder to every anonymized record with the same file and id.

    The files are parsed once, with original and fake values in one projection.
    """
    records = landing.standard_records(
        **filled_personal_columns(), position=col("position")
    )
    combined = anonymizer.anonymize_by_file(
        records.select("file_name", "id", "position", *PERSONAL_COLUMNS), True
    )
    combined = ScratchDir(combined.sparkSession, "comparison").keep(combined)
    originals = combined.withColumns(
        {name: col(f"original_{name}") for name in PERSONAL_COLUMNS}
    )
    return compare(originals, combined, on=("file_name", "id"), row_key="position")


def audit_copy(
    original: DataFrame,
    anonymized: DataFrame,
    row_key: str = "record_id",
    columns: Sequence[str] = PERSONAL_COLUMNS,
) -> DataFrame:
    """Count leaked rows, inconsistently mapped originals and fake value collisions per column of an anonymized copy.

    Rows are joined on their unique ``row_key``. Null original values are ignored.
    """
    joined = _prefix_columns(original, "original", columns, [row_key]).join(
        _prefix_columns(anonymized, "copy", columns, [row_key]), row_key
    )
    field_structs = [
        struct(
            lit(name).alias("field_name"),
            column(f"original_{name}").cast("string").alias("original"),
            column(f"copy_{name}").cast("string").alias("copy"),
        )
        for name in columns
    ]
    unpivoted = joined.select(inline(array(*field_structs))).filter(
        col("original").isNotNull()
    )
    mappings = unpivoted.groupBy("field_name", "original", "copy").count()

    # Count each mapping once for its original value (side 0) and once for its fake value (side 1).
    leaked = when(col("original") == col("copy"), col("count")).alias("leaked")
    exploded = mappings.select(
        "field_name",
        leaked,
        posexplode(array("original", "copy")).alias("side", "value"),
    )
    value_stats = (
        exploded.filter(col("value").isNotNull())
        .groupBy("field_name", "side", "value")
        .agg(F.count("*").alias("partners"), F.sum("leaked").alias("leaked"))
    )
    is_original = col("side") == 0
    is_ambiguous = col("partners") > 1
    all_fields = original.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("field_name")
    )
    return (
        value_stats.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_if(is_original).alias("originals"),
            zeroifnull(F.sum(when(is_original, col("leaked")))).alias("leaked_rows"),
            count_if(is_original & is_ambiguous).alias("inconsistent_originals"),
            count_if(~is_original & is_ambiguous).alias("shared_fakes"),
        )
    )
