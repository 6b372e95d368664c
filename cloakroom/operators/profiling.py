"""Profiling and validation of landing files before their rows are loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    trim,
    when,
)

from cloakroom.functions.digests import digest_to_long, pseudonym
from cloakroom.functions.text import null_unless_matches, is_national_id, matches
from cloakroom.operators.skew import skew_join
from cloakroom.schema import PERSONAL_COLUMNS
from cloakroom.sources.landing import LandingFiles, field, has_field
from cloakroom.sources.scratch import ScratchDir

REQUIRED_COLUMNS = ("id", *PERSONAL_COLUMNS)

# Numeric types are ordered from narrowest to widest.
_TYPES = ("int", "bigint", "decimal", "double", "date", "string")
_INT, _BIGINT, _DECIMAL, _DOUBLE, _DATE, _STRING = range(len(_TYPES))


def join_column_metrics(landing: LandingFiles, metrics: DataFrame) -> DataFrame:
    """Left join each file's header fields to ``metrics``. Columns with no values get null metrics."""
    fields = landing.header_fields()
    joined = fields.join(metrics, ["file_name", "column_no"], "left")
    return joined.select(*fields.columns, *metrics.columns[2:])


def _narrowest_type(value: Column) -> Column:
    num_digits = length(regexp_replace(value, r"\A[+-]?0*", ""))
    number = value.try_cast("decimal(38,0)")
    integer_type = (
        when(num_digits < 10, _INT)
        .when(num_digits > 38, _DOUBLE)
        .when(number.between(-(2**31), 2**31 - 1), _INT)
        .when(number.between(-(2**63), 2**63 - 1), _BIGINT)
        .otherwise(_DECIMAL)
    )
    date = null_unless_matches(value, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast(
        "date"
    )
    return (
        when(matches(value, "[+-]?[0-9]++"), integer_type)
        .when(matches(value, r"[+-]?[0-9]++\.[0-9]++"), _DOUBLE)
        .when(date.isNotNull(), _DATE)
        .otherwise(_STRING)
    )


def _infer_types(cells: DataFrame, *group_cols: str) -> DataFrame:
    """Infer each group's narrowest ``fitting_type``, setting ``loses_text`` if a cast would drop a leading 0 or +."""
    value = col("value")
    typed = cells.withColumns(
        {"type": _narrowest_type(value), "fragile": value.rlike(r"\A(\+|0[0-9])")}
    )
    narrowest, widest = F.min("type"), F.max("type")
    common_type = when((widest <= _DOUBLE) | (narrowest == widest), widest).otherwise(
        _STRING
    )
    return typed.groupBy(*group_cols).agg(
        get(lit(list(_TYPES)), common_type).alias("fitting_type"),
        ((widest <= _DOUBLE) & F.max("fragile")).alias("loses_text"),
    )


def infer_column_types(landing: LandingFiles) -> DataFrame:
    """Infer the narrowest type for each column of each file, and flag casts that would drop a leading 0 or +."""
    types = join_column_metrics(
        landing, _infer_types(landing.cells(), "file_name", "column_no")
    )
    types = types.fillna({"fitting_type": "string", "loses_text": False})
    return types.withColumnRenamed("fitting_type", "inferred_type")


def infer_lossless_types(landing: LandingFiles, names: Sequence[str]) -> dict[str, str]:
    """Map each lowercase column name to the narrowest SQL type that fits its values across all files.

    A column stays a string if a numeric cast would drop a leading 0 or +. Ragged rows are ignored.
    """
    cells = landing.cells(~has_field_count_mismatch()).filter(
        col("name").isin(*names) & col("is_first")
    )
    inferred = {
        name: "string" if is_lossy else dtype
        for name, dtype, is_lossy in _infer_types(cells, "name").collect()
    }
    return {
        name: inferred.get(name, _TYPES[0]).replace("decimal", "decimal(38,0)")
        for name in names
    }


def detect_unprotected_pii_columns(landing: LandingFiles) -> DataFrame:
    """Count the values matching PII patterns in each column that is not a known PII column."""
    value = trim("value")
    pii_type = (
        when(matches(value, r"[^@ ]++@[^@ ][^@ .]*+\.[^@ ]++"), "email")
        .when(is_national_id(value), "national_id")
        .when(matches(value, "[ ()+-]*+(?:[0-9][ ()+-]*+){12}"), "phone")
    )
    unprotected_cells = (
        landing.cells()
        .filter(~col("name").isin(*PERSONAL_COLUMNS))
        .withColumn("shape", pii_type)
    )
    counts = unprotected_cells.groupBy("file_name", "column_no").agg(
        F.count("*").alias("filled_values"),
        *(
            count_if(col("shape") == kind).alias(f"{kind}_values")
            for kind in ("email", "national_id", "phone")
        ),
        (2 * F.count("shape") > F.count("*")).alias("flagged"),
    )
    column_metrics = join_column_metrics(landing, counts).filter(
        ~lower("column_name").isin(*PERSONAL_COLUMNS)
    )
    return column_metrics.fillna(0).fillna(False)


def has_field_count_mismatch() -> Column:
    """Return whether a data row's field count differs from its header's."""
    return size("fields") != size("names")


def _rejection_reason() -> Column:
    return when(has_field_count_mismatch(), "ragged").when(
        field("id").isNull(), "bad_id"
    )


def find_invalid_rows(landing: LandingFiles) -> DataFrame:
    """Return the data rows with the wrong field count or no valid id, along with the rejection ``reason``."""
    return landing.rows.select(
        "file_name", _rejection_reason().alias("reason"), "line"
    ).filter(col("reason").isNotNull())


def build_validation_report(landing: LandingFiles) -> DataFrame:
    """Report each file's missing required columns, row counts by rejection reason and number of duplicated ids."""
    reason, count = col("reason"), col("count")
    per_id = landing.rows.groupBy(
        "file_name", _rejection_reason().alias("reason"), field("id").alias("id")
    ).count()
    per_file = per_id.groupBy("file_name").agg(
        F.sum(count).alias("data_rows"),
        F.sum(when(reason == "ragged", count)).alias("ragged_rows"),
        F.sum(when(reason == "bad_id", count)).alias("bad_id_rows"),
        F.sum(when(reason.isNull(), count)).alias("good_rows"),
        count_if(reason.isNull() & (count > 1)).alias("repeated_ids"),
    )
    missing_columns = concat_ws(
        ",", *(when(~has_field(name), name) for name in REQUIRED_COLUMNS)
    )
    files = landing.headers.select(
        "file_name", missing_columns.alias("missing_columns")
    )
    return files.join(per_file, "file_name", "left").fillna(0)


def compute_file_fingerprints(landing: LandingFiles, scratch: ScratchDir) -> DataFrame:
    """Compute a ``fingerprint`` per file that is equal for files with the same lines in the same order.

    Each line is hashed with its line number, and the hashes are XORed. This allows partial aggregation
    per block and makes the result independent of the input splits. The file size is also included,
    because the line reader strips a byte order mark.
    """
    blocks = landing.lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.min("position").alias("at")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offset = (cumulative_lines - col("lines") - col("at")).alias("shift")
    block_offsets = scratch.keep(blocks.select("file_name", "block", offset))
    numbered = skew_join(landing.lines, block_offsets, ["file_name", "block"])
    hashed = numbered.withColumn(
        "digest", pseudonym(concat_ws(":", col("position") + col("shift"), "line"))
    )
    checksums = [
        F.hex(bit_xor(digest_to_long(col("digest"), slot))) for slot in range(3)
    ]
    return hashed.groupBy("file_name").agg(
        concat_ws("-", F.max("file_size"), *checksums).alias("fingerprint")
    )
