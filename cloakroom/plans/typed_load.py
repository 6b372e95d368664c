"""Load a landing folder into a single table, inferring the types of its additional columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from cloakroom.operators.profiling import (
    REQUIRED_COLUMNS,
    has_field_count_mismatch,
    infer_lossless_types,
)
from cloakroom.operators.pseudonyms import pseudonymize
from cloakroom.schema import column
from cloakroom.sources.landing import STANDARD_COLUMNS, LandingFiles, text_field
from cloakroom.sources.tables import Table

_VALUE_COLUMNS = {
    "double": "number_value",
    "date": "date_value",
    "string": "text_value",
}


def load_typed(
    landing: LandingFiles, customers: Table, quarantine: Table
) -> dict[str, str]:
    """Overwrite ``customers`` with the pseudonymized records, cast to the types from `infer_lossless_types`.

    The id and PII columns keep their types. Rows whose field count differs from their header would distort type
    inference, so they go to ``quarantine`` instead. Returns a header-to-column-name mapping for the cast columns.
    """
    headers = [
        header
        for header in (*STANDARD_COLUMNS, *landing.further_names)
        if header and header not in REQUIRED_COLUMNS
    ]
    column_mapping = {header: landing.column_name(header) for header in headers}
    types = infer_lossless_types(landing, headers)
    quarantine.save(
        landing.rows.filter(has_field_count_mismatch()).select("file_name", "line"),
        replace_schema=True,
    )
    records = (
        landing.records(
            balance=text_field("balance"), _ragged=has_field_count_mismatch()
        )
        .filter("NOT _ragged")
        .drop("_ragged")
    )
    typed_df = records.withColumns(
        {
            col_name: column(col_name).cast(types[header])
            for header, col_name in column_mapping.items()
        }
    )
    customers.save(pseudonymize(typed_df), replace_schema=True)
    return column_mapping


def unpivot_typed_values(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Unpivot the columns returned by `load_typed` into one row per non-null value, as a number, date or string."""
    types = {col_name: dtype.removesuffix("(38,0)") for col_name, dtype in df.dtypes}

    def build_value_struct(header: str, col_name: str) -> Column:
        output_type = types[col_name] if types[col_name] in _VALUE_COLUMNS else "double"
        values = (
            lit(column(col_name) if dtype == output_type else None)
            .cast(dtype)
            .alias(target)
            for dtype, target in _VALUE_COLUMNS.items()
        )
        return struct(
            lit(header).alias("column_name"),
            lit(types[col_name]).alias("stored_type"),
            *values,
        )

    unpivoted_df = df.select(
        "file_name",
        "id",
        inline(
            array(
                *(
                    build_value_struct(header, col_name)
                    for header, col_name in column_mapping.items()
                )
            )
        ),
    )
    return unpivoted_df.dropna(how="all", subset=list(_VALUE_COLUMNS.values()))
