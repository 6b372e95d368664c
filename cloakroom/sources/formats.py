"""Read and write exports in any file format that Spark supports."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from cloakroom.errors import SourceError
from cloakroom.schema import PERSONAL_COLUMNS

log = logging.getLogger(__name__)

MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_BASE_CSV_OPTIONS = {"header": True, "escape": '"'}

# With enforceSchema enabled, columns would be mapped by position even if a file orders them differently.
_READ_DEFAULTS = {
    "csv": {**_BASE_CSV_OPTIONS, "inferSchema": True, "enforceSchema": False}
}

# By default, Spark trims whitespace and truncates timestamps to milliseconds on write.
_WRITE_DEFAULTS = {
    "csv": {
        **_BASE_CSV_OPTIONS,
        **MICROSECOND_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": MICROSECOND_TIMESTAMP_OPTIONS,
}


@contextmanager
def reporting_errors(path: str) -> Iterator[None]:
    """Log read failures for ``path`` and re-raise them as `SourceError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError, OSError) as error:
        log.error("cannot read %s: %s", path, error)
        raise SourceError(f"cannot read {path}: {error}") from error


def read_source(
    spark: SparkSession,
    path: str,
    format: str = "csv",
    schema: StructType | str | None = None,
    text_columns: Sequence[str] = PERSONAL_COLUMNS,
    **options: str | bool | int,
) -> DataFrame:
    """Read a file or directory, forwarding all options to Spark.

    CSV files are assumed to have a header unless the options override it. Without a schema, types are inferred, but
    ``text_columns`` stay strings: parsed as numbers, national ids and phone numbers would lose a leading 0 or +.
    """
    with reporting_errors(path):
        reader = (
            spark.read.format(format)
            .options(**_READ_DEFAULTS.get(format, {}))
            .options(**options)
        )
        if schema is not None:
            return reader.schema(schema).load(path)
        inferred_df = reader.load(path)
        if format not in ("csv", "json"):
            return inferred_df
        string_columns = {name.lower() for name in text_columns}
        fields = [
            (
                StructField(field.name, StringType())
                if field.name.lower() in string_columns
                else field
            )
            for field in inferred_df.schema
        ]
        return reader.schema(StructType(fields)).load(path)


def write_export(
    rows: DataFrame, path: str, format: str = "csv", **options: str | bool | int
) -> None:
    """Write ``rows`` to a new directory, preserving leading and trailing whitespace and microsecond precision."""
    rows.write.format(format).options(**_WRITE_DEFAULTS.get(format, {})).options(
        **options
    ).save(path)
