"""Parse lines of delimited text, where the separator may vary by row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by Windows line endings."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def detect_separator(header: Column) -> Column:
    """Return a semicolon if the header contains one, otherwise a comma."""
    return when(header.contains(";"), ";").otherwise(",")


def split_fields(line: Column, separator: Column) -> Column:
    """Split a line into untrimmed fields. The separator must be one character other than a letter, digit or quote.

    A field may be enclosed in double quotes, with embedded quotes escaped by doubling. An unclosed field
    runs to the end of the line. Quotes elsewhere are literal. Lines without quotes skip regex extraction.
    """

    def unquote(field: Column) -> Column:
        content = replace(
            regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
        )
        suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
        return when(field.startswith('"'), concat(content, suffix)).otherwise(field)

    escaped_sep = concat(lit("\\"), separator)
    field_pattern = concat(
        escaped_sep,
        lit(f'((?:"{_QUOTED_CONTENT_PATTERN})?[^'),
        escaped_sep,
        lit("]*+)"),
    )
    raw_fields = regexp_extract_all(concat(separator, line), field_pattern, 1)
    return when(line.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(line, escaped_sep)
    )
