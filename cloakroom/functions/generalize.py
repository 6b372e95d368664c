"""Generalization of quasi-identifiers that could re-identify a customer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, substring


def decade(date: Column) -> Column:
    """Return the year rounded down to the start of its decade."""
    year = F.year(date)
    return year - pmod(year, lit(10))


def postcode_area(postcode: Column) -> Column:
    """Return the first two characters of a postcode."""
    return substring(postcode, 1, 2)


def postcode_district(postcode: Column) -> Column:
    """Return the first three characters of a postcode."""
    return substring(postcode, 1, 3)
