"""Data that may leave the house: coarsened rows and counts with noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log1p, struct

from cloakroom.functions.digests import digest_to_long
from cloakroom.functions.fernet import random_digest
from cloakroom.functions.generalize import decade
from cloakroom.operators.risk import GENERALIZED_IDENTIFIERS, generalize_customers
from cloakroom.operators.skew import get_latest_records, skew_join

BIRTH_DECADES = tuple(range(1900, 2030, 10))
SEGMENTS = ("student", "standard", "family", "business", "premium", "senior")


def with_group_sizes(records: DataFrame) -> DataFrame:
    """One coarsened row per customer, with the number of customers that it hides among."""
    # As one struct, the group's columns match even where they are null.
    customers = generalize_customers(records).select(
        struct(*GENERALIZED_IDENTIFIERS).alias("group"), "segment"
    )
    sizes = customers.groupBy("group").agg(count("*").alias("group_size"))
    return skew_join(customers, sizes, "group").select(
        "group.*", "segment", "group_size"
    )


def compute_noisy_counts(
    records: DataFrame,
    epsilon: float = 1.0,
    decades: Sequence[int] = BIRTH_DECADES,
    segments: Sequence[str] = SEGMENTS,
) -> DataFrame:
    """Customers by birth decade and segment, plus Laplace noise of scale ``1 / epsilon``.

    The cells are fixed beforehand, because which of them occur would itself tell something. Each
    customer counts in at most one. Every action draws new noise from a secure generator and so spends
    ``epsilon`` again: store the result once and publish that.
    """
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    customers = get_latest_records(records, "birth_date", "segment")
    counts = customers.groupBy(
        decade(col("birth_date")).alias("birth_decade"), "segment"
    ).count()
    counts = counts.filter(
        col("birth_decade").isin(*decades) & col("segment").isin(*segments)
    )
    empty_cells = (
        records.sparkSession.range(1)
        .select(explode(lit(list(decades))).alias("birth_decade"))
        .select(
            "birth_decade",
            explode(lit(list(segments))).alias("segment"),
            lit(0).alias("count"),
        )
    )
    cells = (
        counts.unionByName(empty_cells)
        .groupBy("birth_decade", "segment")
        .agg(F.sum("count").alias("count"))
    )

    # The logarithm of the ratio of two uniform numbers follows the Laplace distribution.
    first, second = (log1p(digest_to_long(col("random"), slot)) for slot in (0, 1))
    noisy = (col("count") + (first - second) / epsilon).alias("noisy_count")
    return cells.withColumn("random", random_digest()).select(
        "birth_decade", "segment", noisy
    )
