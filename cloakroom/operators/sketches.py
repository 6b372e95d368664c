"""Approximate aggregations using fixed-size sketches, computed in one scan without shuffling customer rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cloakroom.functions.digests import pseudonym
from cloakroom.schema import PERSONAL_COLUMNS, column

# Merge sketches in two stages so that no reducer receives one from every task of a large scan.
_MERGE_BUCKETS = 256

# 2**14 registers give a standard error of about 0.8%.
_HLL_REGISTER_BITS = 14


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)


def estimate_distinct_counts(
    df: DataFrame,
    columns: Sequence[str] = ("id", *PERSONAL_COLUMNS),
    group_col: str = "source_system",
) -> DataFrame:
    """Return each column's non-null count and approximate distinct count, per ``group_col`` value and in total."""

    def summarize_column(name: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        sketch = hll_sketch_agg(
            when(column(name).isNotNull(), xxhash64(column(name))), _HLL_REGISTER_BITS
        )
        return struct(
            lit(name).alias("field_name"),
            count(column(name)).alias("filled"),
            sketch.alias("sketch"),
        )

    partial_sketches = (
        _with_merge_bucket(df)
        .groupBy(group_col, "lane")
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
        .select(group_col, inline("summaries"))
        .withColumn("is_total", explode(lit([False, True])))
    )
    empty_totals = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("field_name"), lit(True).alias("is_total")
    )
    return (
        partial_sketches.unionByName(empty_totals, allowMissingColumns=True)
        .groupBy(
            "field_name",
            "is_total",
            when(~col("is_total"), col(group_col)).alias(group_col),
        )
        .agg(
            zeroifnull(F.sum("filled")).alias("filled_rows"),
            zeroifnull(hll_sketch_estimate(hll_union_agg("sketch", True))).alias(
                "distinct_estimate"
            ),
        )
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str] = PERSONAL_COLUMNS, min_support: float = 0.005
) -> DataFrame:
    """Return the hash and estimated count of each value in at least ``min_support`` of its column's non-null rows.

    A frequent-items sketch with m entries has an error of at most 3.5 / m of the row count. It is sized to keep
    the error below a quarter of ``min_support``, so a threshold of three quarters of ``min_support`` retains
    every value that reaches ``min_support`` and none below half of it.
    """
    max_items_tracked = lit(math.ceil(16 / min_support))
    top_k = lit(math.ceil(2 / min_support))
    values = create_map(
        *(part for name in columns for part in (lit(name), column(name).cast("string")))
    )
    non_null_values = (
        _with_merge_bucket(df)
        .select("lane", explode(values).alias("field_name", "value"))
        .dropna()
    )
    partial_sketches = non_null_values.groupBy("field_name", "lane").agg(
        count("*").alias("filled"),
        call_function("approx_top_k_accumulate", col("value"), max_items_tracked).alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("field_name").agg(
        F.sum("filled").alias("filled"),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
    )
    top_values = merged_sketches.select(
        "field_name",
        "filled",
        inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
    )
    return top_values.filter(
        col("count") >= col("filled") * (0.75 * min_support)
    ).select(
        "field_name",
        pseudonym(col("item")).alias("value_hash"),
        col("count").alias("row_estimate"),
    )
