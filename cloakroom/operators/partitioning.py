"""Generalize birth date and balance into ranges that each contain at least k customers.

Groups are split at the median, alternating between columns, until no split leaves at least k customers on
both sides (LeFevre et al., "Mondrian Multidimensional K-Anonymity", 2006). Large groups are split across
the cluster, one tree level at a time. Once a group is small enough, a single task finishes splitting it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    date_from_unix_date,
    length,
    lit,
    min_by,
    posexplode,
    shiftright,
    struct,
    unix_date,
    when,
)

from cloakroom.operators.skew import get_latest_records, skew_join
from cloakroom.sources.scratch import ScratchDir

MIN_TASK_CUSTOMERS = 5_000
MAX_TASK_CUSTOMERS = 500_000

_LEAF_SCHEMA = "path string, id_count bigint, min_days bigint, max_days bigint, min_cents bigint, max_cents bigint"
_LOW_BITS = 20


def k_anonymous_ranges(
    records: DataFrame, k: int = 5, task_customers: int | None = None
) -> DataFrame:
    """Return one row per leaf group with its left/right tree path, size, and birth date and balance ranges.

    ``task_customers`` is the maximum group size for a single task. It affects performance only, not the result.
    """
    spark = records.sparkSession
    scratch = ScratchDir(spark, "ranges")
    customers = get_latest_records(records, "birth_date", "balance").dropna()
    points = customers.select(
        unix_date("birth_date").cast("bigint").alias("days"),
        (col("balance") * 100).cast("bigint").alias("cents"),
    )
    points, total = scratch.keep_measured(points, count("*"))
    if task_customers is None:
        avg_per_task = total // spark.sparkContext.defaultParallelism
        task_customers = min(max(avg_per_task, MIN_TASK_CUSTOMERS), MAX_TASK_CUSTOMERS)

    # A null size marks a large group that cannot be split, excluding it from distributed and local splitting.
    points = points.withColumns({"path": lit(""), "size": lit(total).cast("bigint")})
    max_size = total
    while (max_size or 0) > task_customers:
        splits = scratch.keep(_cuts(points.where(col("size") > task_customers), k))
        points, max_size = scratch.keep_measured(
            _apply_splits(points, splits, task_customers), F.max("size")
        )

    unsplittable = points.where(col("size").isNull()).groupBy("path")
    unsplittable = unsplittable.agg(
        count("*"), F.min("days"), F.max("days"), F.min("cents"), F.max("cents")
    )
    leaves = _partition_locally(points.where(col("size").isNotNull()), k).union(
        unsplittable
    )
    return leaves.where(col("id_count") >= k).select(
        col("path").alias("group_path"),
        "id_count",
        *(
            date_from_unix_date(col(f"{bound}_days").cast("int")).alias(
                f"{bound}_birth_date"
            )
            for bound in ("min", "max")
        ),
        *(
            _from_cents(col(f"{bound}_cents")).alias(f"{bound}_balance")
            for bound in ("min", "max")
        ),
    )


def _from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(14,0)") / 100).cast("decimal(12,2)")


def _find_median_rows(
    counts: DataFrame, order_col: str, count_offset: Column
) -> DataFrame:
    """Return the ``counts`` row containing the median per group and axis, with its cumulative count as ``through``."""
    cumulative_count = count_offset + F.sum("count").over(
        Window.partitionBy("path", "axis").orderBy(order_col)
    )
    median_rank = shiftright(col("size") + 1, 1)
    running_totals = counts.withColumn("through", cumulative_count)
    return running_totals.where(
        (col("through") >= median_rank) & (col("through") - col("count") < median_rank)
    )


def _cuts(points: DataFrame, k: int) -> DataFrame:
    """Return the split ``axis``, ``median`` and ``left_size`` for each group that can be split.

    The exact median is computed from histograms, first over the high bits of the values and then over the low bits.
    Days and cents have at most 41 bits, so no window partition exceeds 2**21 rows, regardless of group size.
    """
    values = points.select(
        "path", "size", posexplode(array("days", "cents")).alias("axis", "value")
    )
    counts = values.groupBy("path", "size", "axis", "value").count()
    counts = counts.withColumn("high", shiftright("value", _LOW_BITS))
    bucket_counts = counts.groupBy("path", "size", "axis", "high").agg(
        F.sum("count").alias("count")
    )
    median_buckets = _find_median_rows(bucket_counts, "high", lit(0)).select(
        "path", "axis", "high", (col("through") - col("count")).alias("before")
    )
    medians = _find_median_rows(
        skew_join(counts, median_buckets, ["path", "axis", "high"]),
        "value",
        col("before"),
    )
    valid_splits = medians.where(
        (col("through") >= k) & (col("size") - col("through") >= k)
    )
    split = struct(
        "axis", col("value").alias("median"), col("through").alias("left_size")
    )
    axis_priority = (col("axis") + length("path")) % 2
    return (
        valid_splits.groupBy("path")
        .agg(min_by(split, axis_priority).alias("cut"))
        .select("path", "cut.*")
    )


def _apply_splits(
    points: DataFrame, splits: DataFrame, task_customers: int
) -> DataFrame:
    is_left = when(col("axis") == 0, col("days")).otherwise(col("cents")) <= col(
        "median"
    )
    size = (
        when(is_left, col("left_size"))
        .when(~is_left, col("size") - col("left_size"))
        .when(col("size") <= task_customers, col("size"))
    )
    path = concat("path", when(is_left, "L").when(~is_left, "R").otherwise(""))
    return skew_join(points, splits, "path", "left").select(
        "days", "cents", path.alias("path"), size.alias("size")
    )


def _partition_locally(points: DataFrame, k: int) -> DataFrame:
    def split_group(group: pd.DataFrame) -> pd.DataFrame:
        leaves = []
        stack = [(group["path"].iloc[0], group[["days", "cents"]].to_numpy())]
        while stack:
            path, values = stack.pop()
            median_index = (len(values) - 1) // 2
            for axis in (
                (len(path) % 2, 1 - len(path) % 2) if len(values) >= 2 * k else ()
            ):
                left_mask = (
                    values[:, axis]
                    <= np.partition(values[:, axis], median_index)[median_index]
                )
                if k <= left_mask.sum() <= len(values) - k:
                    stack += [
                        (path + "L", values[left_mask]),
                        (path + "R", values[~left_mask]),
                    ]
                    break
            else:
                mins = values.min(axis=0)
                maxs = values.max(axis=0)
                leaves.append((path, len(values), mins[0], maxs[0], mins[1], maxs[1]))
        return pd.DataFrame(leaves)

    return (
        points.select("path", "days", "cents")
        .groupBy("path")
        .applyInPandas(split_group, _LEAF_SCHEMA)
    )
