"""Joins, deduplication and running totals that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from cloakroom.schema import column, quoted, make_unique_column_name
from cloakroom.sources.scratch import ScratchDir

SLICE_COLUMN = "_slice"

_TILE_TASKS_PER_PARTITION = 16


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys. Preserves ``left``'s column order.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An adjacent aggregation or join on the same key silently
    disables this. Adding a hash of the key as an extra join key gives the join its own partitioning.
    No hints are applied, so a side is broadcast only if Spark considers it small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_col = make_unique_column_name("_route", left, right)
    key_hash = F.hash(*(column(key).cast("string") for key in keys))
    joined = left.withColumn(hash_col, key_hash).join(
        right.withColumn(hash_col, key_hash), [*keys, hash_col], how
    )
    right_cols = joined.columns[len(left.columns) + 1 :]
    return joined.selectExpr(*map(quoted, [*left.columns, *right_cols]))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting exploded rows, for which Spark uses the pre-explode size estimate."""
    return df.hint("merge")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    rows_per_tile: int = 500,
) -> DataFrame:
    """Perform a salted inner join for many-to-many keys, where a small input can produce a very large output.

    AQE detects skew by input size and would miss these keys. The left rows of each hot key are salted by a
    hash of ``spread_by`` into tiles of about ``rows_per_tile`` rows, and the key's right rows are replicated
    to every tile. The partition count is set explicitly so that Spark does not coalesce the tiles again.
    """
    keys = list(on)
    hot_keys = (
        left.dropna(subset=keys)
        .groupBy(*keys)
        .count()
        .filter(col("count") > rows_per_tile)
    )
    tiles = hot_keys.select(*keys, ceil(col("count") / rows_per_tile).alias("_tiles"))
    tiles, tile_count = ScratchDir(left.sparkSession, "tiles").keep_measured(
        tiles, F.sum("_tiles")
    )
    if not tile_count:
        return skew_join(left, right, keys)

    def repartition_by_tile(df: DataFrame, salt: Column) -> DataFrame:
        num_partitions = min(
            4 * tile_count, _TILE_TASKS_PER_PARTITION * get_shuffle_partitions(df)
        )
        return (
            skew_join(df, tiles, keys)
            .withColumn("_tile", salt)
            .drop("_tiles")
            .repartition(num_partitions, *keys, "_tile")
        )

    salted_left = repartition_by_tile(left, pmod(xxhash64(*spread_by), "_tiles"))
    replicated_right = repartition_by_tile(
        right, explode(sequence(lit(0), col("_tiles") - 1))
    )
    unsalted_matches = skew_join(
        *(skew_join(df, tiles, keys, "left_anti") for df in (left, right)), keys
    )
    return unsalted_matches.unionByName(
        salted_left.join(prevent_broadcast(replicated_right), [*keys, "_tile"]).drop(
            "_tile"
        )
    )


def make_key_filter(
    lookup: DataFrame, key: str, max_pushdown_keys: int = 1_000
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the rows whose ``key`` is in ``lookup``.

    Up to ``max_pushdown_keys`` keys become an IN predicate, which enables file skipping. Larger sets use a semi join.
    """
    keys = lookup.select(key).dropna().distinct()
    key_values = [row[0] for row in keys.take(max_pushdown_keys + 1)]
    if len(key_values) <= max_pushdown_keys:
        return lambda df: df.filter(column(key).isin(key_values))
    return lambda df: skew_join(df, keys, key, "left_semi")


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once, preventing Spark from inlining it into downstream filters."""
    return df.withColumn(name, explode(array(value)))


def get_latest_by_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_cols`` (nulls lowest), using partial aggregation before the shuffle."""
    value_cols = [quoted(name) for name in df.columns if name != key]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_latest")
    )
    return latest.select(key, "_latest.*")


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and the given columns from each customer's latest record. Records with a null id are dropped."""
    order_cols = ("updated_at", "record_id")
    records_with_id = records.filter(col("id").isNotNull()).select(
        *dict.fromkeys(("id", *columns, *order_cols))
    )
    return get_latest_by_key(records_with_id, "id", order_cols).select("id", *columns)


def split_into_ordered_slices(
    df: DataFrame, order_cols: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Range partition by ``order_cols`` into task-sized slices, storing the partition id in `SLICE_COLUMN`.

    The result is materialized because range boundaries are sampled and every consumer must see the same slices.
    """
    return scratch.keep(
        df.repartitionByRange(*order_cols).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of each group, without forcing a group into one partition.

    Sums are computed within slices. At most one group crosses each slice boundary, so the table of
    carry-over offsets has at most one row per slice and is safe to broadcast.
    """
    sliced = split_into_ordered_slices(
        df.withColumn("_weight", weight), [*group_cols, *order_cols], scratch
    )
    sliced = sliced.withColumn("_group", struct(*group_cols))
    frame = (Window.unboundedPreceding, -1)
    preceding_slices = (
        Window.partitionBy("_group").orderBy(SLICE_COLUMN).rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy("_group", SLICE_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(*frame)
    )
    slice_offsets = (
        sliced.groupBy("_group", SLICE_COLUMN)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            "_group",
            SLICE_COLUMN,
            F.sum("_weight").over(preceding_slices).alias("_carried"),
        )
        .filter(col("_carried").isNotNull())
    )
    return (
        sliced.withColumn(name, zeroifnull(F.sum("_weight").over(preceding_rows)))
        .join(broadcast(slice_offsets), ["_group", SLICE_COLUMN], "left")
        .select(*df.columns, (col(name) + zeroifnull("_carried")).alias(name))
    )
