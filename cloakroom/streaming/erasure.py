"""Streaming jobs that process erasure requests and alert on updates made after erasure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from cloakroom.operators.requests import filter_by_request_type
from cloakroom.operators.skew import make_key_filter, skew_join
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.tables import Table
from cloakroom.streaming.runner import (
    EVENT_TIME_COLUMN,
    StreamOptions,
    deduplicate_stream,
    start,
)


def _get_erasure_requests(requests: DataFrame, options: StreamOptions) -> DataFrame:
    valid_requests = (
        filter_by_request_type(requests, "erase")
        .filter(col("id").isNotNull())
        .select("request_id", "id", "requested_at")
    )
    return deduplicate_stream(valid_requests, "request_id", "requested_at", options)


def erase_on_request(
    requests: DataFrame,
    keys: Table,
    protected: DataFrame,
    log: Table,
    options: StreamOptions,
    keys_per_file: int = 100_000,
) -> StreamingQuery:
    """Delete the key of each customer who requests erasure and upsert into ``log``. Read the log with `erasure_log`.

    The log is written before keys are deleted so that it records who had one; a replayed batch then only
    completes the deletion. The key table is first sorted by id into files of up to ``keys_per_file`` rows, so
    each batch reads and rewrites only its own customers' files. ``rows_affected`` counts the rows in
    ``protected`` as of job start.
    """
    row_counts = ScratchDir(keys.spark, "row-counts").keep(
        protected.groupBy("id").count().orderBy("id")
    )
    keys.sort_by("id", keys_per_file)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        id_filter = make_key_filter(batch, "id")
        request_entries = batch.select(
            "id",
            lit(1).alias("request_count"),
            col("requested_at").alias("first_requested_at"),
        )
        key_flags = id_filter(keys.read()).select("id", lit(True).alias("key_deleted"))
        counts = id_filter(row_counts).withColumnRenamed("count", "rows_affected")
        log_entries = request_entries.unionByName(
            key_flags, allowMissingColumns=True
        ).unionByName(counts, allowMissingColumns=True)
        log.upsert(log_entries, options.part(batch_id), erasure_log)
        keys.amend(
            id_filter,
            lambda entries: skew_join(entries, batch.select("id"), "id", "left_anti"),
        )

    return start(_get_erasure_requests(requests, options), process_batch, options)


def erasure_log(entries: DataFrame) -> DataFrame:
    """Aggregate the log entries written by `erase_on_request` into one row per customer."""
    return entries.groupBy("id").agg(
        F.sum("request_count").alias("request_count"),
        F.min("first_requested_at").alias("first_requested_at"),
        F.max("key_deleted").eqNullSafe(True).alias("key_deleted"),
        zeroifnull(F.max("rows_affected")).alias("rows_affected"),
    )


def alert_on_updates_after_erasure(
    updates: DataFrame,
    requests: DataFrame,
    alerts: Table,
    options: StreamOptions,
    days: int = 30,
    num_salts: int = 8,
) -> StreamingQuery:
    """Append an alert for each non-delete change to a customer within ``days`` after their erasure request.

    This is a stateful stream-stream join, so either side may arrive first. The join key combines the id, a time
    bucket of ``days`` days and one of ``num_salts`` salt values, which spreads a hot customer's changes across
    partitions. Requests are few, so each is replicated to every salt in the two time buckets it can match.
    """

    def get_time_bucket(time_col: str) -> Column:
        return floor(unix_date(col(time_col).cast("date")) / days)

    upserts = updates.filter(col("id").isNotNull() & (col("change_type") != "delete"))
    changes = deduplicate_stream(
        upserts.select("update_id", "id", "changed_at"),
        "update_id",
        "changed_at",
        options,
    )
    changes = changes.withColumns(
        {
            "period": get_time_bucket("changed_at"),
            "lane": pmod(F.hash("update_id"), lit(num_salts)),
        }
    )
    salted_requests = (
        _get_erasure_requests(requests, options)
        .withColumn(
            "period",
            explode(
                array(
                    get_time_bucket("requested_at"), get_time_bucket("requested_at") + 1
                )
            ),
        )
        .withColumn("lane", explode(sequence(lit(0), lit(num_salts - 1))))
    )

    conditions = [f"change.{name} = watch.{name}" for name in ("id", "period", "lane")]
    conditions.append(
        f"changed_at > requested_at AND changed_at <= requested_at + INTERVAL {24 * days} HOURS"
    )
    if options.max_delay:
        # Event-time bounds let Spark evict state. The extra day covers DST shifts in the session time zone.
        change_time = f"change.{EVENT_TIME_COLUMN}"
        request_time = f"watch.{EVENT_TIME_COLUMN}"
        conditions.append(f"{change_time} >= {request_time} - INTERVAL 1 DAY")
        conditions.append(f"{change_time} <= {request_time} + INTERVAL {days + 1} DAYS")
    matches = changes.alias("change").join(
        salted_requests.alias("watch"), expr(" AND ".join(conditions))
    )
    matches = matches.select(
        "request_id", "update_id", "change.id", "requested_at", "changed_at"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        alerts.append(batch, options.part(batch_id))

    return start(matches, process_batch, options)
