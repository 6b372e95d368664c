"""Helpers for starting streaming queries and replaying a stored feed as a stream."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from cloakroom.functions.digests import short_digest
from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.scratch import cached

log = logging.getLogger(__name__)

EVENT_TIME_COLUMN = "_event_time"

_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger, watermark and state options for a streaming job.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. It is tied to the job's output tables, so keep or
            delete them together.
        interval: Processing-time trigger interval, such as "1 minute". If set, the job runs until stopped;
            otherwise it processes the available data and exits.
        max_delay: Watermark delay, such as "30 days". Bounds the state size by dropping rows that arrive later,
            and logs their count as a warning. If unset, late rows are never dropped.
        state_partitions: Number of state store partitions. Cannot be changed after the first run.
    """

    checkpoint: str
    interval: str | None = None
    max_delay: str | None = None
    state_partitions: int | None = None

    def part(self, batch_id: int) -> str:
        """Return a micro-batch's table part name, scoped to the checkpoint so other streams cannot overwrite it."""
        return f"stream_{short_digest(self.checkpoint.rstrip('/'))}_{batch_id:08d}"


class _LateRowListener(StreamingQueryListener):
    """Logs a warning for each micro-batch in which the named query's watermark drops late rows."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._name = name
        self._run = None

    def onQueryStarted(self, event) -> None:
        if self._run is None and event.name == self._name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        num_dropped = sum(
            operator.numRowsDroppedByWatermark
            for operator in event.progress.stateOperators
        )
        if num_dropped and event.progress.runId == self._run:
            log.warning(
                "batch %d of %s dropped %d late rows",
                event.progress.batchId,
                self._name,
                num_dropped,
            )

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self._spark.streams.removeListener(self)


@contextmanager
def _temporary_conf(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def deduplicate_stream(
    stream: DataFrame, key: str, event_time: str, options: StreamOptions
) -> DataFrame:
    """Drop duplicate events from the stream. The state stores only keys and timestamps, never PII."""
    if options.max_delay is None:
        return stream.dropDuplicates([key])
    timestamped_df = stream.withColumn(
        EVENT_TIME_COLUMN, col(event_time).cast("timestamp")
    )
    return timestamped_df.withWatermark(
        EVENT_TIME_COLUMN, options.max_delay
    ).dropDuplicates([key, EVENT_TIME_COLUMN])


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch.

    After a restart, the last batch may be replayed with the same batch id. State is stored on disk in RocksDB
    unless the session configures another state store provider.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries disable AQE, but the joins within a batch need it to handle skewed keys.
        with cached(batch_df.drop(EVENT_TIME_COLUMN)) as cached_df, _temporary_conf(
            batch_df.sparkSession, _AQE_CONF
        ):
            # count() consumes the whole batch, as stateful operators require. Batch 0 creates the output tables.
            if cached_df.count() or batch_id == 0:
                write_batch(cached_df, batch_id)

    conf: dict[str, str | int] = (
        {} if spark.conf.get(_STATE_PROVIDER_KEY, None) else dict(_ROCKSDB_STATE_CONF)
    )
    if options.state_partitions:
        conf["spark.sql.shuffle.partitions"] = options.state_partitions
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query_name = f"stream_{short_digest(options.checkpoint)}"
    if options.max_delay:
        spark.streams.addListener(_LateRowListener(spark, query_name))
    with _temporary_conf(spark, conf):
        writer = (
            stream.writeStream.queryName(query_name)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=options.checkpoint)


def replay_as_stream(df: DataFrame, path: str, batches: int) -> DataFrame:
    """Write ``df`` to a new directory in its existing row order and stream it back in micro-batches."""
    spark = df.sparkSession
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(path)
    num_files = len(FileSystem(spark, path).glob(path, "part-*"))
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", math.ceil(num_files / batches))
        .parquet(path)
    )
