"""Intermediate results materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, zeroifnull
from pyspark.sql.types import StructType

from cloakroom.errors import CloakroomError
from cloakroom.sources.filesystem import FileSystem

LOOKUP_BROADCAST_BYTES = 32 * 2**20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise CloakroomError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cloakroom-"))
    return sc.getCheckpointDir()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ScratchDir:
    """A temporary directory under the shared checkpoint directory.

    It may contain personal data, so it is deleted when the application exits. Use it as a context
    manager to delete it earlier, provided that no lazy result still depends on it.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.folder = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        self._spark = spark
        self._numbers = itertools.count()
        self._files = FileSystem(spark, self.folder)
        self._files.make_folder(self.folder)
        self._files.remove_own_at_exit(self.folder)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove_own(self.folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, to truncate lineage and give Spark accurate size statistics."""
        path = f"{self.folder}/kept-{next(self._numbers)}"
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def keep_measured(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Materialize ``rows`` like `keep`, and compute an aggregate metric during the same write."""
        observation = Observation()
        materialized = self.keep(rows.observe(observation, metric.alias("measure")))
        return materialized, observation.get["measure"]

    def keep_for_lookup(self, rows: DataFrame, row_bytes: Column | int) -> DataFrame:
        """Materialize the lookup side of a join like `keep`, with a broadcast hint if it is small enough.

        The size is measured during the write. Up to `LOOKUP_BROADCAST_BYTES`, the rows are broadcast to avoid
        shuffling the wide side. Above that, or if the session disables broadcasts, the join shuffles.
        """
        materialized, size_bytes = self.keep_measured(
            rows, zeroifnull(F.sum(lit(row_bytes)))
        )
        broadcast_enabled = not self._spark.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")
        return (
            broadcast(materialized)
            if broadcast_enabled and size_bytes <= LOOKUP_BROADCAST_BYTES
            else materialized
        )

    def all_kept(self, schema: StructType) -> DataFrame:
        """Read all results materialized so far as one DataFrame. They must share the same schema."""
        return (
            self._spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(self.folder)
        )
