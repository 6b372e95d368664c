"""Access to a query's input tables and its output workspace."""

from __future__ import annotations

import hashlib
import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cloakroom.functions.fakes import NameWords
from cloakroom.functions.secret import Secret
from cloakroom.operators.anonymization import Anonymizer
from cloakroom.schema import TABLE_SCHEMAS
from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.formats import read_source
from cloakroom.sources.landing import LandingFiles, restore_folder
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.tables import Table, Warehouse
from cloakroom.streaming.runner import StreamOptions, replay_as_stream

log = logging.getLogger(__name__)

REPLAY_BATCHES = 3

# Session config key and public fallback value for each secret. Spark redacts these settings in its logs.
SECRET_SETTINGS = {
    "pseudonyms": ("spark.cloakroom.secret.pseudonyms", "example-secret"),
    "master": ("spark.cloakroom.secret.master", "example-master"),
}
SEED_SETTING = "spark.cloakroom.secret.fakes"

# Fallback when SEED_SETTING is unset: fake values are consistent within this process and can't be brute-forced later.
_PROCESS_SEED = Secret.random()

_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20


class Dataset:
    """The input tables (``<data_dir>/<name>.parquet``) and workspace for a single query run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_source(self.spark, self.path(name), "parquet", TABLE_SCHEMAS[name])

    def read_spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row work, repartitioning small tables with too few row groups to use all cores."""
        df = self.read(name)
        num_cores = self.spark.sparkContext.defaultParallelism
        bytes_per_core = (
            FileSystem(self.spark, self._data_dir).size(self.path(name)) / num_cores
        )
        if bytes_per_core > _MAX_SPLIT_BYTES:
            return df
        non_empty_partitions = df.select(spark_partition_id()).distinct()
        if (
            bytes_per_core > _MIN_SPLIT_BYTES
            and non_empty_partitions.count() > num_cores / 2
        ):
            return df
        return df.repartition(num_cores, df.columns[0])

    def secret_text(self, purpose: str) -> str:
        config_key, fallback = SECRET_SETTINGS[purpose]
        value = self.spark.conf.get(config_key, None)
        if value is None:
            log.warning(
                "%s is not set; using a public example, which protects nothing",
                config_key,
            )
        return fallback if value is None else value

    def master_key(self) -> Secret:
        return Secret(hashlib.sha256(self.secret_text("master").encode()).digest())

    def anonymizer(self) -> Anonymizer:
        seed = self.spark.conf.get(SEED_SETTING, None)
        return Anonymizer(
            NameWords.from_table(self.read("fake_words")),
            Secret(seed) if seed else _PROCESS_SEED,
        )

    @cached_property
    def workspace(self) -> str:
        """A new scratch directory on shared storage, kept for the lifetime of the application."""
        return ScratchDir(self.spark, "workspace").folder

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.workspace}/tables")

    def table(self, name: str) -> Table:
        """Return the named workspace table."""
        return self.warehouse.table(name)

    def stored_copy(self, name: str, spread: bool = False) -> Table:
        """Copy an input table into the workspace so a job can modify it."""
        return self.table(name).save(
            self.read_spread(name) if spread else self.read(name)
        )

    def landing_folder(self) -> str:
        """Restore the files archived in ``landing_lines`` to a workspace folder and return its path."""
        folder = f"{self.workspace}/landing"
        restore_folder(self.read("landing_lines"), folder)
        return folder

    def landing(self) -> LandingFiles:
        return LandingFiles.open(self.spark, self.landing_folder())

    def stream(self, name: str) -> DataFrame:
        """Replay an input table as a stream."""
        return replay_as_stream(
            self.read(name), f"{self.workspace}/feeds/{name}", REPLAY_BATCHES
        )

    def stream_options(self) -> StreamOptions:
        """Return options to process a replayed stream and then stop, with one state partition per core."""
        num_cores = self.spark.sparkContext.defaultParallelism
        return StreamOptions(f"{self.workspace}/checkpoint", state_partitions=num_cores)
