"""Incremental exact deduplication against a persistent index of all previously loaded text digests.

The index is a Parquet table, bucketed and sorted by digest. Each load shuffles only its own digests: a sort-merge
anti-join against the index buckets finds the new ones, which are then appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, unhex

from cloakroom.functions.text import lower_ascii
from cloakroom.llm.corpus import apply_dedup_decisions, coalesce_empty
from cloakroom.operators.skew import skew_join
from cloakroom.schema import column
from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.scratch import ScratchDir


def text_digests(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize each row's ``id`` and the SHA-256 ``digest`` of its ASCII-lowercased text, treating null as empty."""
    digest = unhex(sha2(lower_ascii(coalesce_empty(text_col)), 256))
    digests = docs.select(
        column(id_col).cast("bigint").alias("id"), digest.alias("digest")
    )
    return ScratchDir(docs.sparkSession, "digests").keep(digests)


class DigestIndex:
    """Persistent index mapping each known ``digest`` to the id of its retained document (``keep_id``).

    The index is stored in ``folder`` and created if missing. ``buckets`` applies only to a new index and defaults
    to the session's shuffle partition count. Allow one bucket for every few million texts the index will
    eventually hold. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        fs = FileSystem(spark, folder)
        existing_bucket_counts = [
            int(path.rpartition("-")[2]) for path in fs.glob(folder, "buckets-*")
        ]
        self.buckets = (
            existing_bucket_counts[0]
            if existing_bucket_counts
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        location = fs.absolute(f"{folder}/buckets-{self.buckets}")
        fs.make_folder(location)
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unknown(self, digests: DataFrame) -> DataFrame:
        """Return the digests from `text_digests` that are not yet indexed, each with its largest id as ``keep_id``."""
        # Materialize first, or Spark pushes the join below the aggregate and sends all copies of a text to one task.
        candidates = ScratchDir(self._spark, "load").keep(
            digests.groupBy("digest").agg(F.max("id").alias("keep_id"))
        )
        return candidates.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, digests: DataFrame) -> None:
        """Append the `unknown` entries. This is idempotent, so a completed or interrupted load is safe to rerun."""
        self.unknown(digests.dropna(subset="id")).write.insertInto(self._table)

    def compact_into(self, folder: str, buckets: int | None = None) -> DigestIndex:
        """Write a compacted copy of the index to ``folder`` and return it, leaving this index unchanged.

        Each load adds a file to every bucket, and compaction restores one file per bucket. Increase ``buckets`` if
        the index has outgrown its bucket count. Rerun an interrupted compaction to complete it.
        """
        compacted = DigestIndex(self._spark, folder, buckets or self.buckets)
        compacted.add(self.entries().withColumnRenamed("keep_id", "id"))
        return compacted

    def resolve(self, digests: DataFrame) -> DataFrame:
        """Return each row's ``id``, ``digest``, indexed ``keep_id``, ``group_size`` in this input and ``kept`` flag.

        Rows with a null id count toward ``group_size``, but cannot be indexed and are always retained.
        """
        group_sizes = (
            digests.groupBy("digest")
            .agg(count("*").alias("group_size"))
            .repartition(self.buckets, "digest")
        )
        groups = group_sizes.join(self.entries().hint("merge"), "digest", "left")
        is_retained = coalesce(col("id") == col("keep_id"), lit(True))
        return skew_join(digests, groups, "digest").select(
            "id", "digest", "keep_id", "group_size", is_retained.alias("kept")
        )

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Index and deduplicate ``docs``, retaining for each text the largest id from the first load that contained it.

        Ids must not be reused in later loads. Duplicate rows are reduced to one. A rerun returns the same rows.
        """
        digests = text_digests(docs, id_col, text_col)
        self.add(digests)
        return apply_dedup_decisions(docs, self.resolve(digests), id_col)
