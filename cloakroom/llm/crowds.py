"""Exact prefix filtering to split buckets that are too large for all-pairs comparison.

With shingles ordered by document frequency, two similar sets must share a shingle in their prefixes: the rarest
fifth of each set at a similarity threshold of 0.8 (Xiao et al., 2008). Each rare prefix shingle defines a small
bucket. A document stays in its oversized bucket only if it could match on frequent shingles alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cloakroom.llm.minhash import MinHasher
from cloakroom.llm.tasks import bounded_slices, ship_library, to_objects
from cloakroom.operators.skew import prevent_broadcast, skew_join
from cloakroom.sources.scratch import ScratchDir


def bucket_members(assignments: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the ``id`` and ``group`` rows of buckets with ``size`` > 1, deduplicating buckets by membership."""
    buckets = assignments.groupBy("group").agg(
        count("*").alias("size"),
        F.min("id").alias("first"),
        bit_xor(xxhash64("id")).alias("members"),
    )
    unique_buckets = (
        buckets.filter(col("size") > 1)
        .groupBy("size", "first", "members")
        .agg(F.min("group").alias("group"))
    )
    return skew_join(
        prevent_broadcast(assignments),
        scratch.keep_for_lookup(unique_buckets.select("group", "size"), 24),
        "group",
    )


@dataclass(frozen=True)
class PrefixFilter:
    """Prefix filter over ``texts``, which holds each document's ``id`` and its bytes in ``payload``."""

    texts: DataFrame
    hasher: MinHasher
    similarity: Fraction
    scratch: ScratchDir

    def thin_out(self, members: DataFrame, max_bucket_size: int) -> DataFrame:
        """Split buckets larger than ``max_bucket_size`` with `break_up` and return all ``group`` and ``id`` rows.

        ``members`` is the output of `bucket_members`. Small buckets that contain only documents from oversized
        buckets are split too, since those documents' shingles have to be counted anyway.
        """
        unaffected_members = members.join(
            members.filter(col("size") > max_bucket_size).select("id"),
            "id",
            "left_anti",
        )
        unsplit_buckets = self.scratch.keep_for_lookup(
            unaffected_members.select("group").distinct(), 16
        )
        retained, rebucketed = self.break_up(
            skew_join(members, unsplit_buckets, "group", "left_anti"),
            rare_count=max_bucket_size,
        )
        return retained.union(
            skew_join(members, unsplit_buckets, "group", "left_semi")
            .unionByName(rebucketed)
            .select("group", "id")
        )

    def break_up(
        self, members: DataFrame, rare_count: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the retained ``group`` and ``id`` rows, and the `bucket_members` of the new rare-shingle buckets.

        A shingle is rare if it occurs in at most ``rare_count`` of these documents. Two similar documents from the
        same bucket either both remain in it or share a new bucket.
        """
        prefixes = self._prefixes(members.select("id").distinct(), rare_count)
        rebucketed = bucket_members(
            prefixes.select("id", explode("rare").alias("group")), self.scratch
        )

        candidates = prefixes.filter(col("room") > size("rare")).select(
            "id", "length", "widespread"
        )
        candidates = self.scratch.keep(
            members.select("group", "id").join(candidates, "id")
        )
        min_lengths = candidates.groupBy("group").agg(F.min("length").alias("shortest"))
        # Sets of sizes a and b reach Jaccard similarity t only if they share at least (a + b) * t / (1 + t) shingles.
        overlap_ratio = self.similarity / (1 + self.similarity)
        can_match = (
            col("widespread") * overlap_ratio.denominator
            >= (col("length") + col("shortest")) * overlap_ratio.numerator
        )
        retained = skew_join(
            candidates, self.scratch.keep_for_lookup(min_lengths, 24), "group"
        ).filter(can_match)
        return retained.select("group", "id"), rebucketed

    def _prefixes(self, ids: DataFrame, rare_count: int) -> DataFrame:
        """Compute ``length``, frequent shingle count (``widespread``) and ``rare`` prefix for each set that can match.

        Shingles unique to one document sort first and cannot produce candidate pairs. ``room`` is the prefix length
        that remains after excluding them.
        """
        length = size("shingles").cast("bigint").alias("length")
        postings = self._sets(ids).select("id", length, "shingles")
        postings = postings.select("id", "length", explode("shingles").alias("shingle"))
        shared_shingles = self.scratch.keep_for_lookup(
            postings.groupBy("shingle").count().filter(col("count") > 1), 24
        )

        is_rare = col("count") <= rare_count
        min_overlap = ceil(
            col("length") * self.similarity.numerator / self.similarity.denominator
        )
        postings_by_doc = skew_join(
            prevent_broadcast(postings), shared_shingles, "shingle"
        ).groupBy("id", "length")
        prefixes = postings_by_doc.agg(
            (count("*") - min_overlap + 1).cast("int").alias("room"),
            count_if(~is_rare).alias("widespread"),
            sort_array(collect_list(when(is_rare, struct("count", "shingle")))).alias(
                "rare"
            ),
        )
        prefixes = prefixes.filter(col("room") > 0)
        return self.scratch.keep(
            prefixes.withColumn("rare", F.slice("rare.shingle", 1, "room"))
        )

    def _sets(self, ids: DataFrame) -> DataFrame:
        hasher = self.hasher

        @arrow_udf("array<bigint>")
        def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in (
                chunk for batch in batches for chunk in bounded_slices(batch)
            ):
                shingle_sets = [
                    hashes.view(np.int64)
                    for hashes in hasher.shingle_sets(to_objects(chunk))
                ]
                yield pa.array(shingle_sets, pa.list_(pa.int64()))

        ship_library(ids.sparkSession)
        texts = self.texts.join(
            self.scratch.keep_for_lookup(ids, 16), "id", "left_semi"
        )
        return self.scratch.keep(
            texts.select("id", hash_shingles("payload").alias("shingles"))
        )
