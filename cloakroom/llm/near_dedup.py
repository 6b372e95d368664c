"""Near-duplicate detection by Jaccard similarity of word shingles: MinHash LSH, odd sketches, then exact verification.

1. Compute each document's shingle set digest, band keys and odd sketch in a single pass. Documents with identical
   sets are collapsed into one.
2. Within each LSH bucket, select candidates by the Hamming distance (popcount of the XOR) between their sketches.
3. Fetch only the candidates' texts, about once each, and verify their links against the full shingle sets.
4. Compute connected components over the verified links.

Steps 2 and 3 run in blocks of bounded size and emit one link per document rather than all pairs (see `linking`).
An exact prefix filter first splits oversized buckets of unrelated documents that share boilerplate, as well as
candidate groups with many documents just below the similarity threshold (see `crowds`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    struct,
    when,
    zeroifnull,
)

from cloakroom.llm.corpus import apply_dedup_decisions
from cloakroom.llm.crowds import PrefixFilter, bucket_members
from cloakroom.llm.linking import LARGE_GROUP_BLOCKS, GroupLinker, Matches
from cloakroom.llm.minhash import MinHasher, sketch_distances
from cloakroom.llm.tasks import bounded_slices, ship_library, to_objects
from cloakroom.operators.linkage import connected_components
from cloakroom.operators.skew import skew_join
from cloakroom.schema import column
from cloakroom.sources.scratch import ScratchDir

DEFAULT_HASHER = MinHasher()
SIMILARITY_THRESHOLD = 0.8

# For up to this many candidates, exact comparison is faster than recomputing their sketches.
_SMALL_SET_COUNT = 64


def find_near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    *,
    similarity: float = SIMILARITY_THRESHOLD,
    hasher: MinHasher = DEFAULT_HASHER,
    block_rows: int = 512,
) -> DataFrame:
    """Return each row's ``id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Documents are linked if the Jaccard similarity of their shingle sets is greater than or equal to ``similarity``.
    Null or blank text has an empty set and is never linked. Rows with the same id are treated as copies of one
    document. Rows with a null id are excluded from matching: they are kept, with a null component.
    """
    scratch = ScratchDir(docs.sparkSession, "near-duplicates")
    texts = docs.select(
        column(id).cast("bigint").alias("id"),
        column(text).cast("binary").alias("payload"),
    )
    sketches = scratch.keep(_compute_sketches(texts, hasher))
    sets = sketches.dropna(subset=["id", "digest"]).groupBy("digest")
    sets = scratch.keep(
        sets.agg(
            F.min("id").alias("id"),
            *(first(name).alias(name) for name in ("bands", "sketch")),
        )
    )
    with ScratchDir(docs.sparkSession, "candidates") as work_dir:
        links = _confirmed_links(
            sets,
            texts,
            hasher,
            Fraction(similarity).limit_denominator(),
            block_rows,
            work_dir,
        )
        edges = links.select(
            greatest("id", "leader").alias("high"), least("id", "leader").alias("low")
        )
        roots = connected_components(edges, scratch).toDF("id", "root")

    digest_roots = sets.join(roots, "id", "left").select(
        "digest", coalesce("root", "id").alias("root")
    )
    component_id = when(col("id").isNotNull(), coalesce("root", "id"))
    return skew_join(
        sketches.select("id", "n_shingles", "digest"), digest_roots, "digest", "left"
    ).select(
        "id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Accepts `find_near_duplicates` options."""
    return apply_dedup_decisions(
        docs, find_near_duplicates(docs, id, text, **options), id
    )


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in bounded_slices(batch["payload"], row_bytes=4 * hasher.samples):
                sets = hasher.shingle_sets(to_objects(chunk))
                signatures = hasher.signatures(sets)
                digests = [
                    xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ]
                yield pa.record_batch(
                    {
                        "id": batch["id"].slice(offset, len(chunk)),
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": pa.array(digests, pa.binary()),
                        "bands": list(hasher.band_keys(signatures)),
                        "sketch": [
                            sketch.tobytes()
                            for sketch in hasher.odd_sketches(signatures)
                        ],
                    }
                )
                offset += len(chunk)

    ship_library(texts.sparkSession)
    return texts.mapInArrow(
        sketch_batches,
        "id long, n_shingles long, digest binary, bands array<long>, sketch binary",
    )


def _confirmed_links(
    sets: DataFrame,
    texts: DataFrame,
    hasher: MinHasher,
    similarity: Fraction,
    block_rows: int,
    scratch: ScratchDir,
) -> DataFrame:
    limit = hasher.distance_limit(float(similarity))
    prefix_filter = PrefixFilter(texts, hasher, similarity, scratch)
    members = bucket_members(
        sets.select("id", explode("bands").alias("group")), scratch
    )
    members, max_size = scratch.keep_measured(members, zeroifnull(F.max("size")))
    # An original document lands in its cluster's largest bucket in every band, and matches copies that do not match
    # each other.
    centralities = scratch.keep(
        members.groupBy("id").agg(F.sum("size").alias("centrality"))
    )
    size_limit = LARGE_GROUP_BLOCKS * block_rows
    buckets = (
        prefix_filter.thin_out(members, size_limit)
        if max_size > size_limit
        else members.select("group", "id")
    )
    sketches = sets.select("id", col("sketch").alias("payload")).join(
        centralities, "id"
    )
    linker = GroupLinker(
        partial(_build_sketch_matcher, limit), block_rows, centrality="centrality"
    )
    candidate_links = linker.link(scratch.keep(buckets.join(sketches, "id")), scratch)

    def regroup(oversized_members: DataFrame) -> DataFrame:
        """Move documents that can only match through a rare shingle into new groups based on those shingles."""
        remaining, reassigned = prefix_filter.break_up(
            oversized_members, rare_count=block_rows
        )
        non_core = reassigned.join(
            oversized_members.filter(~col("in_core")), "id", "left_semi"
        )
        leaders = non_core.groupBy("group").agg(F.min("id").alias("leader"))
        links = scratch.keep(
            skew_join(reassigned, leaders, "group").select("id", "leader").distinct()
        )
        return remaining.unionByName(_candidate_groups(links, centralities))

    groups = scratch.keep_for_lookup(
        _candidate_groups(candidate_links, centralities).join(centralities, "id"), 40
    )
    linker = replace(
        linker,
        prepare=partial(_build_set_matcher, hasher, limit, similarity),
        regroup=regroup,
    )
    return linker.link(scratch.keep(texts.join(groups, "id")), scratch)


def _candidate_groups(candidate_links: DataFrame, centralities: DataFrame) -> DataFrame:
    """Return ``group`` and ``id`` assignments in which any two documents with the same leader share a group.

    A cluster of near duplicates can have different leaders in different buckets. Each leader's members are assigned
    to its own most central leader, so the cluster's texts are shuffled to one group. Long chains stay in separate
    groups.
    """
    with_centrality = skew_join(
        candidate_links, centralities.toDF("leader", "centrality"), "leader"
    )
    parents = (
        with_centrality.groupBy("id")
        .agg(F.max(struct("centrality", "leader"))["leader"])
        .toDF("leader", "home")
    )
    with_parents = skew_join(candidate_links, parents, "leader", "left")
    member_id = explode(array("id", "leader"))
    return with_parents.select(
        coalesce("home", "leader").alias("group"), member_id.alias("id")
    ).distinct()


def _build_sketch_matcher(limit: int, payloads: Sequence[bytes]) -> Matches:
    sketches = np.frombuffer(b"".join(payloads), np.uint64).reshape(len(payloads), -1)
    return (
        lambda row, candidates: sketch_distances(sketches[row], sketches[candidates])
        <= limit
    )


def _build_set_matcher(
    hasher: MinHasher, limit: int, similarity: Fraction, texts: Sequence[bytes]
) -> Matches:
    sets = hasher.shingle_sets(texts)
    sketches = (
        hasher.odd_sketches(hasher.signatures(sets))
        if len(sets) > _SMALL_SET_COUNT
        else None
    )
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    encoded_sets = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_row_set = np.zeros(len(vocabulary), bool)

    def meets_threshold(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        union = sizes[row] + sizes[candidates] - overlap
        return (overlap * similarity.denominator >= union * similarity.numerator) & (
            overlap > 0
        )

    def match_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        mask = meets_threshold(
            np.minimum(sizes[row], sizes[candidates]), row, candidates
        )
        if sketches is not None:
            mask &= sketch_distances(sketches[row], sketches[candidates]) <= limit
        if len(to_verify := candidates[mask]):
            in_row_set[encoded_sets[row]] = True
            is_shared = in_row_set[
                np.concatenate([encoded_sets[candidate] for candidate in to_verify])
            ]
            in_row_set[encoded_sets[row]] = False
            overlap = np.add.reduceat(
                is_shared,
                np.cumsum(sizes[to_verify]) - sizes[to_verify],
                dtype=np.int64,
            )
            mask[mask] = meets_threshold(overlap, row, to_verify)
        return mask

    return match_candidates
