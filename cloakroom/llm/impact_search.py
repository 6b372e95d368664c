"""Exact top-k inner product search by score-at-a-time traversal of an impact-ordered index (Anh and Moffat, 2006).

A term is a (dimension, sign) pair, and a vector's impact for that term is the quantized magnitude of the component.
The index is split into shards of bounded size. Each shard stores its postings in segments grouped by term and
impact, in descending impact order, along with the exact vectors for rescoring.

A search adds segments to the score accumulators in order. Each vector's residual (unread components plus
quantization error) has a known norm, which bounds its contribution to any score (Cauchy-Schwarz). A query
terminates early once these bounds leave only a few top-k candidates, which are then rescored exactly.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from cloakroom.llm.tasks import ship_library
from cloakroom.schema import column
from cloakroom.sources.scratch import ScratchDir

INDEX_SCHEMA = (
    "ids array<bigint>, vectors binary, step double, postings binary, "
    "segments array<struct<impact int, dimension int, sign int, size int>>"
)

_IMPACT_LEVELS = 32
# Check for early termination after reading each of these fractions of a shard's postings.
_EARLY_STOP_FRACTIONS = (0.3, 0.6, 0.8, 1.0)
# Rescoring this fraction of a shard costs about as much as reading up to the next early termination check.
_RESCORE_FRACTION = 1 / 16
_QUERY_BATCH_SIZE = 128
_CELLS_PER_BATCH = 2**20
_SHARDS_PER_TASK = 16


def quantize(vector: Column, scale: int = 256) -> Column:
    """Map each component to floor(scale * x). Return null if the vector is null or has a null or non-finite value."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    shard_rows: int = 4096,
) -> DataFrame:
    """Build an index of integer vectors with one `INDEX_SCHEMA` row per shard, writable as a regular table.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, retaining the maximum vector.
    """
    ship_library(df.sparkSession)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.linspace(
                0, len(batch), math.ceil(len(batch) / shard_rows) + 1
            ).astype(int)
            for start, end in pairwise(boundaries):
                yield _index_shard(
                    batch["id"][start:end].to_numpy(),
                    _to_matrix(batch["vector"][start:end]),
                )

    return _clean_vectors(df, id_col, vector_col).mapInArrow(build_shards, INDEX_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    *,
    skip_own_id: bool = False,
    block_queries: int = 32768,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``match_id`` and ``score``.

    Ties are broken by ascending id. The shorter of two vectors is zero-padded, and scores are clamped to the int64
    range. Queries are cleaned as in `build_index`. Each task processes a few shards and one block of about
    ``block_queries`` queries; nothing is broadcast.
    """
    spark = index.sparkSession
    ship_library(spark)
    scratch = ScratchDir(spark, "search")
    queries, query_count = scratch.keep_measured(
        _clean_vectors(queries, id_col, vector_col), F.count("*")
    )
    shard_count = index.count()
    block_count = max(1, math.ceil(query_count / block_queries))
    shard_group_count = max(
        1,
        min(shard_count, spark.sparkContext.defaultParallelism),
        math.ceil(shard_count / _SHARDS_PER_TASK),
    )

    def search_tile(shards: pa.Table, query_block: pa.Table) -> pa.Table:
        query_ids = query_block["id"].to_numpy()
        vectors = _to_matrix(query_block["vector"].combine_chunks())
        batches = [
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(query_block), _QUERY_BATCH_SIZE)
        ]
        collectors = [
            TopMatches(vectors[batch], query_ids[batch], k, skip_own_id)
            for batch in batches
        ]
        for shard_index in range(len(shards)):
            shard = Shard(shards.slice(shard_index, 1))
            for collector in collectors:
                shard.search(collector)
        matches = [
            np.stack(
                [
                    collector.query_ids[collector.queries],
                    collector.ids,
                    collector.scores,
                ]
            )
            for collector in collectors
        ]
        return pa.table(
            list(np.hstack([np.empty((3, 0), np.int64), *matches])),
            ["query_id", "match_id", "score"],
        )

    def group_by_tile(df: DataFrame, shard_group_id: Column, block_id: Column):
        tiled = df.withColumn("lane", shard_group_id).withColumn("block", block_id)
        return tiled.repartition(
            2 * shard_group_count * block_count, "lane", "block"
        ).groupBy("lane", "block")

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    shard_tiles = group_by_tile(
        index, pmod(F.hash("ids"), shard_group_count), explode_range(block_count)
    )
    query_tiles = group_by_tile(
        queries, explode_range(shard_group_count), pmod(F.hash("id"), block_count)
    )
    matches = shard_tiles.cogroup(query_tiles).applyInArrow(
        search_tile, "query_id long, match_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "match_id")
    )
    return matches.select("query_id", rank.alias("rank"), "match_id", "score").filter(
        col("rank") <= k
    )


class TopMatches:
    """Top-k collector for a batch of queries, stored as parallel arrays of query index, match id and exact score."""

    def __init__(
        self, vectors: np.ndarray, query_ids: np.ndarray, k: int, skip_own_id: bool
    ):
        self.vectors = vectors
        self.query_ids = query_ids
        self.k = k
        self.skip_own_id = skip_own_id
        self.queries = self.ids = self.scores = np.empty(0, np.int64)
        self.to_beat = np.full(len(vectors), -np.inf)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        entries = np.hstack(
            [
                np.stack([self.queries, self.ids, self.scores]),
                np.stack([query_indices, ids, scores]),
            ]
        )
        entries = entries[:, np.lexsort((entries[1], ~entries[2], entries[0]))]
        ranks = np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0])
        self.queries, self.ids, self.scores = entries[:, ranks < self.k]
        self.to_beat[entries[0, ranks == self.k - 1]] = entries[2, ranks == self.k - 1]


class Shard:
    """A searchable shard loaded from one index row. Postings are decoded lazily, as queries need them."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self._ids = row["ids"][0].values.to_numpy()
        self._vectors = _unpack(row["vectors"][0].as_py()).astype(np.int64)
        self._postings = _unpack(row["postings"][0].as_py())
        impact, self._dimensions, sign, self._sizes = (
            field.to_numpy() for field in row["segments"][0].values.flatten()
        )
        self._weights = row["step"][0].as_py() * impact * sign
        self._starts = np.concatenate([[0], np.cumsum(self._sizes)])
        self._stops = np.searchsorted(
            self._starts, np.array([0, *_EARLY_STOP_FRACTIONS]) * len(self._postings)
        )
        self._unread = self._vectors.astype(np.float64)
        self._norms = np.linalg.norm(self._unread, axis=1)
        self._stretches: list[tuple[np.ndarray, np.ndarray]] = []

    def search(self, collector: TopMatches) -> np.ndarray:
        """Add all top-k candidates to ``collector`` and return the fraction of postings read by each query."""
        num_dims = self._vectors.shape[1]
        exact_queries = np.pad(
            collector.vectors[:, :num_dims],
            ((0, 0), (0, max(0, num_dims - collector.vectors.shape[1]))),
        )
        queries = exact_queries.astype(np.float64)
        query_norms = np.linalg.norm(queries, axis=1)
        if query_norms.max() * self._norms.max() >= 2**62:
            exact_queries = exact_queries.astype(object)
        active_indices = np.arange(len(queries))
        fraction_read = np.zeros(len(queries))
        accumulators = np.zeros((len(queries), len(self._ids)))
        if collector.skip_own_id:
            accumulators[collector.query_ids[:, None] == self._ids] = -np.inf

        for phase, fraction in enumerate(_EARLY_STOP_FRACTIONS):
            impacts, residual_norms = self._stretch(phase)
            accumulators += queries[active_indices] @ impacts
            thresholds = np.maximum(
                collector.to_beat[active_indices],
                self._kth_best(
                    exact_queries[active_indices], accumulators, collector.k
                ),
            )
            is_candidate = (
                accumulators + np.outer(query_norms[active_indices], residual_norms)
                >= thresholds[:, None]
            )
            is_candidate &= accumulators > -np.inf
            can_stop = (
                is_candidate.sum(axis=1)
                <= max(collector.k, _RESCORE_FRACTION * len(self._ids))
            ) | (fraction == 1)
            query_indices, vector_indices = np.nonzero(is_candidate[can_stop])
            query_indices = active_indices[can_stop][query_indices]
            collector.offer(
                query_indices,
                self._ids[vector_indices],
                self._rescore(exact_queries, query_indices, vector_indices),
            )
            fraction_read[active_indices] = fraction
            active_indices = active_indices[~can_stop]
            accumulators = accumulators[~can_stop]
            if not len(active_indices):
                break
        return fraction_read

    def _stretch(self, phase: int) -> tuple[np.ndarray, np.ndarray]:
        """Decode and cache the segments between two early termination checks.

        Return their impacts as a (dimensions, vectors) matrix, along with the residual norm of each vector.
        """
        if phase == len(self._stretches):
            start, end = self._stops[phase : phase + 2]
            sizes = self._sizes[start:end]
            vector_indices = self._postings[self._starts[start] : self._starts[end]]
            impacts = np.zeros(self._unread.shape[::-1])
            impacts[np.repeat(self._dimensions[start:end], sizes), vector_indices] = (
                np.repeat(self._weights[start:end], sizes)
            )
            self._unread -= impacts.T
            # The second term is a tolerance for floating-point rounding error in the sums.
            self._stretches.append(
                (impacts, np.linalg.norm(self._unread, axis=1) + 1e-9 * self._norms)
            )
        return self._stretches[phase]

    def _kth_best(
        self, queries: np.ndarray, accumulators: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on the k-th best score: the minimum exact score among the k highest accumulators."""
        if len(self._ids) <= k:
            return np.full(len(queries), -np.inf)
        vector_indices = np.argpartition(accumulators, -k, axis=1)[:, -k:].ravel()
        return (
            self._rescore(
                queries, np.repeat(np.arange(len(queries)), k), vector_indices
            )
            .reshape(-1, k)
            .min(axis=1)
        )

    def _rescore(
        self, queries: np.ndarray, query_indices: np.ndarray, vector_indices: np.ndarray
    ) -> np.ndarray:
        scores = np.empty(len(vector_indices), np.int64)
        batch_size = _CELLS_PER_BATCH // max(1, queries.shape[1]) + 1
        for start in range(0, len(vector_indices), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = (
                (queries[query_indices[batch]] * self._vectors[vector_indices[batch]])
                .sum(axis=1)
                .clip(-(2**63), 2**63 - 1)
            )
        return scores


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed_df = df.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast("array<bigint>").alias("vector"),
    )
    valid_df = typed_df.filter(col("id").isNotNull() & forall("vector", isnotnull))
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _index_shard(ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    magnitudes = np.abs(vectors.astype(np.float64))
    step = max(1.0, np.ceil(magnitudes.max(initial=0) / _IMPACT_LEVELS))
    impacts = np.rint(magnitudes / step).astype(np.int32)
    vector_indices, dimensions = np.nonzero(impacts)
    terms = np.stack(
        [
            impacts[vector_indices, dimensions],
            dimensions,
            np.sign(vectors[vector_indices, dimensions]),
        ]
    ).astype(np.int32)
    order = np.lexsort((terms[2], terms[1], -terms[0]))
    segment_starts = np.flatnonzero(np.diff(terms[:, order], prepend=0).any(axis=0))
    segments = pa.StructArray.from_arrays(
        [
            *terms[:, order[segment_starts]],
            np.diff(segment_starts, append=len(order)).astype(np.int32),
        ],
        ["impact", "dimension", "sign", "size"],
    )
    return pa.record_batch(
        {
            "ids": [ids],
            "vectors": [_pack(vectors)],
            "step": [float(step)],
            "postings": [_pack(vector_indices[order])],
            "segments": pa.ListArray.from_arrays([0, len(segments)], segments),
        }
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _pack(values: np.ndarray) -> bytes:
    """Serialize integers in NumPy's ``.npy`` format, using the smallest signed dtype that fits."""
    buffer = io.BytesIO()
    np.save(
        buffer,
        values.astype(
            np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
        ),
    )
    return buffer.getvalue()


def _unpack(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed))
