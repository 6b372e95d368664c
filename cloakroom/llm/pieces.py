"""SentencePiece encoding and decoding, with large documents encoded in parallel across tasks.

A text longer than one chunk is encoded with a three-step parallel scan (see `piece_lattice`): compute each chunk's
transfer matrix, combine the document's small matrices to find the boundary states, then backtrace each chunk
between its entry and exit states. The ids match SentencePiece's output for the whole text. A text that fits in
one chunk has no boundaries to resolve and is encoded without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from cloakroom.llm.piece_lattice import Chunk, PieceModel, boundary_states
from cloakroom.llm.tasks import map_texts, broadcast_model, to_objects
from cloakroom.operators.skew import get_shuffle_partitions
from cloakroom.schema import column
from cloakroom.sources.scratch import ScratchDir

CHUNK_CHARS = 32768

_CHUNK = pa.struct({"context": pa.string(), "first": pa.int32(), "last": pa.int32()})
_STATE = pa.list_(pa.int32())
_TRANSITION = {"entry": _STATE, "exit": _STATE}


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_col: str = "text",
    ids_col: str = "piece_ids",
    *,
    chunk_chars: int = CHUNK_CHARS,
    read_back: bool = False,
) -> DataFrame:
    """Replace ``text_col`` with its piece ids in ``ids_col``, preserving all rows and other columns.

    No BOS or EOS tokens are added. Null text yields null and empty text yields an empty array. Rows do not need
    an id, and duplicates are allowed. An existing ``ids_col`` is overwritten. With ``read_back``, the ids are also
    decoded and appended as ``text_col``, avoiding the second Python worker per task that a separate `decode` needs.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    other_cols = [
        name
        for name in docs.columns
        if name.lower() not in (text_col.lower(), ids_col.lower())
    ]
    is_large = coalesce(length(column(text_col)) > chunk_chars, lit(False))

    def encode_batch(texts: pa.Array) -> pa.Array:
        processor = model_bc.value.processor
        ids = _to_list_array(
            (processor.encode_as_numpy(text or "") for text in to_objects(texts)),
            texts.is_null(),
        )
        decoded = (
            _decode_batch(model_bc.value, ids)
            if read_back
            else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

    encoded = map_texts(
        column(text_col), encode_batch, "struct<ids array<int>, text string>"
    )
    small = docs.filter(~is_large).select(
        *map(column, other_cols), encoded.alias(ids_col)
    )
    small = small.select(
        *map(column, other_cols),
        column(ids_col)["ids"].alias(ids_col),
        column(ids_col)["text"].alias(text_col),
    )

    passthrough = struct(*map(column, other_cols), lit(0).alias(ids_col))
    large = (
        docs.filter(is_large)
        .select(passthrough, make_valid_utf8(column(text_col)))
        .toDF("rest", "text")
    )
    large = _encode_large_docs(large, model_bc, chunk_chars)
    large = large.select(
        *(col("rest")[name] for name in other_cols),
        "ids",
        _decode_column(col("ids"), model_bc),
    )
    return small.union(large) if read_back else small.union(large).drop(text_col)


def decode(spark: SparkSession, ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text. Return null if the array is null or contains a null or out-of-vocabulary id."""
    return _decode_column(ids.cast("array<int>"), broadcast_model(spark, model))


def _decode_column(ids: Column, model_bc: Broadcast[PieceModel]) -> Column:
    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(model_bc.value, id_lists)

    return decode_pieces(ids)


def _decode_batch(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    flat_ids = id_lists.values.fill_null(-1).to_numpy()
    vocab_size = model.processor.vocab_size()

    def decode_ids(ids: np.ndarray) -> str | None:
        if not len(ids):
            return ""
        return (
            model.processor.decode(ids)
            if ids.min() >= 0 and ids.max() < vocab_size
            else None
        )

    texts = [
        decode_ids(flat_ids[start:end])
        for start, end in pairwise(id_lists.offsets.to_numpy())
    ]
    return pa.array(texts, pa.string(), mask=to_objects(id_lists.is_null()))


def _encode_large_docs(
    docs: DataFrame, model_bc: Broadcast[PieceModel], chunk_chars: int
) -> DataFrame:
    """Encode the ``text`` column into ``ids`` in parallel chunks, passing the ``rest`` column through."""

    @arrow_udf("array<struct<context string, first int, last int>>")
    def split(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.split(text.as_py(), chunk_chars) for text in texts],
            pa.list_(_CHUNK),
        )

    @arrow_udf("array<struct<entry array<int>, exit array<int>, score double>>")
    def compute_transfer_matrix(chunks: pa.Array) -> pa.Array:
        # Chunks with no seam are slow, but they mostly come from long runs of one character, so they cache well.
        get_matrix = lru_cache(16)(model_bc.value.transfer_matrix)
        cells = [
            [(*cell, score) for cell, score in get_matrix(Chunk(**c.as_py())).items()]
            for c in chunks
        ]
        return pa.array(
            cells, pa.list_(pa.struct(_TRANSITION | {"score": pa.float64()}))
        )

    @arrow_udf("array<struct<entry array<int>, exit array<int>>>")
    def find_best_paths(documents: pa.Array) -> pa.Array:
        def find_path(matrices: list) -> list:
            score_maps = [
                {(tuple(c["entry"]), tuple(c["exit"])): c["score"] for c in cells}
                for cells in matrices
            ]
            return list(pairwise(boundary_states(score_maps)))

        return pa.array(
            [find_path(matrices.as_py()) for matrices in documents],
            pa.list_(pa.struct(_TRANSITION)),
        )

    @arrow_udf("array<int>")
    def backtrace(chunks: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        get_ids = lru_cache(16)(model_bc.value.backtrace)
        states = zip(map(tuple, entries.to_pylist()), map(tuple, exits.to_pylist()))
        return _to_list_array(
            (get_ids(Chunk(**c.as_py()), *pair) for c, pair in zip(chunks, states)),
            chunks.is_null(),
        )

    def collect_in_order(col_name: str) -> Column:
        return sort_array(collect_list(struct("number", col_name)))[col_name]

    # Materialize the chunks so that both downstream steps see the same generated row ids.
    indexed = docs.withColumn("row", monotonically_increasing_id())
    chunks = indexed.select(
        "row",
        "rest",
        posexplode(split.asNondeterministic()("text")).alias("number", "chunk"),
    )
    chunks = chunks.withColumn("rest", when(col("number") == 0, col("rest")))
    chunks = ScratchDir(docs.sparkSession, "chunks").keep(chunks)
    repartitioned = chunks.drop("rest").repartition(
        get_shuffle_partitions(chunks), "row", "number"
    )

    matrices = repartitioned.select(
        "row", "number", compute_transfer_matrix("chunk").alias("matrix")
    )
    doc_matrices = matrices.groupBy("row").agg(
        collect_in_order("matrix").alias("matrices")
    )
    paths = doc_matrices.select(
        "row", posexplode(find_best_paths("matrices")).alias("number", "path")
    )
    traced = repartitioned.join(paths.hint("merge"), ["row", "number"])
    traced = traced.select(
        "row", "number", backtrace("chunk", "path.entry", "path.exit").alias("ids")
    )
    encoded = traced.groupBy("row").agg(flatten(collect_in_order("ids")).alias("ids"))
    return encoded.join(
        chunks.filter(col("number") == 0).select("row", "rest"), "row", "left"
    )


def _to_list_array(arrays: Iterable[np.ndarray], null_mask: pa.Array) -> pa.Array:
    arrays = list(arrays)
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, np.int32), *arrays], dtype=np.int32, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values, mask=null_mask)
