"""Cluster matching rows within groups of any size, without materializing pairs or sending a large group to one task.

A group that fits in one block is clustered there. Larger groups are split into blocks, and a few pivot rows are
replicated to every block: the group's most central row (the ``hub``) and a random sample. The largest cluster among
the pivots is the group's *core*, and each block identifies its own core rows. For a group of near duplicates, this
covers almost every row in linear time. Only the remaining non-core rows are compared against every block. Groups
with too many non-core rows are regrouped instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cloakroom.llm.tasks import ship_library, to_objects
from cloakroom.operators.skew import get_shuffle_partitions, skew_join
from cloakroom.sources.scratch import ScratchDir

# Returns a boolean mask of the candidates that match a given row. Rows are identified by their index in the block.
type Matches = Callable[[int, np.ndarray], np.ndarray]
type Prepare = Callable[[Sequence[bytes]], Matches]

# At this many blocks or more, cross-block comparison costs more than splitting the group.
LARGE_GROUP_BLOCKS = 8

_NUM_PIVOTS = 32
# Below this block size, the pivots would add more than 25% overhead.
_MIN_BLOCK_ROWS = 4 * _NUM_PIVOTS
_CORE = -1


@dataclass(frozen=True)
class GroupLinker:
    """Links matching rows within groups, using blocks limited to roughly ``block_rows`` and ``block_bytes``.

    ``prepare`` builds a `Matches` function from a block's payloads. The row with the highest value in the
    ``centrality`` column is the hub of a group, and the leader (representative) of a cluster.
    ``regroup`` receives the ``group``, ``id`` and ``in_core`` columns of oversized groups and returns new ``group``
    and ``id`` assignments, in which each non-core row still shares a group with its matches.
    """

    prepare: Prepare
    block_rows: int
    block_bytes: int = 4 * 2**20
    centrality: str = "id"
    regroup: Callable[[DataFrame], DataFrame] | None = None

    def link(self, members: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Return (``id``, ``leader``) links from materialized rows of ``group``, ``id`` and binary ``payload``.

        Any two matching rows in a group either share a leader, or one is the leader of the other. A row is linked
        to a leader only if they match directly or transitively.
        """
        ship_library(members.sparkSession)
        # Blocks larger than the average partition would become stragglers while other tasks sit idle.
        rows_per_task = max(
            _MIN_BLOCK_ROWS, members.count() // get_shuffle_partitions(members)
        )
        group_stats = members.groupBy("group").agg(
            self._blocks_needed(min(self.block_rows, rows_per_task)).alias("blocks"),
            count("*").alias("size"),
            max_by("id", self.centrality).alias("hub"),
        )
        split_groups, split_count = scratch.keep_measured(
            group_stats.filter(col("blocks") > 1), count("*")
        )
        if split_count:
            with_stats = skew_join(members, split_groups, "group", "left").fillna(
                1, ["blocks", "size"]
            )
        else:
            with_stats = members.withColumns(
                {"blocks": lit(1), "size": lit(1), "hub": col("id")}
            )

        is_split = col("blocks") > 1
        num_pivots = least(lit(_NUM_PIVOTS), col("size") / col("blocks"))
        is_pivot = is_split & (
            (col("id") == col("hub"))
            | (pmod(xxhash64("group", "id"), "size") < num_pivots)
        )
        block_ids = when(is_pivot, _all_blocks("blocks")).otherwise(
            array(_assigned_block("blocks"))
        )
        assigned = with_stats.select(
            "*", explode(block_ids).alias("block"), is_pivot.alias("pivot")
        )
        assigned = assigned.withColumns(
            {
                "at_home": col("block") == _assigned_block("blocks"),
                "rank": bitwise_not(self.centrality),
            }
        )
        fields = ["rank", "id", "group", "blocks", "pivot", "at_home", "payload"]
        clustered = _group_into_blocks(assigned, ["group", "block"], fields).mapInArrow(
            partial(_link_within_blocks, self.prepare),
            "id long, group long, blocks int, leader long, in_core boolean, payload binary",
        )
        clustered, non_core_count = scratch.keep_measured(
            clustered, count_if(is_split & ~col("in_core"))
        )

        links = clustered.select("id", "leader")
        pending = clustered.filter(is_split)
        if self.regroup and non_core_count > (
            max_non_core := LARGE_GROUP_BLOCKS * self.block_rows
        ):
            non_core_sizes = pending.filter(~col("in_core")).groupBy("group").count()
            oversized = scratch.keep_for_lookup(
                non_core_sizes.filter(col("count") > max_non_core).select("group"), 16
            )
            if not oversized.isEmpty():
                oversized_members = skew_join(
                    pending.select("group", "id", "in_core"),
                    oversized,
                    "group",
                    "left_semi",
                )
                links = links.union(
                    self._link_regrouped(
                        members, self.regroup(oversized_members), scratch
                    )
                )
                pending = skew_join(pending, oversized, "group", "left_anti")
        if non_core_count:
            links = links.union(self._link_strays(pending, scratch))
        return links.filter(col("id") != col("leader"))

    def _link_regrouped(
        self, members: DataFrame, groups: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        regrouped = (
            members.drop("group").join(groups, "id").dropDuplicates(["group", "id"])
        )
        return replace(self, regroup=None).link(scratch.keep(regrouped), scratch)

    def _link_strays(self, df: DataFrame, scratch: ScratchDir) -> DataFrame:
        probe_block_counts = (
            df.filter(~col("in_core"))
            .groupBy("group")
            .agg(self._blocks_needed(self.block_rows).alias("tours"))
        )
        df = skew_join(df, scratch.keep_for_lookup(probe_block_counts, 32), "group")

        def assign_tile(
            probe_block: Column, build_block: Column, is_probe: bool
        ) -> Column:
            return struct(
                probe_block.alias("tour"),
                build_block.alias("block"),
                lit(is_probe).alias("visiting"),
            )

        build_tiles = transform(
            _all_blocks("tours"),
            lambda i: assign_tile(i, _assigned_block("blocks"), False),
        )
        probe_tiles = transform(
            _all_blocks("blocks"),
            lambda i: assign_tile(_assigned_block("tours"), i, True),
        )
        assigned = df.select(
            "*",
            inline(
                when(col("in_core"), build_tiles).otherwise(
                    concat(build_tiles, probe_tiles)
                )
            ),
        )
        tiles = _group_into_blocks(
            assigned,
            ["group", "tour", "block"],
            ["id", "visiting", "in_core", "leader", "payload"],
        )
        return scratch.keep(
            tiles.mapInArrow(
                partial(_link_across_blocks, self.prepare), "id long, leader long"
            )
        )

    def _blocks_needed(self, max_rows: int) -> Column:
        block_fraction = greatest(
            length("payload") / self.block_bytes, lit(1 / max_rows)
        )
        return ceil(F.sum(least(block_fraction, lit(0.25)))).cast("int")


def _link_within_blocks(
    prepare: Prepare, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, blocks in map(_unpack_blocks, batches):
        leaders = columns["id"].copy()
        in_core = np.zeros(len(columns["id"]), bool)
        for block in blocks:
            ids = columns["id"][block]
            matcher = prepare(columns["payload"][block])
            labels = np.arange(len(ids))
            pivots = np.flatnonzero(columns["pivot"][block])
            _union_all_pairs(matcher, labels, pivots)
            core_root = np.bincount(labels[pivots]).argmax() if len(pivots) else _CORE
            labels[labels == core_root] = _CORE
            _union_all_pairs(matcher, labels, np.arange(len(ids)))
            in_core[block] = labels == _CORE
            leaders[block] = ids[np.where(labels == _CORE, core_root, labels)]
        payloads = pa.array(
            columns["payload"], pa.binary(), mask=columns["blocks"] == 1
        )
        result = {name: columns[name] for name in ("id", "group", "blocks")}
        result |= {"leader": leaders, "in_core": in_core, "payload": payloads}
        yield pa.record_batch(result).filter(columns["at_home"])


def _link_across_blocks(
    prepare: Prepare, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns, tiles in map(_unpack_blocks, batches):
        leaders = columns["id"].copy()
        for tile in tiles:
            ids = columns["id"][tile]
            in_core = columns["in_core"][tile]
            is_probe = columns["visiting"][tile]
            labels = np.where(in_core, _CORE, np.arange(len(ids)))
            build_rows = np.flatnonzero(~is_probe)
            matcher = prepare(columns["payload"][tile])
            for probe_row in np.flatnonzero(is_probe):
                _union_matches(matcher, labels, probe_row, build_rows)
            leaders[tile] = np.where(
                labels == _CORE, columns["leader"][tile][in_core.argmax()], ids[labels]
            )
        is_new_link = ~columns["in_core"] & (leaders != columns["id"])
        yield pa.record_batch({"id": columns["id"], "leader": leaders}).filter(
            is_new_link
        )


def _union_matches(
    matcher: Matches, labels: np.ndarray, row: int, candidates: np.ndarray
) -> None:
    """Merge a row's cluster with those of its matching candidates, skipping candidates already in its cluster."""
    candidates = candidates[labels[candidates] != labels[row]]
    if len(candidates) and len(matched := candidates[matcher(row, candidates)]):
        merged_labels = np.append(labels[matched], labels[row])
        is_merged = np.zeros(len(labels) + 1, bool)
        is_merged[merged_labels] = True
        labels[is_merged[labels]] = merged_labels.min()


def _union_all_pairs(matcher: Matches, labels: np.ndarray, rows: np.ndarray) -> None:
    for next_idx, row in enumerate(rows[:-1], 1):
        _union_matches(matcher, labels, row, rows[next_idx:])


def _assigned_block(count_col: str) -> Column:
    return pmod(xxhash64("id"), count_col).cast("int")


def _all_blocks(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _group_into_blocks(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per block, with its members sorted.

    The partition count is set explicitly because even small partitions can be expensive to process.
    """
    blocks = df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)
    return blocks.agg(
        sort_array(collect_list(struct(*fields))).alias("members")
    ).select("members")


def _unpack_blocks(batch: pa.RecordBatch) -> tuple[dict[str, np.ndarray], list[slice]]:
    """Flatten a batch of blocks into column arrays and return them with each block's slice."""
    members = batch["members"].flatten()
    offsets = batch["members"].offsets.to_numpy()
    columns = {
        field.name: to_objects(values)
        for field, values in zip(members.type, members.flatten())
    }
    return columns, [slice(start, end) for start, end in pairwise(offsets - offsets[0])]
