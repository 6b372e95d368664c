"""Transitive record linkage of customer ids through shared email addresses or national ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    row_number,
    size,
    when,
)

from cloakroom.functions.text import normalize_text, is_national_id
from cloakroom.operators.requests import MAX_IDS_PER_EMAIL, filter_by_request_type
from cloakroom.operators.skew import skew_join
from cloakroom.sources.scratch import ScratchDir

_MAX_STRIDE = 8


def shared_identifier_groups(
    records: DataFrame, max_ids: int = MAX_IDS_PER_EMAIL
) -> DataFrame:
    """Return an array of customer ids (``holders``) for each shared email address or national id.

    A value shared by more than ``max_ids`` customers is treated as a placeholder and ignored. One extra id
    is enough to detect this, so each task emits at most ``max_ids + 1`` rows per value.
    """
    email = col("email")
    national_id = col("tcnumber")
    values = array(
        when(email.contains("@"), normalize_text(email)),
        when(is_national_id(national_id), national_id),
    )
    identifiers = (
        records.select("id", explode(values).alias("value")).dropna().distinct()
    )
    ranked = identifiers.withColumn(
        "rank", row_number().over(Window.partitionBy("value").orderBy("id"))
    )
    groups = (
        ranked.filter(col("rank") <= max_ids + 1)
        .groupBy("value")
        .agg(collect_list("id").alias("holders"))
    )
    return groups.filter(size("holders").between(2, max_ids)).select("holders")


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return an edge to each component's minimum node from every other node in that component.

    Expects edges ``(high, low)`` with high > low. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
    long paths halve on each iteration, and neighbourhoods are aggregated rather than collected.
    """
    while True:
        # Large star: connect each node's larger neighbours to the minimum node of its neighbourhood.
        parents = (
            edges.groupBy("high")
            .agg(F.min("low").alias("parent"))
            .withColumnRenamed("high", "low")
        )
        large_star = skew_join(edges, parents, "low", "left").select(
            "high",
            coalesce("parent", "low").alias("low"),
            col("parent").isNotNull().alias("moved"),
        )
        # Small star: connect each node's smaller neighbours to the smallest of them.
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        is_min_neighbour = col("low") == col("least")
        small_star = skew_join(large_star, min_neighbours, "high").select(
            when(is_min_neighbour, col("high")).otherwise(col("low")).alias("high"),
            col("least").alias("low"),
            (col("moved") | ~is_min_neighbour).alias("moved"),
        )
        deduplicated = small_star.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        materialized, changed_count = scratch.keep_measured(
            deduplicated, count_if("moved")
        )
        edges = materialized.drop("moved")
        if not changed_count:
            return edges


def subject_groups(records: DataFrame, max_ids: int = MAX_IDS_PER_EMAIL) -> DataFrame:
    """Return each id with the minimum id and size of its linked group. Unlinked ids form singleton groups."""
    scratch = ScratchDir(records.sparkSession, "groups")
    edges = shared_identifier_groups(records, max_ids).select(
        explode("holders").alias("high"), array_min("holders").alias("low")
    )
    components = connected_components(
        scratch.keep(edges.filter(col("high") != col("low"))), scratch
    )

    sizes = components.groupBy("low").agg((count("*") + 1).alias("group_size"))
    linked = (
        skew_join(components, sizes, "low")
        .union(sizes.select("low", "*"))
        .toDF("id", "group_id", "group_size")
    )
    ids = records.select("id").dropna().distinct()
    return ids.join(linked, "id", "left").select(
        "id",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def shortest_hops(sources: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``source``, ``id`` and ``hops`` for every id reachable from each source via `shared_identifier_groups`.

    Runs a breadth-first search from all sources at once. Only the frontier is expanded, and the stride
    (hops between writes) grows with depth. The graph is undirected, so an iteration can backtrack at most
    ``stride`` levels, and only those levels of the visited set are needed for the anti join.
    """
    neighbours = ScratchDir(groups.sparkSession, "links").keep(
        groups.select(explode("holders").alias("id"), "holders")
    )
    visited = ScratchDir(sources.sparkSession, "reached")
    new_nodes = visited.keep(
        sources.select(col("id").alias("source"), "id", lit(0).alias("hops"))
    )
    depth = max_hops = 0
    while max_hops == depth:
        stride = min(max(depth, 2), _MAX_STRIDE)
        reachable = new_nodes.filter(col("hops") == depth)
        for _ in range(stride):
            expanded = skew_join(reachable, neighbours, "id").withColumn(
                "next", explode("holders")
            )
            hops = col("hops") + (col("next") != col("id")).cast("int")
            reachable = (
                expanded.groupBy("source", "next")
                .agg(F.min(hops))
                .toDF("source", "id", "hops")
            )
        recent = visited.all_kept(new_nodes.schema).filter(
            col("hops") >= depth - stride
        )
        new_nodes, max_hops = visited.keep_measured(
            reachable.join(recent, ["source", "id"], "left_anti"), F.max("hops")
        )
        depth += stride
    return visited.all_kept(new_nodes.schema)


def find_erasure_candidates(
    records: DataFrame, requests: DataFrame, max_ids: int = MAX_IDS_PER_EMAIL
) -> DataFrame:
    """For each erasure request with a known id, return linked ids that may be the same person, with hop counts."""
    erasures = (
        filter_by_request_type(requests, "erase").select("request_id", "id").distinct()
    )
    sources = skew_join(
        records.select("id"), erasures.select("id"), "id", "left_semi"
    ).distinct()
    distances = shortest_hops(sources, shared_identifier_groups(records, max_ids))
    return skew_join(
        distances, erasures.withColumnRenamed("id", "source"), "source"
    ).select("request_id", "id", "hops")
