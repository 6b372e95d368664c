"""Find customers with the same birth date and names within an edit distance of two.

To avoid an all-pairs comparison within each birth date, two lossless filters generate candidate pairs:

* Split each name into three segments. After two edits, at least one segment appears unchanged at nearly
  the same position in the other name (Li et al., "Pass-Join", 2011). This is cheap, but common given
  names produce hot buckets.
* Names in hot buckets are matched on variants with up to two characters deleted (symmetric delete).
  This generates more rows per name, but only pairs names that are similar.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from cloakroom.functions.text import normalize_text, delete_char_at
from cloakroom.operators.skew import (
    get_latest_records,
    prevent_broadcast,
    get_shuffle_partitions,
    skew_join,
    tiled_join,
)
from cloakroom.sources.scratch import ScratchDir

PLACEHOLDER_BIRTH_DATE = datetime.date(1900, 1, 1)
MAX_EDITS = 2

_SEGMENTS = MAX_EDITS + 1

# (how much shorter the other name is, its segment index, shift in this name). Some segment i is unchanged,
# with at most i edits before it and the rest after it, which bounds its shift.
_PROBES = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDITS + 1)
    for segment in range(_SEGMENTS)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDITS - segment
]


def _segment_signatures(
    names: DataFrame, probes: list[tuple[int, int, int]]
) -> DataFrame:
    """Return one row per name and probe, with the segment hash as ``signature``."""
    exploded = names.withColumn(
        "probe", explode(lit([list(probe) for probe in probes]))
    )
    length_diff, segment, shift = (col("probe")[index] for index in range(3))
    length = F.length("name") - length_diff
    start, end = (
        floor(length * boundary / _SEGMENTS).cast("int")
        for boundary in (segment, segment + 1)
    )
    text = substring("name", start + shift + 1, end - start)
    return exploded.select(
        *names.columns, xxhash64(length, segment, text).alias("signature")
    )


def _deletion_signatures(names: DataFrame) -> DataFrame:
    """Return one row per distinct variant of each name with up to two characters deleted, hashed as ``signature``."""
    positions = names.withColumn("later", explode(sequence(lit(0), F.length("name"))))
    shortened = positions.withColumn(
        "shorter", delete_char_at(col("name"), col("later"))
    )
    variants = shortened.withColumn(
        "earlier", explode(sequence(lit(0), greatest(col("later") - 1, lit(0))))
    )
    signature = xxhash64(delete_char_at(col("shorter"), col("earlier")))
    return variants.select(*names.columns, signature.alias("signature")).distinct()


def _find_similar_pairs(
    left: DataFrame, right: DataFrame, condition: Column
) -> DataFrame:
    """Join on birth date and signature, keeping pairs that meet ``condition`` and are 1 to `MAX_EDITS` edits apart."""
    candidates = skew_join(
        left,
        prevent_broadcast(right.withColumnRenamed("name", "other")),
        ["birth_date", "signature"],
    )
    pairs = candidates.filter(condition).select(
        "birth_date",
        least("name", "other").alias("name"),
        greatest("name", "other").alias("other"),
        levenshtein("name", "other", MAX_EDITS).alias("edits"),
    )
    return pairs.filter(col("edits") > 0)


def find_similar_names(
    names: DataFrame, scratch: ScratchDir, skew_threshold: int
) -> DataFrame:
    """Given distinct ``(birth_date, name)`` rows, return pairs ``name`` < ``other`` within two edits per birth date."""
    bucket_keys = ["birth_date", "signature"]
    segments = _segment_signatures(
        names, [(0, segment, 0) for segment in range(_SEGMENTS)]
    )
    probes = _segment_signatures(names, _PROBES)
    hot_buckets = (
        segments.groupBy(*bucket_keys)
        .count()
        .filter(col("count") > skew_threshold)
        .select(*bucket_keys)
    )
    hot_buckets, hot_bucket_count = scratch.keep_measured(hot_buckets, count("*"))
    # Probe each pair in one direction only: from the longer name to the shorter, breaking ties by name.
    is_ordered = struct(F.length("name"), "name") > struct(
        F.length("other"), col("other").alias("name")
    )
    if not hot_bucket_count:
        return _find_similar_pairs(probes, segments, is_ordered).distinct()

    # A name's probes include its own segments, so this finds both sides of every pair in a hot bucket.
    hot_names = skew_join(probes, hot_buckets, bucket_keys, "left_semi").drop(
        "signature"
    )
    # Set the partition count explicitly, since Spark would size partitions before names explode into variants.
    variants = _deletion_signatures(
        hot_names.repartition(
            get_shuffle_partitions(names), "birth_date", "name"
        ).distinct()
    )
    unskewed = skew_join(segments, hot_buckets, bucket_keys, "left_anti")
    return (
        _find_similar_pairs(probes, unskewed, is_ordered)
        .union(_find_similar_pairs(variants, variants, is_ordered))
        .distinct()
    )


def find_near_duplicate_customers(
    records: DataFrame, skew_threshold: int = 256
) -> DataFrame:
    """Return pairs ``left_id`` < ``right_id`` whose latest records share a birth date and have names within two edits.

    A segment bucket is hot if it has more than ``skew_threshold`` names. The threshold affects performance
    only, not the result.
    """
    scratch = ScratchDir(records.sparkSession, "near-duplicates")
    latest = get_latest_records(records, "birth_date", "name_").select(
        "id", "birth_date", normalize_text(col("name_")).alias("name")
    )
    customers = scratch.keep(
        latest.filter(
            (col("birth_date") != PLACEHOLDER_BIRTH_DATE) & (col("name") != "")
        )
    )

    name_counts = customers.groupBy("birth_date", "name").count()
    exact_matches = name_counts.filter(col("count") > 1).select(
        "birth_date", "name", "name", lit(0)
    )
    matches = find_similar_names(
        name_counts.drop("count"), scratch, skew_threshold
    ).union(exact_matches)

    left = skew_join(customers, matches, ["birth_date", "name"])
    right = customers.toDF("other_id", "birth_date", "other")
    pairs = tiled_join(
        scratch.keep(left), right, ["birth_date", "other"], spread_by=["id"]
    )
    return pairs.filter((col("edits") > 0) | (col("id") < col("other_id"))).select(
        least("id", "other_id").alias("left_id"),
        greatest("id", "other_id").alias("right_id"),
        "edits",
    )
