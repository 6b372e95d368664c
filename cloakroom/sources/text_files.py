"""A sink for text files that need specific file names, such as landing files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cloakroom.errors import SourceError
from cloakroom.operators.skew import get_shuffle_partitions
from cloakroom.sources.filesystem import FileSystem


def write_text_files(
    lines: DataFrame, folder: str, order: Sequence[str], part_lines: int = 50_000
) -> None:
    """Write the ``line`` column to one file per ``file_name``, sorted by ``order``.

    Executors write to a hidden staging directory, and each finished file is then renamed into place,
    atomically replacing any file of the same name. Other files in the folder are left untouched.
    If the file system supports concatenation, files that exceed both ``part_lines`` and the average partition
    size are split across tasks. Every other file is written by one task, using a sort that can spill to disk.
    """
    fs = FileSystem(lines.sparkSession, folder)
    fs.make_folder(folder)
    staging_dir = f"{folder}/_unfinished"
    repartitioned = _repartition_by_file(
        lines.select("file_name", "line", *order),
        order,
        fs.can_concatenate(folder),
        part_lines,
    )
    (
        repartitioned.sortWithinPartitions("file_name", *order)
        .select("file_name", "line")
        .write.options(maxRecordsPerFile=0, partitionOverwriteMode="static")
        .partitionBy("file_name")
        .mode("overwrite")
        .text(staging_dir, compression="none", lineSep="\n")
    )

    def merge_parts(parts: list[str]) -> str:
        return (
            parts[0]
            if len(parts) == 1
            else fs.concatenate(
                sorted(parts, key=_parse_task_number), f"{parts[0]}.whole"
            )
        )

    parts_by_name = _group_by_file_name(fs.glob(staging_dir, "file_name=*/part-*"))
    fs.move_all(
        {
            merge_parts(parts): f"{folder}/{name}"
            for name, parts in parts_by_name.items()
        }
    )
    fs.remove_own(staging_dir)


def _repartition_by_file(
    lines: DataFrame, order: Sequence[str], can_split: bool, part_lines: int
) -> DataFrame:
    """Hash-partition small files by name and range-partition large ones, which are always fewer than the partitions."""
    num_partitions = get_shuffle_partitions(lines)
    large_files = []
    if can_split:
        counts_df = lines.rollup("file_name").count().filter(col("count") > part_lines)
        line_counts = dict(counts_df.orderBy(desc("count")).take(num_partitions + 1))
        total_lines = line_counts.pop(None, 0)
        large_files = [
            name
            for name, count in line_counts.items()
            if count * num_partitions > total_lines
        ]
    if not large_files:
        return lines.repartition(num_partitions, "file_name")
    is_large = col("file_name").isin(large_files)
    range_partitioned = lines.filter(is_large).repartitionByRange(
        num_partitions, "file_name", *order
    )
    return (
        lines.filter(~is_large)
        .repartition(num_partitions, "file_name")
        .union(range_partitioned)
    )


def _parse_task_number(part: str) -> int:
    return int(part.rsplit("/part-", 1)[1].split("-")[0])


def _group_by_file_name(parts: list[str]) -> dict[str, list[str]]:
    grouped = defaultdict(list)
    for part in parts:
        name = unquote(part.split("/")[-2].removeprefix("file_name="))
        if "/" in name or name in (".", ".."):
            raise SourceError(f"{name!r} is not a bare file name")
        grouped[name].append(part)
    return grouped
