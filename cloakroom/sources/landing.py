"""Reader for landing folders of CSV files whose headers, column order and separator vary by file.

Spark's CSV reader applies one schema to every file in a scan. This module reads the files as text, so
large files are still split across tasks, and joins each line to the header of its own file.

A leading byte order mark and trailing carriage returns are ignored. Lines that are empty or contain only
spaces are skipped. The first remaining line of each file is its header, and the rest are data rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bit_xor,
    broadcast,
    coalesce,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    trim,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from cloakroom.errors import SourceError
from cloakroom.functions.delimited import (
    BYTE_ORDER_MARK,
    detect_separator,
    split_fields,
    strip_carriage_return,
)
from cloakroom.functions.text import null_unless_matches
from cloakroom.operators.skew import skew_join, with_column_evaluated_once
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from cloakroom.sources.filesystem import FileSystem, escape_glob
from cloakroom.sources.formats import reporting_errors
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.text_files import write_text_files

STANDARD_COLUMNS = ("id", *PERSONAL_COLUMNS, "city", "segment", "balance")
MAX_COLUMNS = 2_000
MAX_BROADCAST_BYTES = 256 * 2**20

_RESERVED_COLUMNS = (
    "file_name",
    "new_key",
    "run_no",
    PSEUDONYM_COLUMN,
    *(f"original_{name}" for name in PERSONAL_COLUMNS),
)
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_TYPED_COLUMNS = {
    "id": ("[0-9]{1,18}", "bigint"),
    "balance": (r"-?[0-9]{1,10}(\.[0-9]{1,2})?", "decimal(12,2)"),
}


def restore_folder(landing_lines: DataFrame, folder: str) -> None:
    """Restore the original files from an archive of ``file_name``, ``line_no`` and ``line_text`` rows."""
    write_text_files(
        landing_lines.withColumnRenamed("line_text", "line"), folder, order=["line_no"]
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``size_bytes`` and ``path`` for each top-level file in the folder, without opening it."""
    with reporting_errors(folder):
        fs = FileSystem(spark, folder)
        if not fs.exists(folder):
            raise FileNotFoundError("no such folder")
        sizes = fs.file_sizes(folder, "*")
    listing = pa.table(
        {
            "size_bytes": pa.array(sizes.values(), pa.int64()),
            "path": pa.array(sizes, pa.string()),
        }
    )
    return spark.createDataFrame(listing).select(
        substring_index("path", "/", -1).alias("file_name"), "*"
    )


def check_no_hidden_files(spark: SparkSession, folder: str) -> None:
    """Raise if the folder has non-empty hidden files, which Spark would skip. Checksum files are allowed."""
    sizes = FileSystem(spark, folder).file_sizes(folder, "[_.]*")
    if hidden := sorted(
        path.rsplit("/", 1)[1]
        for path, size in sizes.items()
        if size and not path.endswith(".crc")
    ):
        raise SourceError(
            f"Spark skips files whose names start with '_' or '.'; rename these in {folder}: {hidden}"
        )


def list_file_names(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Return the ``file_name`` of each file that a scan would read. Empty files are excluded."""
    files = reader.format("binaryFile").schema(_FILE_SCHEMA).load(escape_glob(folder))
    check_no_hidden_files(files.sparkSession, folder)
    return files.select(substring_index("path", "/", -1).alias("file_name"))


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read each ``line`` with its ``file_name``, ``file_size``, ``file_time``, ``block`` and ``position``.

    ``block`` is the offset of the line's input split, and ``position`` orders the lines within that split. Splits
    are planned once, here, so every query sees the same values regardless of its configuration or executors.
    """
    escaped_name = replace(F.col("_metadata.file_name"), lit("+"), lit("%2B"))
    scan = spark.read.text(paths, lineSep="\n").select(
        url_decode(escaped_name).alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        unix_millis("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        F.col("value").cast("binary").alias("line"),
    )
    # A DataFrame replans its input splits for each query; going through its JVM RDD pins them.
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()), spark
    )
    return pinned_df.withColumn("line", F.col("line").cast("string"))


def has_field(name: str) -> Column:
    """Return whether the header of a row's file contains ``name``, one of the `STANDARD_COLUMNS`."""
    return F.col(f"place_of_{name}") >= 0


def field(name: str) -> Column:
    """Return a data row's value for one of the `STANDARD_COLUMNS`.

    The value is null if the field is empty, is missing from the header or row, or is a malformed id or balance.
    Columns other than id and balance keep their raw text.
    """
    text = _field_at_index(f"place_of_{name}")
    if name not in _TYPED_COLUMNS:
        return text
    pattern, data_type = _TYPED_COLUMNS[name]
    return null_unless_matches(text, pattern).cast(data_type)


def text_field(name: str) -> Column:
    """Return a data row's raw text for any lowercase header name, or null if the field is missing or empty."""
    return nullif(get("fields", _header_index(name)), lit(""))


def _header_index(name: str) -> Column:
    """Return the first index of a lowercase name in the header, or -1. Evaluated once per file, not per row."""
    return (array_position("names", name) - 1).cast("int")


def _field_at_index(index_col: str) -> Column:
    return expr(f"nullif(get(fields, {index_col}), '')")


class LandingFiles:
    """The files in a landing folder, or a batch of them, exposed as lines, cells or records.

    ``lines`` is the output of `scan_lines`. ``headers`` has one row per file, with its ``separator``, original
    ``header``, lowercase column ``names``, ``data_rows`` count, and ``unread_bytes`` (the file size minus the
    total size of its lines).

    ``separator`` defaults to ';' for files whose header contains one, and ',' otherwise. Files with more than
    ``max_columns`` distinct column names between them usually lack headers; they can be read, but not as `records`.
    """

    def __init__(
        self,
        lines: DataFrame,
        scratch: ScratchDir,
        separator: str | None = None,
        max_columns: int = MAX_COLUMNS,
        broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        if separator is not None and (
            len(separator) != 1 or separator.isalnum() or separator in '"\r\n'
        ):
            raise ValueError(f"{separator!r} cannot separate fields")
        self.lines = lines.withColumn("text", strip_carriage_return(F.col("line")))
        row_bytes = (
            96
            + octet_length("file_name")
            + 2 * octet_length(concat_ws(" " * 16, "header"))
        )
        headers, size_bytes = scratch.keep_measured(
            self._find_headers(separator), F.sum(row_bytes)
        )
        self.headers = headers.withColumns(
            {f"place_of_{name}": _header_index(name) for name in STANDARD_COLUMNS}
        )
        self.is_empty = size_bytes is None
        self._max_columns = max_columns
        self._fits_broadcast = (size_bytes or 0) <= broadcast_bytes

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        file_names: Sequence[str] | None = None,
        scratch: ScratchDir | None = None,
        *,
        separator: str | None = None,
        max_columns: int = MAX_COLUMNS,
    ) -> LandingFiles:
        """Read the headers of all files in a folder, or only those in ``file_names``.

        Raises if the folder is missing, is empty, or contains hidden files that Spark would skip.
        """
        paths = (
            [folder]
            if file_names is None
            else [f"{folder}/{name}" for name in file_names]
        )
        with reporting_errors(folder):
            check_no_hidden_files(spark, folder)
            lines = scan_lines(spark, list(map(escape_glob, paths)))
            landing = cls(
                lines, scratch or ScratchDir(spark, "headers"), separator, max_columns
            )
            if landing.is_empty:
                raise FileNotFoundError("the folder holds no file with any content")
        return landing

    def require(self, name: str) -> None:
        """Raise if any file's header is missing the lowercase column name, e.g. because the separator is wrong."""
        invalid_headers = self.headers.filter(
            (F.size("names") > 0) & ~array_contains("names", name)
        )
        if files := [
            row.file_name for row in invalid_headers.orderBy("file_name").take(5)
        ]:
            raise SourceError(
                f"there is no column {name!r} in the header of files such as {files}"
            )

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """All lines joined to their file's header. ``fields`` is null for header lines and blank lines."""
        return self._parse(self.headers)

    @cached_property
    def rows(self) -> DataFrame:
        """The data rows of `parsed_lines`. Use `field` to extract their values."""
        return self.parsed_lines.filter(F.col("fields").isNotNull())

    @cached_property
    def further_names(self) -> list[str]:
        """The lowercase names of the extra columns: those in any header but not in `STANDARD_COLUMNS`."""
        distinct_names = (
            self.headers.select(explode("names")).distinct().take(self._max_columns + 1)
        )
        if len(distinct_names) > self._max_columns:
            raise SourceError(
                f"the files name over {self._max_columns} columns; add headers or raise max_columns"
            )
        return sorted({name for (name,) in distinct_names} - set(STANDARD_COLUMNS))

    def standard_records(self, **columns: Column) -> DataFrame:
        """Return `records` without the extra columns. The ``max_columns`` limit does not apply."""
        standard_cols = {name: field(name) for name in STANDARD_COLUMNS}
        return self.rows.select(
            "file_name",
            *(value.alias(name) for name, value in (standard_cols | columns).items()),
        )

    def records(self, **columns: Column) -> DataFrame:
        """Return one record per data row: ``file_name``, the standard columns, then extra columns sorted by name.

        ``columns`` are expressions over `rows`. Each replaces the column of the same name or is appended.
        """
        index_cols = {f"further_{i}": name for i, name in enumerate(self.further_names)}
        lines = self._parse(
            self.headers.withColumns(
                {col: _header_index(name) for col, name in index_cols.items()}
            )
        )
        standard_cols = {name: field(name) for name in STANDARD_COLUMNS}
        extra_cols = {
            self.column_name(name): _field_at_index(col)
            for col, name in index_cols.items()
        }
        projection = (
            value.alias(name)
            for name, value in (standard_cols | extra_cols | columns).items()
        )
        return lines.filter(F.col("fields").isNotNull()).select(
            "file_name", *projection
        )

    def column_name(self, name: str) -> str:
        """Return an extra column's name in `records`. Empty, reserved and internal names get a ``source_`` prefix."""
        if not name or name in _RESERVED_COLUMNS or name.startswith("_"):
            while name in self.further_names:
                name = f"source_{name}"
        return name

    def version(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or modified."""
        return self.headers.agg(lower(F.hex(bit_xor("file_version")))).first()[0]

    def header_fields(self) -> DataFrame:
        """Return ``file_name``, 1-based ``column_no`` and the original ``column_name`` for each header field."""
        exploded = self.headers.select("file_name", posexplode("header"))
        return exploded.select(
            "file_name",
            (F.col("pos") + 1).alias("column_no"),
            F.col("col").alias("column_name"),
        )

    def cells(self, condition: Column | bool = True) -> DataFrame:
        """Explode the `rows` matching ``condition`` into one row per non-empty field that has a header column.

        Returns ``file_name``, ``column_no``, lowercase ``name``, ``value`` and ``is_first`` (first column of that name).
        """
        rows = self.rows.filter(lit(condition))
        exploded = rows.select(
            "file_name", "names", posexplode(F.slice("fields", 1, F.size("names")))
        )
        column_no = F.col("pos") + 1
        name = get("names", "pos")
        return exploded.filter(F.col("col") != "").select(
            "file_name",
            column_no.alias("column_no"),
            name.alias("name"),
            F.col("col").alias("value"),
            (array_position("names", name) == column_no).alias("is_first"),
        )

    def _parse(self, headers: DataFrame) -> DataFrame:
        if self._fits_broadcast:
            joined = self.lines.join(broadcast(headers), "file_name")
        else:
            joined = skew_join(self.lines, headers, "file_name")
        is_data = expr("trim(text) != '' AND position != header_position")
        return with_column_evaluated_once(
            joined,
            "fields",
            when(is_data, split_fields(F.col("text"), F.col("separator"))),
        )

    def _find_headers(self, separator_override: str | None) -> DataFrame:
        non_blank_line = when(trim("text") != "", struct("block", "position", "text"))
        # The set has one value. collect_set makes Spark use hash aggregation; min alone would sort all lines.
        file_time = collect_set("file_time")[0]
        file_stats = self.lines.groupBy("file_name").agg(
            F.min(non_blank_line).alias("first"),
            greatest(count_if(trim("text") != "") - 1, lit(0)).alias("data_rows"),
            xxhash64("file_name", F.max("file_size"), file_time).alias("file_version"),
            F.min(when(F.col("block") == 0, F.col("position"))).alias("first_position"),
            (F.max("file_size") - F.sum(octet_length("line") + 1)).alias(
                "unread_bytes"
            ),
        )
        text = regexp_replace("first.text", rf"\A{BYTE_ORDER_MARK}", "")
        separator = (
            lit(separator_override) if separator_override else detect_separator(text)
        )
        header = coalesce(split_fields(text, separator), array().cast("array<string>"))
        return file_stats.select(
            *file_stats.drop("first").columns,
            F.col("first.position").alias("header_position"),
            separator.alias("separator"),
            header.alias("header"),
        ).withColumn("names", transform("header", lambda name: lower(name)))
