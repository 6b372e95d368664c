"""Named tables in a warehouse directory that can be safely overwritten by queries that read them."""

from __future__ import annotations

import itertools
import json
import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from cloakroom.errors import SchemaMismatchError, SourceError
from cloakroom.functions.digests import short_digest
from cloakroom.operators.skew import get_shuffle_partitions
from cloakroom.schema import column, find_column
from cloakroom.sources.filesystem import FileSystem, escape_glob

Transform = Callable[[DataFrame], DataFrame]

FORMATS = ("parquet", "orc")
CHUNK_BYTES = 32 * 2**20

_FILE_COLUMN = "_file"
_CHUNK_COLUMN = "_piece"
_COLUMN_TAGS_FILE = "_column_marks.json"
_MIN_PARTS_TO_COMPACT = 8


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must be lower-case letters, digits and '_', starting with a letter"
        )
    return name


def _assign_chunks(scan: DataFrame, chunk_counts: dict[str, int]) -> DataFrame:
    """Add each row's file index in ``chunk_counts``, and assign rows round-robin to their file's chunks."""
    layout = {
        "_file_path": pa.array(chunk_counts, pa.string()),
        _FILE_COLUMN: pa.array(range(len(chunk_counts)), pa.int32()),
        "_pieces": pa.array(chunk_counts.values(), pa.int32()),
        "_last_piece": pa.array(
            itertools.accumulate(chunk_counts.values()), pa.int32()
        ),
    }
    # Generate row IDs in the scan stage so that a retried task assigns rows to the same chunks.
    rows = scan.withColumns(
        {
            "_file_path": col("_metadata.file_path"),
            _CHUNK_COLUMN: monotonically_increasing_id(),
        }
    )
    rows = rows.join(
        broadcast(scan.sparkSession.createDataFrame(pa.table(layout))),
        "_file_path",
        "left",
    )
    chunk_id = col("_last_piece") - col(_CHUNK_COLUMN) % col("_pieces")
    return rows.withColumn(_CHUNK_COLUMN, chunk_id.cast("int")).drop(
        "_file_path", "_pieces", "_last_piece"
    )


class Warehouse:
    """A catalog database with one directory per table under ``location``.

    The files are the source of truth, so a new session finds existing tables even without a metastore.
    By default, the database name is derived from the location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        format: str = "parquet",
    ):
        if format not in FORMATS:
            raise ValueError(
                f"tables can be stored as {' or '.join(FORMATS)}, not as {format}"
            )
        self.spark = spark
        self.format = format
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)
        self.database = _validate_name(
            database or f"cloakroom_{short_digest(self.location)}"
        )
        # DROP DATABASE deletes the database directory. Store tables outside it so that encryption keys survive.
        sql_args = {"folder": f"{self.location}/_database"}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :folder", sql_args
        )

    def table(self, name: str) -> Table:
        """Return the named table, which need not exist yet. Raises if the name is registered at another location."""
        table = Table(self, _validate_name(name))
        if self.spark.catalog.tableExists(table.sql_name):
            table_info = json.loads(
                self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {table.sql_name} AS JSON"
                ).first()[0]
            )
            if table_info.get("location") != table.path:
                raise SourceError(
                    f"{table.sql_name} exists already, and not at {table.path}"
                )
        return table


class Table:
    """A stored table, available in SQL as ``sql_name``. Concurrent writers are not supported.

    Spark cannot overwrite files that it is reading, and an interrupted overwrite loses rows.
    `replace` and `rewrite` therefore write to a staging directory first and publish the files only
    once all are written. If publishing is interrupted, `read` still returns the new rows,
    and `recover` or the next write completes it.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.spark = warehouse.spark
        self.name = name
        self.sql_name = f"{warehouse.database}.{name}"
        self.path = f"{warehouse.location}/{name}"
        self._format = warehouse.format
        self._files = warehouse.files
        self._staged = f"{warehouse.location}/_staged/{name}"
        self._staged_marker = f"{self._staged}/_READY"
        self._emptied_marker = f"{self._staged}/_TABLE_EMPTIED"
        self._planned_moves = f"{self._staged}/_MOVES"

    def exists(self) -> bool:
        return self._files.exists(self._staged_marker) or self._has_files()

    def read(self) -> DataFrame:
        """Return the table's current rows. Call again after a write."""
        if moves := self._open_moves():
            return self._with_marks(self._as_if_moved(moves), self.path)
        if not self._files.exists(self._staged_marker):
            return self._with_marks(self._published(), self.path)
        if self._files.exists(self._emptied_marker):
            paths = (
                self._data_files(self.path) | self._data_files(self._staged)
            ).values()
            return self._with_marks(self._load(paths), self._staged)
        return self._with_marks(self._load([self._staged]), self._staged)

    def version(self) -> str:
        """Return a table-specific fingerprint that changes when rows are appended or replaced."""
        return short_digest(
            "\n".join([self.path, *sorted(self.recover().read().inputFiles())])
        )

    def save(self, rows: DataFrame, replace_schema: bool = False) -> Table:
        """Create or overwrite the table. Raises on a schema mismatch unless ``replace_schema`` is set."""
        if not self.recover().exists():
            if self._format == "orc":
                return self.replace(rows)
            self._overwrite(rows)
            return self
        current_schema, new_schema = (
            df.schema.simpleString().lower() for df in (self.read(), rows)
        )
        if current_schema != new_schema and not replace_schema:
            raise SchemaMismatchError(
                f"{self.sql_name} is {current_schema}, not {new_schema}"
            )
        return self.replace(rows)

    def replace(self, rows: DataFrame, **write_options: str | int) -> Table:
        """Atomically replace the table's data and schema. ``rows`` may read from this table."""
        self.recover()
        rows.write.save(self._staged, self._format, mode="overwrite", **write_options)
        self._note_marks(rows, self._staged)
        self._files.touch(self._staged_marker)
        self._publish(rows.schema)
        self._files.remove_own(self._staged)
        return self

    def rewrite(self, transform: Transform) -> Table:
        """Apply ``transform`` to the table and overwrite it with the result. No previous version is retained."""
        return self.replace(transform(self.recover().read()))

    def append(self, rows: DataFrame, part: str | None = None) -> Table:
        """Append rows, adding any new columns to the table schema.

        Appending to a named ``part`` overwrites the rows previously written to that part,
        so replaying a batch is idempotent.
        """
        is_new_table = not self.recover().exists()
        # Always use a separate directory: in a shared one, Spark would commit files left by a killed write.
        folder = f"{self.path}/{_validate_name(part or f'added_{uuid.uuid4().hex}')}"
        self._note_marks(rows, self.path)
        rows.write.save(folder, self._format, mode="overwrite")
        self._add_columns(
            self._published(rows.schema if is_new_table else None), rows.schema
        )
        return self

    def append_missing(self, rows: DataFrame, key_columns: Sequence[str]) -> Table:
        """Append rows with no existing match on ``key_columns``, so a rerun neither duplicates nor drops rows."""
        if self.recover().exists():
            rows = rows.join(self.read(), list(key_columns), "left_anti")
        return self.append(rows)

    def amend(
        self,
        row_filter: Transform,
        transform: Transform,
        piece_bytes: int = CHUNK_BYTES,
    ) -> Table:
        """Like `rewrite`, but only for files that contain a row selected by ``row_filter``.

        ``transform`` may update or delete rows and add columns, and must pass unknown columns through.
        Files over ``piece_bytes`` are split across tasks: one chunk keeps the file name, and the rest become siblings.
        An interrupted job may already have applied its change, so ``transform`` must be idempotent.
        """
        current_df = self.recover()._published()
        matched_df = row_filter(
            current_df.withColumn(
                _FILE_COLUMN, struct("_metadata.file_size", "_metadata.file_path")
            )
        )
        # Only file sizes and paths are collected; the driver already holds the full file listing.
        files = sorted(
            matched_df.select(f"{_FILE_COLUMN}.*").distinct().collect(), reverse=True
        )
        chunk_counts = {path: math.ceil(size / piece_bytes) for size, path in files}
        paths = list(map(unquote, chunk_counts))
        updated_df = transform(
            _assign_chunks(self._load(paths, current_df.schema), chunk_counts)
        )
        self._add_columns(
            current_df, updated_df.drop(_FILE_COLUMN, _CHUNK_COLUMN).schema
        )
        if paths:
            # Assign chunks to tasks round-robin, largest files first. Hash partitioning would cause skew.
            num_tasks = min(
                sum(chunk_counts.values()),
                get_shuffle_partitions(updated_df)
                + sum(size for size, _ in files) // piece_bytes,
            )
            self._replace_files(
                updated_df.repartitionById(num_tasks, _CHUNK_COLUMN).drop(
                    _CHUNK_COLUMN
                ),
                paths,
            )
        return self

    def upsert(
        self, changes: DataFrame, part: str, merge: Transform, max_parts: int = 1_000
    ) -> Table:
        """Upsert a batch at a cost proportional to its size. ``merge(table.read())`` gives the current state.

        ``merge`` must reduce its input to one row per key. Each batch is written idempotently to its own ``part``.
        Earlier parts are compacted once they have doubled the table's size or their count reaches ``max_parts``.
        """
        folder = f"{self.recover().path}/{_validate_name(part)}"
        if not self._files.exists(folder):
            parts = [
                marker.rsplit("/", 1)[0]
                for marker in self._files.glob(self.path, "*/_UPSERTED")
            ]
            if len(parts) >= max_parts or self._doubled_by(parts):
                self.rewrite(merge)
        if not self._files.exists(f"{folder}/_UPSERTED"):
            self.append(merge(changes), part)
            self._files.touch(f"{folder}/_UPSERTED")
        return self

    def sort_by(self, key: str, file_rows: int) -> Table:
        """Sort the table into files by key range, unless already sorted, so that key filters skip most files."""
        if not self.recover().has_tag(f"sorted_by_{key}"):
            self.replace(self.read().orderBy(key), maxRecordsPerFile=file_rows).tag(
                f"sorted_by_{key}"
            )
        return self

    def recover(self) -> Table:
        """Finish publishing a write staged by an interrupted job. Call this before reading data to be replaced."""
        if self._files.exists(self._staged_marker):
            self._publish()
        elif self._files.exists(self._planned_moves):
            self._finish_moves()
        return self

    def tag(self, label: str) -> None:
        """Tag the table's current data with ``label``. Replacing the data clears all tags."""
        self._files.touch(f"{self.path}/_tag_{_validate_name(label)}")

    def has_tag(self, label: str) -> bool:
        return not self._files.exists(self._staged_marker) and self._files.exists(
            f"{self.path}/_tag_{_validate_name(label)}"
        )

    def _doubled_by(self, parts: Sequence[str]) -> bool:
        should_check_size = parts and len(parts) % _MIN_PARTS_TO_COMPACT == 0
        return bool(should_check_size) and 2 * sum(
            map(self._files.size, parts)
        ) > self._files.size(self.path)

    def _note_marks(self, rows: DataFrame, folder: str) -> None:
        """Write column metadata, such as encryption tags, to a sidecar file for ORC, which cannot store it."""
        if self._format == "orc":
            metadata = {
                field.name: field.metadata for field in rows.schema if field.metadata
            }
            self._files.write_json(
                f"{folder}/{_COLUMN_TAGS_FILE}",
                self._files.read_json(f"{folder}/{_COLUMN_TAGS_FILE}") | metadata,
            )

    def _with_marks(self, rows: DataFrame, folder: str) -> DataFrame:
        metadata = (
            self._files.read_json(f"{folder}/{_COLUMN_TAGS_FILE}")
            if self._format == "orc"
            else {}
        )
        if not metadata:
            return rows
        return rows.select(
            [
                column(name).alias(name, metadata=metadata.get(name))
                for name in rows.columns
            ]
        )

    def _has_files(self) -> bool:
        """Return whether the table has any data files. An interrupted write may leave directories without any."""
        return any(
            self._files.has_match(self.path, f"{prefix}[!_.]*.*")
            for prefix in ("", "*/")
        )

    def _data_files(self, folder: str) -> dict[str, str]:
        return {
            path.rsplit("/", 1)[1]: path for path in self._files.glob(folder, "part-*")
        }

    def _load(
        self, paths: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        return self.spark.read.load(list(map(escape_glob, paths)), self._format, schema)

    def _published(self, schema: StructType | None = None) -> DataFrame:
        """Refresh and return the catalog table, registering it from its files if needed."""
        catalog = self.spark.catalog
        if not catalog.tableExists(self.sql_name):
            if not self._has_files():
                raise SourceError(f"there is no table at {self.path}")
            options = {"mergeSchema": "true", "recursiveFileLookup": "true"}
            catalog.createTable(
                self.sql_name,
                self.path,
                self._format,
                schema and schema.toNullable(),
                **options,
            )
        catalog.refreshTable(self.sql_name)
        return self.spark.table(self.sql_name)

    def _add_columns(self, current_df: DataFrame, schema: StructType) -> None:
        new_fields = StructType(
            [field for field in schema if not find_column(current_df, field.name)]
        )
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
            )

    def _replace_files(self, rows: DataFrame, paths: Sequence[str]) -> None:
        """Replace files via staging and a move manifest, so an interruption neither loses nor duplicates rows."""
        options = {"maxRecordsPerFile": 0, "partitionOverwriteMode": "static"}
        rows.write.save(
            self._staged, self._format, "overwrite", _FILE_COLUMN, **options
        )
        names = [
            self._files.absolute(path).removeprefix(f"{self.path}/") for path in paths
        ]
        manifest = {}
        for part in self._staged_parts():
            partition_dir, part_name = part.split("/")
            file_index = int(partition_dir.removeprefix(f"{_FILE_COLUMN}="))
            name = names[file_index]
            if name in manifest:
                name = posixpath.join(
                    posixpath.dirname(name),
                    part_name.replace("part-", f"part-{file_index}-", 1),
                )
            manifest[name] = part
        if emptied_names := set(names) - set(manifest):
            rows.drop(_FILE_COLUMN).limit(0).write.save(
                f"{self._staged}/empty", self._format
            )
            (empty_part,) = self._staged_parts("empty")
            for file_index, name in enumerate(emptied_names):
                manifest[name] = f"{empty_part}.{file_index}"
                self._files.copy(
                    f"{self._staged}/{empty_part}", f"{self._staged}/{manifest[name]}"
                )
        self._files.write_json(self._planned_moves, manifest)
        self._finish_moves()
        self._files.remove_own(self._staged)

    def _staged_parts(self, dir_pattern: str = "*") -> list[str]:
        return [
            "/".join(path.split("/")[-2:])
            for path in self._files.glob(self._staged, f"{dir_pattern}/part-*")
        ]

    def _open_moves(self) -> dict[str, str]:
        """Return the moves still pending from `amend`, as a mapping of staged path to target path."""
        manifest = self._files.read_json(self._planned_moves)
        pending = set(self._staged_parts()) if manifest else set()
        return {
            f"{self._staged}/{part}": f"{self.path}/{name}"
            for name, part in manifest.items()
            if part in pending
        }

    def _finish_moves(self) -> None:
        self._files.move_all(self._open_moves())
        self._published()
        self._files.move(self._planned_moves, f"{self._staged}/_MOVED")

    def _as_if_moved(self, moves: dict[str, str]) -> DataFrame:
        self._add_columns(self._published(), self._load(moves).schema)
        current_df = self._published()
        retained_paths = {
            self._files.absolute(unquote(path)) for path in current_df.inputFiles()
        } - set(moves.values())
        return self._load([*retained_paths, *moves], current_df.schema)

    def _overwrite(self, rows: DataFrame) -> None:
        rows.write.saveAsTable(
            self.sql_name,
            self._format,
            "overwrite",
            path=self.path,
            recursiveFileLookup=True,
        )
        self._note_marks(rows, self.path)

    def _publish(self, schema: StructType | None = None) -> None:
        """Truncate the table and move the staged files into it."""
        if not self._files.exists(self._emptied_marker):
            self._overwrite(
                self._with_marks(
                    self._load([self._staged], schema), self._staged
                ).limit(0)
            )
            self._files.touch(self._emptied_marker)
        self._files.move_all(
            {
                path: f"{self.path}/{name}"
                for name, path in self._data_files(self._staged).items()
            }
        )
        self._published()
        self._files.move(self._staged_marker, f"{self._staged}/_PUBLISHED")
