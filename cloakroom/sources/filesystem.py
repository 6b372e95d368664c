"""File operations that the DataFrame API lacks, for any file system that Spark can write to."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_PARALLEL_RENAMES = 8


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system client for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._client = self._path(location).getFileSystem(self._conf)
        # LocalFileSystem writes checksum files and does not support concat; the underlying raw file system supports it.
        self._is_local = self._client.getUri().getScheme() == "file"
        self._plain_client = (
            self._client.getRawFileSystem() if self._is_local else self._client
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which the catalog and the readers resolve the same way."""
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._client.getContentSummary(self._path(path)).getLength()

    def glob(self, directory: str, pattern: str) -> list[str]:
        """List the paths under ``directory`` that match ``pattern``."""
        return [
            status.getPath().toString() for status in self._statuses(directory, pattern)
        ]

    def has_match(self, directory: str, pattern: str) -> bool:
        return len(self._statuses(directory, pattern)) > 0

    def file_sizes(self, directory: str, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file under ``directory`` that matches ``pattern``, keyed by path."""
        statuses = self._statuses(directory, pattern)
        return {
            status.getPath().toString(): status.getLen()
            for status in statuses
            if status.isFile()
        }

    def make_folder(self, path: str) -> None:
        self._client.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._plain_client.create(self._path(path)).close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a file. Intended for small files."""
        stream = self._plain_client.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, path: str, payload: Mapping) -> None:
        """Create or atomically replace a small JSON file."""
        self.write_bytes(f"{path}.unfinished", json.dumps(payload).encode())
        self.move(f"{path}.unfinished", path)

    def read_json(self, path: str) -> dict:
        """Read a file written by `write_json`, or return an empty dict if it does not exist."""
        if not self.exists(path):
            return {}
        stream = self._plain_client.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file. If the target exists, readers see either its old or its new content."""
        source_path = self._path(source)
        target_path = self._path(target)
        client = self._plain_client
        if self._is_local and client.exists(self._client.getChecksumFile(target_path)):
            # Replace the checksum file too, or the new content would fail verification against the stale checksum.
            client = self._hadoop.LocalFileSystem(client)
        if not client.rename(source_path, target_path):
            rename_enum = getattr(self._hadoop, "Options$Rename")
            context = self._hadoop.FileContext.getFileContext(
                self._client.getUri(), self._conf
            )
            context.rename(
                source_path,
                target_path,
                self._array(rename_enum, [rename_enum.OVERWRITE]),
            )

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Move files to their targets concurrently, since each rename blocks on storage I/O."""
        with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def copy(self, source: str, target: str) -> str:
        """Copy a small file and return the target path."""
        client = self._plain_client
        self._hadoop.FileUtil.copy(
            client, self._path(source), client, self._path(target), False, self._conf
        )
        return target

    def can_concatenate(self, directory: str) -> bool:
        """Check whether part files in ``directory`` can be concatenated. HDFS encryption zones do not allow it."""
        path = self._path(directory)
        supported = self._plain_client.hasPathCapability(
            path, "fs.capability.paths.concat"
        )
        return supported and not self._client.getFileStatus(path).isEncrypted()

    def concatenate(self, parts: Sequence[str], target: str) -> str:
        """Concatenate files into a new file in the same directory and return its path. On HDFS no data is copied."""
        self.touch(target)
        self._plain_client.concat(
            self._path(target),
            self._array(self._path, [self._path(part) for part in parts]),
        )
        return target

    def remove_own(self, directory: str) -> None:
        """Recursively delete a temporary directory. Only use this on one the caller has just created."""
        self._client.cancelDeleteOnExit(self._path(directory))
        self._client.delete(self._path(directory), True)

    def remove_own_at_exit(self, directory: str) -> None:
        """Like `remove_own`, but defer the deletion until the application exits."""
        self._client.deleteOnExit(self._path(directory))

    def _statuses(self, directory: str, pattern: str) -> Sequence:
        return (
            self._client.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )

    def _array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
