"""Shared utilities for Python tasks: shipping the library to executors, size-bounded batch slicing, and caching."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cloakroom.sources.filesystem import FileSystem
from cloakroom.sources.scratch import ScratchDir

SLICE_BYTES = 2**20

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_to: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this library and distribute it to the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{ScratchDir(spark, 'code').folder}/{_PACKAGE.name}-tasks.zip"
        fs = FileSystem(spark, path)
        fs.write_bytes(path, buffer.getvalue())
        sc.addPyFile(fs.absolute(path))
        _shipped_to.add(sc.applicationId)


def broadcast_model[T](spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast an object of bounded size. Workers reuse it, along with its caches, across tasks."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to `bounded_slices` of a column after replacing invalid UTF-8. This does not shuffle."""

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, bounded_slices(batch))
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not inline it into filters and later steps and evaluate it twice.
    return map_slices.asNondeterministic()(make_valid_utf8(text))


def bounded_slices(texts: pa.Array, row_bytes: int = 0) -> Iterator[pa.Array]:
    """Split on row boundaries into slices of about `SLICE_BYTES`, counting ``row_bytes`` of overhead per row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def to_objects(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to Python objects, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_objects(texts.cast(pa.large_binary()))),
        np.uint64,
        len(texts),
    )


class FingerprintTable:
    """A fixed-size hash table mapping `fingerprints` to numbers. A slot collision evicts the existing entry."""

    def __init__(self, num_slots: int, dtype: type):
        self._keys = np.zeros(num_slots, np.uint64)
        self._values = np.zeros(num_slots, dtype)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert a batch of entries. If several map to the same slot, only the first is stored."""
        slots, first_indices = np.unique(keys % len(self._keys), return_index=True)
        self._keys[slots], self._values[slots] = (
            keys[first_indices],
            values[first_indices],
        )

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return the values and the indices of cache misses."""
        slots = keys % len(self._keys)
        return self._values[slots], np.flatnonzero(self._keys[slots] != keys)

    def get_or_compute(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Look up ``keys``, calling ``compute`` with the indices of any misses and caching its results."""
        values, misses = self.get(keys)
        if len(misses):
            values[misses] = compute(misses)
            self.put(keys[misses], values[misses])
        return values
