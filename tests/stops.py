"""Fault injection that simulates a process crash at a chosen point in a job."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error


class Stopped(Exception):
    pass


@contextmanager
def stopping(after: int) -> Iterator[None]:
    """Let ``after`` table writes succeed, then fail the next. A failed overwrite still deletes the old files."""
    write_counter = itertools.count()

    def inject_failure(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            if next(write_counter) != after:
                return write(writer, *args, **kwargs)
            schema = writer._df.schema
            columns = (
                raise_error("stopped").cast(field.dataType).alias(field.name)
                for field in schema
            )
            with suppress(PySparkException, Py4JJavaError):
                write(writer._spark.range(1).select(*columns).write, *args, **kwargs)
            raise Stopped

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                inject_failure(getattr(DataFrameWriter, method)),
            )
        yield
