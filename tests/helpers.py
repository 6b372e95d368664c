"""Pure-Python reference implementations of the library's logic, and helpers for comparing results."""

from __future__ import annotations

import csv
import hashlib
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cloakroom.schema import TABLE_SCHEMAS
from tests.plain_fernet import is_usable, unseal

csv.field_size_limit(2**30)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str | None) -> str | None:
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def lower_ascii(text: str) -> str:
    return text.translate(_ASCII_LOWERCASE_TABLE)


def normalize(text: str | None) -> str | None:
    return None if text is None else lower_ascii(text.strip(" "))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by(key: str, rows: Iterable[dict] | DataFrame) -> dict:
    """Index rows by the ``key`` column, asserting that its values are unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def select_fields(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def assert_same_rows(
    actual: Iterable[dict] | DataFrame, expected: Iterable[dict] | DataFrame
) -> None:
    """Assert that the rows are equal as multisets, with floats rounded to nine decimal places."""

    def to_multiset(rows: Iterable[dict] | DataFrame) -> Counter:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return Counter(
            tuple(
                (name, round(value, 9) if isinstance(value, float) else value)
                for name, value in sorted(row.items())
            )
            for row in rows
        )

    got = to_multiset(actual)
    want = to_multiset(expected)
    assert (
        got == want
    ), f"surplus: {list(got - want)[:3]}\nmissing: {list(want - got)[:3]}"


def latest_by_id(
    rows: Iterable[dict], time_col: str = "updated_at", tiebreaker: str = "record_id"
) -> dict[int, dict]:
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[time_col] is not None,
            row[time_col] or 0,
            row[tiebreaker],
        ),
    )
    return {row["id"]: row for row in sorted_rows if row["id"] is not None}


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(folder)


def read_stored_values(folder: Path) -> set:
    """Return the distinct values in all Parquet files under ``folder``, including hidden files."""
    tables = (pq.ParquetFile(path).read() for path in folder.rglob("*.parquet"))
    return {
        value
        for table in tables
        for column in table.columns
        for value in column.to_pylist()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


class ReferenceDataset:
    """A directory of Parquet tables that can be read as Python rows or queried with DuckDB."""

    def __init__(self, folder: Path):
        self.dir = str(folder)

    @cache
    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.dir}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> tuple[list[str], list[dict]]:
        """Run a SQL statement in DuckDB and return its column names and rows."""
        with duckdb.connect() as conn:
            for name in TABLE_SCHEMAS:
                conn.read_parquet(f"{self.dir}/{name}.parquet").create_view(name)
            result = conn.sql(statement)
            return result.columns, [
                dict(zip(result.columns, row)) for row in result.fetchall()
            ]

    @cached_property
    def keys(self) -> dict[int, str]:
        return {
            row["id"]: row["encryption_key"]
            for row in self["encryption_keys"]
            if row["id"] is not None
        }

    @cached_property
    def usable_keys(self) -> dict[int, str]:
        return {
            subject_id: key for subject_id, key in self.keys.items() if is_usable(key)
        }

    def open(self, row: dict, name: str = "email") -> str | None:
        """Decrypt the row's ``name`` column with the dataset's encryption key for its id."""
        return unseal(row[name], self.keys.get(row["id"]))

    @cached_property
    def landed(self) -> list[dict]:
        """The landing files' data rows, parsed with Python's csv module. Each row has only its own file's columns."""
        lines_by_file = defaultdict(list)
        for line in sorted(self["landing_lines"], key=lambda line: line["line_no"]):
            lines_by_file[line["file_name"]].append(
                line["line_text"].removesuffix("\r")
            )
        rows = []
        for file_name, (first, *rest) in lines_by_file.items():
            lines = [
                line
                for line in (first.removeprefix("\ufeff"), *rest)
                if line.strip(" ")
            ]
            parsed_lines = [
                split_line(line, ";" if ";" in lines[0] else ",") for line in lines
            ]
            for fields in parsed_lines[1:]:
                padded = zip(parsed_lines[0], [*fields, *[""] * len(parsed_lines[0])])
                row = {
                    column.lower(): value or None
                    for column, value in reversed(list(padded))
                }
                subject_id = (
                    int(row["id"])
                    if re.fullmatch("[0-9]{1,18}", row.get("id") or "")
                    else None
                )
                rows.append(row | {"file_name": file_name, "id": subject_id})
        return rows


def split_line(line: str, delimiter: str) -> list[str]:
    """Parse a CSV line, masking carriage returns so the csv module does not treat them as line terminators."""
    fields = next(csv.reader([line.replace("\r", "\x01")], delimiter=delimiter))
    return [field.replace("\x01", "\r") for field in fields]
