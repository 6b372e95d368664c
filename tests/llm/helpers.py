from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.llm.conftest import CONFLICTING_COLUMN_NAMES


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_passthrough_docs(docs: DataFrame) -> Counter:
    """Assert that the fixture's passthrough columns are unchanged and return a multiset of (id, text) pairs."""
    assert docs.columns == ["doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES]
    rows = docs.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return Counter(row[:2] for row in rows)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
        for _ in range(count)
    ]
