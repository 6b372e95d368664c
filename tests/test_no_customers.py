"""Check that every query runs on empty tables, as in a fresh installation."""

import inspect

import pytest

from cloakroom.queries import (
    anonymization,
    encryption,
    keys,
    landing,
    learning,
    pseudonyms,
    requests,
    risk,
    streams,
    tables,
)
from tests.helpers import assert_same_rows
from tests.test_reference_sql import REFERENCE_SQL_BY_QUERY

QUERIES = [
    function
    for module in (
        anonymization,
        encryption,
        keys,
        landing,
        learning,
        pseudonyms,
        requests,
        risk,
        streams,
        tables,
    )
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]
ROWS_WITHOUT_CUSTOMERS = {
    landing.list_landing_files: 1,
    learning.classify_landing_columns: 8,
    risk.approx_distinct_identifiers: 5,
    risk.publish_noisy_counts: 78,
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
@pytest.mark.parametrize("dataset", ["bare"])
def test_query_runs_without_customers(outcomes, bare, query, dataset):
    rows = outcomes[query, dataset].result().to_pylist()
    if query in REFERENCE_SQL_BY_QUERY:
        assert_same_rows(rows, bare.sql(REFERENCE_SQL_BY_QUERY[query])[1])
    else:
        assert len(rows) == ROWS_WITHOUT_CUSTOMERS.get(query, 0)
