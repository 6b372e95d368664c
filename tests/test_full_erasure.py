"""Tests for erasure by email and across all stores, against a pure-Python reference. All personal data is synthetic."""

import pytest

from cloakroom.errors import VerificationError
from cloakroom.operators.requests import resolve_erasure_targets
from cloakroom.plans import full_erasure
from cloakroom.queries import requests
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from tests.helpers import (
    assert_same_rows,
    normalize,
    select_fields,
    collect_rows,
    sha256,
    read_stored_values,
    write_files,
)
from tests.odd_tables import LANDING_FILES
from tests.stops import Stopped, stopping

TABLES = (
    "protected_customers",
    "encryption_keys",
    "customer_records",
    "customer_updates",
)


def get_erasure_requests(data):
    return {
        row["request_id"]: row
        for row in data["privacy_requests"]
        if row["request_type"] == "erase"
    }.values()


def get_affected_rows(data, request):
    """Return the rows affected by an erasure request, keyed by store name."""
    email = normalize(request["email"]) or None
    pseudonyms = {sha256(request["email"]), sha256(email)} if email else set()
    matched_rows = [
        row
        for row in data["protected_customers"]
        if row[PSEUDONYM_COLUMN] in pseudonyms
    ]
    if len({row["id"] for row in matched_rows} - {None}) > 20:
        email, matched_rows = None, []
    if request["id"] is not None:
        matched_rows = []
    ids = {request["id"], *(row["id"] for row in matched_rows)} - {None}
    plaintext_stores = {name: data[name] for name in TABLES[2:]} | {
        "landing_lines": data.landed
    }
    return {
        name: [row for row in data[name] if row["id"] in ids or row in matched_rows]
        for name in TABLES[:2]
    } | {
        name: [
            row
            for row in rows
            if row["id"] in ids or (email and normalize(row.get("email")) == email)
        ]
        for name, rows in plaintext_stores.items()
    }


def build_expected_receipts(data):
    return [
        {
            "request_id": request["request_id"],
            "store_name": name,
            "rows_erased": len(rows),
        }
        for request in get_erasure_requests(data)
        for name, rows in get_affected_rows(data, request).items()
    ]


def test_erase_by_email(spark, data):
    erased_rows = [
        row
        for request in get_erasure_requests(data)
        if request["id"] is None
        for row in get_affected_rows(data, request)[TABLES[0]]
    ]
    ids_with_keys = set(data.keys) - {row["id"] for row in erased_rows}
    erased_columns = (*PERSONAL_COLUMNS, PSEUDONYM_COLUMN)
    expected = (
        select_fields(row, "record_id", "id", "balance")
        | {
            column: None if row in erased_rows else row[column]
            for column in erased_columns
        }
        | {"erased": row in erased_rows, "has_key": row["id"] in ids_with_keys}
        for row in data["protected_customers"]
    )
    assert_same_rows(requests.erase_by_address(spark, data.dir), expected)


def test_run_erasure(spark, larger_sample):
    assert_same_rows(
        requests.run_erasure(spark, larger_sample.dir),
        build_expected_receipts(larger_sample),
    )


def test_placeholder_email_matches_no_subjects(frame):
    ids_by_email = {
        "a@mail.test": [1, 2, None],
        "A@mail.test": [2, 3],
        "b@mail.test": [4, 5, 6],
    }
    pairs = [
        (subject_id, sha256(email))
        for email, subject_ids in ids_by_email.items()
        for subject_id in subject_ids
    ]
    protected_df = frame(f"id long, {PSEUDONYM_COLUMN} string", pairs)
    request_rows = [
        (n, None, email, "erase") for n, email in enumerate([*ids_by_email, " "])
    ] + [(9, 4, "b@mail.test", "erase")]
    assert set(
        resolve_erasure_targets(
            frame("privacy_requests", request_rows), protected_df, max_holders=2
        ).collect()
    ) == {
        *[(0, 1, True, True), (0, 2, True, True), (0, None, True, True)],
        *[
            (1, None, False, False),
            (2, None, False, False),
            (3, None, False, False),
            (9, 4, True, False),
        ],
    }


@pytest.fixture
def erase(given, warehouse, tmp_path):
    customers, keys, *plaintext_tables = (
        warehouse.table(name).save(given(name)) for name in TABLES
    )
    stores = full_erasure.Stores(
        customers,
        keys,
        plaintext_tables,
        {"landing_lines": write_files(tmp_path / "landing", LANDING_FILES)},
    )
    audit_tables = [warehouse.table(name) for name in ("ledger", "receipts")]
    return lambda: full_erasure.erase_from_all_stores(
        stores, given("privacy_requests"), *audit_tables
    )


def test_erasure_recovers_from_repeated_crashes(erase, odd, warehouse, tmp_path):
    # Crash while publishing the ledger, while publishing receipts, after deleting keys, and after deleting pseudonyms.
    for completed_writes in (1, 2, 2, 2):
        with pytest.raises(Stopped), stopping(after=completed_writes):
            erase()
    assert warehouse.table(TABLES[0]).read().filter("erased").count()
    assert_same_rows(erase(), build_expected_receipts(odd))

    affected_per_request = [
        get_affected_rows(odd, request) for request in get_erasure_requests(odd)
    ]
    for name in TABLES[1:]:
        erased_rows = [
            row for rows_by_store in affected_per_request for row in rows_by_store[name]
        ]
        assert_same_rows(
            warehouse.table(name).read(),
            (row for row in odd[name] if row not in erased_rows),
        )
    deleted_keys = set(odd.keys.values()) - {
        row["encryption_key"] for row in collect_rows(warehouse.table(TABLES[1]).read())
    }
    assert deleted_keys and not read_stored_values(tmp_path) & deleted_keys - {""}


def test_incomplete_erasure_fails_verification(erase, monkeypatch):
    monkeypatch.setattr(full_erasure, "erase_from_folder", lambda *_: None)
    with pytest.raises(VerificationError, match="landing_lines"):
        erase()
