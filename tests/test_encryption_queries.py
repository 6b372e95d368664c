"""Tests for the encryption and decryption queries against a pure-Python reference implementation."""

import base64
import datetime
import hashlib
import hmac
from collections import defaultdict

from cloakroom.queries import encryption, keys, landing, pseudonyms, requests, streams
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from tests.helpers import (
    assert_same_rows,
    index_by,
    normalize,
    latest_by_id,
    select_fields,
    collect_rows,
    sha256,
)
from tests.plain_fernet import is_usable, unseal


def decrypt_rows(rows, data, *columns):
    """Return the rows with ``columns`` decrypted, asserting that every token is unique and decryptable."""
    tokens = [
        row[column] for row in rows for column in columns if row[column] is not None
    ]
    decrypted = [
        row | {column: data.open(row, column) for column in columns} for row in rows
    ]
    assert (
        len(set(tokens))
        == len(tokens)
        == sum(row[column] is not None for row in decrypted for column in columns)
    )
    return decrypted


def validate_and_drop_new_tokens(result):
    """Validate the format of the email tokens and drop them, since their keys are unknown to the test."""
    rows = collect_rows(result)
    tokens = [row.pop("email") for row in rows]
    assert [token is None for token in tokens] == [
        row["email_read_back"] is None for row in rows
    ]
    non_null_tokens = [token for token in tokens if token is not None]
    assert len(set(non_null_tokens)) == len(non_null_tokens) and all(
        token.startswith("gAAAAA") for token in non_null_tokens
    )
    return rows


def get_records_with_usable_keys(data):
    return [row for row in data["customer_records"] if row["id"] in data.usable_keys]


def test_encrypt_table_changes_only_email(spark, data):
    result = encryption.encrypt_table(spark, data.dir)
    assert result.columns == list(data["customer_records"][0])
    assert_same_rows(
        decrypt_rows(collect_rows(result), data, "email"),
        get_records_with_usable_keys(data),
    )


def test_encrypt_notes(spark, data):
    result = decrypt_rows(
        collect_rows(encryption.encrypt_notes(spark, data.dir)), data, "note"
    )
    assert_same_rows(
        result,
        (
            select_fields(row, "record_id", "id", "note")
            for row in get_records_with_usable_keys(data)
        ),
    )


def test_encrypt_personal_columns_reports_rows_without_usable_keys(spark, data, caplog):
    columns = (*PERSONAL_COLUMNS, "note")
    result = decrypt_rows(
        collect_rows(encryption.encrypt_personal_columns(spark, data.dir)),
        data,
        *columns,
    )
    expected = [
        select_fields(row, "record_id", "id", *columns, "segment", "balance")
        for row in get_records_with_usable_keys(data)
    ]
    assert_same_rows(result, expected)
    assert (
        f"{len(data['customer_records']) - len(expected)} records have no usable key"
        in caplog.text
    )


def test_encrypt_table_in_place(spark, data):
    result = decrypt_rows(
        collect_rows(encryption.encrypt_table_in_place(spark, data.dir)), data, "email"
    )
    columns = ("record_id", "id", *PERSONAL_COLUMNS)
    assert_same_rows(
        result,
        (
            select_fields(row, *columns) | {PSEUDONYM_COLUMN: sha256(row["email"])}
            for row in get_records_with_usable_keys(data)
        ),
    )


def test_protect_table_round_trips_every_email(spark, data):
    rows_with_id = (row for row in data["customer_records"] if row["id"] is not None)
    expected = (
        select_fields(row, "record_id", "id", "email")
        | {PSEUDONYM_COLUMN: sha256(row["email"])}
        for row in rows_with_id
    )
    assert_same_rows(encryption.protect_table(spark, data.dir), expected)


def test_dataframe_and_sql_decryption_agree(spark, data):
    expected = [
        select_fields(row, "record_id", "id", PSEUDONYM_COLUMN)
        | {
            "email": data.open(row),
            "failed": row["email"] is not None and data.open(row) is None,
        }
        for row in data["protected_customers"]
        if row["id"] in data.keys
    ]
    assert_same_rows(encryption.decrypt_table(spark, data.dir), expected)
    assert_same_rows(
        encryption.sql_decrypt(spark, data.dir),
        (select_fields(row, "id", "email", PSEUDONYM_COLUMN) for row in expected),
    )


def test_decrypt_emails(spark, data):
    expected = (
        select_fields(row, "record_id", "id")
        | {"token": row["email"], "email": data.open(row)}
        for row in data["protected_customers"]
    )
    assert_same_rows(encryption.decrypt_emails(spark, data.dir), expected)


def test_protect_landing_folder(spark, data):
    expected = (
        select_fields(row, "file_name", "id")
        | {
            "name_": row.get("name_"),
            PSEUDONYM_COLUMN: sha256(row.get("email")),
            "email_read_back": row.get("email"),
        }
        for row in data.landed
        if row["id"] is not None
    )
    assert_same_rows(
        validate_and_drop_new_tokens(landing.protect_landing_folder(spark, data.dir)),
        expected,
    )


def test_encrypts_pii_in_nonstandard_columns(spark, larger_sample):
    result = collect_rows(landing.protect_flagged_columns(spark, larger_sample.dir))
    source_rows = [row for row in larger_sample.landed if row["id"] is not None]
    for column in (*PERSONAL_COLUMNS, "contact", "ref_no", "gsm", "holder"):
        tokens = [row[column] for row in result if row[column] is not None]
        assert (
            len(tokens) == sum(row.get(column) is not None for row in source_rows) > 0
        )
        assert all(token.startswith("gAAAAA") for token in tokens)
    assert {row["postcode"] for row in result} == {
        row.get("postcode") for row in source_rows
    }


def test_stream_protect_files(spark, data):
    result = streams.stream_protect_files(spark, data.dir)
    expected = (
        select_fields(row, "file_name", "id")
        | {"new_key": row["id"] not in data.usable_keys}
        | {
            PSEUDONYM_COLUMN: sha256(row.get("email")),
            "email_read_back": row.get("email"),
        }
        for row in data.landed
        if row["id"] is not None
    )
    assert_same_rows(validate_and_drop_new_tokens(result), expected)
    assert all(
        data.open(row) == row["email_read_back"]
        for row in collect_rows(result)
        if not row["new_key"]
    )


def test_stream_encrypt_updates(spark, data):
    expected = []
    for row in {row["update_id"]: row for row in data["customer_updates"]}.values():
        is_held = row["id"] not in data.usable_keys
        email = None if is_held else row["email"]
        change = select_fields(row, "update_id", "id", "change_type", "changed_at")
        expected.append(
            change | {"held": is_held, PSEUDONYM_COLUMN: sha256(email), "email": email}
        )
    assert_same_rows(
        decrypt_rows(
            collect_rows(streams.stream_encrypt_updates(spark, data.dir)), data, "email"
        ),
        expected,
    )


def test_generated_keys_cover_all_rows_and_are_unique(spark, data):
    cases = [
        (keys.build_key_table, "id", "customer_records"),
        (keys.sql_generate_key, "record_id", "customer_records"),
        (keys.generate_row_keys, "record_id", "protected_customers"),
    ]
    generated_keys = []
    for query, id_column, table in cases * 2:
        result = index_by(id_column, query(spark, data.dir))
        assert set(result) == {row[id_column] for row in data[table]}
        generated_keys += [row["encryption_key"] for row in result.values()]
    assert len(set(generated_keys)) == len(generated_keys) and all(
        map(is_usable, generated_keys)
    )


def test_extend_key_table(spark, data):
    result = index_by("id", keys.extend_key_table(spark, data.dir))
    assert set(result) == {row["id"] for row in data["customer_records"]} - {
        None
    } | set(data.keys)
    assert {
        subject_id: row["kept_key"]
        for subject_id, row in result.items()
        if row["new_key"] is None
    } == data.keys
    new_keys = {row["new_key"] for row in result.values() if row["kept_key"] is None}
    assert len(new_keys) == len(result) - len(data.keys) and all(
        map(is_usable, new_keys)
    )


def test_rotate_keys(spark, data):
    result = index_by("record_id", keys.rotate_keys(spark, data.dir))
    assert len(result) == len(data["protected_customers"])
    for old_row in data["protected_customers"]:
        new_row = result[old_row["record_id"]]
        assert select_fields(new_row, "id", PSEUDONYM_COLUMN) == select_fields(
            old_row, "id", PSEUDONYM_COLUMN
        )
        plaintext = data.open(old_row)
        while (decrypted := data.open(old_row | {"email": plaintext})) is not None:
            plaintext = decrypted
        assert new_row["email_read_back"] == plaintext
        assert (
            new_row["rotated"]
            == (data.open(old_row) is not None)
            == (new_row["email"] != old_row["email"])
        )
        assert data.open(new_row) is None


def test_wrap_key_table(spark, data):
    master_key = base64.urlsafe_b64encode(
        hashlib.sha256(b"example-master").digest()
    ).decode()
    result = index_by("wrapped_key", keys.wrap_key_table(spark, data.dir)).values()
    unwrapped = {
        row["id"]: (unseal(row["wrapped_key"], master_key), row["key_check"])
        for row in result
    }
    assert unwrapped == {
        subject_id: (key, sha256(key)[:16]) for subject_id, key in data.keys.items()
    }


def test_merge_updates_into_protected(spark, data):
    latest_updates = latest_by_id(data["customer_updates"], "changed_at", "update_id")
    result = collect_rows(encryption.merge_updates_into_protected(spark, data.dir))
    unchanged = (
        {"origin": "stored", "row_id": row["record_id"]}
        | select_fields(row, "id", "name_", "email", PSEUDONYM_COLUMN)
        for row in data["protected_customers"]
        if row["id"] not in latest_updates
    )
    assert_same_rows((row for row in result if row["origin"] != "update"), unchanged)
    upserted = index_by("id", (row for row in result if row["origin"] == "update"))
    assert set(upserted) == {
        subject_id
        for subject_id, row in latest_updates.items()
        if row["change_type"] != "delete"
    }
    for subject_id, row in upserted.items():
        change = latest_updates[subject_id]
        assert (row["row_id"], row["name_"]) == (change["update_id"], change["name_"])
        assert row[PSEUDONYM_COLUMN] == sha256(change["email"])
        assert (row["email"] is None) == (change["email"] is None)
        assert data.open(row) == (
            change["email"] if subject_id in data.usable_keys else None
        )


def test_finish_interrupted_encryption(spark, data):
    expected = []
    for row in data["protected_customers"]:
        row = select_fields(row, "record_id", "id", "email", PSEUDONYM_COLUMN)
        if row["email"] is None or row["email"].startswith("gAAAAA"):
            expected.append(row | {"outcome": "kept"})
        elif row["id"] in data.usable_keys:
            expected.append(row | {"outcome": "encrypted"})
        else:
            expected.append(row | {"outcome": "set_aside", "email": None})
    result = collect_rows(encryption.finish_interrupted_encryption(spark, data.dir))
    result = (
        row | {"email": data.open(row)} if row["outcome"] == "encrypted" else row
        for row in result
    )
    assert_same_rows(result, expected)


def test_unwrap_repeated_encryption(spark, data):
    result = index_by(
        "record_id", encryption.unwrap_repeated_encryption(spark, data.dir)
    )
    assert len(result) == len(data["protected_customers"])
    for old_row in data["protected_customers"]:
        values = [old_row["email"]]
        while (decrypted := data.open(old_row | {"email": values[-1]})) is not None:
            values.append(decrypted)
        new_row = result[old_row["record_id"]]
        assert new_row["layers"] == len(values) - 1
        assert (
            new_row["email_read_back"]
            == data.open(new_row)
            == (values[-1] if new_row["layers"] else None)
        )
        assert (new_row["email"] == old_row["email"]) == (new_row["layers"] <= 1)


def test_migrate_pseudonyms(spark, data):
    expected = []
    for row in data["protected_customers"]:
        email = data.open(row)
        can_migrate = normalize(email) and not email.startswith("gAAAAA")
        pseudonym = (
            hmac.digest(b"example-secret", normalize(email).encode(), "sha256").hex()
            if can_migrate
            else None
        )
        expected.append(
            {
                "record_id": row["record_id"],
                "old_pseudo_id": row[PSEUDONYM_COLUMN],
                "new_pseudo_id": pseudonym,
            }
        )
    assert_same_rows(pseudonyms.migrate_pseudonyms(spark, data.dir), expected)


def test_audit_tokens(spark, data):
    def audit_row(row):
        token, decrypted = row["email"], data.open(row)
        if token is None:
            return "no_email", None
        if not token.startswith("gAAAAA"):
            return "clear", None
        if decrypted is None:
            return "broken" if row["id"] in data.usable_keys else "no_key", None
        epoch_seconds = int.from_bytes(base64.urlsafe_b64decode(token)[1:9])
        issued_at = datetime.datetime(1970, 1, 1) + datetime.timedelta(
            seconds=epoch_seconds
        )
        if decrypted.startswith("gAAAAA"):
            return "layered", issued_at
        return (
            "ok" if row[PSEUDONYM_COLUMN] == sha256(decrypted) else "wrong_pseudonym"
        ), issued_at

    rows = data["protected_customers"]
    expected = (
        select_fields(row, "record_id", "id")
        | dict(zip(("status", "issued_at"), audit_row(row)))
        for row in rows
    )
    assert_same_rows(encryption.audit_tokens(spark, data.dir), expected)


def test_detect_changed_emails(spark, data):
    stored_by_id = latest_by_id(data["protected_customers"])

    def classify_change(new_row):
        if (old_row := stored_by_id.get(new_row["id"])) is None:
            return "new"
        if old_row["email"] is not None and data.open(old_row) is None:
            return "unreadable"
        if data.open(old_row) == new_row["email"]:
            return "same"
        return (
            "respelled"
            if normalize(data.open(old_row)) == normalize(new_row["email"])
            else "changed"
        )

    expected = (
        {"id": row["id"], "status": classify_change(row)}
        for row in latest_by_id(data["customer_records"]).values()
    )
    assert_same_rows(encryption.detect_changed_emails(spark, data.dir), expected)


def test_count_encrypted_email_domains(spark, data):
    ids_by_domain = defaultdict(list)
    for row in data["protected_customers"]:
        if (data.open(row) or "").count("@") == 1:
            ids_by_domain[normalize(data.open(row)).split("@")[1]].append(row["id"])
    expected = (
        {"mail_domain": domain, "row_count": len(ids), "id_count": len(set(ids))}
        for domain, ids in ids_by_domain.items()
    )
    assert_same_rows(
        encryption.count_encrypted_email_domains(spark, data.dir), expected
    )


def test_masked_views_by_role(spark, data):
    def apply_mask(text, treatment):
        if text is None:
            return None
        last_four = (text[-4:] if len(text) > 4 else "").rjust(len(text), "*")
        return {"clear": text, "hash": sha256(text), "last4": last_four}.get(treatment)

    rules = {
        (rule["reader_role"], rule["field_name"]): rule["treatment"]
        for rule in data["column_rules"]
    }
    expected = [
        {"reader_role": role, "record_id": row["record_id"]}
        | {
            column: apply_mask(row[column], rules.get((role, column)))
            for column in PERSONAL_COLUMNS
        }
        for role in {role for role, _ in rules}
        for row in (
            stored_row | {"email": data.open(stored_row)}
            for stored_row in data["protected_customers"]
        )
    ]
    assert_same_rows(encryption.masked_views_by_role(spark, data.dir), expected)
    support_view_df = spark.sql(
        "SELECT 'support' AS reader_role, * FROM customers_for_support"
    )
    assert_same_rows(
        support_view_df, (row for row in expected if row["reader_role"] == "support")
    )


def test_export_subject_data(spark, data):
    tables = {
        "customer_records": index_by("record_id", data["customer_records"]),
        "protected_customers": index_by(
            "record_id",
            (row | {"email": data.open(row)} for row in data["protected_customers"]),
        ),
        "customer_updates": {row["update_id"]: row for row in data["customer_updates"]},
    }
    access_requests = {
        row["request_id"]: row["id"]
        for row in data["privacy_requests"]
        if row["request_type"] == "access"
    }
    expected = (
        {"request_id": request_id, "source_table": name, "row_id": row_id}
        | select_fields(row, *PERSONAL_COLUMNS)
        for request_id, subject_id in access_requests.items()
        for name, rows in tables.items()
        for row_id, row in rows.items()
        if subject_id is not None and row["id"] == subject_id
    )
    assert_same_rows(requests.export_subject_data(spark, data.dir), expected)


def test_erase_subjects(spark, data):
    erased_ids = {
        row["id"] for row in data["privacy_requests"] if row["request_type"] == "erase"
    } - {None}
    expected = []
    for stored_row in data["protected_customers"]:
        row = select_fields(
            stored_row,
            "record_id",
            "id",
            *PERSONAL_COLUMNS,
            PSEUDONYM_COLUMN,
            "balance",
        )
        row |= {
            "erased": row["id"] in erased_ids,
            "readable": row["id"] not in erased_ids and data.open(row) is not None,
        }
        if row["erased"]:
            row |= dict.fromkeys(("name_", "tcnumber", "telnr", PSEUDONYM_COLUMN))
            row["email"] = (
                row["email"] if (row["email"] or "").startswith("gAAAAA") else None
            )
        expected.append(row)
    assert_same_rows(requests.erase_subjects(spark, data.dir), expected)


def test_retry_held_updates(spark, data):
    expected = []
    for row in {row["update_id"]: row for row in data["customer_updates"]}.values():
        outcome = (
            "held"
            if row["id"] is None
            else "delivered" if row["id"] in data.usable_keys else "retried"
        )
        email = None if outcome == "held" else row["email"]
        change = select_fields(row, "update_id", "id", "change_type", "changed_at")
        expected.append(
            change
            | {
                "outcome": outcome,
                PSEUDONYM_COLUMN: sha256(email),
                "email_read_back": email,
            }
        )
    result = streams.retry_held_updates(spark, data.dir)
    assert_same_rows(validate_and_drop_new_tokens(result), expected)
    assert all(
        data.open(row) == row["email_read_back"]
        for row in collect_rows(result)
        if row["outcome"] == "delivered"
    )


def test_recover_unreadable_addresses(spark, data):
    erased_ids = {
        row["id"] for row in data["privacy_requests"] if row["request_type"] == "erase"
    } - {None}
    emails_by_pseudonym = {
        sha256(row["email"]): row["email"] for row in data["customer_records"]
    }
    result = index_by(
        "record_id", encryption.recover_unreadable_addresses(spark, data.dir)
    )
    assert len(result) == len(data["protected_customers"])
    for old_row in data["protected_customers"]:
        new_row = result[old_row["record_id"]]
        source_email = emails_by_pseudonym.get(old_row[PSEUDONYM_COLUMN])
        if (
            not (old_row["email"] or "").startswith("gAAAAA")
            or data.open(old_row) is not None
        ):
            outcome = "kept"
        else:
            outcome = (
                "erased"
                if old_row["id"] in erased_ids
                else "lost" if None in (old_row["id"], source_email) else "recovered"
            )
        assert (new_row["id"], new_row["outcome"]) == (old_row["id"], outcome)
        if outcome == "recovered":
            assert new_row["email_read_back"] == source_email and (
                old_row["id"] not in data.usable_keys
                or data.open(new_row) == source_email
            )
        else:
            assert (new_row["email"], new_row["email_read_back"]) == (
                old_row["email"],
                None,
            )
