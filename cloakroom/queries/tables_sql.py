"""DuckDB reference SQL for the queries that read, write, project and join tables."""

from __future__ import annotations

from cloakroom.queries.common_sql import (
    USABLE_KEYS,
    normalize_sql,
    latest_per_customer_sql,
)

_PERSONAL_COLUMNS_SQL = "name_, email, tcnumber, telnr"
_CSV_PERSONAL_COLUMNS_SQL = ", ".join(
    f"nullif({name}, '') AS {name}" for name in _PERSONAL_COLUMNS_SQL.split(", ")
)

EXPORT_ROUND_TRIP = f"""
SELECT unnest(['json', 'orc']) AS source_format, record_id, id, {_PERSONAL_COLUMNS_SQL}, birth_date, balance, updated_at, note
FROM customer_records
UNION ALL
SELECT 'csv', record_id, id, {_CSV_PERSONAL_COLUMNS_SQL}, birth_date, balance, updated_at, nullif(note, '')
FROM customer_records
"""

CHANGE_FEED = "SELECT * FROM customer_updates"

STORED_TOKENS = (
    "SELECT record_id, id, email, customer_pseudo_id FROM protected_customers"
)

WELL_FORMED_KEYS = f"SELECT * FROM {USABLE_KEYS}"

PSEUDONYMOUS_FEED = f"SELECT * EXCLUDE ({_PERSONAL_COLUMNS_SQL}), sha256(email) AS customer_pseudo_id FROM customer_updates"

WITHOUT_PLAINTEXT_COLUMNS = (
    "SELECT * EXCLUDE (name_, tcnumber, telnr) FROM protected_customers"
)

PERSONAL_VALUES = f"SELECT id, {_PERSONAL_COLUMNS_SQL} FROM customer_records"

ROWS_WITH_KEY_LENGTH = """
SELECT c.*, length(encryption_key)::INT AS key_length FROM protected_customers c JOIN encryption_keys USING (id)
"""

NORMALIZED_EMAILS = f"""
SELECT * REPLACE ({normalize_sql("email")} AS email),
    if(len(string_split(r.email, '@')) = 2, split_part({normalize_sql("r.email")}, '@', 2), NULL) AS mail_domain
FROM customer_records r
"""

ROWS_WITH_KEY_ENTRY = (
    "SELECT * FROM protected_customers SEMI JOIN encryption_keys USING (id)"
)

ORIGINAL_COLUMNS = """
SELECT record_id, name_ AS original_name_, email AS original_email, tcnumber AS original_tcnumber,
    telnr AS original_telnr
FROM customer_records
"""

RECORD_KEY_STATES = f"""
SELECT record_id, id, usable.encryption_key IS NOT NULL AS key_usable
FROM customer_records JOIN encryption_keys USING (id) LEFT JOIN {USABLE_KEYS} usable USING (id)
"""

STORED_AND_LOADED_VERSIONS = f"""
SELECT id, s.name_ AS stored_name_, l.name_ AS loaded_name_, s.tcnumber AS stored_tcnumber,
    l.tcnumber AS loaded_tcnumber, s.telnr AS stored_telnr, l.telnr AS loaded_telnr
FROM {latest_per_customer_sql("protected_customers")} s JOIN {latest_per_customer_sql("customer_records")} l USING (id)
"""

DISTINCT_IDS = "SELECT DISTINCT id FROM customer_records"

FIRST_RECORDS = f"SELECT record_id, id, {_PERSONAL_COLUMNS_SQL} FROM customer_records ORDER BY record_id LIMIT 10"

FIRST_MASKED_ROWS = f"{STORED_TOKENS} ORDER BY record_id LIMIT 5"
