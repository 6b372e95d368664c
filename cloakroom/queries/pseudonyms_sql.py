"""DuckDB reference SQL for the pseudonymization queries."""

from __future__ import annotations

from cloakroom.queries.common_sql import UPDATES, normalize_sql


def _hmac_sql(expr: str) -> str:
    """Build a SQL expression for the HMAC-SHA-256 of ``expr``, keyed with the example secret."""
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in b"example-secret".ljust(64, b"\0")).hex()
        for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({expr}))))"


PSEUDONYMIZED_RECORDS = (
    "SELECT *, sha256(email) AS customer_pseudo_id FROM customer_records"
)

RECORD_PSEUDONYMS = "SELECT record_id, id, email, sha256(email) AS customer_pseudo_id FROM customer_records"

KEYED_PSEUDONYMS = f"""
SELECT record_id, id, {_hmac_sql("email")} AS email_pseudonym, {_hmac_sql("tcnumber")} AS tcnumber_pseudonym
FROM customer_records
"""

PSEUDONYM_HISTORY = f"""
WITH changes AS (
    SELECT id, changed_at, update_id, if(change_type = 'delete', NULL, sha256(email)) AS customer_pseudo_id
    FROM {UPDATES} WHERE id IS NOT NULL
), starts AS (
    SELECT * FROM changes WINDOW w AS (PARTITION BY id ORDER BY changed_at, update_id)
    QUALIFY row_number() OVER w = 1 OR lag(customer_pseudo_id) OVER w IS DISTINCT FROM customer_pseudo_id
)
SELECT id, row_number() OVER w AS version_no, customer_pseudo_id, changed_at AS valid_from,
    lead(changed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY changed_at, update_id)
"""

PSEUDONYM_SUMMARY = """
WITH both_tables AS (
    SELECT customer_pseudo_id, updated_at, 0 AS is_new, record_id, balance FROM protected_customers
    UNION ALL SELECT sha256(email), updated_at, 1, record_id, balance FROM customer_records
)
SELECT customer_pseudo_id, count(*) FILTER (is_new = 0) AS stored_rows, count(*) FILTER (is_new = 1) AS new_rows,
    min(updated_at) AS first_seen, max(updated_at) AS last_seen,
    list(balance ORDER BY updated_at DESC NULLS LAST, is_new DESC, record_id DESC)[1] AS latest_balance
FROM both_tables WHERE customer_pseudo_id IS NOT NULL GROUP BY customer_pseudo_id
"""

SHARED_PSEUDONYMS = """
SELECT sha256(email) AS customer_pseudo_id, count(DISTINCT id) AS id_count, min(id) AS first_id,
    count(*) AS row_count, count(DISTINCT tcnumber) AS national_id_count
FROM customer_records WHERE id IS NOT NULL AND email IS NOT NULL GROUP BY email HAVING id_count > 1
"""

CUSTOMERS_WITH_MULTIPLE_PSEUDONYMS = f"""
SELECT id, count(*) AS pseudonym_count, count(DISTINCT {normalize_sql("email")}) AS folded_count,
    folded_count = 1 AS spelling_only, first(sha256(email) ORDER BY uses DESC, sha256(email)) AS main_pseudo_id
FROM (SELECT id, email, count(*) AS uses FROM customer_records WHERE id IS NOT NULL AND email IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING pseudonym_count > 1
"""

DICTIONARY_ATTACK_RISK = f"""
WITH domains AS (
    SELECT split_part({normalize_sql("email")}, '@', 2) AS domain FROM customer_records WHERE len(string_split(email, '@')) = 2
), common AS (
    SELECT domain FROM domains GROUP BY domain HAVING 100 * count(*) >= (SELECT count(*) FROM domains)
), named AS (
    SELECT *, replace({normalize_sql("translate(name_, 'çğıöşüÇĞİÖŞÜ', 'cgiosucgiosu')")}, ' ', '.') AS local_part
    FROM protected_customers WHERE customer_pseudo_id IS NOT NULL
)
SELECT record_id,
    EXISTS (FROM customer_records r WHERE sha256(r.email) = customer_pseudo_id) AS known_address,
    EXISTS (FROM common WHERE sha256(local_part || '@' || domain) = customer_pseudo_id) AS guessed_from_name
FROM named
"""
