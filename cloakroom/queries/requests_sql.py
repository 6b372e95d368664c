"""DuckDB reference SQL for the privacy request and record linkage queries."""

from __future__ import annotations

from cloakroom.queries.common_sql import (
    ERASURES,
    REQUESTS,
    normalize_sql,
    latest_per_customer_sql,
)

REQUESTER_ROWS = f"""
WITH spellings AS (
    SELECT request_id, unnest([sha256(email), sha256({normalize_sql("email")})]) AS customer_pseudo_id
    FROM {REQUESTS} WHERE {normalize_sql("email")} <> ''
), matches AS (
    SELECT request_id, record_id, 'id' AS way FROM {REQUESTS} JOIN protected_customers USING (id)
    UNION SELECT request_id, record_id, 'email' FROM spellings JOIN protected_customers USING (customer_pseudo_id)
)
SELECT request_id, record_id, if(count(*) = 2, 'both', min(way)) AS matched_by FROM matches GROUP BY ALL
"""

RESIDUAL_RECORD_COUNTS = rf"""
WITH asked AS (SELECT request_id, id, nullif({normalize_sql("email")}, '') AS address FROM {ERASURES}),
emails AS (SELECT id, {normalize_sql("email")} AS address FROM customer_records),
pieces AS (
    SELECT DISTINCT record_id, id, {normalize_sql("piece")} AS address
    FROM (SELECT record_id, id, unnest(regexp_split_to_array(note, '[ \n<>,]')) AS piece FROM customer_records)
)
SELECT request_id,
    (SELECT count(*) FROM customer_records r WHERE r.id = a.id) AS own_rows,
    (SELECT count(*) FROM emails e WHERE e.address = a.address AND (e.id = a.id) IS NOT TRUE) AS email_rows,
    (SELECT count(*) FROM pieces p WHERE p.address = a.address AND (p.id = a.id) IS NOT TRUE) AS note_rows
FROM asked a
"""

RETENTION_DECISIONS = """
WITH stored AS (SELECT id, count(*) AS row_count FROM protected_customers WHERE id IS NOT NULL GROUP BY id),
activity AS (
    SELECT id, max(updated_at) AS last_active
    FROM (SELECT id, updated_at FROM protected_customers UNION ALL SELECT id, updated_at FROM customer_records)
    GROUP BY id
)
SELECT id, last_active, (last_active < TIMESTAMP '2023-01-01') IS TRUE AS purged,
    if(purged, row_count, 0) AS rows_deleted, purged AND encryption_key IS NOT NULL AS key_deleted
FROM stored JOIN activity USING (id) LEFT JOIN encryption_keys USING (id)
"""

_SUBJECT_LINKS_CTE = f"""
WITH RECURSIVE ids AS (SELECT DISTINCT id FROM customer_records WHERE id IS NOT NULL),
held AS (
    SELECT id, {normalize_sql("email")} AS value FROM customer_records WHERE contains(email, '@')
    UNION SELECT id, tcnumber FROM customer_records WHERE regexp_full_match(tcnumber, '[0-9]{{11}}')
), linking AS (SELECT * FROM held WHERE id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY value) <= 20),
links AS (SELECT DISTINCT a.id, b.id AS other FROM linking a JOIN linking b USING (value) WHERE a.id <> b.id),
reach(source, id) AS (SELECT id, id FROM ids UNION SELECT source, other FROM reach JOIN links USING (id)),
subject_groups AS (SELECT source AS id, min(reach.id) AS group_id, count(*) AS group_size FROM reach GROUP BY source)
"""

SUBJECT_GROUPS = f"{_SUBJECT_LINKS_CTE} SELECT * FROM subject_groups"

ERASURE_REACH = f"""{_SUBJECT_LINKS_CTE}, walks(request_id, id, hops, longest) AS (
    SELECT request_id, id, 0, group_size FROM {ERASURES} JOIN subject_groups USING (id)
    UNION SELECT request_id, other, hops + 1, longest FROM walks JOIN links USING (id) WHERE hops < longest
)
SELECT request_id, id, min(hops) AS hops FROM walks GROUP BY ALL
"""

# DuckDB's levenshtein counts bytes, so first map every character in a pair of names to a single byte.
NEAR_DUPLICATES = f"""
WITH people AS (
    SELECT id, birth_date, {normalize_sql("name_")} AS name FROM {latest_per_customer_sql("customer_records")}
    WHERE birth_date <> DATE '1900-01-01' AND name <> ''
), pairs AS (
    SELECT a.id AS left_id, b.id AS right_id, a.name AS left_name, b.name AS right_name,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM people a JOIN people b ON a.birth_date = b.birth_date AND a.id < b.id
)
SELECT left_id, right_id,
    levenshtein(translate(left_name, letters, bytes), translate(right_name, letters, bytes))::INT AS edits
FROM pairs WHERE edits <= 2
"""

OVERDUE_REQUESTS = f"""
SELECT request_id, id, request_type, requested_at, (requested_at::DATE + INTERVAL 1 MONTH)::DATE AS due_date,
    first_reply AS answered_at, if(first_reply IS NULL, 'unanswered', 'late') AS status,
    (coalesce(first_reply::DATE, DATE '2025-03-20') - due_date)::INT AS days_overdue
FROM (
    SELECT *, (
        SELECT min(answered_at) FROM request_replies r
        WHERE r.request_id = a.request_id AND answered_at::DATE BETWEEN requested_at::DATE AND DATE '2025-03-20'
    ) AS first_reply
    FROM {REQUESTS} a WHERE request_type IN ('access', 'erase')
)
WHERE days_overdue > 0
"""
