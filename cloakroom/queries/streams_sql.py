"""DuckDB reference SQL for the output of the streaming jobs after all input has been processed."""

from __future__ import annotations

from cloakroom.queries.common_sql import ERASURES, UPDATES, USABLE_KEYS

CURRENT_CUSTOMERS = f"""
SELECT id, update_id, changed_at, sha256(email) AS customer_pseudo_id FROM {UPDATES} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1 AND change_type <> 'delete'
"""

DAILY_KEY_GAPS = f"""
SELECT changed_at::DATE AS change_day, count(*) AS update_count, count(*) FILTER (id IS NULL) AS no_id_count,
    count(id) FILTER (encryption_key IS NULL) AS no_key_count,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_count
FROM {UPDATES} LEFT JOIN {USABLE_KEYS} USING (id) GROUP BY ALL
"""

ERASURE_LOG = f"""
SELECT id, count(*) AS request_count, min(requested_at) AS first_requested_at,
    EXISTS (FROM encryption_keys k WHERE k.id = e.id) AS key_deleted,
    (SELECT count(*) FROM protected_customers p WHERE p.id = e.id) AS rows_affected
FROM {ERASURES} e WHERE id IS NOT NULL GROUP BY id
"""

UPDATES_AFTER_ERASURE = f"""
SELECT request_id, update_id, id, requested_at, changed_at FROM {ERASURES} JOIN {UPDATES} USING (id)
WHERE change_type <> 'delete' AND changed_at > requested_at AND changed_at <= requested_at + INTERVAL 720 HOURS
"""
