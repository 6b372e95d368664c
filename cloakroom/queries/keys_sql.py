"""DuckDB reference SQL for the key coverage audit."""

from __future__ import annotations

KEY_COVERAGE = """
WITH ids AS (SELECT id FROM customer_records UNION SELECT id FROM encryption_keys),
counted AS (
    SELECT ids.id, count(record_id) AS row_count
    FROM ids LEFT JOIN customer_records r ON r.id IS NOT DISTINCT FROM ids.id GROUP BY ids.id
)
SELECT id, row_count, CASE
    WHEN id IS NULL THEN 'no_id'
    WHEN encryption_key IS NULL THEN 'missing'
    WHEN NOT regexp_full_match(encryption_key, '[A-Za-z0-9_-]{43}=') THEN 'malformed'
    WHEN count(id) OVER (PARTITION BY encryption_key) > 1 THEN 'shared'
    WHEN row_count = 0 THEN 'unused'
    ELSE 'ok'
END AS status
FROM counted LEFT JOIN encryption_keys USING (id)
"""
