"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

import string

USABLE_KEYS = "(SELECT * FROM encryption_keys WHERE regexp_full_match(encryption_key, '[A-Za-z0-9_-]{43}='))"
UPDATES = "(SELECT DISTINCT * FROM customer_updates)"
REQUESTS = "(SELECT DISTINCT * FROM privacy_requests)"
ERASURES = "(SELECT DISTINCT * FROM privacy_requests WHERE request_type = 'erase')"


def normalize_sql(expr: str) -> str:
    """Return SQL that trims spaces from ``expr`` and lowercases its ASCII letters."""
    return f"translate(trim({expr}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def latest_per_customer_sql(table: str) -> str:
    """Return a subquery that selects the latest row per customer from ``table``."""
    window_spec = "PARTITION BY id ORDER BY updated_at DESC NULLS LAST, record_id DESC"
    return f"(SELECT * FROM {table} WHERE id IS NOT NULL QUALIFY row_number() OVER ({window_spec}) = 1)"
