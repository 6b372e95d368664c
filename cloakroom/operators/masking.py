"""Views that apply role-based column masking to the protected table."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from cloakroom.errors import SourceError
from cloakroom.functions.digests import pseudonym, short_digest
from cloakroom.functions.text import last_four
from cloakroom.operators.encryption import with_decrypted_column
from cloakroom.schema import PERSONAL_COLUMNS

Policy = dict[str, dict[str, str]]

MAX_RULES = 1_000

_TREATMENTS: dict[str, Callable[[Column], Column]] = {
    "clear": lambda text: text,
    "hash": pseudonym,
    "last4": last_four,
}


def read_policy(column_rules: DataFrame, max_rules: int = MAX_RULES) -> Policy:
    """Collect masking treatments by role and column. Rules are embedded in query plans, so ``max_rules`` caps them."""
    rules = column_rules.select("reader_role", "field_name", "treatment").take(
        max_rules + 1
    )
    if len(rules) > max_rules:
        raise SourceError(
            f"the masking policy has over {max_rules} rules; raise max_rules to use it"
        )
    policy: Policy = defaultdict(dict)
    for role, field_name, treatment in rules:
        policy[role][field_name] = treatment
    return dict(policy)


def _masked_columns(treatments: dict[str, str]) -> list[Column]:
    """Build the masked PII columns for a role. Columns with a missing or unknown treatment become null."""
    masks = {
        name: _TREATMENTS.get(treatments.get(name, "hide")) for name in PERSONAL_COLUMNS
    }
    return [
        (mask(col(name)) if mask else lit(None).cast("string")).alias(name)
        for name, mask in masks.items()
    ]


def view_name(role: str) -> str:
    """Return ``customers_for_<role>``. Roles that need sanitizing get a digest suffix to avoid name collisions."""
    sanitized = re.sub("[^a-z0-9_]", "_", role.lower())
    suffix = "" if sanitized == role else f"_{short_digest(role)}"
    return f"customers_for_{sanitized}{suffix}"


def register_role_views(protected: DataFrame, keys: DataFrame, policy: Policy) -> None:
    """Register a temporary view for each role. Views decrypt on read, and only if they expose the email address."""
    decrypted = with_decrypted_column(protected, keys, "email")
    for role, treatments in policy.items():
        df = decrypted if treatments.get("email") in _TREATMENTS else protected
        df.select("record_id", *_masked_columns(treatments)).createOrReplaceTempView(
            view_name(role)
        )


def all_role_views(protected: DataFrame, keys: DataFrame, policy: Policy) -> DataFrame:
    """Return one masked row per record and role, using a single scan that decrypts each token once."""
    decrypted = with_decrypted_column(protected, keys, "email")
    views = [
        struct(lit(role).alias("reader_role"), *_masked_columns(treatments))
        for role, treatments in policy.items()
    ]
    fields_ddl = ", ".join(
        f"{name}: string" for name in ("reader_role", *PERSONAL_COLUMNS)
    )
    masked = decrypted.select(
        "record_id", inline(array(*views).cast(f"array<struct<{fields_ddl}>>"))
    )
    return masked.select("reader_role", "record_id", *PERSONAL_COLUMNS)
