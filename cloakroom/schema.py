"""Column names, table schemas and column name resolution shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cloakroom.errors import MissingColumnError

KEY_COLUMN = "encryption_key"
PREVIOUS_KEY_COLUMN = "previous_key"
PSEUDONYM_COLUMN = "customer_pseudo_id"
PERSONAL_COLUMNS = ("name_", "email", "tcnumber", "telnr")

_PERSONAL_DDL = "name_ string, email string, tcnumber string, telnr string"
_CUSTOMER_DDL = (
    f"record_id bigint, id bigint, {_PERSONAL_DDL}, gender string, birth_date date, city string, "
    "postcode string, segment string, balance decimal(12,2), updated_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "customer_records": f"{_CUSTOMER_DDL}, source_system string, note string",
    "protected_customers": f"{_CUSTOMER_DDL}, {PSEUDONYM_COLUMN} string",
    "encryption_keys": f"id bigint, {KEY_COLUMN} string",
    "landing_lines": "file_name string, line_no bigint, line_text string",
    "customer_updates": (
        f"update_id bigint, id bigint, change_type string, {_PERSONAL_DDL}, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "privacy_requests": "request_id bigint, id bigint, email string, request_type string, requested_at timestamp_ntz",
    "request_replies": "reply_id bigint, request_id bigint, answered_at timestamp_ntz",
    "reviewed_values": "value_id bigint, cell_text string, value_kind string",
    "reviewed_pairs": "pair_id bigint, left_record_id bigint, right_record_id bigint, same_person boolean",
    "column_rules": "reader_role string, field_name string, treatment string",
    "fake_words": "word string, word_kind string",
}


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks, as file headers can."""
    return col(quoted(name))


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def find_column(df: DataFrame, name: str) -> str | None:
    """Return the column name in ``df`` that matches ``name`` case-insensitively, or None if there is no match."""
    return next(
        (
            column_name
            for column_name in df.columns
            if column_name.lower() == name.lower()
        ),
        None,
    )


def make_unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    while any(find_column(df, name) for df in dfs):
        name = f"_{name}"
    return name


def require_column(df: DataFrame, name: str) -> str:
    """Resolve a column like `find_column`, but raise if it is missing so a typo cannot leave data in plaintext."""
    resolved_name = find_column(df, name)
    if resolved_name is None:
        raise MissingColumnError(f"no column {name!r} among {df.columns}")
    return resolved_name
