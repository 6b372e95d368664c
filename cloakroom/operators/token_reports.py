"""Reports that decrypt email addresses internally without exposing the plaintext."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from cloakroom.functions import fernet
from cloakroom.functions.digests import pseudonym
from cloakroom.functions.text import normalize_text, mail_domain
from cloakroom.operators.encryption import decrypt_token, with_decrypted_column
from cloakroom.operators.keys import ROW_KEY, join_keys, usable_keys
from cloakroom.operators.skew import get_latest_records
from cloakroom.schema import PSEUDONYM_COLUMN, column


def with_token_status(protected: DataFrame, keys: DataFrame) -> DataFrame:
    """Validate each row's token and pseudonym, adding ``status`` (the first failed check, or 'ok') and ``issued_at``."""
    with_keys = join_keys(protected, usable_keys(keys), how="left")
    email = col("email")
    plaintext = col("content")
    status = (
        when(email.isNull(), "no_email")
        .when(~fernet.looks_like_token(email), "clear")
        .when(col(ROW_KEY).isNull(), "no_key")
        .when(plaintext.isNull(), "broken")
        .when(fernet.looks_like_token(plaintext), "layered")
        .when(
            ~col(PSEUDONYM_COLUMN).eqNullSafe(pseudonym(plaintext)), "wrong_pseudonym"
        )
        .otherwise("ok")
    )
    issued_at = when(plaintext.isNotNull(), fernet.issued_at(email))
    decrypted = with_keys.withColumn("content", decrypt_token(with_keys, "email"))
    return decrypted.select(
        *map(column, protected.columns),
        status.alias("status"),
        issued_at.alias("issued_at"),
    )


def detect_email_changes(
    records: DataFrame, protected: DataFrame, keys: DataFrame
) -> DataFrame:
    """Compare each customer's latest incoming email with the latest stored one and return a change status.

    Both sides are deduplicated to one row per customer first, so only one token per customer is decrypted.
    """
    incoming = get_latest_records(records, "email").withColumnRenamed("email", "loaded")
    stored = get_latest_records(protected, "email", "record_id")
    joined = with_decrypted_column(incoming.join(stored, "id", "left"), keys, "stored")
    status = (
        when(col("record_id").isNull(), "new")
        .when(col("email").isNotNull() & col("stored").isNull(), "unreadable")
        .when(col("stored").eqNullSafe(col("loaded")), "same")
        .when(
            normalize_text(col("stored")) == normalize_text(col("loaded")), "respelled"
        )
        .otherwise("changed")
    )
    return joined.select("id", status.alias("status"))


def count_email_domains(protected: DataFrame, keys: DataFrame) -> DataFrame:
    """Count rows and customers per email domain, skipping emails that cannot be decrypted."""
    decrypted = with_decrypted_column(
        protected.select("id", "email").dropna(), keys, "address"
    )
    domains = decrypted.select(
        "id", mail_domain(col("address")).alias("mail_domain")
    ).dropna()
    return domains.groupBy("mail_domain").agg(
        count("*").alias("row_count"), count_distinct("id").alias("id_count")
    )
