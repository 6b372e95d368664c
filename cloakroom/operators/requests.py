"""Matching of data subject access and erasure requests to customer records."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    date_diff,
    explode,
    lit,
    posexplode,
    row_number,
    split,
    struct,
    when,
    zeroifnull,
)

from cloakroom.functions.digests import pseudonym
from cloakroom.functions.text import normalize_text, lower_ascii, null_if_empty
from cloakroom.operators.skew import skew_join
from cloakroom.schema import PSEUDONYM_COLUMN
from cloakroom.sources.scratch import ScratchDir

# An email shared by more customers than this is treated as a placeholder, not an identifier.
MAX_IDS_PER_EMAIL = 20


def filter_by_request_type(requests: DataFrame, request_type: str) -> DataFrame:
    """Return the requests of the given type, 'erase' or 'access', without deduplicating them."""
    return requests.filter(col("request_type") == request_type)


def email_match_key(email: Column) -> Column:
    """Return the join key for matching emails to requests: the normalized email, or null if that is empty."""
    return null_if_empty(normalize_text(email)).alias("address")


def get_erasure_ids(requests: DataFrame) -> DataFrame:
    """Return the distinct ids for which erasure was requested."""
    return filter_by_request_type(requests, "erase").select("id").dropna().distinct()


def get_erasure_emails(requests: DataFrame) -> DataFrame:
    """Return the distinct normalized emails for which erasure was requested."""
    return (
        filter_by_request_type(requests, "erase")
        .select(email_match_key(col("email")))
        .dropna()
        .distinct()
    )


def candidate_pseudonyms(email: Column) -> Column:
    """Return the distinct pseudonyms of the raw and normalized email, or null if it is blank."""
    return when(
        normalize_text(email) != "",
        array_distinct(array(pseudonym(email), pseudonym(normalize_text(email)))),
    )


def resolve_erasure_targets(
    requests: DataFrame, protected: DataFrame, max_holders: int = MAX_IDS_PER_EMAIL
) -> DataFrame:
    """Resolve erasure requests to rows of ``request_id`` and customer ``id``, with no PII values.

    A request with an id yields one row with that id. A request without one yields a row per id, including null,
    among the stored rows matching its email's pseudonyms, or one row with ``found`` false if none match.
    ``by_address`` is false for a blank or placeholder email, which is never matched.
    """
    erasures = (
        filter_by_request_type(requests, "erase")
        .select("request_id", "id", "email")
        .distinct()
    )
    candidates = (
        erasures.select("email")
        .distinct()
        .withColumn(PSEUDONYM_COLUMN, explode(candidate_pseudonyms(col("email"))))
    )
    owners = skew_join(
        protected.select(PSEUDONYM_COLUMN, "id"),
        candidates.select(PSEUDONYM_COLUMN),
        PSEUDONYM_COLUMN,
        "left_semi",
    )
    owners = ScratchDir(requests.sparkSession, "owners").keep(owners.distinct())

    # max_holders + 1 ids are enough to detect a placeholder, so each task emits at most that many per pseudonym.
    rank = row_number().over(Window.partitionBy(PSEUDONYM_COLUMN).orderBy("id"))
    capped_owners = (
        owners.dropna(subset="id")
        .withColumn("rank", rank)
        .filter(col("rank") <= max_holders + 1)
    )
    counts = (
        candidates.join(capped_owners, PSEUDONYM_COLUMN, "left")
        .groupBy("email")
        .agg(count_distinct("id").alias("holders"))
    )
    identifying_emails = counts.filter(col("holders") <= max_holders).select(
        "email", lit(True).alias("by_address")
    )
    erasures = skew_join(erasures, identifying_emails, "email", "left").fillna(
        False, "by_address"
    )

    lookups = erasures.filter(col("id").isNull() & col("by_address"))
    lookups = lookups.select(
        "request_id",
        explode(candidate_pseudonyms(col("email"))).alias(PSEUDONYM_COLUMN),
    )
    matched = (
        skew_join(owners, lookups, PSEUDONYM_COLUMN)
        .select("request_id", struct("id").alias("owner"))
        .distinct()
    )
    is_found = col("id").isNotNull() | col("owner").isNotNull()
    return skew_join(erasures, matched, "request_id", "left").select(
        "request_id",
        coalesce("id", "owner.id").alias("id"),
        is_found.alias("found"),
        "by_address",
    )


def find_overdue_requests(
    requests: DataFrame, replies: DataFrame, audit_date: datetime.date
) -> DataFrame:
    """Find access and erasure requests that, as of ``audit_date``, were not answered within a calendar month.

    Uses the earliest reply dated between the request date and the audit date, inclusive.
    """
    subject_requests = requests.filter(col("request_type").isin("access", "erase"))
    subject_requests = subject_requests.select(
        "request_id", "id", "request_type", "requested_at"
    ).distinct()
    request_date = col("requested_at").cast("date")
    reply_date = col("answered_at").cast("date")
    valid_reply_time = when(
        reply_date.between(request_date, lit(audit_date)), col("answered_at")
    )
    joined = skew_join(
        subject_requests,
        replies.select("request_id", "answered_at").dropna().distinct(),
        "request_id",
        "left",
    )
    grouped = joined.groupBy(
        *subject_requests.columns, add_months(request_date, 1).alias("due_date")
    )
    overdue_cols = {
        "status": when(col("answered_at").isNull(), "unanswered").otherwise("late"),
        "days_overdue": date_diff(coalesce(reply_date, lit(audit_date)), "due_date"),
    }
    return (
        grouped.agg(F.min(valid_reply_time).alias("answered_at"))
        .withColumns(overdue_cols)
        .filter(col("days_overdue") > 0)
    )


def requester_rows(requests: DataFrame, protected: DataFrame) -> DataFrame:
    """Match each request to stored rows by id, by the pseudonym of its raw or normalized email, or by both.

    The OR condition is split into two equi-joins. The second excludes rows matched by the first, so the
    union needs no extra shuffle to deduplicate.
    """
    candidates = candidate_pseudonyms(col("email"))
    request_keys = (
        requests.select("request_id", "id", "email")
        .distinct()
        .withColumn("pseudonyms", candidates)
        .drop("email")
    )
    stored = protected.select("record_id", "id", PSEUDONYM_COLUMN)

    match_type = when(
        array_contains("pseudonyms", col(PSEUDONYM_COLUMN)), "both"
    ).otherwise("id")
    by_id = skew_join(stored, request_keys, "id").select(
        "request_id", "record_id", match_type.alias("matched_by")
    )
    lookups = request_keys.select(
        "request_id",
        col("id").alias("asked_id"),
        explode("pseudonyms").alias(PSEUDONYM_COLUMN),
    )
    by_email = skew_join(stored, lookups, PSEUDONYM_COLUMN).filter(
        ~(col("id") == col("asked_id")).eqNullSafe(True)
    )
    return by_id.union(by_email.select("request_id", "record_id", lit("email")))


def count_residual_records(requests: DataFrame, records: DataFrame) -> DataFrame:
    """For each erasure request, count the requester's records and others with its address in ``email`` or ``note``.

    Requests are never joined directly to records. Mentions are aggregated by address and id, and those under
    the requester's own id are subtracted from the address's total.
    """
    erasures = (
        filter_by_request_type(requests, "erase")
        .select("request_id", "id", email_match_key(col("email")))
        .distinct()
    )
    note_words = array_distinct(
        split(lower_ascii(coalesce("note", lit(""))), "[ \n<>,]+")
    )
    mentions = records.select(
        "id", posexplode(concat(array(normalize_text(col("email"))), note_words))
    )
    mentions = mentions.select(
        "id", col("col").alias("address"), (col("pos") == 0).alias("is_email")
    )
    mention_counts = ScratchDir(records.sparkSession, "residue").keep(
        skew_join(mentions, get_erasure_emails(requests), "address", "left_semi")
        .groupBy("address", "id")
        .agg(
            count_if("is_email").alias("own_emails"),
            count_if(~col("is_email")).alias("own_notes"),
        )
    )
    totals = mention_counts.groupBy("address").agg(
        F.sum("own_emails").alias("emails"), F.sum("own_notes").alias("notes")
    )
    requester_counts = (
        skew_join(records.select("id"), get_erasure_ids(requests), "id", "left_semi")
        .groupBy("id")
        .count()
    )

    joined = skew_join(erasures, requester_counts, "id", "left")
    joined = skew_join(
        skew_join(joined, totals, "address", "left"),
        mention_counts,
        ["address", "id"],
        "left",
    )
    return joined.select(
        "request_id",
        zeroifnull("count").alias("own_rows"),
        (zeroifnull("emails") - zeroifnull("own_emails")).alias("email_rows"),
        (zeroifnull("notes") - zeroifnull("own_notes")).alias("note_rows"),
    )
