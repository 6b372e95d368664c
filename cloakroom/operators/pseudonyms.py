"""Hash-based pseudonymization, pseudonym history, and quality and risk checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    translate,
    when,
    zeroifnull,
)

from cloakroom.errors import AlreadyProtectedError
from cloakroom.functions.digests import hmac_pseudonym, pseudonym
from cloakroom.functions.secret import Secret
from cloakroom.functions.text import normalize_text, mail_domain
from cloakroom.operators.encryption import get_encrypted_columns
from cloakroom.operators.skew import SLICE_COLUMN, split_into_ordered_slices, skew_join
from cloakroom.schema import PSEUDONYM_COLUMN, column, require_column
from cloakroom.sources.scratch import ScratchDir

# Turkish letters and their ASCII transliterations in email addresses.
_TURKISH_LETTERS = "çğıöşüÇĞİÖŞÜ"
_ASCII_EQUIVALENTS = "cgiosucgiosu"


def pseudonymize(
    rows: DataFrame,
    source: str = "email",
    output: str = PSEUDONYM_COLUMN,
    secret: Secret | None = None,
) -> DataFrame:
    """Set ``output`` to the SHA-256 of the exact text of ``source``, or to its HMAC if ``secret`` is given.

    Without a secret, anyone who can guess a value can confirm it; see `assess_dictionary_attack_risk`.
    Encrypted columns are rejected, because the hash of a token does not identify a customer.
    """
    name = require_column(rows, source)
    if name in get_encrypted_columns(rows):
        raise AlreadyProtectedError(
            f"{name} is encrypted; pseudonyms are made from clear text"
        )
    value = column(name)
    digest = (
        pseudonym(value)
        if secret is None
        else hmac_pseudonym(rows.sparkSession, value, secret)
    )
    return rows.withColumn(output, digest)


def build_pseudonym_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a customer's consecutive updates with the same pseudonym.

    Deletes have a null pseudonym. A customer with many updates can span several slices, so runs are detected
    within each slice and then merged across slice boundaries using one summary row per customer and slice.
    """
    order_cols = ["changed_at", "update_id"]
    pseudonym_expr = when(
        col("change_type") != "delete", pseudonym(col("email"))
    ).alias(PSEUDONYM_COLUMN)
    changes = (
        updates.filter(col("id").isNotNull())
        .select("id", *order_cols, pseudonym_expr)
        .distinct()
    )
    sliced = split_into_ordered_slices(
        changes, ["id", *order_cols], ScratchDir(updates.sparkSession, "history")
    )

    # Wrap in a struct to distinguish a null pseudonym from having no previous update.
    state = struct(PSEUDONYM_COLUMN)
    window = Window.partitionBy("id", SLICE_COLUMN).orderBy(*order_cols)
    run_starts = sliced.withColumn(
        "differs", ~state.eqNullSafe(lag(state).over(window))
    ).filter("differs")
    runs = run_starts.withColumns(
        {"run_no": row_number().over(window), "ends": lead("changed_at").over(window)}
    )

    # Safe to broadcast: only a slice's first and last customers can span slices, giving at most two rows per slice.
    with_boundaries = runs.join(
        broadcast(_compute_slice_boundaries(runs)), ["id", SLICE_COLUMN], "left"
    )
    return with_boundaries.filter(col("run_no") > zeroifnull("continued")).select(
        "id",
        (col("run_no") + zeroifnull("run_offset")).alias("version_no"),
        PSEUDONYM_COLUMN,
        col("changed_at").alias("valid_from"),
        coalesce("ends", "next_start").alias("valid_to"),
    )


def _compute_slice_boundaries(runs: DataFrame) -> DataFrame:
    """For each slice of a multi-slice customer, compute whether its first run is ``continued`` from the
    previous slice (1 or 0), its run number offset, and the start time of the first run after it.
    """
    state = struct(PSEUDONYM_COLUMN)
    summary = runs.groupBy("id", SLICE_COLUMN).agg(
        count("*").alias("runs"),
        min_by(struct(state.alias("state"), "changed_at", "ends"), "run_no").alias(
            "first"
        ),
        max_by(state, "run_no").alias("last_state"),
    )
    window = Window.partitionBy("id").orderBy(SLICE_COLUMN)
    preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
    following_slices = (
        Window.partitionBy("id")
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = summary.withColumns(
        {
            "continued": col("first.state")
            .eqNullSafe(lag("last_state").over(window))
            .cast("int"),
            "spans": lag(SLICE_COLUMN).over(window).isNotNull()
            | lead(SLICE_COLUMN).over(window).isNotNull(),
        }
    )
    continued = col("continued")
    new_run_start = when(continued == 1, col("first.ends")).otherwise(
        col("first.changed_at")
    )
    return flagged.filter("spans").select(
        "id",
        SLICE_COLUMN,
        "continued",
        (
            zeroifnull(F.sum(col("runs") - continued).over(preceding_slices))
            - continued
        ).alias("run_offset"),
        F.min(new_run_start).over(following_slices).alias("next_start"),
    )


def summarize_pseudonyms(protected: DataFrame, records: DataFrame) -> DataFrame:
    """Return row counts, time span and latest balance per pseudonym across stored and new rows, without decrypting."""
    columns = (PSEUDONYM_COLUMN, "updated_at", "record_id", "balance")
    stored = protected.select(*columns, lit(False).alias("is_new"))
    incoming = pseudonymize(records).select(*columns, lit(True).alias("is_new"))
    return (
        stored.unionByName(incoming)
        .filter(col(PSEUDONYM_COLUMN).isNotNull())
        .groupBy(PSEUDONYM_COLUMN)
        .agg(
            count_if(~col("is_new")).alias("stored_rows"),
            count_if("is_new").alias("new_rows"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
            max_by("balance", struct("updated_at", "is_new", "record_id")).alias(
                "latest_balance"
            ),
        )
    )


def find_shared_pseudonyms(records: DataFrame) -> DataFrame:
    """Find pseudonyms that map to multiple ids and therefore do not uniquely identify a customer."""
    identity_counts = (
        records.dropna(subset=["id", "email"])
        .groupBy("email", "id", "tcnumber")
        .count()
    )
    per_email = identity_counts.groupBy("email").agg(
        count_distinct("id").alias("id_count"),
        F.min("id").alias("first_id"),
        F.sum("count").alias("row_count"),
        count_distinct("tcnumber").alias("national_id_count"),
    )
    shared = per_email.filter(col("id_count") > 1)
    return shared.select(
        pseudonym(col("email")).alias(PSEUDONYM_COLUMN), *shared.columns[1:]
    )


def find_customers_with_multiple_pseudonyms(records: DataFrame) -> DataFrame:
    """Find customers with multiple pseudonyms, and flag those whose emails are all equal after normalization."""
    email_counts = records.dropna(subset=["id", "email"]).groupBy("id", "email").count()
    sort_key = struct(
        (-col("count")).alias("rarity"), pseudonym(col("email")).alias(PSEUDONYM_COLUMN)
    )
    per_normalized_email = email_counts.groupBy("id", normalize_text(col("email"))).agg(
        count("*").alias("spellings"), F.min(sort_key).alias("rank")
    )
    per_customer = per_normalized_email.groupBy("id").agg(
        F.sum("spellings").alias("pseudonym_count"),
        count("*").alias("folded_count"),
        (count("*") == 1).alias("spelling_only"),
        F.min("rank")[PSEUDONYM_COLUMN].alias("main_pseudo_id"),
    )
    return per_customer.filter(col("pseudonym_count") > 1)


def assess_dictionary_attack_risk(
    protected: DataFrame, records: DataFrame
) -> DataFrame:
    """Flag stored pseudonyms that can be re-identified from a known email or guessed from the row's name.

    Each name is tried as ``first.last`` at every domain with at least 1% of the known emails, which limits
    the search to 100 domains. The output holds only the record id and two flags, never an email address.
    """
    emails = records.dropna(subset="email").groupBy("email").count()
    emails = (
        pseudonymize(emails)
        .withColumn("domain", mail_domain(col("email")))
        .drop("email")
    )
    emails = ScratchDir(records.sparkSession, "addresses").keep(emails)
    domain_counts = emails.dropna().groupBy("domain").agg(F.sum("count").alias("count"))
    is_common = col("count") * 100 >= domain_counts.agg(F.sum("count")).scalar()
    common_domains = (
        domain_counts.filter(is_common).agg(collect_list("domain")).scalar()
    )
    known_pseudonyms = emails.select(PSEUDONYM_COLUMN, lit(True).alias("known"))

    local_part = translate(
        normalize_text(translate("name_", _TURKISH_LETTERS, _ASCII_EQUIVALENTS)),
        " ",
        ".",
    )
    stored = protected.dropna(subset=PSEUDONYM_COLUMN).select(
        "record_id", PSEUDONYM_COLUMN, local_part.alias("local_part")
    )
    is_guessable = exists(
        "domains",
        lambda domain: pseudonym(concat("local_part", lit("@"), domain))
        == col(PSEUDONYM_COLUMN),
    )
    return (
        skew_join(stored, known_pseudonyms, PSEUDONYM_COLUMN, "left")
        .withColumn("domains", common_domains)
        .select(
            "record_id",
            col("known").isNotNull().alias("known_address"),
            is_guessable.eqNullSafe(True).alias("guessed_from_name"),
        )
    )
