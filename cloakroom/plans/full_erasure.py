"""Erasure jobs that also match customers by email and cover every data store.

Erasure destroys the pseudonyms used to look up a requester, so each request's targets are first written to a
ledger that contains no personal values. A rerun reads the targets from the ledger and completes the same erasure.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    explode,
    lit,
    transform,
    when,
)

from cloakroom.errors import VerificationError
from cloakroom.operators.encryption import replace_columns
from cloakroom.operators.requests import (
    email_match_key,
    resolve_erasure_targets,
    filter_by_request_type,
    candidate_pseudonyms,
)
from cloakroom.operators.skew import skew_join
from cloakroom.plans.erasure import delete_subjects, erase_from_folder
from cloakroom.schema import PERSONAL_COLUMNS, PSEUDONYM_COLUMN
from cloakroom.sources.landing import LandingFiles
from cloakroom.sources.scratch import ScratchDir
from cloakroom.sources.tables import Table

_CLEARED_COLUMNS = (*PERSONAL_COLUMNS, PSEUDONYM_COLUMN)


@dataclass(frozen=True)
class Stores:
    """The stores that hold customer data. Receipts identify tables by table name and folders by mapping key.

    Each plaintext table in ``clear_tables`` has ``id`` and ``email`` columns.
    """

    customers: Table
    keys: Table
    clear_tables: list[Table]
    landing_folders: Mapping[str, str]


def erase_by_email(
    customers: Table, keys: Table, requests: DataFrame, ledger: Table, unmatched: Table
) -> Table:
    """Process erasure requests that have no id, and append those that match no customer to ``unmatched``.

    The keys of matched customers are deleted. In all their rows, the personal columns and the pseudonym are set
    to null and ``erased`` is set to true. That column is null for other rows.
    """
    erasures_df = filter_by_request_type(requests, "erase").filter(col("id").isNull())
    with ScratchDir(requests.sparkSession, "erasure") as scratch:
        targets_df = scratch.keep(_resolve_targets(erasures_df, customers, ledger))
        unmatched_df = erasures_df.join(
            targets_df.filter(~col("found")), "request_id", "left_semi"
        )
        unmatched.append_missing(unmatched_df.distinct(), ["request_id"])
        _erase_protected(customers, keys, targets_df)
    return customers


def erase_from_all_stores(
    stores: Stores, requests: DataFrame, ledger: Table, receipts: Table
) -> DataFrame:
    """Apply erasure requests to all stores, verify by reading the stores back, and return the requests' receipts.

    A receipt records how many rows a request matched in a store before anything was erased.
    Protected rows are cleared as in `erase_by_email`. In plaintext tables and folders, a request also matches
    rows by email, and matched rows are deleted. Raises `VerificationError` if any matched data remains.
    """
    erasures_df = filter_by_request_type(requests, "erase")
    with ScratchDir(requests.sparkSession, "erasure") as scratch:
        targets_df = scratch.keep(
            _resolve_targets(erasures_df, stores.customers, ledger)
        )

        def compute_receipts(new_requests_df: DataFrame) -> DataFrame:
            new_targets_df = targets_df.join(new_requests_df, "request_id", "left_semi")
            return _count_matched_rows(
                stores, stores.customers.read(), new_targets_df, scratch
            )

        receipts_df = _get_or_compute_request_rows(
            receipts, erasures_df, compute_receipts
        )
        _erase_protected(stores.customers, stores.keys, targets_df)
        for table in stores.clear_tables:
            table.amend(
                lambda rows: _with_match_flag(
                    rows, targets_df, _email_match_key()
                ).filter("_reached"),
                lambda rows: _with_match_flag(rows, targets_df, _email_match_key())
                .filter("NOT _reached")
                .drop("_reached"),
            )
        for folder in stores.landing_folders.values():
            erase_from_folder(requests.sparkSession, folder, targets_df)

        identifiable_df = stores.customers.read().dropna(
            how="all", subset=list(_CLEARED_COLUMNS)
        )
        if (
            violation := _count_matched_rows(
                stores, identifiable_df, targets_df, scratch
            )
            .filter(col("rows_erased") > 0)
            .first()
        ):
            raise VerificationError(
                f"{violation.store_name} still holds rows of request {violation.request_id}"
            )
    return receipts_df


def _get_or_compute_request_rows(
    table: Table, requests: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the table's rows for the given requests, first computing and atomically adding rows for new requests."""
    if not table.recover().exists():
        table.replace(compute(requests))
    elif not (
        new_requests_df := requests.join(table.read(), "request_id", "left_anti")
    ).isEmpty():
        table.rewrite(
            lambda existing_df: existing_df.unionByName(compute(new_requests_df))
        )
    return table.read().join(requests, "request_id", "left_semi")


def _resolve_targets(requests: DataFrame, customers: Table, ledger: Table) -> DataFrame:
    """Return the requests' ledger rows with the ``email`` to match on, exploded to one row per match key (``mark``)."""
    resolved_df = _get_or_compute_request_rows(
        ledger,
        requests,
        lambda df: resolve_erasure_targets(df, customers.recover().read()),
    )
    details_df = requests.select(
        "request_id", "request_type", "email", col("id").isNull().alias("searching")
    ).distinct()
    targets_df = skew_join(resolved_df, details_df, "request_id").withColumn(
        "email", when(col("by_address"), col("email"))
    )
    pseudonym_keys = when(
        col("searching"),
        transform(candidate_pseudonyms(col("email")), _pseudonym_match_key),
    )
    match_keys = array_append(coalesce(pseudonym_keys, array()), _email_match_key())
    return targets_df.withColumn("mark", explode(match_keys))


def _email_match_key() -> Column:
    return email_match_key(col("email"))


def _pseudonym_match_key(pseudonym: Column | str = PSEUDONYM_COLUMN) -> Column:
    """Prefix the pseudonym with an uppercase letter so it cannot collide with a case-folded email."""
    return concat(lit("P"), pseudonym)


def _with_match_flag(
    rows: DataFrame, targets_df: DataFrame, match_key: Column
) -> DataFrame:
    """Add a ``_reached`` flag that is true when the row matches a target by id or match key."""
    for name, join_key in (("id", col("id")), ("mark", match_key)):
        lookup_df = (
            targets_df.select(
                col(name).alias("_wanted"), lit(True).alias(f"_by_{name}")
            )
            .dropna()
            .distinct()
        )
        rows = skew_join(
            rows.withColumn("_wanted", join_key), lookup_df, "_wanted", "left"
        ).drop("_wanted")
    return rows.withColumn("_reached", coalesce("_by_id", "_by_mark", lit(False))).drop(
        "_by_id", "_by_mark"
    )


def _erase_protected(customers: Table, keys: Table, targets_df: DataFrame) -> None:
    def nullify_identifiers(rows: DataFrame) -> DataFrame:
        flagged_df = _with_match_flag(rows, targets_df, _pseudonym_match_key())
        is_matched = col("_reached")
        is_erased = when(is_matched, True).otherwise(
            col("erased") if "erased" in rows.columns else None
        )
        cleared_df = replace_columns(
            flagged_df,
            {name: when(~is_matched, col(name)) for name in _CLEARED_COLUMNS},
        )
        return cleared_df.withColumn("erased", is_erased).drop("_reached")

    delete_subjects(keys, targets_df)
    customers.amend(
        lambda rows: _with_match_flag(rows, targets_df, _pseudonym_match_key()).filter(
            "_reached"
        ),
        nullify_identifiers,
    )


def _count_matched_rows(
    stores: Stores, protected_df: DataFrame, targets_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return the matched row count (``rows_erased``) per request and ``store_name``.

    Requests are never joined to individual rows. Rows are pre-aggregated by id and match key, and each request's
    total uses inclusion-exclusion: matches by id, plus matches by match key, minus matches by both.
    """
    folders = {
        name: LandingFiles.open(protected_df.sparkSession, path)
        for name, path in stores.landing_folders.items()
    }
    store_dfs = {
        stores.customers.name: protected_df.select("id", _pseudonym_match_key()),
        stores.keys.name: stores.keys.read().select("id", lit(None)),
        **{
            table.name: table.read().select("id", _email_match_key())
            for table in stores.clear_tables
        },
        **{
            name: landing.standard_records().select("id", _email_match_key())
            for name, landing in folders.items()
        },
    }
    labeled_dfs = (
        df.toDF("id", "mark").withColumn("store_name", lit(name))
        for name, df in store_dfs.items()
    )
    matched_df = _with_match_flag(
        reduce(DataFrame.union, labeled_dfs), targets_df, col("mark")
    ).filter("_reached")
    counts_df = scratch.keep(matched_df.groupBy("store_name", "id", "mark").count())

    def compute_signed_counts(sign: int, *join_keys: str) -> DataFrame:
        totals_df = counts_df.groupBy("store_name", *join_keys).agg(
            (sign * F.sum("count")).alias("rows")
        )
        request_keys_df = targets_df.select("request_id", *join_keys).distinct()
        return skew_join(request_keys_df, totals_df, join_keys).select(
            "request_id", "store_name", "rows"
        )

    zeros_df = targets_df.select("request_id", explode(lit(list(store_dfs))), lit(0))
    terms_df = reduce(
        DataFrame.union,
        [
            compute_signed_counts(1, "id"),
            compute_signed_counts(1, "mark"),
            compute_signed_counts(-1, "id", "mark"),
            zeros_df,
        ],
    )
    return terms_df.groupBy("request_id", "store_name").agg(
        F.sum("rows").alias("rows_erased")
    )
