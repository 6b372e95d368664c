"""The command line for the jobs that run on a schedule. Cluster settings come from spark-submit."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cloakroom.errors import CloakroomError
from cloakroom.functions.fakes import NameWords
from cloakroom.functions.secret import Secret
from cloakroom.operators.anonymization import Anonymizer
from cloakroom.operators.requests import get_erasure_ids
from cloakroom.operators.token_reports import with_token_status
from cloakroom.plans import (
    deidentification,
    erasure,
    full_erasure,
    key_management,
    protection,
)
from cloakroom.sources.formats import read_source
from cloakroom.sources.tables import Table, Warehouse
from cloakroom.streaming.landing import protect_arriving_files
from cloakroom.streaming.runner import StreamOptions

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _load_tables(
    spark: SparkSession, args: argparse.Namespace, *others: str
) -> list[Table]:
    """The customer table, the key table, and further tables beside the customers."""
    warehouse = Warehouse(spark, args.warehouse)
    key_warehouse = Warehouse(spark, args.key_warehouse or args.warehouse)
    return [
        warehouse.table(args.table),
        key_warehouse.table(args.key_table),
        *map(warehouse.table, others),
    ]


def deidentify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Take a landing folder through protection, anonymization and comparison."""
    seed = Secret(args.seed_file.read_bytes()) if args.seed_file else Secret.random()
    anonymizer = Anonymizer(
        NameWords.from_table(read_source(spark, args.words, "parquet")), seed
    )
    return deidentification.deidentify(spark, args.folder, args.warehouse, anonymizer)


def protect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a landing folder as a pseudonymized, encrypted table."""
    tables = _load_tables(spark, args, "rejected")
    protection.protect_folder(
        args.folder,
        *tables,
        args.columns,
        separator=args.separator,
        text_id=args.text_id,
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the files that arrive in a landing folder to the protected table."""
    options = StreamOptions(args.checkpoint, args.interval)
    protect_arriving_files(
        args.folder, *_load_tables(spark, args, "rejected"), options, args.columns
    ).awaitTermination()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of changes into the protected table."""
    customers, keys, set_aside = _load_tables(spark, args, "updates_without_id")
    protection.merge_updates(
        customers, keys, read_source(spark, args.updates, "parquet"), set_aside
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the stored tokens by their state."""
    customers, keys = _load_tables(spark, args)
    return with_token_status(customers.read(), keys.read()).groupBy("status").count()


def rotate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give every customer a new key and renew the stored tokens."""
    customers, keys, *others = _load_tables(spark, args, *args.other_tables)
    key_management.rotate_keys(keys, [customers, *others])


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the customers who asked from the key table, the protected table and, if given, the landing folder."""
    customers, keys, unidentified, *others = _load_tables(
        spark, args, "requests_without_id", *args.other_tables
    )
    requests = read_source(spark, args.requests, "parquet")
    erasure.erase_subjects(customers, keys, requests, unidentified)
    for table in others:
        erasure.delete_subjects(table, get_erasure_ids(requests))
    if args.folder:
        erasure.erase_from_folder(spark, args.folder, requests)


def forget(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Carry out erase requests, also those with only an address, in every store; verify it and keep receipts."""
    customers, keys, ledger, receipts, *others = _load_tables(
        spark, args, "erasures", "receipts", *args.other_tables
    )
    stores = full_erasure.Stores(
        customers, keys, others, {"landing_folder": args.folder} if args.folder else {}
    )
    erased = full_erasure.erase_from_all_stores(
        stores, read_source(spark, args.requests, "parquet"), ledger, receipts
    )
    return erased.groupBy("store_name").sum("rows_erased")


def purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete the rows and keys of customers who have been inactive since before a cutoff."""
    customers, keys, log = _load_tables(spark, args, "purge_log")
    erasure.purge_inactive(
        customers, keys, read_source(spark, args.activity, "parquet"), args.cutoff, log
    )
    return log.read().groupBy("purged").count()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cloakroom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Job, names_tables: bool = True, **required: str
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for name, text in {
            "warehouse": "folder of the stored tables",
            **required,
        }.items():
            options.add_argument(f"--{name}", required=True, help=text)
        if names_tables:
            options.add_argument(
                "--table",
                default="protected",
                help="customer table (default: %(default)s)",
            )
            options.add_argument(
                "--key-table", default="keys", help="key table (default: %(default)s)"
            )
            options.add_argument(
                "--key-warehouse",
                help="folder of the key table, if it is kept elsewhere",
            )
        return options

    landing = "landing folder of CSV files"
    options = command(
        deidentify,
        names_tables=False,
        folder=landing,
        words="Parquet table of words for fake names",
    )
    options.add_argument(
        "--seed-file",
        type=Path,
        help="file with a secret seed, to get the same fakes again",
    )
    one_load = command(protect, folder=landing)
    one_load.add_argument(
        "--separator",
        help="of all files (default: ';' if a file's header has one, else ',')",
    )
    one_load.add_argument(
        "--text-id",
        help="header of the column that identifies customers by its exact text",
    )
    stream = command(
        watch, folder=landing, checkpoint="shared folder for the stream's progress"
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job ends when it has caught up",
    )
    for options in (one_load, stream):
        options.add_argument(
            "--columns",
            nargs="+",
            default=["email"],
            help="columns to encrypt (default: email)",
        )
    command(merge, updates="Parquet table of changes")
    command(audit)
    command(rotate).add_argument(
        "--other-tables",
        nargs="+",
        default=[],
        help="further tables under the same keys",
    )
    for job in (erase, forget):
        options = command(job, requests="Parquet table of requests")
        options.add_argument("--folder", help=landing)
        options.add_argument(
            "--other-tables",
            nargs="+",
            default=[],
            help="tables to delete the customers' rows from",
        )
    options = command(
        purge, activity="Parquet table with id and updated_at of recent activity"
    )
    options.add_argument(
        "--cutoff",
        required=True,
        type=datetime.datetime.fromisoformat,
        help="date or time in UTC",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cloakroom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cloakroom {args.job.__name__}").getOrCreate()
    try:
        summary = args.job(spark, args)
    except CloakroomError as error:
        raise SystemExit(f"cloakroom: {error}") from error
    if summary is not None:
        summary.show(truncate=False)
