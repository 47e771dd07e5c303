"""The command line. Every command exits with 0 on success and 1 on failure."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.loading import (
    account_changes,
    branches,
    feed,
    full_load,
    ownership,
    quarantine,
)
from tallyhouse.operators.paging import MAX_LIMIT
from tallyhouse.plans import get_query_catalogue
from tallyhouse.portal.stored import ENDPOINTS, Portal
from tallyhouse.quality.history import QualityHistory
from tallyhouse.quality.suites import parse_suites, standard_suites
from tallyhouse.reports.views import register_views
from tallyhouse.schema import TABLES, Bank
from tallyhouse.session import build_session
from tallyhouse.sources.csv_extracts import parse_extracts, write_extracts
from tallyhouse.sources.database import DatabaseStore
from tallyhouse.sources.landing import read_landing
from tallyhouse.sources.store import ParquetStore, Store
from tallyhouse.streaming import jobs
from tallyhouse.streaming.deliveries import CsvIngestStream, read_deliveries
from tallyhouse.synthetic.defects import inject_defects
from tallyhouse.synthetic.generate import STANDARD_SIZES, generate_bank

log = logging.getLogger("tallyhouse")

Command = Callable[[SparkSession, argparse.Namespace], None]

_STORE_HELP = "a folder of stored tables, or a jdbc: URL"


def _erase_customers(store: ParquetStore, requests: DataFrame) -> DataFrame:
    store.recover()
    return ownership.erase_customers(Bank.of(store.read), requests, store)


# Maps each update kind to its handler and source landing table.
_UPDATES = {
    "append": (feed.append_transactions, "transaction_feed"),
    "upsert": (feed.upsert_transactions, "transaction_feed"),
    "accounts": (account_changes.merge_account_changes, "account_changes"),
    "erase": (_erase_customers, "customer_deletions"),
}

_STREAMS = {
    "load": jobs.TransactionLoad,
    "daily-totals": jobs.DailyTotals,
    "account-summary": jobs.AccountSummary,
    "quality": jobs.QualityMonitor,
    "settlement": jobs.PendingSettlement,
}


class QualityError(Exception):
    """Raised when one or more data quality checks fail."""


def _open_store(spark: SparkSession, location: str, by_month: bool = False) -> Store:
    if location.startswith("jdbc:"):
        return DatabaseStore.from_settings(spark, location)
    return ParquetStore(spark, location, by_month)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_LIMIT, truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    extracts = parse_extracts(spark, args.extracts)
    store = _open_store(spark, args.store, args.by_month)
    if not args.quarantine:
        full_load.load_bank(Bank(**extracts.complete()), store, args.keep_null_keys)
        return
    quarantine.quarantine_records(extracts.unreadable, args.quarantine)
    raw_bank = Bank(**extracts.tables)
    rejected_df = quarantine.load_with_quarantine(
        raw_bank, store, args.quarantine, args.today
    )
    counts = rejected_df.count(), extracts.unreadable.count()
    log.info(
        "set %d rows and %d unreadable records aside in %s", *counts, args.quarantine
    )


def _load_branches(spark: SparkSession, args: argparse.Namespace) -> None:
    records = branches.read_branch_files(spark, args.files)
    store = _open_store(spark, args.store, args.by_month)
    branches.load_branch_records(records, store, args.quarantine, datetime.now())


def _run_quality_checks(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.suites:
        suites = parse_suites(args.suites.read_text(encoding="utf-8"))
    else:
        suites = standard_suites(args.today, dict(args.rows))
    bank = Bank.of(_open_store(spark, args.store).read)
    results = (
        QualityHistory(spark, args.results)
        .run(bank, suites.values(), args.label)
        .collect()
    )
    for result in results:
        log.info(
            "%s: %d of %d rules passed",
            result.suite,
            result.rules_passed,
            result.rules_evaluated,
        )
    if not all(result.success for result in results):
        raise QualityError(f"rules failed; see {args.results}/reports/{args.label}")


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    sizes = {
        table: max(1, round(size * args.scale))
        for table, size in STANDARD_SIZES.items()
    }
    raw_bank = generate_bank(spark, args.today, sizes, args.seed)
    if args.faulty:
        raw_bank = inject_defects(raw_bank, args.today, args.seed).raw
    write_extracts(raw_bank, args.extracts)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    job, table = _UPDATES[args.kind]
    job(ParquetStore(spark, args.store), read_landing(spark, args.landing, table))


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> jobs.StreamJob:
    job_type = _STREAMS[args.job]
    if job_type is jobs.DailyTotals:
        return job_type(spark, args.folder, args.today)
    if job_type is jobs.PendingSettlement:
        return job_type(spark, args.folder)
    if not args.store:
        raise ValueError(f"{args.job} needs --store")
    store = _open_store(spark, args.store, by_month=True)
    if job_type is not jobs.TransactionLoad:
        return job_type(spark, args.folder, store)
    if not isinstance(store, ParquetStore):
        raise ValueError("a stream can only load into a folder of stored tables")
    return job_type(spark, args.folder, store, args.keep_null_keys)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job = _build_stream_job(spark, args)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    if args.format == "csv":
        csv_ingest = CsvIngestStream(
            spark, args.inbox, job.reads, f"{args.folder}/intake"
        )
        ingest_query = csv_ingest.start(**trigger)
        stream_df = csv_ingest.arrivals()
        if not args.every:
            ingest_query.awaitTermination()
    else:
        stream_df = read_deliveries(spark, args.inbox, job.reads)
    job_query = job.start(stream_df, **trigger)
    if args.every:
        spark.streams.awaitAnyTermination()
    else:
        job_query.awaitTermination()


def _parse_parameter(default: object, text: str) -> object:
    """Parse a parameter string into the type of its default value."""
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    return type(default)(text) if isinstance(default, int | float) else text


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_query_catalogue()[args.name]
    defaults = {
        name: param.default
        for name, param in inspect.signature(query).parameters.items()
    }
    raw_params = dict(param.split("=", 1) for param in args.parameters)
    params = {
        name: _parse_parameter(defaults.get(name), text)
        for name, text in raw_params.items()
    }
    _write_or_show(query(spark, args.landing, **params), args.output)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    endpoint = getattr(
        Portal(_open_store(spark, args.store), args.today), args.endpoint
    )
    raw_params = dict(param.split("=", 1) for param in args.parameters)
    params = {
        n: int(text) if n.endswith("id") and text else text
        for n, text in raw_params.items()
    }
    id_args = [params.pop("id")] if "id" in params else []
    _write_or_show(endpoint(*id_args, **params), args.output)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    register_views(Bank.of(_open_store(spark, args.store).read))
    _write_or_show(spark.sql(args.statement), args.output)


def _parse_row_bounds(text: str) -> tuple[str, tuple[int, int]]:
    table, min_rows, max_rows = text.split(":")
    if table not in TABLES:
        raise ValueError(table)
    return table, (int(min_rows), int(max_rows))


def _format_query_list() -> str:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in get_query_catalogue().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    date_opts = argparse.ArgumentParser(add_help=False)
    date_opts.add_argument(
        "--today", type=date.fromisoformat, default=date.today(), metavar="DATE"
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    partition_opts = argparse.ArgumentParser(add_help=False)
    partition_opts.add_argument(
        "--by-month",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="keep transactions in one folder for each month, as is the default",
    )

    def add_command(
        name: str, handler: Command, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    summary = "clean four CSV extracts and replace the stored tables"
    load = add_command("load", _load, summary, date_opts, partition_opts)
    load.add_argument(
        "extracts", help="the folder with customers.csv, accounts.csv and so on"
    )
    load.add_argument("store", help=_STORE_HELP)
    validation = load.add_mutually_exclusive_group()
    validation.add_argument(
        "--quarantine", metavar="FOLDER", help="set faulty rows aside here"
    )
    validation.add_argument(
        "--keep-null-keys", action="store_true", help="keep all keyless rows"
    )

    summary = (
        "load CSV files with differing headers, and quarantine the unreadable records"
    )
    load_branches = add_command(
        "load-branches", _load_branches, summary, partition_opts
    )
    load_branches.add_argument(
        "files", help="the folder with the branch offices' files"
    )
    load_branches.add_argument("store", help=_STORE_HELP)
    load_branches.add_argument(
        "quarantine", help="the folder for the unreadable records"
    )

    check = add_command(
        "check",
        _run_quality_checks,
        "run the quality suites; fail if any rule does",
        date_opts,
    )
    check.add_argument("store", help=_STORE_HELP)
    check.add_argument(
        "results", help="the folder for the history of runs and the reports"
    )
    check.add_argument("--label", default="latest", help="the report to replace")
    check.add_argument(
        "--suites", type=Path, metavar="JSON", help="use these rules instead"
    )
    check.add_argument(
        "--rows", type=_parse_row_bounds, nargs="+", default=[], metavar="TABLE:MIN:MAX"
    )

    generate = add_command(
        "generate", _generate, "write invented CSV extracts", date_opts
    )
    generate.add_argument("extracts", help="the folder to write to")
    generate.add_argument(
        "--scale", type=float, default=1.0, help="1 gives 543,000 rows"
    )
    generate.add_argument("--seed", type=int, default=42)
    generate.add_argument(
        "--faulty", action="store_true", help="plant the known defects"
    )

    update = add_command(
        "update", _update, "apply a feed, a change log or erasure requests"
    )
    update.add_argument("kind", choices=_UPDATES)
    update.add_argument("landing", help="the landing folder that holds the changes")
    update.add_argument("store", help="a folder of stored tables")

    stream = add_command(
        "stream", _stream, "keep a result current as files arrive", date_opts
    )
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("inbox", help="the folder in which files arrive")
    stream.add_argument(
        "folder", help="where the job keeps its result and its progress"
    )
    stream.add_argument(
        "--store", help="the tables to load into, or to look accounts up in"
    )
    stream.add_argument(
        "--keep-null-keys", action="store_true", help="load all keyless rows"
    )
    stream.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )

    query = add_command(
        "query", _query, "run a ready-made query over a landing folder", output_opts
    )
    query.formatter_class, query.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    query.add_argument(
        "name", choices=get_query_catalogue(), metavar="NAME", help="one of those below"
    )
    query.add_argument("landing", help="the folder of landing tables")
    query.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="the query's own"
    )

    ask = add_command(
        "ask",
        _ask,
        "answer a portal request from the stored tables",
        date_opts,
        output_opts,
    )
    ask.add_argument("store", help=_STORE_HELP)
    ask.add_argument("endpoint", choices=ENDPOINTS)
    ask.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="filters, paging or an id"
    )

    sql = add_command(
        "sql", _sql, "run SQL over the stored tables and the summary views", output_opts
    )
    sql.add_argument("store", help=_STORE_HELP)
    sql.add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (QualityError, FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
