"""The command line: ``python -m wayledger COMMAND ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wayledger.catalog import discover_queries
from wayledger.metrics.definitions import METRICS, measure
from wayledger.plans import ingest, validation
from wayledger.plans.bootstrap import bootstrap, load_csv_sources
from wayledger.plans.merge import merge_folder, merge_landed
from wayledger.session import build_session
from wayledger.sources.tables import Tables, read_table, stream_table
from wayledger.sqlguard.guard import MAX_ROWS
from wayledger.sqlguard.serving import serve
from wayledger.storage.lake import Lake
from wayledger.storage.scratch import ScratchTable
from wayledger.streaming import documents, monitors

type Command = Callable[[SparkSession, argparse.Namespace], None]

# Per stream: the table that it follows and the function that starts it.
_STREAMS = {
    "queue": ("arrival_events", documents.queue_documents),
    "ingest": ("arrival_events", documents.ingest_documents),
    "merge": ("incoming_records", documents.merge_records),
    "metrics": ("metric_points", monitors.track_metrics),
    "alarms": ("metric_points", monitors.raise_alarms),
    "statements": ("query_log", monitors.watch_statements),
}

_ARGUMENTS = {
    "lake": "the lake's root folder",
    "tables": "a directory of input tables, each named NAME.parquet",
    "incoming": "a folder of JSON Lines records",
    "run_id": "a document's content tag",
    "sql": "one SELECT statement on booking_analytics",
}


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    """Write all rows to a new Parquet folder, or without one print the first of them."""
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_ROWS, truncate=False)


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the wide table from LAKE/raw/<source>/*.csv, or from Parquet tables."""
    lake = Lake(spark, args.lake)
    sources = Tables(spark, args.tables) if args.tables else load_csv_sources(lake)
    if args.expect:
        validation.record_expected_metrics(lake, sources)
    print(bootstrap(lake, sources))


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new bookings among a folder's records."""
    print(merge_folder(Lake(spark, args.lake), args.incoming))


def _merge_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new bookings of the runs that normalization has landed in the lake."""
    print(merge_landed(Lake(spark, args.lake), args.run_id))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take arrival events and OCR responses all the way into the wide table."""
    lake = Lake(spark, args.lake)
    tables = Tables(spark, args.tables)
    print(
        ingest.ingest(lake, tables["arrival_events"], tables["ocr_documents"])
        or "No records."
    )
    _write_or_show(ingest.ledger(lake).groupBy("outcome").count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a continuous job on the files that appear in an input table."""
    table, start = _STREAMS[args.job]
    if args.job == "ingest":
        start = partial(
            start, documents=partial(read_table, spark, args.tables, "ocr_documents")
        )
    rows = stream_table(spark, args.tables, table)
    start(Lake(spark, args.lake), rows, every=args.every).awaitTermination()


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the published table and record its baseline. Fails if a check does."""
    lake = Lake(spark, args.lake)
    reports = [validation.record_baseline(lake), validation.profile_columns(lake)]
    for report in reports:
        _write_or_show(report)
    if not all(report.filter("NOT ok").isEmpty() for report in reports):
        raise SystemExit("The published table failed a check.")


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set the published table against expected figures or rows. Fails if any departs."""
    lake = Lake(spark, args.lake)
    if args.rows:
        differences = validation.check_rows(lake, spark.read.parquet(args.rows))
        differences = differences.filter("verdict != 'equal'")
    else:
        expected = (
            spark.read.json(args.figures, multiLine=True) if args.figures else None
        )
        differences = validation.check_figures(lake, expected).filter("NOT ok")
    with ScratchTable(differences) as found:
        _write_or_show(found, args.output)
        if not found.isEmpty():
            raise SystemExit("The published table is not as expected.")


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll the wide table back to the last merge's backup, or to a named one."""
    restored = Lake(spark, args.lake).bookings.restore(args.backup)
    print("Restored." if restored else "There is no backup to restore.")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join small batches, and list the folders that neither readers nor backups need any more."""
    for store in Lake(spark, args.lake).stores():
        store.compact()
        for folder in store.unused_folders():
            print(folder)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show what became of one ingested document."""
    lake = Lake(spark, args.lake)
    parts = {"ledger": ingest.ledger(lake, args.run_id)}
    for dataset in ("records", "rejects", "warnings"):
        parts[dataset] = lake.records.read_run(dataset, args.run_id)
    parts["lineage"] = ingest.trace_bookings(lake, args.run_id)
    for name, rows in parts.items():
        _write_or_show(rows, args.output and f"{args.output}/{name}")


def _metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute named metrics on the published table."""
    rows = Lake(spark, args.lake).bookings.read().filter(args.where)
    figures = measure(rows, *args.names, by=args.by)
    _write_or_show(figures.orderBy(args.names[0], ascending=False), args.output)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send a statement through the read-only guard and show the reply."""
    log = spark.sql("SELECT 1L AS query_id, now() AS ts, ? AS sql_text", [args.sql])
    serve(Lake(spark, args.lake).bookings, log, args.timeout).show(
        truncate=False, vertical=True
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.tables), args.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayledger")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Command, *positional: str, output: bool = False
    ) -> argparse.ArgumentParser:
        title = run.__name__[1:].replace("_", "-")
        command = commands.add_parser(title, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for name in positional:
            command.add_argument(name, help=_ARGUMENTS[name])
        if output:
            command.add_argument(
                "--output", help="a new folder for the whole result, as Parquet"
            )
        return command

    command = add(_bootstrap, "lake")
    command.add_argument("--tables", help=_ARGUMENTS["tables"])
    command.add_argument(
        "--expect", action="store_true", help="first record figures for compare"
    )
    add(_merge, "lake", "incoming")
    add(_merge_runs, "lake").add_argument("--run-id", help="merge only this run")
    add(_ingest, "lake", "tables")
    command = add(_stream, "lake", "tables")
    command.add_argument("job", choices=_STREAMS)
    command.add_argument(
        "--every", help='such as "1 minute"; by default, stop once caught up'
    )
    add(_validate, "lake")
    given = add(_compare, "lake", output=True).add_mutually_exclusive_group()
    given.add_argument(
        "--figures", help="a JSON object of figures; by default the recorded ones"
    )
    given.add_argument(
        "--rows", help="Parquet with booking_id and any other wide columns"
    )
    add(_restore, "lake").add_argument(
        "--backup", help="a file name in the table's _backups"
    )
    add(_compact, "lake")
    add(_inspect, "lake", "run_id", output=True)
    command = add(_metrics, "lake", output=True)
    command.add_argument(
        "names", nargs="+", choices=METRICS, metavar="name", help="%(choices)s"
    )
    command.add_argument("--by", nargs="+", default=[], help="columns to group by")
    command.add_argument(
        "--where", default="true", help="a SQL condition on the bookings"
    )
    add(_ask, "lake", "sql").add_argument("--timeout", type=float, help="in seconds")
    command = add(_query, "tables", output=True)
    command.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n  {run.__doc__}" for name, run in discover_queries().items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wayledger").setLevel(logging.INFO)
    args.run(build_session("wayledger"), args)
