"""The command line: ``python -m sunwake``, or ``spark-submit sunwake/__main__.py`` on a cluster."""

import argparse
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sunwake.functions.times import epoch_ms
from sunwake.jobs import history
from sunwake.jobs.export import export_csv, export_json, generate_logs
from sunwake.jobs.setup import loads, register_tables, set_up_tables, status
from sunwake.jobs.state import merge_records
from sunwake.jobs.upgrade import upgrade_catalog
from sunwake.jobs.upload import upload
from sunwake.layout import DEFAULT_DEVICE
from sunwake.operators.synthetic import DEFAULT_RECORD_COUNT
from sunwake.plans import discover_queries
from sunwake.session import build_session
from sunwake.sources.catalog_files import load_catalog
from sunwake.sources.logs import LogFolder
from sunwake.sources.store import Store
from sunwake.streaming.latest import follow_logs
from sunwake.streaming.runs import Run

_HELP = {
    "store": "the folder with the latest state and history",
    "catalog": "the signal catalog, a JSON file",
    "old_catalog": "the catalog that the store has now",
    "logs": "a CSV log or a folder of them",
    "records": "a Parquet table of typed records",
    "output": "the folder to write to",
}


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables that are missing, and seed the state."""
    set_up_tables(
        Store(spark, args.store),
        load_catalog(spark, args.catalog),
        publish=not args.no_publish,
    )
    _status(spark, args)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the size and last write of both tables."""
    status(Store(spark, args.store)).show(truncate=False)


def _loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the label and the counts of the newest loads."""
    loads(Store(spark, args.store)).sort("loaded_at", ascending=False).show(
        args.count, truncate=False
    )


def _name(spark: SparkSession, args: argparse.Namespace) -> None:
    """Enter both tables in Spark's catalog, which outlasts this command if it is a metastore."""
    print(*register_tables(Store(spark, args.store), args.database), sep="\n")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over the tables telemetry_latest and telemetry."""
    register_tables(Store(spark, args.store))
    _save_or_show(spark.sql(args.query), args.output)


def _upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the latest state to a new catalog. Stop its writers first."""
    old = load_catalog(spark, args.old_catalog)
    new = load_catalog(spark, args.catalog)
    for kind, columns in (
        upgrade_catalog(Store(spark, args.store), old, new)._asdict().items()
    ):
        print(f"{kind}: {', '.join(columns) or 'none'}")


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge typed records into the latest state. A null that a record lists in _present clears the field."""
    merge_records(spark.read.parquet(args.records), Store(spark, args.store))


def _upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upload logs to the latest state or, in batch mode, to history."""
    catalog = load_catalog(spark, args.catalog) if args.catalog else None
    logs = LogFolder(spark, args.logs, device_id=args.device)
    outcomes = upload(logs, Store(spark, args.store), args.mode, catalog, args.label)
    counts = (
        f"nvl(sum({name}), 0) AS {name}" for name in ("total", "loaded", "failed")
    )
    outcomes.selectExpr("count(*) AS logs", *counts).show()


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge each new log in a folder into the latest state."""
    logs = LogFolder(spark, args.logs, device_id=args.device)
    run = Run(args.checkpoint, args.every)
    store = Store(spark, args.store)
    catalog = load_catalog(spark, args.catalog)
    query = follow_logs(
        logs,
        run,
        store,
        catalog,
        args.max_files,
        wall_clock=args.wall_clock,
        own_ids=args.own_ids,
    )
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reproducible test logs."""
    device = (
        f"'{DEFAULT_DEVICE}'" if args.devices == 1 else "format_string('car-%06d', id)"
    )
    fleet = spark.range(args.devices).selectExpr(f"{device} AS device_id")
    start_ms = time.time_ns() // 1_000_000 if args.start is None else args.start
    written = generate_logs(
        fleet,
        load_catalog(spark, args.catalog),
        args.output,
        start_ms,
        args.records,
        args.seed,
    )
    written.selectExpr(
        "count(DISTINCT device_id) AS devices", "count(*) AS records"
    ).show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write records as CSV logs or JSON requests."""
    export = export_csv if args.format == "csv" else export_json
    export(
        spark.read.parquet(args.records), load_catalog(spark, args.catalog), args.output
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the readings that history lacks."""
    history.backfill(spark.read.parquet(args.records), Store(spark, args.store).history)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite history with one row per reading, and list the folders that this has superseded."""
    stored = Store(spark, args.store).history
    history.compact(stored)
    print(*stored.table.commits.superseded(), sep="\n")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made queries on a dataset."""
    _save_or_show(discover_queries()[args.name](spark, args.dataset), args.output)


def _save_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunwake", description="Solar-car fleet telemetry on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for path in paths:
            options.add_argument(path, help=_HELP[path.lstrip("-")])
        return options

    options = command(_setup, "store", "catalog")
    options.add_argument(
        "--no-publish",
        action="store_true",
        help="keep no feed of changes for subscribers",
    )
    command(_status, "store")
    command(_loads, "store").add_argument(
        "--count", type=int, default=20, help="how many loads to show"
    )
    command(_name, "store").add_argument(
        "--database", help="by default the current one"
    )
    command(_sql, "store", "--output").add_argument("query", help="a Spark SQL query")
    command(_upgrade, "store", "old_catalog", "catalog")
    command(_merge, "records", "store")

    options = command(_upload, "logs", "store", "--catalog")
    options.add_argument("--mode", choices=["stream", "batch"], default="stream")
    options.add_argument(
        "--label",
        help="a name for this upload, so that repeating it writes nothing twice",
    )
    options.add_argument("--device", help="the vehicle that the logs come from")

    options = command(_follow, "logs", "store", "catalog")
    options.add_argument(
        "--checkpoint", required=True, help="where the stream saves its position"
    )
    options.add_argument(
        "--every", help="keep running and look this often, such as '1 second'"
    )
    options.add_argument(
        "--max-files", type=int, help="the most logs in one micro-batch"
    )
    options.add_argument(
        "--wall-clock",
        action="store_true",
        help="stamp records with the time of their write",
    )
    options.add_argument(
        "--own-ids",
        action="store_true",
        help="let a record's id column name its vehicle",
    )
    options.add_argument("--device", help="the vehicle that the logs come from")

    options = command(_generate, "output", "catalog")
    options.add_argument("--devices", type=int, default=1)
    options.add_argument(
        "--records", type=int, default=DEFAULT_RECORD_COUNT, help="records per device"
    )
    options.add_argument(
        "--start",
        type=epoch_ms,
        help="the first record's ISO-8601 time; now by default",
    )
    options.add_argument("--seed", type=int, default=0)

    command(_export, "records", "output", "catalog").add_argument(
        "--format", choices=["csv", "json"], default="csv"
    )
    command(_backfill, "records", "store")
    command(_compact, "store")

    options = command(_query, "--output")
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    options.add_argument(
        "dataset", help="a folder with one Parquet table for each kind of fleet data"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sunwake").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"sunwake: {error}\n")
