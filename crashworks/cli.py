"""The command line. Run it through ``spark-submit main.py`` or ``python -m crashworks``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

import yaml
from pyspark.sql import SparkSession

from crashworks.catalog import STREAMS, batch_queries
from crashworks.jobs.current_units import CurrentUnits
from crashworks.jobs.ingest import ExtractWarehouse
from crashworks.jobs.make_casualties import MakeCasualties
from crashworks.jobs.person_history import PersonHistory
from crashworks.jobs.report_config import ConfigError, ReportConfig
from crashworks.jobs.reports import ReportJob
from crashworks.session import create_session
from crashworks.sources.csv_tables import InputError
from crashworks.sources.tables import read_table, read_tables
from crashworks.storage.outputs import OutputError, claim_output, get_overwrite_writer
from crashworks.storage.scratch import scratch_scope
from crashworks.streaming.feeds import Feed
from crashworks.streaming.running_totals import SpeedingMakes

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 2 for unusable settings, input or output."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crashworks").setLevel(logging.INFO)
    shared_session = SparkSession.getActiveSession()
    try:
        with scratch_scope():
            args.command(args)
    except (ConfigError, InputError, OutputError) as error:
        logger.error("%s", error)
        return 2
    finally:
        if shared_session is None and (own_session := SparkSession.getActiveSession()):
            own_session.stop()
    return 0


def _reports(args: argparse.Namespace) -> None:
    """Run the ten analyses on CSV extracts and store a text report for each."""
    spark = create_session("crashworks reports")
    ReportJob(spark, ReportConfig.load(spark, args.config)).run(resume=args.resume)


def _list(_: argparse.Namespace) -> None:
    """Show the queries that can be run."""
    entries = [
        f"{name}\n    {inspect.getdoc(query).splitlines()[0]}\n"
        for name, query in batch_queries().items()
    ]
    sys.stdout.write("".join(sorted(entries)))


def _query(args: argparse.Namespace) -> None:
    """Run a query on Parquet tables and replace <output>/<name>.parquet by its result."""
    query = batch_queries().get(args.name)
    if query is None:
        raise ConfigError(
            f"There is no query {args.name!r}. The list command shows them all."
        )
    accepted = inspect.getfullargspec(query).kwonlyargs
    options = {
        name: yaml.safe_load(value)
        for name, _, value in (option.partition("=") for option in args.options)
    }
    if unknown := sorted(options.keys() - accepted):
        raise ConfigError(
            f"{args.name} has no option {unknown[0]!r}. It takes: {', '.join(accepted) or 'none'}"
        )
    if "output" in accepted:
        options.setdefault("output", args.output)
    spark = create_session(f"crashworks {args.name}")
    path = claim_output(spark, args.output, f"{args.name}.parquet")
    get_overwrite_writer(query(spark, args.tables, **options), path).parquet(path)
    logger.info("Wrote %s", path)


def _ingest(args: argparse.Namespace) -> None:
    """Load the new CSV files below a folder into typed tables, and quarantine broken lines."""
    spark = create_session("crashworks ingest")
    logger.info(
        "Loaded %d new files.",
        ExtractWarehouse(spark, args.output).ingest_folder(args.deliveries),
    )


def _upsert_units(args: argparse.Namespace) -> None:
    """Merge one load of units into the table of current units."""
    spark = create_session("crashworks upsert-units")
    CurrentUnits(spark, args.output).apply(
        args.load_id, read_table(spark, args.tables, "units")
    )


def _refresh_casualties(args: argparse.Namespace) -> None:
    """Add one load of units and persons to the casualties per make."""
    spark = create_session("crashworks refresh-casualties")
    MakeCasualties(spark, args.output).apply(
        args.load_id, *read_tables(spark, args.tables, "units", "primary_person")
    )


def _track_persons(args: argparse.Namespace) -> None:
    """Merge one load of persons into the history of their corrections."""
    spark = create_session("crashworks track-persons")
    PersonHistory(spark, args.output).apply(
        args.load_id, read_table(spark, args.tables, "primary_person")
    )


def _stream(args: argparse.Namespace) -> None:
    """Follow the Parquet files that arrive in <landing>/<table>."""
    job = STREAMS[args.name]
    if (job is SpeedingMakes) != (args.tables is not None):
        raise ConfigError(
            "--tables goes with the stream speeding_makes, and only with it."
        )
    stored = [args.tables] if args.tables else []
    feed = Feed(args.landing, args.files_per_batch, args.interval)
    job(create_session(f"crashworks {args.name}"), args.output, *stored).start(
        feed
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="crashworks", description="Analytics over road-collision records."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(function, *folders: str) -> argparse.ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        command.set_defaults(command=function)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return command

    reports = add(_reports)
    reports.add_argument(
        "--config",
        required=True,
        help="path or URI of a YAML file such as conf/reports.yaml",
    )
    reports.add_argument(
        "--resume",
        action="store_true",
        help="keep the reports that a stopped run finished",
    )

    add(_list)
    query = add(_query, "tables", "output")
    query.add_argument("name")
    query.add_argument(
        "--set", dest="options", action="append", default=[], metavar="OPTION=VALUE"
    )

    add(_ingest, "deliveries", "output")
    for function in (_upsert_units, _refresh_casualties, _track_persons):
        add(function, "tables", "output").add_argument(
            "--load-id", required=True, help="a load counts once per id"
        )

    stream = add(_stream, "landing", "output")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--tables",
        metavar="FOLDER",
        help="the stored units and persons, for speeding_makes",
    )
    stream.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    stream.add_argument(
        "--interval",
        help='such as "5 minutes"; without it the stream stops once it has caught up',
    )
    return parser
