"""The command line. Each command is a few lines that hand its arguments to the library."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flagfall.catalog import discover_queries
from flagfall.operators.features import kept_trips
from flagfall.plans.interactive import open_trips
from flagfall.plans.run import StageFailed, run_stage, run_stages
from flagfall.plans.stage_log import read_audit_trail
from flagfall.plans.stages import STAGES, RunPaths
from flagfall.quality.health import check_folder_health
from flagfall.session import get_spark
from flagfall.sources.inventory import build_inventory
from flagfall.sources.layouts import LAYOUTS, conform
from flagfall.sources.raw import read_raw_trips
from flagfall.sources.sinks import require_no_path_overlap
from flagfall.sources.zones import read_zones
from flagfall.stores.compaction import TripStore, compact_and_report
from flagfall.stores.deliveries import (
    DeliveryStore,
    get_load_history,
    load_valid_deliveries,
)
from flagfall.streaming.demand import (
    BusySpells,
    HourlyZoneDemand,
    SlidingBoroughRevenue,
)
from flagfall.streaming.matching import ReversalMatching, TripDeduplication
from flagfall.streaming.months import LiveMonthlyReport, MonthlyBooks
from flagfall.streaming.staging import TripStaging

STREAM_JOBS = {
    "staging": TripStaging,
    "monthly-report": LiveMonthlyReport,
    "monthly-books": MonthlyBooks,
    "zone-demand": HourlyZoneDemand,
    "borough-revenue": SlidingBoroughRevenue,
    "busy-spells": BusySpells,
    "deduplication": TripDeduplication,
    "reversals": ReversalMatching,
}

logger = logging.getLogger(__name__)


class UsageError(Exception):
    """Arguments that are each valid but do not fit together."""


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out a command. Returns the exit status: 0, or 1 if a stage failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    try:
        args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except StageFailed as failure:
        logger.error("%s", failure)
        return 1
    return 0


def run(args: argparse.Namespace) -> None:
    """Run all five stages, from raw files to CSV reports."""
    run_stages(
        _spark(args), RunPaths(args.raw, args.zones, args.output), resume=args.resume
    ).show()


def stage(args: argparse.Namespace) -> None:
    """Run one stage."""
    [chosen] = (candidate for candidate in STAGES if candidate.name == args.name)
    run_stage(_spark(args), RunPaths(args.raw, args.zones, args.output), chosen)


def trail(args: argparse.Namespace) -> None:
    """Show the audit trail of a run: row counts, top zones, partitions, plans and times."""
    _save_or_show(read_audit_trail(_spark(args), f"{args.output}/logs"), args)


def sql(args: argparse.Namespace) -> None:
    """Query the views taxi_trips and taxi_zones."""
    spark = _spark(args)
    open_trips(spark, args.trips, args.zones)
    _save_or_show(spark.sql(args.statement), args)


def jobs(args: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def job(args: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder."""
    query = discover_queries()[args.name]
    options = {"output": args.output} if args.output else {}
    if options and "output" not in inspect.signature(query).parameters:
        raise UsageError(
            f"{args.name} stores nothing of its own; use --save to keep its result"
        )
    _save_or_show(query(_spark(args), args.data, **options), args)


def inventory(args: argparse.Namespace) -> None:
    """List the deliveries in raw folders with their rows, columns, time span and bytes."""
    _save_or_show(
        build_inventory(_spark(args), dict(args.folders)).orderBy(
            "layout", "source_file"
        ),
        args,
    )


def health(args: argparse.Namespace) -> None:
    """Alert on deliveries in a raw folder that are absent, empty or wrong as a whole."""
    _save_or_show(
        check_folder_health(_spark(args), args.raw).orderBy(
            "year_month", "source_file"
        ),
        args,
    )


def load(args: argparse.Namespace) -> None:
    """Add the trips of those raw files that a store does not hold yet."""
    spark = _spark(args)
    if args.skip_damaged:
        deliveries = load_valid_deliveries(spark, args.raw, args.output)
    else:
        require_no_path_overlap(spark, args.output, args.raw)
        store = DeliveryStore(spark, args.output)
        logger.info(
            "loaded %d files",
            store.load(conform(read_raw_trips(spark, args.raw, name_files=True))),
        )
        deliveries = get_load_history(store)
    _save_or_show(deliveries.orderBy("source_file"), args)


def append(args: argparse.Namespace) -> None:
    """Add the trips of raw files to a store by pickup month."""
    spark = _spark(args)
    require_no_path_overlap(spark, args.output, args.raw)
    TripStore(spark, args.output).append(
        kept_trips(conform(read_raw_trips(spark, args.raw, name_files=True)))
    )


def compact(args: argparse.Namespace) -> None:
    """Merge the small files of a store by pickup month."""
    _save_or_show(
        compact_and_report(TripStore(_spark(args), args.store)).orderBy(
            "pickup_year", "pickup_month"
        ),
        args,
    )


def stream(args: argparse.Namespace) -> None:
    """Let a stream job catch up on a raw folder, or keep it running."""
    job_type = STREAM_JOBS[args.name]
    needs_zones = job_type is SlidingBoroughRevenue
    if needs_zones and not args.zones:
        raise UsageError(f"{args.name} needs --zones")
    spark = _spark(args)
    options = {"zones": read_zones(spark, args.zones)} if needs_zones else {}
    stream_job = job_type(spark, args.output, **options)
    raw = stream_job.inbox(args.raw, layout=LAYOUTS.get(args.layout))
    if args.every:
        stream_job.start(raw, processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        _save_or_show(stream_job.catch_up(raw).read(), args)


def _spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_spark(args.master, dict(args.conf))


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        result.explain("formatted")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flagfall", description="Taxi trip analytics on PySpark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of the deployment",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_pair,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command, *shared_options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, parents=shared_options, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    paths, zones, result = _build_parent_parsers()
    add(run, paths, zones).add_argument(
        "--resume", action="store_true", help="skip stages that have finished"
    )
    add(stage, paths, zones).add_argument(
        "name", choices=[candidate.name for candidate in STAGES]
    )
    add(trail, result).add_argument("output", help="the output folder of a run")

    options = add(sql, zones, result)
    options.add_argument("statement")
    options.add_argument(
        "--trips", required=True, help="the transformed table of a run"
    )

    add(jobs)
    options = add(job, result)
    options.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of the names that 'jobs' lists",
    )
    options.add_argument(
        "--data",
        required=True,
        help="folder with trips.parquet, zones.parquet and the other tables",
    )
    options.add_argument(
        "--output",
        help="where the job keeps its tables, model or state; by default a new folder",
    )

    add(inventory, result).add_argument(
        "folders", nargs="+", type=_pair, metavar="LAYOUT=FOLDER"
    )
    add(health, result).add_argument(
        "--raw", required=True, help="folder of monthly .parquet files"
    )
    add(load, paths, result).add_argument(
        "--skip-damaged", action="store_true", help="list unreadable files and go on"
    )
    add(append, paths)
    add(compact, result).add_argument("store", help="the output folder of 'append'")

    options = add(stream, paths, zones, result)
    options.add_argument("name", choices=STREAM_JOBS)
    options.add_argument(
        "--layout",
        choices=LAYOUTS,
        help="of the files; by default that of those already there",
    )
    options.add_argument(
        "--every",
        help="keep running, and look for files this often, such as '10 minutes'",
    )
    return parser


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    paths, zones, result = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    paths.add_argument("--raw", required=True, help="folder of monthly .parquet files")
    paths.add_argument(
        "--output", required=True, help="folder for everything that the command stores"
    )
    zones.add_argument("--zones", help="zone lookup: a Parquet table or a .csv file")
    result.add_argument(
        "--rows", type=int, default=30, help="rows to print (default: %(default)s)"
    )
    result.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of printing it",
    )
    result.add_argument(
        "--explain", action="store_true", help="also print the plan of the result"
    )
    return paths, zones, result
