"""Product analytics for mobile-game events. Each command is one job for a scheduler to call."""

import argparse
import json
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally import catalog
from playtally.learning import clusters, forecasts
from playtally.models.staging import stage_loaded_events
from playtally.plans import (
    daily,
    deliveries,
    erasure,
    ingest,
    layout,
    layout_reports,
    marts,
    quarantine,
    refresh,
)
from playtally.quality import suite
from playtally.runtime import get_session
from playtally.sources import landing
from playtally.sources.inputs import input_path, read_input
from playtally.sources.table import Table, event_table, write_table
from playtally.sources.warehouse import Warehouse, named_event_table
from playtally.streaming import leakage, metrics
from playtally.streaming.landing import (
    landing_health_table,
    stream_ingest,
    stream_landing_folder_health,
)
from playtally.streaming.runner import FILES_PER_BATCH

# Exit codes, in addition to 0 (success), 1 (error) and 2 (usage error).
EXIT_TESTS_FAILED = 3
EXIT_DATA_NOT_READY = 75
MIB = 2**20

# Maps each typed event stream to its start function and sink table factory.
EVENT_STREAMS = {
    "live_sessions": (metrics.stream_session_facts, metrics.session_table),
    "live_daily_users": (metrics.stream_daily_active_users, metrics.daily_user_table),
    "hourly_revenue": (metrics.stream_hourly_revenue, metrics.hourly_revenue_table),
    "leakage_alerts": (leakage.stream_leakage_alerts, leakage.alert_table),
}


class CommandContext:
    """Parsed options and resolved tables for a single command invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.landing_root = options.landing or self.path("events")
        self.events = named_event_table(
            spark,
            f"{options.namespace}.game_events",
            input_path(options.data_dir, "game_events"),
        )
        self.quarantine = quarantine.quarantine_table(spark, self.path("quarantine"))
        self.warehouse = Warehouse(spark, options.namespace, self.path("warehouse"))

    def path(self, name: str) -> str:
        """Return the path of `name` under the data directory."""
        return f"{self.options.data_dir}/{name}"

    def input(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_input(self.spark, self.options.data_dir, name)

    def staged_events(self) -> DataFrame:
        """Read the event table and apply the staging transformations."""
        return stage_loaded_events(self.events.read())

    def landed(self) -> DataFrame:
        """Read raw landing events for the run date, or for all dates if none is given."""
        dates = self.options.run_date and [self.options.run_date]
        return landing.read_landing(self.spark, self.landing_root, dates)

    def show(self, df: DataFrame) -> None:
        """Print the first rows of a result."""
        df.show(self.options.rows, truncate=60)


Option = tuple[str, dict]
Job = Callable[[CommandContext], int | None]
COMMANDS: dict[str, tuple[Job, Sequence[Option]]] = {}


def _option(name: str, help_text: str, **settings) -> Option:
    return name, {"help": help_text, **settings}


def _date_option(name: str, help_text: str, **settings) -> Option:
    return _option(
        name, help_text, type=date.fromisoformat, metavar="YYYY-MM-DD", **settings
    )


COMMON_OPTIONS = (
    _option("--data-dir", "the folder of the game's tables", required=True),
    _option("--landing", "the landing area (default: DATA_DIR/events)"),
    _option(
        "--namespace", "the catalog namespace of events and models", default="playtally"
    ),
    _option("--rows", "how many rows of a result to print", type=int, default=50),
    _option(
        "--set",
        "override a Spark setting",
        action="append",
        default=[],
        metavar="KEY=VALUE",
    ),
)
RUN_DATE = _date_option("--run-date", "the day to work on", required=True)
OPTIONAL_RUN_DATE = _date_option("--run-date", "only this landing date (default: all)")
TARGET_SIZE = _option(
    "--target-mib",
    "the size of a file",
    type=int,
    default=layout.TARGET_FILE_BYTES // MIB,
)
INTERVAL = _option(
    "--interval", "keep running, with a batch every so often, such as '5 minutes'"
)
MODEL_DIR = _option(
    "--model-dir", "the --out-dir that the model was fitted with", required=True
)


def _command(name: str, *options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = job, (*options, *COMMON_OPTIONS)
        return job

    return register


def _print_reports(reports: Iterable) -> None:
    for report in reports:
        print(json.dumps(asdict(report), default=str))


@_command(
    "daily",
    RUN_DATE,
    _option(
        "--inventory", "take the file listing from landing_objects", action="store_true"
    ),
    _option(
        "--strict",
        f"exit with {EXIT_TESTS_FAILED} if a data test failed",
        action="store_true",
    ),
)
def _daily(run: CommandContext) -> int:
    """Check data arrival and volume, ingest the run date, then rebuild and test the models."""
    inventory_df = run.input("landing_objects") if run.options.inventory else None
    currencies = run.input("country_currencies")
    report = daily.run_daily_pipeline(
        run.options.run_date,
        run.landing_root,
        run.events,
        run.warehouse,
        currencies,
        inventory_df,
    )
    if report is None:
        return EXIT_DATA_NOT_READY
    _print_reports([report])
    return EXIT_TESTS_FAILED if run.options.strict and report.tests_failed else 0


@_command(
    "ingest",
    _option("--mode", "what to load", choices=ingest.MODES, default=ingest.DAILY),
    _date_option("--run-date", "the landing date of a daily load"),
)
def _ingest(run: CommandContext) -> None:
    """Load one landing date or all pending files, or fully reload the event table."""
    load_args = run.options.mode, run.options.run_date
    _print_reports(ingest.load(run.events, run.landing_root, *load_args))


@_command(
    "adopt", _option("--source", "a Parquet file or folder of events", required=True)
)
def _bootstrap(run: CommandContext) -> None:
    """Bootstrap the event table from the valid events in an existing dataset."""
    _print_reports(
        ingest.import_existing_events(
            run.events, run.spark.read.parquet(run.options.source)
        )
    )


@_command(
    "build", _option("--event-table", "a catalog table to read in place of game_events")
)
def _build(run: CommandContext) -> None:
    """Rebuild the nine models and register them in the catalog."""
    models = marts.build_marts(run.options.event_table or run.events, run.warehouse)
    run.show(marts.model_row_counts(models))


@_command("test")
def _test(run: CommandContext) -> int:
    """Run all data tests against the built models and list the failures."""
    models = marts.read_models(run.events, run.warehouse)
    results = run.warehouse.create().publish_table(
        "test_results", suite.run_suite(models, run.input("country_currencies"))
    )
    run.show(results.filter("NOT passed").orderBy(*suite.TEST_KEY))
    return 0 if suite.summarize_suite(results).passed else EXIT_TESTS_FAILED


@_command(
    "refresh",
    _option("--out-dir", "the tables' folder (default: DATA_DIR/incremental)"),
)
def _refresh(run: CommandContext) -> None:
    """Update sessions and daily active users from the events loaded since the last refresh."""
    out_dir = run.options.out_dir or run.path("incremental")
    sessions = refresh.session_totals_table(run.spark, f"{out_dir}/sessions")
    refresh.refresh_from_loads(run.events, sessions)
    refresh.restate_daily_active_users(sessions, f"{out_dir}/daily_active_users")


@_command(
    "deliver",
    _option("--consumer", "the folder that receives the events", required=True),
)
def _deliver(run: CommandContext) -> None:
    """Deliver the stored events that a consumer has not yet received."""
    consumer = deliveries.consumer_table(run.spark, run.options.consumer)
    print(json.dumps({"poll": deliveries.deliver(run.events, consumer)}))


@_command(
    "erase",
    _option("--users", "a Parquet file or folder with a user_id", required=True),
)
def _erase(run: CommandContext) -> None:
    """Erase the given users from the event table and list directories to delete manually."""
    report = erasure.erase_users(run.events, run.spark.read.parquet(run.options.users))
    run.show(report.filter("rewritten"))
    print(json.dumps({"left_to_delete": erasure.find_orphaned_folders(run.events)}))


@_command("leftovers")
def _list_obsolete_dirs(run: CommandContext) -> None:
    """List directories of superseded event files that are safe to delete."""
    print(*erasure.find_orphaned_folders(run.events), sep="\n")


@_command(
    "publish",
    _date_option("--first", "the only date, or the first of a range (default: all)"),
    _date_option("--last", "the last date of a range"),
)
def _publish(run: CommandContext) -> None:
    """Write landing_events to the landing area, overwriting the matching date partitions."""
    date_range = run.options.first, run.options.last
    landing.publish_dates(run.input("landing_events"), run.landing_root, *date_range)


@_command("export-json", OPTIONAL_RUN_DATE)
def _export_json(run: CommandContext) -> None:
    """Overwrite the JSON export of the landing area."""
    landing.export_json(run.landed(), run.path("export"))


@_command("quarantine", OPTIONAL_RUN_DATE)
def _quarantine(run: CommandContext) -> None:
    """Quarantine landing rows that fail validation and count them by reason."""
    rejected_df = quarantine.quarantine_rejects(run.landed(), run.quarantine)
    run.show(rejected_df.groupBy("reasons").count().orderBy("count", ascending=False))


@_command("replay")
def _replay(run: CommandContext) -> None:
    """Replay quarantined rows that can be repaired unambiguously."""
    _print_reports(quarantine.replay(run.quarantine, run.events))


@_command("layout")
def _layout(run: CommandContext) -> None:
    """List the event table's partitions by descending small-file count."""
    run.show(
        layout_reports.table_layout(run.events).orderBy("small_files", ascending=False)
    )


@_command(
    "optimize",
    TARGET_SIZE,
    _option(
        "--measure",
        "show what typical filters read before and after",
        action="store_true",
    ),
)
def _optimize(run: CommandContext) -> None:
    """Compact the event table and Z-order it by user and time."""
    job = (
        layout_reports.optimize_and_measure
        if run.options.measure
        else layout.optimize_events
    )
    run.show(job(run.events, run.options.target_mib * MIB))


@_command("compact", TARGET_SIZE)
def _compact(run: CommandContext) -> None:
    """Compact the small files in each landing directory."""
    run.show(
        layout.compact_landing(
            run.spark, run.landing_root, run.options.target_mib * MIB
        )
    )


@_command("cluster")
def _cluster(run: CommandContext) -> None:
    """Rebuild the copy of the event table clustered by user and time."""
    layout.cluster_by(run.events.read(), run.path("events_by_user"))


@_command("stream-ingest", INTERVAL)
def _stream_ingest(run: CommandContext) -> None:
    """Ingest landing directories as they arrive."""
    stream_ingest(run.landing_root, run.events, run.options.interval).awaitTermination()


@_command("stream-health", INTERVAL)
def _stream_health(run: CommandContext) -> None:
    """Count incoming, invalid and late rows per landing date and app version."""
    sink = landing_health_table(run.spark, run.path("live/landing_health"))
    stream_landing_folder_health(
        run.landing_root, sink, run.options.interval
    ).awaitTermination()


@_command(
    "stream",
    _option("table", "the table to keep current", choices=EVENT_STREAMS),
    _option("--source", "a folder of typed events (default: the event table)"),
    _option(
        "--files-per-batch",
        "the most files at a time",
        type=int,
        default=FILES_PER_BATCH,
    ),
    INTERVAL,
)
def _stream(run: CommandContext) -> None:
    """Update sessions, daily users, hourly revenue or leakage alerts as events arrive."""
    start_stream, table_factory = EVENT_STREAMS[run.options.table]
    source = event_table(run.spark, run.options.source or run.events.path)
    sink = table_factory(run.spark, run.path(f"live/{run.options.table}"))
    trigger_options = {
        "interval": run.options.interval,
        "files_per_batch": run.options.files_per_batch,
    }
    start_stream(source, sink, **trigger_options).awaitTermination()


@_command(
    "predict",
    _option("forecast", "what to predict", choices=forecasts.FORECASTS),
    MODEL_DIR,
    RUN_DATE,
)
def _predict(run: CommandContext) -> None:
    """Forecast the two weeks after the run date with a saved model."""
    name = run.options.forecast
    model_dir = run.options.model_dir
    as_of = run.options.run_date
    scores = forecasts.predict(
        forecasts.FORECASTS[name], run.staged_events(), model_dir, as_of
    )
    run.show(run.warehouse.create().publish_table(f"{name}_forecast", scores))


@_command("segment", MODEL_DIR)
def _segment(run: CommandContext) -> None:
    """Assign each new or existing player to the nearest saved behaviour cluster."""
    model = Table(run.spark, f"{run.options.model_dir}/cluster_model").read()
    players = clusters.assign_clusters(
        clusters.player_behaviour(run.staged_events()), model
    )
    run.show(run.warehouse.create().publish_table("player_clusters", players))


@_command(
    "query",
    _option(
        "name",
        "one of those that `list` prints",
        choices=catalog.QUERIES,
        metavar="NAME",
    ),
    _option("--out-dir", "keep the whole result, and any fitted model, in this folder"),
)
def _query(run: CommandContext) -> None:
    """Run a named query against the data directory."""
    name = run.options.name
    out_dir = run.options.out_dir
    query = catalog.QUERIES[name]
    run.events.require_settled()
    if catalog.writes_tables(query):
        result_df = query(run.spark, run.options.data_dir, out_dir)
    else:
        result_df = query(run.spark, run.options.data_dir)
        result_df = write_table(result_df, name, out_dir) if out_dir else result_df
    run.show(result_df.orderBy(*result_df.columns))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=catalog.summary(job), description=job.__doc__
        )
        for flag, settings in options:
            subparser.add_argument(flag, **settings)
    subparsers.add_parser("list", help="Print the name and purpose of every query.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.QUERIES.items():
            print(f"{name:<30}{catalog.summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    job, _ = COMMANDS[options.command]
    spark = get_session(
        settings=dict(override.split("=", 1) for override in options.set)
    )
    return job(CommandContext(spark, options)) or 0
