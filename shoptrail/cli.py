"""Sales metrics, user profiles and segments from an online shop's event log."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail import defaults
from shoptrail.errors import InputError
from shoptrail.plans import dashboard, drop_folders, profiling, runner, segmentation
from shoptrail.plans.workspace import Workspace
from shoptrail.queries import (
    estimates,
    events,
    features,
    jobs,
    models,
    sales,
    segments,
    similarity,
    users,
)
from shoptrail.schemas import FEATURES
from shoptrail.session import session_builder
from shoptrail.sources.event_files import MONTHLY_FILES, list_event_files
from shoptrail.sources.files import list_subfolders
from shoptrail.streaming.events import (
    CleanEventsJob,
    GlobalKpisJob,
    SalesMetricsJob,
    UserProfilesJob,
)
from shoptrail.streaming.segments import SegmentScoringJob

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100

STREAMING_JOBS = {
    "clean-events": CleanEventsJob,
    "sales-metrics": SalesMetricsJob,
    "global-kpis": GlobalKpisJob,
    "user-profiles": UserProfilesJob,
}

ANALYSES = {
    name: function
    for module in (
        events,
        sales,
        users,
        features,
        similarity,
        segments,
        models,
        estimates,
        jobs,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Command = Callable[[SparkSession, argparse.Namespace], dict | DataFrame]


def _run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Build the sales report, profiles and segments from CSV exports, or run selected phases."""
    settings = runner.Settings(
        input_folder=args.input,
        file_names=args.file_names,
        in_parts=args.in_parts,
        exact_profiles=args.exact_profiles,
        sample_size=args.sample_size,
        segments=args.segments,
        seed=args.seed,
    )
    phases = (
        runner.get_pending_phases(spark, args.workspace)
        if args.resume
        else args.phase or list(runner.PHASES)
    )
    return runner.run(spark, args.workspace, settings, phases)


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export the dashboard tables for the completed phases."""
    views = dashboard.refresh_dashboard(
        spark, args.workspace, args.segment, args.feature
    )
    return {name: args.workspace.view(name) for name in views}


def _audiences(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export the profiles of the segmented users, with one folder per segment."""
    store = segmentation.Segmentation(spark, args.workspace)
    profiles = profiling.load_profiles(spark, args.workspace)
    segmentation.export_audiences(
        profiles, store.read("labels"), args.workspace, store.summary()["n_segments"]
    )
    return {"audiences": args.workspace.audiences}


def _reingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Overwrite the cleaned rows of redelivered exports and refresh the sales report."""
    return runner.reingest(spark, args.workspace, args.input, in_parts=args.in_parts)


def _drop_folders(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest each input subfolder as a separate delivery, skipping unreadable data."""
    folders = list_subfolders(spark, args.input)
    exports = list_event_files(spark, folders, in_parts=args.in_parts)
    return drop_folders.ingest_drop_folders(
        spark, folders, exports, args.workspace
    ).orderBy("folder", "file_idx")


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile CSV line counts in the input subfolders and quarantine malformed lines."""
    exports = list_event_files(
        spark, list_subfolders(spark, args.input), in_parts=args.in_parts
    )
    return drop_folders.validate_drop_folders(spark, exports, args.workspace).orderBy(
        "folder", "path"
    )


def _add_season(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Merge the workspace's profiles into a store that spans seasons."""
    store = profiling.ProfileStore(spark, args.store or args.workspace.profile_store)
    added = store.add_season(args.name, profiling.load_profiles(spark, args.workspace))
    return {"added": added, "seasons": store.seasons()}


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a result as Parquet files of raw events arrive in the input folder."""
    job = STREAMING_JOBS[args.job](spark, args.workspace.stream(args.job))
    job.run(args.input, interval=args.interval)
    return job.result()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score profiles with the workspace's segment model as Parquet files arrive in the input folder."""
    model = segmentation.Segmentation(spark, args.workspace).model()
    job = SegmentScoringJob(spark, args.workspace.stream("segment-scoring"), model)
    job.run(args.input, interval=args.interval)
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> dict | DataFrame:
    """Run a predefined analysis on a folder of Parquet tables."""
    result = ANALYSES[args.name](spark, args.input)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return {args.name: args.output}


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Command, *folder_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if "input" in folder_options:
            subparser.add_argument("--input", required=True, help="the folder to read")
        if "workspace" in folder_options:
            subparser.add_argument(
                "--workspace",
                required=True,
                type=Workspace,
                help="the folder of all outputs",
            )
        return subparser

    run = add_command("run", _run, "workspace")
    run.add_argument(
        "--input", help="the folder of CSV exports; only the ingest phase needs it"
    )
    phase_group = run.add_mutually_exclusive_group()
    phase_group.add_argument(
        "--phase",
        action="append",
        choices=runner.PHASES,
        help="may be repeated; default: all",
    )
    phase_group.add_argument(
        "--resume",
        action="store_true",
        help="run only the phases that are unfinished or stale",
    )
    run.add_argument(
        "--file-names",
        nargs="+",
        default=MONTHLY_FILES,
        help="the exports to look for, in order",
    )
    run.add_argument(
        "--exact-profiles",
        action="store_true",
        help="profile whole histories, not merged files",
    )
    run.add_argument(
        "--segments",
        type=_positive,
        default=defaults.NUM_SEGMENTS,
        help="how many to learn",
    )
    run.add_argument(
        "--seed",
        type=int,
        default=defaults.SEED,
        help="for the sample and the first centres",
    )
    run.add_argument(
        "--sample-size",
        type=_positive,
        help="segment only this many users and save their similarities",
    )

    views = add_command("dashboard", _dashboard, "workspace")
    views.add_argument("--segment", type=int, help="show only this segment")
    views.add_argument(
        "--feature",
        choices=FEATURES,
        default=defaults.HISTOGRAM_FEATURE,
        help="of the histogram",
    )

    add_command("audiences", _audiences, "workspace")
    csv_commands = {
        "reingest": _reingest,
        "drop-folders": _drop_folders,
        "validate": _validate,
    }
    for command in (
        run,
        *(
            add_command(name, action, "input", "workspace")
            for name, action in csv_commands.items()
        ),
    ):
        command.add_argument(
            "--in-parts",
            action="store_true",
            help="read a folder x.csv of part files as one export",
        )

    season = add_command("add-season", _add_season, "workspace")
    season.add_argument(
        "name", help="the season's name; a known one is not merged again"
    )
    season.add_argument(
        "--store", help="where the store lies; default: in the workspace"
    )

    stream = add_command("stream", _stream, "input", "workspace")
    stream.add_argument("job", choices=STREAMING_JOBS)
    for command in (stream, add_command("score", _score, "input", "workspace")):
        command.add_argument(
            "--interval",
            help='such as "1 minute"; without it the job ends once it has caught up',
        )

    query = add_command("query", _query, "input")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "analyses:\n" + "\n".join(
        f"  {name}\n      {func.__doc__}" for name, func in ANALYSES.items()
    )
    query.add_argument(
        "name", choices=ANALYSES, metavar="name", help="one of the analyses below"
    )
    query.add_argument(
        "--output",
        help="save the result as this new Parquet table instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its result and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        result = args.action(session_builder().getOrCreate(), args)
    except (InputError, FileExistsError) as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    else:
        print(json.dumps(result, indent=2))
    return 0
