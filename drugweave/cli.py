"""Find drug mentions in publications and trials. Exits with 0 on success, and with 1 on failure or interruption."""

import argparse
import datetime as dt
import inspect
import logging
import signal
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import struct, to_json

from drugweave.plans import (
    affinity,
    centrality,
    cleaning,
    connectivity,
    estimates,
    graph,
    imports,
    interests,
    lookups,
    mentions,
    merges,
    prediction,
    quality,
    reports,
    search,
    stages,
)
from drugweave.sources.folders import make_scratch_path
from drugweave.streaming import jobs as streams

log = logging.getLogger(__name__)

# Tuning for large runs; these settings do not affect results. Master and resources come from `spark-submit`.
SPARK_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs generate the same code in each iteration; cache it so it is compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

JOB_MODULES = (
    stages,
    cleaning,
    quality,
    mentions,
    graph,
    lookups,
    merges,
    reports,
    affinity,
    search,
    centrality,
    connectivity,
    estimates,
    prediction,
    interests,
)

# Registry for the `job` command: every function in JOB_MODULES whose first two parameters are `spark` and `folder`.
JOBS = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
}

STREAMS = {
    "publication-files": streams.start_publication_files,
    "mention-alerts": streams.start_mention_alerts,
    "journal-ranking": streams.start_journal_ranking,
    "weekly-counts": streams.start_weekly_counts,
    "trial-reports": streams.start_trial_reports,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code for a scheduler."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("drugweave").setLevel(logging.INFO)
    try:
        args = build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    if args.command == "jobs":
        for name, function in sorted(JOBS.items()):
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0

    previous_handler = signal.signal(signal.SIGTERM, signal.default_int_handler)
    try:
        run_job(
            SparkSession.builder.appName("drugweave")
            .config(map=SPARK_SETTINGS)
            .getOrCreate(),
            args,
        )
    except KeyboardInterrupt:
        log.error("The command '%s' was interrupted", args.command)
        return 1
    except Exception:
        log.exception("The command '%s' failed", args.command)
        return 1
    finally:
        signal.signal(signal.SIGTERM, previous_handler)
    return 0


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Dispatch the parsed command. Any result is written to `--output` if given, otherwise printed as JSON Lines."""
    if args.command in ("mentions", "rank") and args.graph.endswith(".json"):
        json_file, args.graph = args.graph, make_scratch_path(spark, "graph")
        imports.import_json_graph(spark, json_file, args.graph)

    result = None
    match args.command:
        case "clean":
            stages.clean_files(
                spark, args.publications, args.trials, args.drugs, args.output
            )
        case "build":
            stages.build_from_cleaned(spark, args.cleaned, args.graph)
        case "run":
            executed = stages.run_from_files(
                spark,
                args.publications,
                args.trials,
                args.drugs,
                args.output,
                args.until,
            )
            log.info("Stages that had to run: %s", ", ".join(executed) or "none")
        case "mentions":
            result = lookups.drug_mentions(spark, args.graph, args.names).orderBy(
                "drug", "link_no"
            )
        case "rank":
            result = lookups.journal_ranking(spark, args.graph)
        case "export":
            graph.export_nested_graph(spark, args.graph, args.output)
        case "import":
            imports.import_json_graph(spark, args.json, args.graph)
        case "expire":
            merges.expire_graph_documents(spark, args.graph, args.graph, args.before)
        case "job":
            options = {
                name: getattr(args, name)
                for name in ("names", "searches")
                if getattr(args, name)
            }
            required = {"names", "searches"}.intersection(
                inspect.signature(JOBS[args.name]).parameters
            )
            if missing := required - set(options):
                raise ValueError(f"The job {args.name} needs --{missing.pop()}")
            if args.tables:
                options["output"] = args.tables
            result = JOBS[args.name](spark, args.folder, **options)
        case "stream":
            trigger = (
                {"processingTime": args.every} if args.every else streams.AVAILABLE_NOW
            )
            STREAMS[args.name](
                spark, args.landing, args.output, args.files_per_batch, trigger
            ).awaitTermination()

    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        for (line,) in result.select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        ).toLocalIterator():
            print(line)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="drugweave", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--publications",
        nargs="+",
        required=True,
        help="CSV and JSON files or folders, in order",
    )
    input_args.add_argument(
        "--trials", required=True, help="a CSV file or a folder of them"
    )
    input_args.add_argument(
        "--drugs", required=True, help="a CSV file or a folder of them"
    )
    graph_args = argparse.ArgumentParser(add_help=False)
    graph_args.add_argument("--graph", required=True, help="the graph's location")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", required=True, help="the folder to write to")
    result_args = argparse.ArgumentParser(add_help=False)
    result_args.add_argument(
        "--output",
        help="write the result to this new folder as Parquet instead of printing it",
    )

    commands.add_parser(
        "clean",
        parents=[input_args, output_args],
        help="clean raw files into the four cleaned tables",
    )

    build = commands.add_parser(
        "build",
        parents=[graph_args],
        help="build the mention graph from the cleaned tables",
    )
    build.add_argument("--cleaned", required=True, help="the output folder of 'clean'")

    run = commands.add_parser(
        "run",
        parents=[input_args, output_args],
        help="clean, build and rank, skipping what is done",
    )
    run.add_argument(
        "--until",
        choices=stages.STAGES,
        default="ranking",
        help="the last stage to run",
    )

    lookup = commands.add_parser(
        "mentions",
        parents=[graph_args, result_args],
        help="list who mentions the given drugs",
    )
    lookup.add_argument("names", nargs="+", help="drug names, exactly as stored")

    commands.add_parser(
        "rank",
        parents=[graph_args, result_args],
        help="rank the journals by their different drugs",
    )
    commands.add_parser(
        "export",
        parents=[graph_args, output_args],
        help="export JSON links that carry both their nodes",
    )

    load = commands.add_parser(
        "import", parents=[graph_args], help="turn a JSON graph into a stored one"
    )
    load.add_argument(
        "--json",
        required=True,
        help="the output folder of 'export', or one file with nodes and links",
    )

    expire = commands.add_parser(
        "expire", parents=[graph_args], help="take old documents out of the graph"
    )
    expire.add_argument(
        "--before",
        required=True,
        type=dt.date.fromisoformat,
        help="the first day that is kept",
    )

    commands.add_parser("jobs", help="list the jobs that run on landed tables")
    job = commands.add_parser(
        "job",
        parents=[result_args],
        help="run one job on landed tables or on a stored graph",
    )
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument("folder")
    job.add_argument(
        "--tables", help="for jobs that write: the folder of their own tables"
    )
    job.add_argument("--names", nargs="+", help="for jobs that start from named nodes")
    job.add_argument("--searches", nargs="+", help="for search_titles")

    stream = commands.add_parser(
        "stream",
        parents=[output_args],
        help="keep a stored result current while files land",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="the folder of the landing tables and of raw_drugs",
    )
    stream.add_argument("--files-per-batch", type=int, default=streams.FILES_PER_BATCH)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser
