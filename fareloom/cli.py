"""Run fareloom's jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fareloom.config import MONTHLY_PATTERN, ZONE_ID
from fareloom.plans import consolidation, quarantine, scoring, training
from fareloom.plans.refresh import refresh_regressor
from fareloom.plans.study import EXACT_STUDY, STANDARD_STUDY, run_study
from fareloom.plans.workload import run_workload
from fareloom.queries.catalog import all_queries
from fareloom.session import build_session
from fareloom.sources import files
from fareloom.sources.csv import write_csv
from fareloom.sources.landing import read_matching_entries
from fareloom.sources.monthly_table import MonthlyTable
from fareloom.sources.tables import read_table, write_table
from fareloom.sources.zone_csv import read_lines, read_zones, write_zones
from fareloom.streaming import jobs
from fareloom.streaming.sinks import Output
from fareloom.streaming.sources import read_streams

MAX_DISPLAY_ROWS = 40

STUDIES = {"standard": STANDARD_STUDY, "exact": EXACT_STUDY}
MODELS = {
    "both": (training.FARE_50, training.BAND_PLAIN),
    "fare": (training.FARE_50,),
    "fare-100": (training.FARE_100,),
    "band": (training.BAND_PLAIN,),
    "band-l2": (training.BAND_L2,),
}
STREAMS = (
    "consolidate",
    "enrich",
    "mean-fares",
    "totals",
    "hourly-fares",
    "errors",
    "score",
)

# Each command parameter maps to a CLI option. Parameters with a default are optional.
OPTIONS = {
    "name": {
        "help": "see `fareloom list`",
        "choices": list(all_queries()),
        "metavar": "NAME",
    },
    "data": {"help": "folder with trips.parquet, zones.parquet and the other tables"},
    "trips": {"help": "Parquet file or folder of trips"},
    "lookup": {"help": "zone lookup as header CSV"},
    "landing": {"help": "folder of monthly Parquet files"},
    "pattern": {"help": "names of the monthly files (default: %(default)s)"},
    "month": {"help": "name of the single file to compare with (default: the last)"},
    "output": {"help": "where to write the result"},
    "rejects": {"help": "where to write the rows that are set aside"},
    "report": {"help": "folder for the CSV output"},
    "table": {"help": "folder of the stored table; the first delivery creates it"},
    "reissues": {
        "help": "what to do with a file already stored",
        "choices": ["skip", "replace"],
    },
    "models": {"help": "folder of the saved models"},
    "variant": {"help": "which splits and models to use", "choices": list(STUDIES)},
    "model": {
        "help": "which models to fit (default: %(default)s)",
        "choices": list(MODELS),
    },
    "predictions": {"help": "folder in which to keep each model's scored test trips"},
    "fits": {
        "help": "together is quicker, but blurs the times",
        "choices": ["alone", "together"],
    },
    "delivery": {"help": "Parquet trips of the newly delivered files"},
    "job": {"help": "which table to keep current", "choices": STREAMS},
    "sources": {"help": "folder that trip files land in; one per layout", "nargs": "+"},
    "history": {"help": "Parquet trips to fit the regressor to on the first start"},
    "names": {
        "help": f"names of the files to read (default: all; consolidate: {MONTHLY_PATTERN})"
    },
    "every": {"help": "keep running and look for files this often, such as '1 minute'"},
}


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a data folder."""
    if output is None:
        return all_queries()[name](spark, data)
    files.require_no_overlap(spark, output, data)
    return write_table(all_queries()[name](spark, data), output)


def workload(spark: SparkSession, trips: str, lookup: str, report: str) -> DataFrame:
    """Benchmark the six workload queries on raw trips."""
    return run_workload(spark, trips, lookup, report).results()


def study(
    spark: SparkSession,
    trips: str,
    lookup: str,
    report: str,
    variant: str = "standard",
    predictions: str | None = None,
) -> DataFrame:
    """Profile trips, benchmark the six queries, and train and evaluate both fare models."""
    return run_study(spark, trips, lookup, report, STUDIES[variant], predictions)


def evaluate(
    spark: SparkSession, trips: str, output: str, model: str = "both"
) -> DataFrame:
    """Train and evaluate one or both fare models, and save their predictions and report."""
    files.require_no_overlap(spark, output, trips)
    return training.train_and_save_predictions(
        read_table(spark, trips), output, MODELS[model]
    )


def compare(
    spark: SparkSession, trips: str, report: str, fits: str = "alone"
) -> DataFrame:
    """Train and evaluate all four models on the same train/test split."""
    files.require_no_overlap(spark, report, trips)
    fit_concurrently = fits == "together"
    return training.compare_models(
        read_table(spark, trips), report, side_by_side=fit_concurrently
    )


def refresh(spark: SparkSession, trips: str, delivery: str, output: str) -> DataFrame:
    """Retrain the regressor after new data arrives, and keep the better model active."""
    files.require_no_overlap(spark, output, trips, delivery)
    return refresh_regressor(
        read_table(spark, trips), read_table(spark, delivery), output
    )


def inventory(
    spark: SparkSession, landing: str, pattern: str = MONTHLY_PATTERN
) -> DataFrame:
    """Build an inventory of the monthly files in a landing folder."""
    return consolidation.build_file_inventory(spark, landing, pattern)


def consolidate(
    spark: SparkSession, landing: str, output: str, pattern: str = MONTHLY_PATTERN
) -> None:
    """Merge a landing folder's monthly files into one Parquet table."""
    consolidation.consolidate(spark, landing, output, pattern)


def consolidated_workload(
    spark: SparkSession,
    landing: str,
    lookup: str,
    output: str,
    report: str,
    pattern: str = MONTHLY_PATTERN,
    month: str | None = None,
) -> DataFrame:
    """Benchmark the six queries on one month, consolidate, and benchmark them on all months."""
    return consolidation.run_consolidated_workload(
        spark, landing, lookup, output, report, pattern, month
    )


def deliver(
    spark: SparkSession,
    landing: str,
    table: str,
    pattern: str = MONTHLY_PATTERN,
    reissues: str = "skip",
) -> DataFrame:
    """Incrementally load a landing folder's monthly files into a table."""
    files.require_no_overlap(spark, table, landing)
    target_table = MonthlyTable(spark, table)
    load_files = (
        target_table.replace_files
        if reissues == "replace"
        else target_table.append_missing
    )
    return load_files(read_matching_entries(spark, landing, pattern))


def clean(spark: SparkSession, trips: str, output: str, rejects: str) -> DataFrame:
    """Write the modelling table and quarantine the trips rejected during cleaning."""
    files.require_disjoint_paths(spark, trips, output, rejects)
    rejected = quarantine.clean_with_quarantine(
        read_table(spark, trips), output, rejects
    )
    return rejected.groupBy("stage").count()


def conform(spark: SparkSession, trips: str, output: str, rejects: str) -> None:
    """Cast legacy trips to the current schema and quarantine those that fail to convert."""
    files.require_disjoint_paths(spark, trips, output, rejects)
    quarantine.conform_legacy(read_table(spark, trips), output, rejects)


def check_lookup(
    spark: SparkSession, lookup: str, output: str, rejects: str
) -> DataFrame:
    """Write a zone lookup's valid lines to a new CSV lookup and quarantine the rest."""
    files.require_disjoint_paths(spark, lookup, output, rejects)
    parsed = quarantine.validate_zone_lines(read_lines(spark, lookup), rejects)
    write_zones(parsed.dropna(subset=ZONE_ID), output)
    return parsed.groupBy("status").count()


def export(spark: SparkSession, trips: str, output: str) -> None:
    """Export trips losslessly to CSV with a header row."""
    files.require_no_overlap(spark, output, trips)
    write_csv(read_table(spark, trips), output)


def train(spark: SparkSession, trips: str, models: str) -> None:
    """Fit both fare models to all clean trips and save them."""
    files.require_no_overlap(spark, models, trips)
    scoring.fit_and_save(read_table(spark, trips), models)


def score(spark: SparkSession, trips: str, models: str, output: str) -> None:
    """Write trips with the fare and fare band predicted by the saved models."""
    files.require_no_overlap(spark, output, trips, models)
    scoring.score_delivery(read_table(spark, trips), models, output)


def stream(
    spark: SparkSession,
    job: str,
    sources: Sequence[str],
    output: str,
    lookup: str | None = None,
    history: str | None = None,
    every: str | None = None,
    names: str | None = None,
) -> DataFrame:
    """Start or resume a streaming job."""
    if job in ("enrich", "totals") and lookup is None:
        raise ValueError(f"the job {job} needs --lookup")
    if job == "score" and history is None:
        raise ValueError("the job score needs --history")
    files.require_no_overlap(spark, output, *sources)
    sink = Output(output, every)
    if job == "consolidate":
        return jobs.consolidate_landing(spark, sources, sink, names or MONTHLY_PATTERN)
    trips = read_streams(spark, sources, pattern=names)
    launchers = {
        "enrich": lambda: jobs.clean_and_enrich(trips, read_zones(spark, lookup), sink),
        "mean-fares": lambda: jobs.mean_fares(trips, sink),
        "totals": lambda: jobs.workload_totals(trips, read_zones(spark, lookup), sink),
        "hourly-fares": lambda: jobs.hourly_zone_fares(trips, sink),
        "errors": lambda: jobs.daily_errors(trips, sink),
        "score": lambda: jobs.score_fares(trips, read_table(spark, history), sink),
    }
    return launchers[job]().finish()


COMMANDS = (
    query,
    workload,
    study,
    evaluate,
    compare,
    refresh,
    inventory,
    consolidate,
    consolidated_workload,
    deliver,
    clean,
    conform,
    check_lookup,
    export,
    train,
    score,
    stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query_func in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query_func)}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fareloom").setLevel(logging.INFO)
    try:
        result = command(build_session(f"fareloom {command.__name__}"), **options)
        if result is not None:
            result.show(MAX_DISPLAY_ROWS, truncate=40)
    except (ValueError, FileNotFoundError, PySparkException) as exc:
        parser.exit(1, f"fareloom: {exc}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for name, parameter in inspect.signature(command).parameters.items():
        if name != "spark":
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            parser.add_argument(
                f"--{name}", required=required, default=default, **OPTIONS[name]
            )
