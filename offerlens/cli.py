"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offerlens.errors import DataQualityError
from offerlens.features.cleaning import clean_events
from offerlens.features.model_table import FeatureMode
from offerlens.models.hybrid import LeafEncoding
from offerlens.models.serving import ViewPredictor
from offerlens.models.trees import TreeSettings
from offerlens.plans.cleaning import RawFiles, clean_raw_files
from offerlens.plans.experiment import BUDGETS, compare_models, run_experiment
from offerlens.plans.feature_build import (
    build_combined_table,
    build_feature_tables,
    build_model_table,
)
from offerlens.plans.resumable import resume_feature_build
from offerlens.plans.scoring import score_events
from offerlens.queries import cleaning, features, labels, models, profiles, reports
from offerlens.schemas import RAW_EVENTS
from offerlens.session import build_session
from offerlens.sources.files import overwrite_dataset
from offerlens.sources.json_lines import read_jsonl
from offerlens.sources.warehouse import Warehouse
from offerlens.streaming import jobs

STREAMS = {
    "events": jobs.CleanEventStream,
    "labels": jobs.LabelStream,
    "activity": jobs.OfferActivityStream,
    "spend": jobs.CustomerSpendStream,
    "scores": jobs.ScoreStream,
}

QUERIES = {
    name: query
    for module in (cleaning, labels, features, profiles, reports, models)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_PATH_ARG_HELP = {
    "offers": "JSON Lines file or folder of offers",
    "customers": "JSON Lines file or folder of customers",
    "events": "JSON Lines file or folder of events",
    "data": "folder of raw Parquet tables",
    "cleaned": "folder that the clean command wrote",
    "tables": "folder of named tables",
    "predictor": "folder of a saved predictor",
    "inbox": "folder in which Parquet files of raw events arrive",
    "output": "folder for the results",
}

Arguments = argparse.Namespace


def _experiment(spark: SparkSession, args: Arguments) -> DataFrame:
    """From three raw files to three fitted models, their scores and their predictions."""
    return run_experiment(
        spark,
        RawFiles(args.offers, args.customers, args.events),
        args.output,
        mode=args.mode,
        budget=BUDGETS[args.budget],
        encoding=args.leaves,
        stratify=args.stratify,
        strict=args.strict,
    )


def _clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean three raw files and publish them as CSV."""
    files = RawFiles(args.offers, args.customers, args.events)
    return clean_raw_files(spark, files, args.output, args.strict)


def _features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the label, split, offer and customer tables from cleaned CSV files."""
    warehouse = Warehouse(spark, args.tables)
    options = {"pairs": not args.no_pairs, "line_breaks": not args.split_csv}
    return build_feature_tables(args.cleaned, warehouse, args.strict, **options)


def _combine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Join and fill the saved feature tables into one wide table."""
    return build_combined_table(Warehouse(spark, args.tables), args.strict)


def _models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and compare the three models on the saved feature tables."""
    warehouse = Warehouse(spark, args.tables)
    budget = BUDGETS[args.budget]
    if args.trees:
        budget = replace(budget, trees=TreeSettings.load(spark, args.trees))
    build_model_table(warehouse, args.mode)
    return compare_models(warehouse, budget)


def _resume(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build the model table stage by stage, reusing the stages that are finished."""
    return resume_feature_build(spark, args.data, args.output)


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the receipts among new events with a saved predictor."""
    events = clean_events(read_jsonl(spark, args.events, RAW_EVENTS, args.strict))
    return score_events(events, args.predictor, args.output)


def _stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Bring a streaming table up to date with the events that have arrived."""
    predictor = [ViewPredictor.load(spark, args.predictor)] if args.predictor else []
    job = STREAMS[args.table](spark, args.output, *predictor)
    events = jobs.read_event_stream(spark, args.inbox, args.files_per_batch)
    if args.every:
        job.writer(events).trigger(processingTime=args.every).start().awaitTermination()
    else:
        job.catch_up(events)
    return job.read()


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer Spark SQL over saved tables."""
    return Warehouse(spark, args.tables).sql(args.text)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over the raw tables."""
    return QUERIES[args.name](spark, args.data, **_get_query_options(args))


def _get_query_options(args: Arguments) -> dict:
    options = {
        "output": args.output,
        "budget": BUDGETS.get(args.budget),
        "strict": args.strict,
    }
    return {name: value for name, value in options.items() if value}


def _format_query_list() -> str:
    entries = [
        f"  {name}\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    ]
    return "\n".join(["queries:", *entries])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "offerlens", description="Predict which offers get viewed."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable, *paths: str, checked: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=_PATH_ARG_HELP[path])
        if checked:
            options.add_argument(
                "--strict", action="store_true", help="stop on dirty data"
            )
        options.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        options.add_argument(
            "--save", help="write the result here as Parquet, instead of printing"
        )
        options.add_argument(
            "--show", type=int, default=60, help="how many result rows to print"
        )
        return options

    experiment = command(_experiment, *RawFiles._fields, "output", checked=True)
    experiment.add_argument(
        "--leaves", type=LeafEncoding, choices=LeafEncoding, default="onehot"
    )
    experiment.add_argument(
        "--stratify", action="store_true", help="hold out each label alike"
    )
    command(_clean, *RawFiles._fields, "output", checked=True)
    build = command(_features, "cleaned", "tables", checked=True)
    build.add_argument(
        "--no-pairs", action="store_true", help="skip the receipt-view pair table"
    )
    build.add_argument(
        "--split-csv", action="store_true", help="if no value holds a line break"
    )
    command(_combine, "tables", checked=True)
    training = command(_models, "tables")
    training.add_argument(
        "--trees", help="JSON file of tree settings, such as a search's winner"
    )
    for options in (experiment, training):
        options.add_argument("--mode", type=FeatureMode, choices=FeatureMode)
        options.set_defaults(mode=FeatureMode.POINT_IN_TIME)
        options.add_argument("--budget", choices=BUDGETS, default="full")
    command(_resume, "data", "output")
    command(_score, "events", "predictor", "output", checked=True)
    stream = command(_stream, "inbox", "output")
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument("--predictor", help=_PATH_ARG_HELP["predictor"])
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--every", help="keep running, with a batch at this interval: '1 minute'"
    )
    command(_sql, "tables").add_argument("text")
    query = command(_query, "data", checked=True)
    query.formatter_class, query.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="folder for the tables and files that the query saves"
    )
    query.add_argument("--budget", choices=BUDGETS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if strict mode stopped it."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is _stream and (args.table == "scores") != bool(args.predictor):
        parser.error("--predictor goes with the scores stream, and with no other")
    if args.job is _query:
        accepted = inspect.signature(QUERIES[args.name]).parameters
        for option in _get_query_options(args).keys() - accepted:
            parser.error(f"{args.name} does not take --{option}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger = logging.getLogger("offerlens")
    logger.setLevel(logging.INFO)
    try:
        result = args.job(build_session(args.master), args)
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    if args.save:
        overwrite_dataset(result, args.save)
    else:
        result.show(args.show, truncate=False)
    return 0
