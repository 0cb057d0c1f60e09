"""The command line: one subcommand for each job. Locations are any path that Spark can read."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from beamsift.models.presets import STANDARD_MODELS, standard_estimators
from beamsift.models.store import load_model
from beamsift.operators.cleaning import POLICIES, STANDARD_POLICY
from beamsift.plans import promotion, publishing, validation
from beamsift.plans.archive import Archive
from beamsift.plans.comparison import SUITES, compare_files
from beamsift.plans.history import ArchiveHistory
from beamsift.plans.ingest import ingest_files, ingest_lines
from beamsift.plans.resumable import ResumableComparison
from beamsift.plans.scoring import score_feed, train_and_store
from beamsift.plans.training_set import load_scaler, store_training_set
from beamsift.queries.catalog import QUERIES
from beamsift.session import build_session
from beamsift.sources.event_files import LINE_FORMATS, read_lines
from beamsift.sources.tables import read_with_schema, stream_with_schema
from beamsift.streaming.feed import prepare_stream, score_stream
from beamsift.streaming.ingest import ingest_landing_folder
from beamsift.streaming.labels import match_labels
from beamsift.streaming.monitors import daily_auc, hourly_quality
from beamsift.streaming.sinks import StreamJob

_MAX_DISPLAY_ROWS = 50

_LOCATION_HELP = {
    "source": "headerless CSV event files",
    "events": "Parquet table of labelled events",
    "feed": "Parquet table of new, unlabelled events",
    "updates": "Parquet table of label updates",
    "predictions": "Parquet table of stored model outputs",
    "catalog": "Parquet table of registered models",
    "archive": "folder of the archive's versions",
    "model": "folder of a stored model; to score, also a registry",
    "models": "folder of stored models, each under its name",
    "registry": "folder of a model's versions and of the record of which one serves",
    "training_set": "output of the prepare command",
    "output": "where the job writes",
}


def compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a suite of classifiers on CSV files, rank them and write the findings."""
    suite = SUITES[args.suite]
    raw = args.rank_by == "raw"
    return compare_files(
        spark,
        args.source,
        args.output,
        suite,
        args.format,
        args.max_rows,
        args.cleaning,
        raw,
    )


def resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or continue a comparison that stores each model as soon as it is fitted."""
    events = read_with_schema(spark, args.events, "collisions")
    comparison = ResumableComparison(spark, args.output)
    return comparison.attempt(
        events, standard_estimators(*args.models), args.max_models
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files into a typed table and quarantine their bad lines."""
    if args.format == "csv":
        return ingest_files(spark, args.source, args.output, args.root)
    return ingest_lines(read_lines(spark, args.source, args.format), args.output)


def merge_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert new and re-measured events into the archive."""
    archive = Archive(spark, args.archive, args.origin)
    merged = archive.merge_feed(read_with_schema(spark, args.feed, "collision_feed"))
    return merged.groupBy("outcome").count()


def apply_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Give the archive's events their latest valid labels."""
    archive = Archive(spark, args.archive, args.origin)
    _, rejected = archive.apply_labels(
        read_with_schema(spark, args.updates, "label_updates")
    )
    return rejected.groupBy("rejection").count()


def add_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extend the archive's history by one version for each new day."""
    history = ArchiveHistory(spark, args.archive, args.events)
    feed = read_with_schema(spark, args.feed, "collision_feed")
    history.add_days(feed, read_with_schema(spark, args.updates, "label_updates"))
    return history.summary()


def retire(spark: SparkSession, args: Namespace) -> None:
    """Retire an archive's older versions, and print the files that can now be deleted."""
    for path in Archive(spark, args.archive).retire(args.keep):
        print(path)


def retrain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit the baseline on the current archive, and serve it if it beats the serving model."""
    registry = promotion.ModelRegistry(spark, args.registry)
    refreshed = Archive(spark, args.archive, args.events).events()
    return promotion.retrain(
        registry, read_with_schema(spark, args.events, "collisions"), refreshed
    )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Record that a stored version is the serving model, for instance to undo a promotion."""
    promotion.ModelRegistry(spark, args.registry).serve(args.version)


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank stored models on the archive's test events and on newly labelled ones."""
    sets = validation.build_validation_sets(
        read_with_schema(spark, args.events, "collisions"),
        read_with_schema(spark, args.feed, "collision_feed"),
        read_with_schema(spark, args.updates, "label_updates"),
    )
    models = validation.load_models(spark, args.models)
    return validation.validate_models(models, sets, args.output, args.rank_by)


def prepare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the cleaned, split and scaled events together with their scaling."""
    rows = store_training_set(
        read_with_schema(spark, args.events, "collisions"), args.output
    )
    return rows.groupBy("split_name").count()


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit one standard model and store it together with its scaling."""
    events = read_with_schema(spark, args.events, "collisions")
    train_and_store(events, STANDARD_MODELS[args.kind](), args.model)


def _resolve_model(spark: SparkSession, location: str) -> tuple[str, int | None]:
    """The folder and version of a registry's serving model, or else the newest at the location."""
    registry = promotion.ModelRegistry(spark, location)
    return (
        (registry.models, registry.serving())
        if registry.serving()
        else (location, None)
    )


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score new events with a stored model."""
    model, version = _resolve_model(spark, args.model)
    scores = score_feed(
        read_with_schema(spark, args.feed, "collision_feed"),
        model,
        args.output,
        version,
    )
    return scores.groupBy("status", "reason").count()


def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each model's AUC and team as CSV, replacing earlier results."""
    predictions = read_with_schema(spark, args.predictions, "predictions")
    catalog = read_with_schema(spark, args.catalog, "model_catalog")
    return publishing.publish_auc_results(predictions, catalog, args.output)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a folder of the standard tables."""
    result = QUERIES[args.name](spark, args.tables)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def stream_ingest(spark: SparkSession, args: Namespace) -> StreamJob:
    """Parse and clean CSV files as they land in a folder."""
    return ingest_landing_folder(spark, args.source, args.output)


def stream_prepare(spark: SparkSession, args: Namespace) -> StreamJob:
    """Scale arriving events as a stored training set was scaled."""
    return prepare_stream(
        stream_with_schema(spark, args.feed, "collision_feed"),
        lambda: PipelineModel([load_scaler(spark, args.training_set)]),
        args.output,
    )


def stream_score(spark: SparkSession, args: Namespace) -> StreamJob:
    """Score each arriving event once with a stored model."""
    feed = stream_with_schema(spark, args.feed, "collision_feed")
    model = partial(load_model, spark, *_resolve_model(spark, args.model))
    return score_stream(feed, model, args.output)


def stream_labels(spark: SparkSession, args: Namespace) -> StreamJob:
    """Match arriving events with the labels issued for them within two days."""
    feed = stream_with_schema(spark, args.feed, "collision_feed")
    return match_labels(
        feed, stream_with_schema(spark, args.updates, "label_updates"), args.output
    )


def stream_quality(spark: SparkSession, args: Namespace) -> StreamJob:
    """Keep an hourly table of the feed's rate and faults."""
    return hourly_quality(
        stream_with_schema(spark, args.feed, "collision_feed"), args.output
    )


def stream_auc(spark: SparkSession, args: Namespace) -> StreamJob:
    """Keep a table of each model's daily AUC."""
    return daily_auc(
        stream_with_schema(spark, args.predictions, "predictions"), args.output
    )


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each sets ``job`` to the function that carries it out."""
    parser = ArgumentParser(
        "beamsift", description="Separate signal from background on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *locations: str) -> ArgumentParser:
        name = job.__name__.replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.set_defaults(job=job)
        for location in locations:
            options.add_argument(location, help=_LOCATION_HELP[location])
        return options

    comparing = command(compare, "source", "output")
    comparing.add_argument("--suite", choices=SUITES, default="all")
    comparing.add_argument("--cleaning", choices=POLICIES, default=STANDARD_POLICY)
    comparing.add_argument(
        "--max-rows", type=int, help="use a repeatable extract of this size"
    )
    validating = command(validate, "models", "events", "feed", "updates", "output")
    for options, default in (comparing, "probability"), (validating, "raw"):
        options.add_argument(
            "--rank-by", choices=validation.SCORE_KINDS, default=default
        )
    ingesting = command(ingest, "source", "output")
    ingesting.add_argument(
        "--root", help="name files by their path below this folder, not in full"
    )
    for options in comparing, ingesting:
        options.add_argument(
            "--format",
            choices=LINE_FORMATS,
            default="csv",
            help="files, or a table of their lines",
        )

    options = command(resume, "events", "output")
    options.add_argument("--models", nargs="+", choices=STANDARD_MODELS, default=[])
    options.add_argument(
        "--max-models", type=int, help="stop after finishing this many"
    )

    for job, changes in (merge_feed, "feed"), (apply_labels, "updates"):
        options = command(job, changes, "archive")
        options.add_argument(
            "--origin", help="the events to start from while there is no version"
        )

    command(add_days, "events", "feed", "updates", "archive")
    options = command(retire, "archive")
    options.add_argument(
        "--keep", type=int, required=True, help="how many versions to keep"
    )
    command(retrain, "events", "archive", "registry")
    command(serve, "registry").add_argument("version", type=int)

    command(prepare, "events", "output")
    options = command(train, "events", "model")
    options.add_argument("--kind", choices=STANDARD_MODELS, default="gbt_baseline")
    command(score, "feed", "model", "output")
    command(publish, "predictions", "catalog", "output")

    options = command(query)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    options.add_argument("tables", help="folder of the standard tables")
    options.add_argument(
        "--save", help="write the whole result as Parquet to this new location"
    )

    for options in (
        command(stream_ingest, "source", "output"),
        command(stream_prepare, "feed", "training_set", "output"),
        command(stream_score, "feed", "model", "output"),
        command(stream_labels, "feed", "updates", "output"),
        command(stream_quality, "feed", "output"),
        command(stream_auc, "predictions", "output"),
    ):
        options.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print its summary if it has one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("beamsift").setLevel(logging.INFO)

    outcome = args.job(
        build_session(f"beamsift {args.job.__name__}", dict(args.conf)), args
    )
    if isinstance(outcome, StreamJob):
        outcome.start(args.every).awaitTermination()
    elif outcome is not None:
        outcome.show(_MAX_DISPLAY_ROWS, truncate=False)
