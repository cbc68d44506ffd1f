"""The command line: a subcommand per batch job, and ``stream`` and ``query`` for the rest."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.analysis.policy_checks import find_policy_mismatches
from floorsmith.jobs import examples, training
from floorsmith.jobs.cycle import run_weekly_cycle
from floorsmith.jobs.history import TrainingHistory
from floorsmith.jobs.ingestion import ExportStore
from floorsmith.jobs.publishing import publish_schedule
from floorsmith.jobs.segments import publish_segment_schedules
from floorsmith.operators.extras import feature_name
from floorsmith.operators.preparation import prepare_training
from floorsmith.queries import evaluation, feedback, models, scheduling, stages, streams
from floorsmith.queries import training as training_queries
from floorsmith.session import create_session
from floorsmith.settings import (
    DEFAULT_RIDGE,
    DEFAULT_RULES,
    FeatureRules,
    RidgeSettings,
)
from floorsmith.sources.bundles import Bundle, load_policy, open_bundle
from floorsmith.sources.reports import read_exports, read_report
from floorsmith.sources.schedule_files import FILE_PREFIX
from floorsmith.sources.stored_table import find_expired_folders
from floorsmith.streaming.launch import STREAMING_JOBS, Launch
from floorsmith.streaming.runner import await_all

Summary = dict[str, Any]

_PATH_HELP = {
    "feedback": "feedback, as Parquet or header CSV",
    "earlier": "the earlier feedback, as Parquet or header CSV",
    "new": "the new feedback, as Parquet or header CSV",
    "requests": "the slots to price, as Parquet or header CSV",
    "predictions": "an outside learner's action per request, as Parquet or header CSV",
    "exports": "a folder of CSV exports",
    "table": "a table that merge or a streaming job keeps",
    "bundles": "the folder of policy versions",
    "output": "the folder to write to",
    "data": "the folder with the standard tables",
}
_STREAM_INPUT_HELP = {
    "exports": "the folder where CSV exports arrive",
    "feedback": "the folder where Parquet feedback with delivered_at arrives",
    "requests": "the folder where Parquet requests arrive",
    "earlier": "the feedback that dedupe treats as known",
    "bundles": "the policy to price with or start from",
}


def train(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Train a first policy."""
    return _summarise_bundle(
        training.train_first_policy(
            spark,
            args.feedback,
            args.bundles,
            _rules(args),
            _build_ridge_settings(args),
        )
    )


def train_on_exports(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Train a first policy on CSV exports, with their extra columns as features."""
    lines = read_exports(spark, args.exports)
    return _summarise_bundle(
        training.train_on_exports(
            lines, args.bundles, _rules(args), _build_ridge_settings(args)
        )
    )


def retrain(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Refit the policy to earlier and new feedback."""
    paths = args.earlier, args.new, args.bundles, args.base
    record = read_report(spark, args.record) if args.record else None
    options = {"holiday_years": args.holiday_years, "record": record}
    return _summarise_bundle(
        training.retrain(spark, *paths, _build_ridge_settings(args), **options)
    )


def update(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Move the policy towards new feedback, without reading the earlier log."""
    return _summarise_bundle(
        training.update_policy(spark, args.new, args.bundles, args.base)
    )


def tune(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Store the policy whose penalty does best on the new feedback."""
    errors = training.tune_penalty(
        spark, args.earlier, args.new, args.bundles, args.base
    )
    return {"penalties": [row.asDict() for row in errors.collect()]}


def extend_vocabulary(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Add unseen page types and positions to the vocabulary; retrain with it through --base."""
    extended = training.extend_vocabulary(
        spark, [args.earlier, args.new], args.output, args.base
    )
    return {"added": extended.filter("is_new").count()}


def validate(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Count the mismatches between a policy's weights and vocabularies; fail if there are any."""
    problems = find_policy_mismatches(load_policy(spark, args.bundles))
    return {"problems": dict(problems.groupBy("problem").count().collect())}


def publish(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Price the requests and publish the weekly schedule."""
    publication = publish_schedule(
        spark,
        args.requests,
        args.bundles,
        args.output,
        args.dense,
        args.explore,
        args.prefix,
    )
    return {"schedule": publication.path, **publication.dates.as_text()}


def cycle(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Retrain and publish; a stopped run resumes when given the same run id."""
    paths = args.earlier, args.new, args.requests, args.bundles, args.output, args.base
    options = _build_ridge_settings(args), args.explore, args.seed, args.prefix
    result = run_weekly_cycle(spark, args.run_id, *paths, *options)
    return {"schedule": result.schedule_path, **_summarise_bundle(result.bundle)}


def publish_segments(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Train on CSV exports and publish a schedule for each value of one extra column."""
    paths = args.exports, args.requests, args.bundles, args.output
    options = args.column, args.prefix, _rules(args), _build_ridge_settings(args)
    result = publish_segment_schedules(spark, *paths, *options)
    schedules = [
        {"segment": name, "schedule": path} for name, path in result.paths.items()
    ]
    return {"schedules": schedules, **_summarise_bundle(result.bundle)}


def export_training(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Write labelled example lines and their action vocabulary for an outside learner."""
    bundle = open_bundle(spark, args.bundles)
    log = read_report(spark, args.feedback)
    table = prepare_training(log, bundle.feature_vocab(), bundle.rules)
    lines = examples.export_training_examples(
        table, args.output, args.first_action, args.named
    )
    return {"examples": lines.count(), "actions": table.action_count}


def export_requests(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Write unlabelled example lines with their request keys for an outside learner."""
    lines = examples.export_requests(
        spark, args.requests, args.bundles, args.output, args.named
    )
    return {"examples": lines.count()}


def publish_predictions(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Publish an outside learner's floors, filling its gaps from the stored policy."""
    paths = args.requests, args.predictions, args.bundles, args.output
    result = examples.publish_predictions(spark, *paths, args.prefix, args.strict)
    return {
        "schedule": result.publication.path,
        **result.publication.dates.as_text(),
        "fallbacks": dict(result.fallbacks.groupBy("problem").count().collect()),
    }


def ingest(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Load CSV exports into a typed table and a quarantine."""
    store = ExportStore(spark, args.output)
    store.load_folder(args.exports)
    counts = [F.sum(name).alias(name) for name in ("ok_lines", "rejected_lines")]
    return (
        store.load_record().agg(F.count("*").alias("files"), *counts).first().asDict()
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Merge feedback into the stored training history."""
    history = TrainingHistory(spark, args.output)
    history.merge(read_report(spark, args.feedback), args.origin)
    return {"rows": history.read().count()}


def expired(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """List the folders of a stored table that its newest versions no longer need."""
    return {"folders": find_expired_folders(spark, args.table, args.keep)}


def stream(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Start or resume a streaming job."""
    inputs = {name: getattr(args, name) for name in _STREAM_INPUT_HELP}
    await_all(
        STREAMING_JOBS[args.job](Launch(spark, args.output, inputs, args.interval))
    )
    return {"result": args.output}


def query(spark: SparkSession, args: argparse.Namespace) -> Summary:
    """Run a ready-made query and write its result as Parquet."""
    discover_queries()[args.name](spark, args.data).write.parquet(args.output)
    return {"result": args.output}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in (
            evaluation,
            feedback,
            models,
            scheduling,
            stages,
            streams,
            training_queries,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _summarise_bundle(bundle: Bundle) -> Summary:
    details = {
        name: value for name, value in bundle.manifest.items() if name != "rules"
    }
    return {"bundle": bundle.path, **details}


def _rules(args: argparse.Namespace) -> FeatureRules:
    calendar = map(tuple, (args.holiday_years, args.weekend_days, args.own_holidays))
    extras = dict.fromkeys([*map(feature_name, args.extras), *dict(args.bins)])
    return FeatureRules(
        *calendar, extra_features=tuple(extras), extra_bins=tuple(args.bins)
    )


def _bins(setting: str) -> tuple[str, tuple[float, ...]]:
    column, _, edges = setting.rpartition("=")
    return feature_name(column), tuple(map(float, edges.split(",")))


def _build_ridge_settings(args: argparse.Namespace) -> RidgeSettings:
    return RidgeSettings(args.penalty, args.max_importance, args.min_examples)


def _build_parser() -> argparse.ArgumentParser:
    shared_options = (argparse.ArgumentParser(add_help=False) for _ in range(6))
    rules, ridge, base, prefix, exploring, named = shared_options
    rules.add_argument(
        "--holiday-years", type=int, nargs="*", default=DEFAULT_RULES.holiday_years
    )
    rules.add_argument(
        "--weekend-days", type=int, nargs="*", default=DEFAULT_RULES.weekend_days
    )
    rules.add_argument("--own-holidays", nargs="*", default=(), metavar="YYYY-MM-DD")
    rules.add_argument(
        "--extras", nargs="*", default=(), help="further columns to learn from"
    )
    rules.add_argument(
        "--bins", type=_bins, nargs="*", default=(), metavar="COLUMN=EDGE,EDGE"
    )
    ridge.add_argument("--penalty", type=float, default=DEFAULT_RIDGE.penalty)
    ridge.add_argument(
        "--max-importance", type=float, help="cap on 1 / logging probability"
    )
    ridge.add_argument("--min-examples", type=int, default=DEFAULT_RIDGE.min_examples)
    base.add_argument(
        "--base", help="the bundle to build on (default: the last one written)"
    )
    prefix.add_argument(
        "--prefix", default=FILE_PREFIX, help="the start of the schedule's name"
    )
    exploring.add_argument(
        "--explore", type=float, default=0.0, help="share of random floors"
    )
    named.add_argument(
        "--named", action="store_true", help="write name=code instead of the code"
    )

    parser = argparse.ArgumentParser(
        "floorsmith", description="Learn and publish floor prices."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable, paths: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, parents=options)
        command.set_defaults(run=run)
        for path in paths.split():
            command.add_argument(f"--{path}", required=True, help=_PATH_HELP[path])
        return command

    add(train, "feedback bundles", rules, ridge)
    add(train_on_exports, "exports bundles", rules, ridge)
    refit = add(retrain, "earlier new bundles", base, ridge)
    refit.add_argument(
        "--holiday-years", type=int, nargs="+", help="default: those of the base"
    )
    refit.add_argument(
        "--record", help="the probabilities with which floors were published"
    )
    add(update, "new bundles", base)
    add(tune, "earlier new bundles", base)
    add(extend_vocabulary, "earlier new output", base)
    add(validate, "bundles")
    publishing = add(publish, "requests bundles output", prefix, exploring)
    publishing.add_argument(
        "--dense", action="store_true", help="keep gaps as null, in 7 by 24"
    )
    weekly = add(
        cycle, "earlier new requests bundles output", base, ridge, prefix, exploring
    )
    weekly.add_argument(
        "--run-id", required=True, help="names the run, such as 2023-w22"
    )
    weekly.add_argument(
        "--seed", type=int, help="for exploring (default: from the run id)"
    )
    segments = add(
        publish_segments, "exports requests bundles output", rules, ridge, prefix
    )
    segments.add_argument(
        "--column", required=True, help="the extra column, such as device"
    )
    labelled = add(export_training, "feedback bundles output", named)
    labelled.add_argument(
        "--first-action", type=int, default=0, help="the lowest floor's number"
    )
    add(export_requests, "requests bundles output", named)
    returned = add(publish_predictions, "requests predictions bundles output", prefix)
    returned.add_argument(
        "--strict", action="store_true", help="fail on conflicting actions"
    )
    add(expired, "table").add_argument(
        "--keep", type=int, default=2, help="versions to keep"
    )
    add(ingest, "exports output")
    merging = add(merge, "feedback output")
    merging.add_argument("--origin", choices=["earlier", "new"], default="new")
    streaming = add(stream, "output")
    streaming.add_argument("job", choices=STREAMING_JOBS)
    streaming.add_argument(
        "--interval", help="such as '10 minutes'; default: catch up and stop"
    )
    for name, description in _STREAM_INPUT_HELP.items():
        streaming.add_argument(f"--{name}", help=description)
    add(query, "data output").add_argument("name", choices=sorted(discover_queries()))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print a JSON summary of what it did, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("floorsmith").setLevel(logging.INFO)
    summary = args.run(create_session(f"floorsmith {args.run.__name__}"), args)
    print(json.dumps(summary, indent=2))
    return 1 if summary.get("problems") else 0
