"""Launch streaming jobs by name, given their input and output paths."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from floorsmith.schema import RAW_DELIVERIES_SCHEMA, RAW_REQUESTS_SCHEMA
from floorsmith.sources.bundles import load_policy, open_bundle
from floorsmith.sources.reports import read_report
from floorsmith.sources.tables import read_stream
from floorsmith.streaming.ingestion import ExportLoader, FeedbackDeduplicator
from floorsmith.streaming.learning import OnlineLearner, PolicyRefresher
from floorsmith.streaming.monitors import DailyRewardMonitor, PropensityMonitor
from floorsmith.streaming.pricing import OutcomeTracker, SlotPricer


@dataclass(frozen=True)
class Launch:
    """A streaming job's input paths, output directory and trigger interval.

    Attributes:
        spark: The session to run in.
        output: The job's output directory, containing its checkpoint and tables.
        inputs: The job's input paths by name: the source directories for CSV ``exports`` or Parquet
            ``feedback`` or ``requests``, historical feedback (``earlier``), and policy ``bundles``.
        interval: The trigger interval, or None to process all available data and stop.
    """

    spark: SparkSession
    output: str
    inputs: dict[str, str | None]
    interval: str | None = None

    def path(self, name: str) -> str:
        """Return the path of a required input, raising ValueError if it is not set."""
        if not self.inputs.get(name):
            raise ValueError(f"this job needs the path of its {name}")
        return self.inputs[name]

    def feedback(self) -> DataFrame:
        """Read the feedback input as a stream."""
        return read_stream(self.spark, self.path("feedback"), RAW_DELIVERIES_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the requests input as a stream."""
        return read_stream(self.spark, self.path("requests"), RAW_REQUESTS_SCHEMA)


def _start_ingest(run: Launch) -> StreamingQuery:
    return ExportLoader(run.spark, run.output).watch(run.path("exports"), run.interval)


def _start_dedupe(run: Launch) -> StreamingQuery:
    job = FeedbackDeduplicator(run.spark, run.output)
    return job.start(
        run.feedback(), read_report(run.spark, run.path("earlier")), run.interval
    )


def _start_propensity(run: Launch) -> StreamingQuery:
    return PropensityMonitor(run.spark, run.output).start(run.feedback(), run.interval)


def _start_daily_reward(run: Launch) -> StreamingQuery:
    return DailyRewardMonitor(run.spark, run.output).start(run.feedback(), run.interval)


def _start_pricing(run: Launch) -> StreamingQuery:
    policy = load_policy(run.spark, run.path("bundles"))
    return SlotPricer(run.spark, run.output).start(run.requests(), policy, run.interval)


def _outcomes(run: Launch) -> StreamingQuery:
    job = OutcomeTracker(run.spark, run.output)
    policy = load_policy(run.spark, run.path("bundles"))
    return job.start(run.requests(), run.feedback(), policy, run.interval)


def _refresh(run: Launch) -> StreamingQuery:
    base_bundle = open_bundle(run.spark, run.path("bundles"))
    job = PolicyRefresher(base_bundle.feature_vocab(), run.output, base_bundle.rules)
    return job.start(run.feedback(), run.interval)


def _learn(run: Launch) -> StreamingQuery:
    policy = load_policy(run.spark, run.path("bundles"))
    return OnlineLearner(run.spark, run.output).start(
        run.feedback(), policy, run.interval
    )


STREAMING_JOBS: dict[str, Callable[[Launch], StreamingQuery]] = {
    "ingest": _start_ingest,
    "dedupe": _start_dedupe,
    "propensity": _start_propensity,
    "daily-reward": _start_daily_reward,
    "price": _start_pricing,
    "outcomes": _outcomes,
    "refresh": _refresh,
    "learn": _learn,
}
