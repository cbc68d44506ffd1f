"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from floorsmith.operators.scoring import predict_logged_floor_cost
from floorsmith.plans.materialize import new_scratch_folder
from floorsmith.queries import inputs
from floorsmith.schema import FEATURES
from floorsmith.sources.bundles import load_policy
from floorsmith.streaming.ingestion import ExportLoader, FeedbackDeduplicator
from floorsmith.streaming.learning import OnlineLearner, PolicyRefresher
from floorsmith.streaming.monitors import DailyRewardMonitor, PropensityMonitor
from floorsmith.streaming.pricing import OutcomeTracker, SlotPricer
from floorsmith.streaming.runner import await_all


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports as they arrive and return the load record for each file."""
    loader = ExportLoader(spark, new_scratch_folder(spark, "export-loader"))
    await_all(loader.start(inputs.read_export_stream(spark, data_dir)))
    return loader.store.load_record()


def stream_dedupe_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feedback stream, dropping redeliveries and rows in the earlier log."""
    deduplicator = FeedbackDeduplicator(
        spark, new_scratch_folder(spark, "deduplicator")
    )
    history = inputs.read_earlier_feedback(spark, data_dir)
    await_all(deduplicator.start(inputs.read_feedback_stream(spark, data_dir), history))
    return deduplicator.read()


def stream_action_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running propensities and mean rewards per context and floor."""
    monitor = PropensityMonitor(spark, new_scratch_folder(spark, "propensity-monitor"))
    await_all(monitor.start(inputs.read_feedback_stream(spark, data_dir)))
    return monitor.read()


def stream_daily_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily reward and fill rate per ad unit, excluding late-arriving rows."""
    monitor = DailyRewardMonitor(spark, new_scratch_folder(spark, "reward-monitor"))
    await_all(monitor.start(inputs.read_feedback_stream(spark, data_dir)))
    return monitor.read()


def stream_weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price requests as they arrive and return the current floor for each slot."""
    pricer = SlotPricer(spark, new_scratch_folder(spark, "slot-pricer"))
    await_all(
        pricer.start(
            inputs.read_request_stream(spark, data_dir), load_policy(spark, data_dir)
        )
    )
    return pricer.read()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming feedback to priced requests to show if each floor was used, and its reward."""
    tracker = OutcomeTracker(spark, new_scratch_folder(spark, "outcome-tracker"))
    streams = inputs.read_request_stream(spark, data_dir), inputs.read_feedback_stream(
        spark, data_dir
    )
    await_all(tracker.start(*streams, load_policy(spark, data_dir)))
    return tracker.read()


def stream_policy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit after each micro-batch and return the final policy's in-sample predictions."""
    vocab = inputs.feature_vocab(spark, data_dir)
    refresher = PolicyRefresher(vocab, new_scratch_folder(spark, "policy-refresher"))
    await_all(refresher.start(inputs.read_feedback_stream(spark, data_dir)))
    observed_df = refresher.pools().select("upr", *FEATURES, "examples")
    return predict_logged_floor_cost(
        observed_df, predicted_cost=load_policy(spark, refresher.bundle_path)
    )


def stream_online_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online, starting from the stored policy, and return the loss per delivery date."""
    learner = OnlineLearner(spark, new_scratch_folder(spark, "online-learner"))
    await_all(
        learner.start(
            inputs.read_feedback_stream(spark, data_dir), load_policy(spark, data_dir)
        )
    )
    return learner.progress()
