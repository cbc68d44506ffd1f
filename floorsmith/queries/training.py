"""Queries for preparing training data and for fitting, updating and validating policies."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floorsmith.analysis.policy_checks import find_policy_mismatches
from floorsmith.jobs import training
from floorsmith.jobs.examples import export_training_examples
from floorsmith.learning import ridge
from floorsmith.learning.selection import ablate_features
from floorsmith.learning.updates import WARM_START_STIFFNESS, warm_start
from floorsmith.operators import encoding, preparation
from floorsmith.operators.pricing import predict_floors
from floorsmith.operators.scoring import predict_logged_floor_cost
from floorsmith.plans.materialize import checkpoint, new_scratch_folder
from floorsmith.queries import inputs
from floorsmith.schema import FEATURES
from floorsmith.settings import DEFAULT_RIDGE, RidgeSettings
from floorsmith.sources.bundles import load_policy, save_bundle
from floorsmith.sources.exports import explode_file_lines
from floorsmith.sources.tables import table_path


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the earlier log as training examples with reward, cost, action and propensity."""
    feedback = inputs.read_earlier_feedback(spark, data_dir)
    return preparation.prepare_training(
        feedback, inputs.feature_vocab(spark, data_dir)
    ).rows


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training table as labelled text lines for an external learner."""
    feedback = inputs.read_earlier_feedback(spark, data_dir)
    training_table = preparation.prepare_training(
        feedback, inputs.feature_vocab(spark, data_dir)
    )
    return export_training_examples(
        training_table, new_scratch_folder(spark, "training-examples")
    )


def initial_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an initial policy on the earlier log, then read back its weights."""
    feedback_path = table_path(data_dir, "floor_feedback")
    bundle = training.train_first_policy(
        spark, feedback_path, new_scratch_folder(spark, "bundles")
    )
    return bundle.described_weights()


def train_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an initial policy on exports with extra columns, and return its weights."""
    lines = explode_file_lines(inputs.read_export_files(spark, data_dir))
    return training.train_on_exports(
        lines, new_scratch_folder(spark, "bundles")
    ).described_weights()


def retrain_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on both logs with the stored feature codes and return the weights and date range."""
    bundle = training.retrain(
        spark,
        *inputs.log_paths(data_dir),
        new_scratch_folder(spark, "bundles"),
        base_path=data_dir
    )
    date_columns = {
        name: F.lit(bundle.manifest[name]).cast("date")
        for name in ("start_date", "end_date")
    }
    return bundle.trained_weights().withColumns(date_columns)


def ridge_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a policy, then return its predictions and the observed weighted mean costs."""
    vocab = inputs.feature_vocab(spark, data_dir)
    pools = checkpoint(
        ridge.training_pools(inputs.read_clean_earlier_feedback(spark, data_dir), vocab)
    )
    policy = ridge.build_policy(ridge.fit_weights(pools, FEATURES), vocab)
    bundle = save_bundle(
        policy, new_scratch_folder(spark, "bundles"), settings=asdict(DEFAULT_RIDGE)
    )
    mean_cost = (F.col("weighted_cost") / F.col("importance")).alias("mean_cost")
    observed_df = ridge.with_weighted_cost(pools).select(
        "upr", *FEATURES, "examples", mean_cost
    )
    return predict_logged_floor_cost(observed_df, predicted_cost=bundle.policy())


def guarded_floor_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict floors for the requested feature combinations using a conservative fit.

    The fit clips importance weights and excludes floors with too few training examples.
    """
    vocab = inputs.feature_vocab(spark, data_dir)
    settings = RidgeSettings(max_importance=10, min_examples=30)
    policy = ridge.fit_policy(
        inputs.read_clean_earlier_feedback(spark, data_dir), vocab, settings=settings
    )
    request_counts = preparation.count_requests_by_features(
        inputs.requests(spark, data_dir), vocab
    )
    return predict_floors(request_counts, policy).drop("action")


def warm_start_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored policy on the new log, save it and return predictions before and after."""
    stored_policy = load_policy(spark, data_dir)
    feedback = inputs.read_clean_new_feedback(spark, data_dir)
    pools = checkpoint(ridge.training_pools(feedback, stored_policy.feature_vocab))
    bundle = save_bundle(
        warm_start(pools, stored_policy),
        new_scratch_folder(spark, "bundles"),
        settings={"stiffness": WARM_START_STIFFNESS},
    )
    observed_df = pools.select("upr", *FEATURES, "examples")
    return predict_logged_floor_cost(
        observed_df, stored_cost=stored_policy, predicted_cost=bundle.policy()
    )


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the penalty on later feedback, save the best policy and return the error per penalty."""
    return training.tune_penalty(
        spark,
        *inputs.log_paths(data_dir),
        new_scratch_folder(spark, "bundles"),
        base_path=data_dir
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the policy without each feature in turn and return the errors on later feedback."""
    earlier_df = inputs.read_clean_earlier_feedback(spark, data_dir)
    new_df = inputs.read_clean_new_feedback(spark, data_dir)
    return ablate_features(earlier_df, new_df, inputs.feature_vocab(spark, data_dir))


def validate_policy_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the stored policy, then find mismatches between weights and vocabularies."""
    bundle = save_bundle(
        load_policy(spark, data_dir), new_scratch_folder(spark, "bundles")
    )
    return find_policy_mismatches(bundle.policy())


def extend_feature_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature vocabulary extended by the values that only the logs have."""
    return training.extend_vocabulary(
        spark,
        inputs.log_paths(data_dir),
        new_scratch_folder(spark, "bundles"),
        base_path=data_dir,
    )


def action_vocab_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which floors a refit on both logs would add, remove or renumber."""
    feedback = inputs.read_all_clean_feedback(spark, data_dir)
    return encoding.action_vocab_changes(inputs.action_vocab(spark, data_dir), feedback)
