"""Queries that model ad unit performance and the logging policy."""

from pyspark.sql import DataFrame, SparkSession

from floorsmith.learning import clusters, demand, effects, reward_model
from floorsmith.learning.propensity_model import predict_later_contexts
from floorsmith.operators.cleaning import typed_feedback
from floorsmith.operators.propensity import find_hot_slots
from floorsmith.plans.materialize import new_scratch_folder
from floorsmith.queries import inputs


def adunit_hour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ad units into four clusters by hourly reward profile."""
    return clusters.cluster_profiles(
        clusters.hourly_profiles(inputs.read_clean_earlier_feedback(spark, data_dir))
    )


def adunit_floor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ad unit and floor effects on reward, each controlling for the other."""
    return effects.adunit_floor_effects(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )


def monotone_fill_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ad unit's fill rate as a non-increasing function of the floor."""
    return demand.monotone_fill_curves(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )


def adunit_reward_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the reward model, then return its predictions for later feedback."""
    model_dir = new_scratch_folder(spark, "reward-model")
    model = reward_model.fit_reward_model(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )
    reward_model.save_reward_model(model, model_dir)
    return reward_model.load_reward_model(spark, model_dir).test(
        inputs.read_clean_new_feedback(spark, data_dir)
    )


def propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict smoothed propensities for the contexts in later feedback."""
    logs = inputs.read_earlier_feedback(spark, data_dir), inputs.new_feedback(
        spark, data_dir
    )
    earlier_df, new_df = map(typed_feedback, logs)
    return predict_later_contexts(earlier_df, new_df, hot=find_hot_slots(*logs))
