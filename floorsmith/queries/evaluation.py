"""Queries for off-policy evaluation and historical reward analysis."""

from pyspark.sql import DataFrame, SparkSession

from floorsmith.analysis import earnings, evaluation
from floorsmith.learning import lookup
from floorsmith.operators.cleaning import typed_feedback
from floorsmith.operators.propensity import cell_totals, find_hot_slots
from floorsmith.queries import inputs
from floorsmith.sources.bundles import load_policy


def policy_value_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored policy's value per page type using inverse propensity scoring."""
    feedback = inputs.read_clean_earlier_feedback(spark, data_dir)
    return evaluation.inverse_propensity_value(feedback, load_policy(spark, data_dir))


def policy_value_doubly_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored policy's value per ad unit using the doubly robust estimator."""
    feedback = inputs.read_clean_earlier_feedback(spark, data_dir)
    return evaluation.doubly_robust_value(feedback, load_policy(spark, data_dir))


def policy_value_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored policy's gain over logged floors per weekday, with a 95% bootstrap CI."""
    feedback = inputs.read_clean_earlier_feedback(spark, data_dir)
    return evaluation.bootstrap_gain_interval(feedback, load_policy(spark, data_dir))


def prediction_error_by_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored policy's cost prediction error per floor on the new log."""
    feedback = inputs.read_clean_new_feedback(spark, data_dir)
    return evaluation.prediction_errors(feedback, load_policy(spark, data_dir))


def challenger_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored policy, a refitted policy and the best-floor lookup on later feedback."""
    logs = inputs.read_earlier_feedback(spark, data_dir), inputs.new_feedback(
        spark, data_dir
    )
    earlier_df, new_df = map(typed_feedback, logs)
    stored_policy = load_policy(spark, data_dir)
    return evaluation.compare_challengers(
        earlier_df, new_df, stored_policy, find_hot_slots(*logs)
    )


def best_floor_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor with the highest mean reward for each ad unit, weekday and hour."""
    return lookup.best_floors(
        cell_totals(inputs.read_clean_earlier_feedback(spark, data_dir))
    )


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the best-floor lookup as if it had been rebuilt every week."""
    return lookup.weekly_backtest(inputs.read_clean_earlier_feedback(spark, data_dir))


def adunit_regret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ad unit's regret relative to its best floors in hindsight."""
    return earnings.adunit_regret(inputs.read_clean_earlier_feedback(spark, data_dir))


def floor_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yield, fill rate and reward by floor for each page type and position."""
    return earnings.floor_response_curve(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )


def approx_reward_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate reward quantiles per page type and position."""
    return earnings.reward_quantiles(inputs.read_earlier_feedback(spark, data_dir))


def adunit_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly rewards to every level of the ad unit hierarchy."""
    return earnings.adunit_tree_rollup(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reward uplift of each public holiday per page type."""
    return earnings.holiday_uplift(inputs.read_clean_earlier_feedback(spark, data_dir))


def daily_reward_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ad unit's daily reward with its previous seven days."""
    return earnings.daily_reward_trend(
        inputs.read_clean_earlier_feedback(spark, data_dir)
    )
