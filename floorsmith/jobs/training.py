"""Training jobs. Each saves a new version to a folder of policy bundles and returns it.

Feedback is read from Parquet or CSV with a header. Failures propagate and leave earlier versions
intact. For jobs that build on an existing policy, ``base_path`` points to that policy's bundle and
defaults to the latest version in ``bundle_path``.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Observation, SparkSession

from floorsmith.analysis.quality import invalid_count_exprs
from floorsmith.learning.first_policy import (
    fit_policy_to_exports,
    fit_with_extra_features,
)
from floorsmith.learning.ridge import fit_cells, training_pools
from floorsmith.learning.selection import search_penalty
from floorsmith.learning.updates import WARM_START_STIFFNESS, warm_start
from floorsmith.operators.cleaning import clean_feedback, date_range, parse_report
from floorsmith.operators.encoding import extend_feature_vocab, placement_counts
from floorsmith.operators.extras import with_extra_features
from floorsmith.operators.propensity import logged_floor_cells
from floorsmith.plans.concurrency import run_concurrently
from floorsmith.plans.materialize import pin
from floorsmith.policy import Policy
from floorsmith.schema import FEEDBACK_COLUMNS
from floorsmith.settings import (
    DEFAULT_RIDGE,
    DEFAULT_RULES,
    FeatureRules,
    RidgeSettings,
)
from floorsmith.sources.bundles import Bundle, open_bundle, save_bundle, save_vocabulary
from floorsmith.sources.reports import open_report, read_report

logger = logging.getLogger(__name__)


def train_first_policy(
    spark: SparkSession,
    feedback_path: str,
    bundle_path: str,
    rules: FeatureRules = DEFAULT_RULES,
    settings: RidgeSettings = DEFAULT_RIDGE,
) -> Bundle:
    """Fit the feature vocabulary, action vocabulary and weights from scratch.

    In the manifest, ``nulls`` counts invalid values per column among rows that have metrics,
    observed during the single pass over the feedback. ``rejected_lines`` counts malformed CSV lines.
    """
    feedback_df, rejected_count = open_report(spark, feedback_path)
    parsed_df = parse_report(
        with_extra_features(feedback_df, rules), FEEDBACK_COLUMNS, rules.extra_features
    )
    observation = Observation()
    count_exprs = invalid_count_exprs()
    policy = fit_with_extra_features(
        parsed_df.observe(observation, *count_exprs), rules, settings
    )
    # When Spark prunes an empty subtree of the plan, it also drops any observation in it.
    null_counts = (
        parsed_df.agg(*count_exprs).first().asDict()
        if policy.action_vocab.isEmpty()
        else observation.get
    )
    logger.info("Unusable values after dropping rows without metrics: %s", null_counts)
    return save_bundle(
        policy,
        bundle_path,
        settings=asdict(settings),
        nulls=null_counts,
        rejected_lines=rejected_count,
    )


def train_on_exports(
    lines_df: DataFrame,
    bundle_path: str,
    rules: FeatureRules = DEFAULT_RULES,
    settings: RidgeSettings = DEFAULT_RIDGE,
) -> Bundle:
    """Fit an initial policy on CSV export lines, using their extra columns as features."""
    policy = fit_policy_to_exports(lines_df, rules, settings)
    return save_bundle(policy, bundle_path, settings=asdict(settings))


def retrain(
    spark: SparkSession,
    history_path: str,
    new_path: str,
    bundle_path: str,
    base_path: str | None = None,
    settings: RidgeSettings = DEFAULT_RIDGE,
    run_id: str | None = None,
    holiday_years: Sequence[int] | None = None,
    record: DataFrame | None = None,
) -> Bundle:
    """Refit floors and weights on both logs, keeping the base policy's feature codes and rules.

    ``holiday_years`` overrides the base policy's years, for logs that extend into a new year.
    Rows whose floor is in the exploration log ``record`` are weighted by its logged propensity
    instead of their empirical frequency. The manifest stores the logs' date range,
    ``rejected_lines`` and ``run_id``.
    """
    base = open_bundle(spark, base_path or bundle_path)
    rules = replace(
        base.rules, holiday_years=tuple(holiday_years or base.rules.holiday_years)
    )
    log_dfs, rejected_counts = zip(
        *[open_report(spark, path) for path in (history_path, new_path)]
    )

    def fit_policy() -> Policy:
        cells_df = logged_floor_cells(*log_dfs, rules=rules, record=record)
        return fit_cells(cells_df, base.feature_vocab(), rules, settings)

    policy, dates = run_concurrently(spark, fit_policy, lambda: date_range(*log_dfs))
    logger.info("Retrained on feedback from %s to %s", *dates)
    metadata = {
        "run_id": run_id,
        "rejected_lines": sum(rejected_counts),
        **dates.as_text(),
    }
    return save_bundle(policy, bundle_path, settings=asdict(settings), **metadata)


def update_policy(
    spark: SparkSession,
    new_path: str,
    bundle_path: str,
    base_path: str | None = None,
    prior_strength: float = WARM_START_STIFFNESS,
) -> Bundle:
    """Warm-start from the base policy's weights on new feedback, without reading the historical log."""
    base = open_bundle(spark, base_path or bundle_path)
    policy = base.policy()
    feedback_df = clean_feedback(read_report(spark, new_path), rules=policy.rules)
    updated_policy = warm_start(
        training_pools(feedback_df, policy.feature_vocab, policy.rules),
        policy,
        prior_strength,
    )
    return save_bundle(
        updated_policy,
        bundle_path,
        base=base.path,
        settings={"stiffness": prior_strength},
    )


def tune_penalty(
    spark: SparkSession,
    history_path: str,
    new_path: str,
    bundle_path: str,
    base_path: str | None = None,
) -> DataFrame:
    """Save the policy with the best penalty on the new feedback and return the errors per penalty.

    Nothing is saved if the new feedback has no rows to validate on.
    """
    base = open_bundle(spark, base_path or bundle_path)
    log_dfs = (read_report(spark, path) for path in (history_path, new_path))
    history_df, new_df = (
        clean_feedback(log_df, rules=base.rules) for log_df in log_dfs
    )
    search = search_penalty(history_df, new_df, base.feature_vocab(), base.rules)
    if search.best_policy is None:
        logger.warning("No feedback to test on, so no penalty was chosen")
    else:
        settings = asdict(RidgeSettings(search.best_penalty))
        save_bundle(search.best_policy, bundle_path, settings=settings)
    return search.errors


def extend_vocabulary(
    spark: SparkSession,
    feedback_paths: list[str],
    vocab_path: str,
    base_path: str | None = None,
) -> DataFrame:
    """Add codes for page types and positions that are missing from the base vocabulary.

    Existing codes are preserved. The result is saved as the next version in ``vocab_path`` and can
    be used as the base for retraining. Keep that folder separate from the policy bundles.

    Returns the extended vocabulary with feedback statistics for each value.
    """
    base = open_bundle(spark, base_path or vocab_path)
    feedback_df = clean_feedback(*[read_report(spark, path) for path in feedback_paths])
    base_vocab_df = base.feature_vocab()
    extended_df = pin(
        extend_feature_vocab(base_vocab_df, placement_counts(feedback_df, base.rules))
    )
    save_vocabulary(
        extended_df.select(*base_vocab_df.columns),
        base.rules,
        vocab_path,
        base=base.path,
    )
    return extended_df
