"""Fit an initial policy when no vocabularies exist yet."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.learning.ridge import build_policy, fit_weights, pool_cells
from floorsmith.operators.cleaning import initial_training_rows
from floorsmith.operators.encoding import (
    encode_features,
    fit_feature_vocab,
    value_counts,
)
from floorsmith.operators.exports import with_feedback_columns, get_field_by_name
from floorsmith.operators.extras import (
    feature_name,
    bucketize_extra_features,
    with_extra_features,
)
from floorsmith.operators.features import with_slot_features
from floorsmith.operators.propensity import floor_cells
from floorsmith.plans.materialize import checkpoint
from floorsmith.policy import Policy
from floorsmith.schema import FEEDBACK_COLUMNS
from floorsmith.settings import (
    DEFAULT_RIDGE,
    DEFAULT_RULES,
    FeatureRules,
    RidgeSettings,
)


def fit_first_policy(
    feedback_df: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    settings: RidgeSettings = DEFAULT_RIDGE,
) -> Policy:
    """Fit the feature vocabulary, action vocabulary and weights in one pass over raw feedback."""
    return fit_with_extra_features(
        with_extra_features(feedback_df, rules), rules, settings
    )


def fit_policy_to_exports(
    lines_df: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    settings: RidgeSettings = DEFAULT_RIDGE,
) -> Policy:
    """Fit an initial policy on CSV export lines, using all extra columns as features.

    Columns are matched by exact name, and values are used as is unless the rules define bins for
    the feature. Rows where a column is missing from the file or empty get no weight for that
    feature. If a header has duplicate column names, the first occurrence is used.
    """
    headers_df = lines_df.filter((F.col("line_no") == 1) & F.isnotnull("positions"))
    extra_names = F.explode(F.array_except("names", F.lit([*FEEDBACK_COLUMNS, ""])))
    extra_columns = sorted(
        name for (name,) in headers_df.select(extra_names).distinct().collect()
    )
    extras = {
        feature_name(column): get_field_by_name(column) for column in extra_columns
    }
    if unknown_features := dict(rules.extra_bins).keys() - extras.keys():
        raise ValueError(
            f"there are bins for {sorted(unknown_features)}, but the extras are {list(extras)}"
        )
    rules = replace(rules, extra_features=tuple(extras))
    feedback_df = (
        with_feedback_columns(lines_df).filter(F.col("line_no") > 1).withColumns(extras)
    )
    return fit_with_extra_features(
        bucketize_extra_features(feedback_df, rules), rules, settings
    )


def fit_with_extra_features(
    feedback_df: DataFrame, rules: FeatureRules, settings: RidgeSettings
) -> Policy:
    """Fit a policy like :func:`fit_first_policy`, on feedback that already has the extra features."""
    train_df = initial_training_rows(feedback_df, keep=rules.extra_features)
    cells_df = with_slot_features(floor_cells(train_df, rules), rules)
    pools_df = checkpoint(pool_cells(cells_df, rules.features, settings.max_importance))
    vocab_df = fit_feature_vocab(value_counts(pools_df, rules.text_features))
    encoded_df = encode_features(pools_df, vocab_df, rules.text_features)
    return build_policy(
        fit_weights(encoded_df, rules.features, settings), vocab_df, rules
    )
