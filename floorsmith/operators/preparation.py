"""Prepare encoded input tables for training and scoring."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.rewards import cost, reward
from floorsmith.operators.cleaning import (
    clean_requests,
    typed_feedback,
    parse_valid_rows,
)
from floorsmith.operators.encoding import (
    encode_actions,
    encode_slot_features,
    fit_action_vocab,
)
from floorsmith.operators.features import with_holiday_flag
from floorsmith.operators.propensity import distinct_with_propensity
from floorsmith.plans.materialize import checkpoint
from floorsmith.schema import FEEDBACK_COLUMNS, REQUEST_COLUMNS, SLOT_KEY
from floorsmith.settings import DEFAULT_RULES, FeatureRules


@dataclass(frozen=True)
class TrainingTable:
    """Encoded training rows and the action vocabulary fitted to them.

    Attributes:
        counted_rows: Training rows, including the ``action_rows`` and ``context_rows`` counts
            used to compute their logging probability.
        action_vocab: Mapping from each action to its floor.
    """

    counted_rows: DataFrame
    action_vocab: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Report values, features, ``reward``, ``cost``, ``action`` and ``action_probability``."""
        return self.counted_rows.drop("action_rows", "context_rows")

    @property
    def action_count(self) -> int:
        """The number of distinct floors."""
        return self.action_vocab.count()


def prepare_training(
    feedback: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    strict: bool = False,
) -> TrainingTable:
    """Convert raw feedback to one bandit example per clean row, parsing the input only once.

    With ``strict``, a null or unseen page type or position fails the job instead of being
    encoded as -1.
    """
    typed_df = checkpoint(typed_feedback(feedback, rules=rules))
    action_vocab = fit_action_vocab(typed_df)
    encoded_df = encode_slot_features(
        distinct_with_propensity(typed_df, rules), vocab, rules, strict
    )
    examples_df = encode_actions(encoded_df, action_vocab).select(
        *FEEDBACK_COLUMNS,
        "is_holiday",
        "is_weekend",
        *rules.text_features,
        reward().alias("reward"),
        cost().alias("cost"),
        "action",
        "action_probability",
        "action_rows",
        "context_rows",
    )
    return TrainingTable(examples_df, action_vocab)


def prepare_requests(
    requests: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Convert raw requests to deduplicated, dated rows with the same features as in training."""
    flagged_df = with_holiday_flag(clean_requests(requests, rules), rules)
    return encode_slot_features(flagged_df, vocab, rules, strict)


def count_requests_by_features(
    requests: DataFrame, vocab: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Prepare raw requests and return a ``requests`` count per combination of feature codes."""
    prepared_df = prepare_requests(requests, vocab, rules)
    return prepared_df.groupBy(*rules.features).agg(F.count("*").alias("requests"))


def aggregate_requests_by_slot(
    requests: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate raw requests to one row per slot, with its first and last date.

    A weekly schedule holds one floor per slot and non-holiday dates take precedence, so
    ``is_holiday`` is 1 only if every request for the slot falls on a holiday.
    """
    return (
        with_holiday_flag(parse_valid_rows(requests, REQUEST_COLUMNS), rules)
        .groupBy(*SLOT_KEY)
        .agg(
            F.min("is_holiday").alias("is_holiday"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
