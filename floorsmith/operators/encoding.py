"""Fit and apply vocabularies that map feature values and floors to integer codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.operators.features import with_placement, with_slot_features
from floorsmith.plans.joins import join_lookup
from floorsmith.plans.materialize import pin
from floorsmith.plans.ordering import with_rank
from floorsmith.schema import PLACEMENT_FEATURES, UNKNOWN_CODE
from floorsmith.settings import DEFAULT_RULES, FeatureRules


def value_counts(
    counts_df: DataFrame, features: Sequence[str] = PLACEMENT_FEATURES
) -> DataFrame:
    """Sum ``examples`` per non-null feature value, returning ``(feature, value, examples)``."""
    return (
        counts_df.unpivot("examples", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(F.sum("examples").alias("examples"))
        .filter(F.col("value").isNotNull())
    )


def placement_counts(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Compute :func:`value_counts` for page types and ad positions, parsing each ad unit once."""
    adunit_counts = df.groupBy("adunit").agg(F.count("*").alias("examples"))
    return value_counts(with_placement(adunit_counts, rules))


def fit_feature_vocab(values_df: DataFrame) -> DataFrame:
    """Assign zero-based codes to each feature's distinct values, in code point order."""
    ranked_df = with_rank(values_df, ["value"], "code", by=["feature"])
    return pin(ranked_df.select("feature", "value", F.col("code").cast("int")))


def fit_action_vocab(df: DataFrame) -> DataFrame:
    """Assign zero-based action IDs to the distinct floors, in numeric order."""
    return pin(
        with_rank(df.select("upr").distinct(), ["upr"], "action").select(
            "action", "upr"
        )
    )


def encode_features(
    df: DataFrame,
    vocab: DataFrame,
    features: Sequence[str] = PLACEMENT_FEATURES,
    strict: bool = False,
) -> DataFrame:
    """Replace each feature's string value with its vocabulary code.

    Null and unseen values are encoded as -1, which has no weight, or fail the job if ``strict``.
    If the full vocabulary is too large to broadcast, the broadcast decision is made per feature.
    """
    vocab = pin(vocab)
    encoded_df = df
    for feature in features:
        codes_df = vocab.filter(f"feature = '{feature}'").selectExpr(
            f"value AS {feature}", f"code AS _{feature}_code"
        )
        encoded_df = join_lookup(
            encoded_df, codes_df, [feature], is_small=vocab.isLocal()
        )
        if strict:
            message = F.format_string(
                f"{feature} '%s' is not in the feature vocabulary", feature
            )
            known_value_check = F.assert_true(F.isnotnull(f"_{feature}_code"), message)
            encoded_df = encoded_df.filter(known_value_check.isNull())
    code_exprs = {
        name: F.expr(f"coalesce(_{name}_code, {UNKNOWN_CODE})") for name in features
    }
    return encoded_df.withColumns(code_exprs).selectExpr(*df.columns)


def encode_slot_features(
    df: DataFrame,
    vocab: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Derive and encode the remaining features for rows with a slot key and ``is_holiday``.

    Extra features missing from the input are encoded as unknown.
    """
    missing = [name for name in rules.extra_features if name not in df.columns]
    if missing:
        df = df.withColumns({name: F.lit(None).cast("string") for name in missing})
    return encode_features(
        with_slot_features(df, rules), vocab, rules.text_features, strict
    )


def actions_by_floor(action_vocab: DataFrame) -> DataFrame:
    """Return ``(upr, action)`` deduplicated by floor, keeping the lowest action ID."""
    return action_vocab.groupBy("upr").agg(F.min("action").alias("action"))


def encode_actions(df: DataFrame, action_vocab: DataFrame) -> DataFrame:
    """Add the ``action`` for each row's ``upr``; null for floors not in the vocabulary.

    The vocabulary must not contain duplicate floors.
    """
    return join_lookup(df, action_vocab, ["upr"]).select(*df.columns, "action")


def decode_actions(df: DataFrame, action_vocab: DataFrame) -> DataFrame:
    """Add the ``upr`` for each row's ``action``; null for actions not in the vocabulary."""
    return join_lookup(df, action_vocab, ["action"]).select(*df.columns, "upr")


def extend_feature_vocab(vocab: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Append unseen values from ``counts_df`` to the vocabulary, preserving existing codes.

    New values get codes after their feature's highest, in code point order, and have ``is_new``
    set. ``refit_code`` is the code a full refit would assign; it is null for retired values.
    """
    join_keys = ["feature", "value"]
    counts_df = pin(counts_df)
    next_codes = vocab.groupBy("feature").agg((F.max("code") + 1).alias("next_code"))
    new_entries = (
        with_rank(
            counts_df.join(vocab, join_keys, "left_anti"),
            ["value"],
            "rank",
            by=["feature"],
        )
        .join(next_codes, "feature", "left")
        .select(
            *join_keys,
            (F.zeroifnull("next_code") + F.col("rank")).cast("int").alias("code"),
        )
    )
    return (
        vocab.select(*join_keys, "code", F.lit(False).alias("is_new"))
        .unionByName(new_entries.withColumn("is_new", F.lit(True)))
        .join(
            with_rank(counts_df, ["value"], "refit_code", by=["feature"]),
            join_keys,
            "left",
        )
        .withColumns(
            {
                "examples": F.zeroifnull("examples"),
                "refit_code": F.col("refit_code").cast("int"),
            }
        )
    )


def extend_action_vocab(action_vocab: DataFrame, df: DataFrame) -> DataFrame:
    """Append unseen floors to the vocabulary, with action IDs after the current maximum."""
    new_floors = df.select("upr").distinct().join(action_vocab, "upr", "left_anti")
    next_action = F.zeroifnull(action_vocab.agg(F.max("action") + 1).scalar())
    new_entries = with_rank(new_floors, ["upr"], "rank").select(
        (next_action + F.col("rank")).alias("action"), "upr"
    )
    return pin(action_vocab.unionByName(new_entries))


def action_vocab_changes(action_vocab: DataFrame, df: DataFrame) -> DataFrame:
    """Compare each floor's stored action ID with the one a refit on ``df`` would assign."""
    refit_df = with_rank(df.groupBy("upr").count(), ["upr"], "new_action")
    old_action = F.col("action")
    new_action = F.col("new_action")
    status = (
        F.when(old_action.isNull(), "added")
        .when(new_action.isNull(), "retired")
        .when(old_action == new_action, "same")
        .otherwise("renumbered")
    )
    return (
        actions_by_floor(action_vocab)
        .join(refit_df, "upr", "full")
        .select(
            "upr",
            old_action.alias("old_action"),
            new_action,
            F.zeroifnull("count").alias("examples"),
            status.alias("status"),
        )
    )
