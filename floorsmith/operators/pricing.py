"""Select floors by choosing the lowest-scoring action, breaking ties by the lowest action ID.

Predictions depend only on the features, so rows are never scored individually. For a typical
policy, prices are precomputed for every possible combination of feature codes and applied with a
broadcast join, avoiding a shuffle. Larger policies score only the combinations found in the data.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.numerics import SCORE_SCALE
from floorsmith.operators.encoding import encode_slot_features
from floorsmith.operators.extras import available_extra_features
from floorsmith.operators.preparation import (
    prepare_requests,
    aggregate_requests_by_slot,
)
from floorsmith.operators.scoring import score_by_join, to_weight_matrices
from floorsmith.plans.joins import salted_join
from floorsmith.plans.materialize import checkpoint
from floorsmith.policy import Policy
from floorsmith.schema import DAYS_PER_WEEK, HOURS_PER_DAY

# Each entry takes 24 bytes, so the broadcast lookup table stays under 50 MB.
MAX_PRICE_LOOKUP_ENTRIES = 2_000_000

_TIME_GRID_SHAPE = (DAYS_PER_WEEK, HOURS_PER_DAY, 2)
_PLACEMENTS_PER_TASK = 250


def predict_floors(df: DataFrame, policy: Policy, floor: str = "upr") -> DataFrame:
    """Add the ``action``, its floor and its ``predicted_cost`` to rows encoded for this policy.

    No rows are dropped or duplicated. All three columns are null if the policy has no actions.
    """
    price_lookup = _build_price_lookup(policy)
    if price_lookup is None:
        joined_df = _with_best_action(df, policy)
        prediction_exprs = [
            "_winner.action",
            "_winner.upr",
            f"_winner.score / {SCORE_SCALE}D",
        ]
    else:
        joined_df = df.join(
            F.broadcast(price_lookup), policy.rules.text_features, "left"
        )
        time_index = f"(day * {HOURS_PER_DAY} + hour) * 2 + is_holiday"
        prediction_exprs = [
            f"_actions[{time_index}]",
            f"_floors[{time_index}]",
            f"_costs[{time_index}]",
        ]
    return joined_df.selectExpr(*df.columns, *prediction_exprs).toDF(
        *df.columns, "action", floor, "predicted_cost"
    )


def _with_best_action(df: DataFrame, policy: Policy) -> DataFrame:
    """Score the observed feature combinations and add the best action as ``_winner``.

    The join is salted because a single combination may account for many of the rows.
    """
    features = policy.rules.features
    combinations = df.groupBy(*features).agg(F.count("*").alias("_size"))
    best_actions = (
        score_by_join(combinations, policy)
        .groupBy(*combinations.columns)
        .agg(F.min(F.struct("score", "action", "upr")).alias("_winner"))
    )
    salt_columns = [name for name, data_type in df.dtypes if data_type != "double"]
    return salted_join(
        df, checkpoint(best_actions), features, "_size", salt_by=salt_columns
    )


def _build_price_lookup(policy: Policy) -> DataFrame | None:
    """Build a price lookup table with one row per combination of text feature codes.

    Each row holds predictions for every day, hour and holiday flag. The table size depends on
    the vocabulary rather than the data. Returns None if the table would be too large.
    """
    matrices = to_weight_matrices(policy)
    if matrices is None:
        return None
    text_features = policy.rules.text_features
    text_codes = [matrices.codes[name] for name in text_features]
    num_placements = math.prod(map(len, text_codes))
    if num_placements * math.prod(_TIME_GRID_SHAPE) > MAX_PRICE_LOOKUP_ENTRIES:
        return None
    day, hour, is_holiday = np.indices(_TIME_GRID_SHAPE).reshape(
        len(_TIME_GRID_SHAPE), -1
    )
    time_codes = [day, hour, is_holiday, np.isin(day, policy.rules.weekend_days)]

    def price_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = np.unravel_index(
                batch["id"].to_numpy(), list(map(len, text_codes))
            )
            codes = [
                vocab_codes[index].astype(np.int32)
                for vocab_codes, index in zip(text_codes, indices)
            ]
            predictions = [
                pa.array(list(values))
                for values in matrices.best_for_pairs(time_codes, codes)
            ]
            yield pa.record_batch(
                [*codes, *predictions],
                [*text_features, "_actions", "_floors", "_costs"],
            )

    key_schema = ", ".join(f"{name} int" for name in text_features)
    return policy.weights.sparkSession.range(
        num_placements, numPartitions=math.ceil(num_placements / _PLACEMENTS_PER_TASK)
    ).mapInArrow(
        price_batches,
        f"{key_schema}, _actions array<bigint>, _floors array<double>, _costs array<double>",
    )


def price_requests(requests: DataFrame, policy: Policy) -> DataFrame:
    """Price each clean row of a raw request report, using any extra features it provides."""
    policy = policy.knowing(available_extra_features(requests, policy.rules))
    return predict_floors(
        prepare_requests(requests, policy.feature_vocab, policy.rules), policy
    )


def price_slots(slots: DataFrame, policy: Policy, floor: str = "upr") -> DataFrame:
    """Encode and price rows containing a slot key, ``is_holiday`` and optional extra features."""
    policy = policy.knowing(slots.columns)
    return predict_floors(
        encode_slot_features(slots, policy.feature_vocab, policy.rules), policy, floor
    )


def scheduled_slots(requests: DataFrame, policy: Policy) -> DataFrame:
    """Return the weekly schedule's floor for each slot in a raw request report."""
    priced_df = price_slots(aggregate_requests_by_slot(requests, policy.rules), policy)
    return priced_df.filter(F.isnotnull("upr")).drop("first_date", "last_date")
