"""Epsilon-greedy exploration, which keeps logged actions diverse enough for training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floorsmith.functions.draws import uniform
from floorsmith.operators.cleaning import clean_requests, parse_valid_rows
from floorsmith.operators.hot_keys import split_by_hot_keys
from floorsmith.plans.joins import broadcast_if_small, join_lookup
from floorsmith.plans.keys import hash_prefixed_keys
from floorsmith.plans.ordering import with_rank
from floorsmith.schema import REQUEST_COLUMNS, REQUESTS_SCHEMA, SLOT_KEY

EXPLORATION_RATE = 0.6
EXPLORED_SLOTS_SCHEMA = (
    "adunit string, day int, hour int, greedy_upr double, explored boolean, upr double, "
    "probability double"
)
# The exploration log records the probability with which a floor was published for a request.
EXPLORATION_LOG_SCHEMA = f"{REQUESTS_SCHEMA}, upr double, probability double"
EXPLORATION_LOG_KEY = [*REQUEST_COLUMNS, "upr"]
RECORDED_PROBABILITY_COLUMN = "recorded_probability"


def explore(
    slots: DataFrame,
    action_vocab: DataFrame,
    rate: float = EXPLORATION_RATE,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Replace each slot's ``upr`` with a uniformly sampled floor, with probability ``rate``.

    Returns the slot key, ``greedy_upr``, the ``explored`` flag, the chosen ``upr`` and its
    ``probability`` (the propensity needed for training). Sampling is deterministic given the
    seed and slot, so use a new seed each week. Columns in ``keep`` are passed through.
    """
    if not 0 <= rate <= 1:
        raise ValueError("rate must lie between 0 and 1")
    floors = with_rank(action_vocab, ["action"], "draw").selectExpr(
        "draw", "upr AS drawn_upr"
    )
    floor_count = action_vocab.agg(F.count("*")).scalar()
    should_explore = uniform(seed, F.lit("explore"), *SLOT_KEY) < rate
    chosen_floor = F.when(should_explore, F.col("drawn_upr")).otherwise(F.col("upr"))
    exploit_probability = F.when(chosen_floor == F.col("upr"), 1.0 - rate).otherwise(
        0.0
    )
    return (
        slots.withColumn(
            "draw", F.floor(uniform(seed, F.lit("floor"), *SLOT_KEY) * floor_count)
        )
        .join(broadcast_if_small(floors), "draw", "left")
        .select(
            *SLOT_KEY,
            *keep,
            F.col("upr").alias("greedy_upr"),
            should_explore.alias("explored"),
            chosen_floor.alias("upr"),
            (exploit_probability + rate / floor_count).alias("probability"),
        )
    )


def build_exploration_log(requests: DataFrame, explored_slots: DataFrame) -> DataFrame:
    """Clean raw requests and join each to its slot's chosen floor and probability."""
    return (
        clean_requests(requests)
        .join(explored_slots, SLOT_KEY)
        .select(*EXPLORATION_LOG_KEY, "probability")
    )


def parse_exploration_log(exploration_log: DataFrame) -> DataFrame:
    """Parse a raw or typed exploration log, keeping valid rows with a probability in (0, 1]."""
    entries = parse_valid_rows(
        exploration_log, EXPLORATION_LOG_KEY, keep=["probability"]
    )
    typed_df = entries.withColumn(
        "probability", F.col("probability").try_cast("double")
    )
    return typed_df.filter("probability > 0 AND probability <= 1")


def deduplicate_exploration_log(exploration_log: DataFrame) -> DataFrame:
    """Return one valid entry per request and floor, keeping the highest probability."""
    max_probability = F.max("probability").alias("probability")
    return (
        parse_exploration_log(exploration_log)
        .groupBy(*EXPLORATION_LOG_KEY)
        .agg(max_probability)
    )


def with_recorded_probability(
    feedback: DataFrame, exploration_log: DataFrame
) -> DataFrame:
    """Add ``recorded_probability`` to typed feedback; null if no exploration log entry matches."""
    entries = deduplicate_exploration_log(exploration_log).withColumnRenamed(
        "probability", RECORDED_PROBABILITY_COLUMN
    )
    return join_lookup(feedback, entries, EXPLORATION_LOG_KEY, row_bytes=256)


def distinct_with_recorded_probability(
    feedback: DataFrame, exploration_log: DataFrame, hot_slots: DataFrame
) -> list[DataFrame]:
    """Deduplicate feedback and add probabilities as in :func:`with_recorded_probability`.

    Returns one DataFrame for non-hot slots, followed by one for hot slots if there are any.

    The exploration log grows with the feedback, so a join would shuffle the feedback again.
    For non-hot slots, the two are instead unioned and shuffled together, which leaves the
    result partitioned by slot.
    """
    entries = parse_exploration_log(exploration_log)
    feedback_split = split_by_hot_keys(feedback, hot_slots)
    log_split = split_by_hot_keys(entries, hot_slots)
    max_probability = F.max("probability").over(
        Window.partitionBy(*hash_prefixed_keys(*EXPLORATION_LOG_KEY))
    )
    non_hot_df = (
        feedback_split.ordinary.unionByName(
            log_split.ordinary, allowMissingColumns=True
        )
        .repartition(*SLOT_KEY)
        .withColumn(RECORDED_PROBABILITY_COLUMN, max_probability)
        .filter(F.isnull("probability"))
        .drop("probability")
        .distinct()
    )
    if feedback_split.crowded is None:
        return [non_hot_df]
    return [
        non_hot_df,
        with_recorded_probability(feedback_split.crowded.distinct(), log_split.crowded),
    ]
