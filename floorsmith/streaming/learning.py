"""Incremental policy training on streaming feedback. Each batch saves a version to ``bundle_path``."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floorsmith.functions.calendar import period_start
from floorsmith.learning.ridge import (
    POOL_SUM_TYPES,
    add_pools,
    build_policy,
    fit_weights,
    pool_cells,
    pool_schema,
    training_pools,
)
from floorsmith.learning.updates import ONLINE_STIFFNESS, learn_online
from floorsmith.operators.cleaning import parse_valid_rows
from floorsmith.operators.encoding import encode_slot_features
from floorsmith.operators.propensity import (
    CELL_TOTALS_SCHEMA,
    add_cell_totals,
    cell_totals,
    with_cell_weights,
)
from floorsmith.plans.materialize import checkpoint, pin
from floorsmith.policy import Policy
from floorsmith.schema import (
    CONTEXT_KEY,
    FEEDBACK_SCHEMA,
    FEEDBACK_COLUMNS,
    HOURS_PER_DAY,
)
from floorsmith.settings import (
    DEFAULT_RIDGE,
    DEFAULT_RULES,
    FeatureRules,
    RidgeSettings,
)
from floorsmith.sources.bundles import find_bundle, save_bundle
from floorsmith.sources.stored_table import StoredTable
from floorsmith.streaming.runner import start_foreach_batch


class PolicyRefresher:
    """Saves a policy after each batch, equivalent to a full refit on all cleaned rows so far.

    Maintains totals per context and floor, plus the training pools derived from them. New rows
    only affect the probabilities of their own contexts, so those contexts are retracted from the
    pools and re-added with updated totals. The sums used by the fit are integers, so retraction
    introduces no rounding error.
    """

    def __init__(
        self,
        vocab_df: DataFrame,
        folder: str,
        rules: FeatureRules = DEFAULT_RULES,
        settings: RidgeSettings = DEFAULT_RIDGE,
        period: str = "day",
    ):
        spark = vocab_df.sparkSession
        self.bundle_path = f"{folder}/bundles"
        self._folder = folder
        self._vocab = vocab_df
        self._rules = rules
        self._settings = settings
        partition_expr = period_start(F.col("date"), period)
        self._seen = StoredTable(
            spark, f"{folder}/rows", FEEDBACK_SCHEMA, partition_expr
        )
        hour_of_week = F.col("day") * HOURS_PER_DAY + F.col("hour")
        self._totals = StoredTable(
            spark, f"{folder}/totals", CELL_TOTALS_SCHEMA, hour_of_week, add_cell_totals
        )
        schema = pool_schema(rules.features)
        merge_pools = partial(add_pools, features=rules.features)
        self._pools = StoredTable(spark, f"{folder}/pools", schema, fold=merge_pools)

    def start(
        self, feedback_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query or resume it from its checkpoint."""
        valid_df = parse_valid_rows(feedback_df, FEEDBACK_COLUMNS)
        return start_foreach_batch(valid_df, self._refresh, self._folder, interval)

    def pools(self) -> DataFrame:
        """Return the training pools for all rows processed so far."""
        return self._pools.read()

    def _pooled(self, totals_df: DataFrame) -> DataFrame:
        cells_df = encode_slot_features(
            with_cell_weights(totals_df), self._vocab, self._rules
        )
        return pool_cells(cells_df, self._rules.features, self._settings.max_importance)

    def _pool_changes(self, batch_totals_df: DataFrame) -> DataFrame:
        """Compute the training pool deltas from adding a batch's cell totals."""
        if not self._totals.exists():
            return self._pooled(batch_totals_df)
        stored_df = self._totals.read_near(batch_totals_df, CONTEXT_KEY)
        previous_df = checkpoint(
            stored_df.join(
                batch_totals_df.select(CONTEXT_KEY).distinct(), CONTEXT_KEY, "left_semi"
            )
        )
        updated_df = add_cell_totals(previous_df.unionByName(batch_totals_df))
        retractions_df = self._pooled(previous_df).withColumns(
            {name: -F.col(name) for name in POOL_SUM_TYPES}
        )
        return self._pooled(updated_df).unionByName(retractions_df)

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_bundle = find_bundle(batch_df.sparkSession, self.bundle_path)
        if latest_bundle and latest_bundle.manifest["batch_id"] == batch_id:
            return
        new_rows_df = self._seen.append_unseen(batch_df, FEEDBACK_COLUMNS, batch_id)
        batch_totals_df = checkpoint(cell_totals(new_rows_df, self._rules))
        # Update the pools first: their deltas are computed against the pre-batch totals.
        self._pools.append(self._pool_changes(batch_totals_df), batch_id)
        self._totals.append(batch_totals_df, batch_id)
        weights = fit_weights(self.pools(), self._rules.features, self._settings)
        policy = build_policy(weights, self._vocab, self._rules)
        save_bundle(
            policy, self.bundle_path, settings=asdict(self._settings), batch_id=batch_id
        )


class OnlineLearner:
    """Scores incoming feedback with the current policy, then trains on it exactly once.

    A batch that spans several delivery dates, such as a backlog, is processed one day at a time.
    Redelivered rows are deduplicated before training.
    """

    SCHEMA = (
        "batch_id bigint, delivered_on date, examples bigint, loss double, "
        "progressive_loss double, stale_loss double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stiffness: float = ONLINE_STIFFNESS,
        period: str = "day",
    ):
        self.bundle_path = f"{folder}/bundles"
        self._spark = spark
        self._folder = folder
        self._stiffness = stiffness
        partition_expr = period_start(F.col("date"), period)
        self._seen = StoredTable(
            spark, f"{folder}/rows", f"{FEEDBACK_SCHEMA}, step date", partition_expr
        )
        self._progress = StoredTable(spark, f"{folder}/progress", self.SCHEMA)

    def start(
        self, feedback_df: DataFrame, policy: Policy, interval: str | None = None
    ) -> StreamingQuery:
        """Start training from ``policy``, or resume from the latest saved bundle."""
        with_step_df = feedback_df.withColumn(
            "step", F.col("delivered_at").cast("date")
        )
        valid_df = parse_valid_rows(with_step_df, FEEDBACK_COLUMNS, keep=["step"])
        return start_foreach_batch(
            valid_df,
            lambda batch_df, batch_id: self._learn(batch_df, batch_id, policy),
            self._folder,
            interval,
        )

    def _learn(
        self, batch_df: DataFrame, batch_id: int, initial_policy: Policy
    ) -> None:
        latest_bundle = find_bundle(self._spark, self.bundle_path)
        if latest_bundle and latest_bundle.manifest["batch_id"] == batch_id:
            return
        policy = latest_bundle.policy() if latest_bundle else initial_policy
        new_rows_df = self._seen.append_unseen(batch_df, FEEDBACK_COLUMNS, batch_id)
        pools_df = training_pools(
            new_rows_df, policy.feature_vocab, policy.rules, by=["step"]
        )
        result = learn_online(pools_df, policy, self._stiffness)

        previous_totals = (
            latest_bundle.manifest["totals"]
            if latest_bundle
            else {"error": 0.0, "importance": 0.0}
        )
        self._progress.append(
            _progress(result.losses, batch_id, previous_totals), batch_id
        )
        totals_df = result.losses.agg(
            *[
                (F.zeroifnull(F.sum(name)) + total).alias(name)
                for name, total in previous_totals.items()
            ]
        )
        save_bundle(
            result.policy,
            self.bundle_path,
            settings={"stiffness": self._stiffness},
            batch_id=batch_id,
            totals=totals_df.first().asDict(),
        )

    def progress(self) -> DataFrame:
        """Return the importance-weighted MSE of the predicted cost per batch and delivery date.

        ``loss`` is measured before training on those rows, and ``progressive_loss`` is the same
        metric over all rows so far. ``stale_loss`` uses the pre-batch weights.
        """
        return self._progress.read()


def _progress(
    losses_df: DataFrame, batch_id: int, previous_totals: Mapping[str, float]
) -> DataFrame:
    """Compute a batch's loss metrics, given earlier batches' total ``error`` and ``importance``."""
    cumulative_window = Window.partitionBy("batch_id").orderBy("step")
    running_totals = {
        name: F.sum(name).over(cumulative_window) + total
        for name, total in previous_totals.items()
    }
    return pin(losses_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))).select(
        "batch_id",
        F.col("step").alias("delivered_on"),
        "examples",
        (F.col("error") / F.col("importance")).alias("loss"),
        (running_totals["error"] / running_totals["importance"]).alias(
            "progressive_loss"
        ),
        (F.col("initial_error") / F.col("importance")).alias("stale_loss"),
    )
