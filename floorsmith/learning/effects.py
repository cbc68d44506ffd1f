"""Decompose reward into additive ad unit and floor effects.

The model is ``reward = intercept + ad unit effect + floor effect``, with a ridge penalty on the
effects. Given the floor terms, each ad unit's effect has a closed form. Substituting it leaves
a linear system with one unknown per floor, so ad units are never collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.rewards import reward_totals
from floorsmith.plans.joins import broadcast_if_small, join_lookup, salted_join
from floorsmith.plans.materialize import (
    checkpoint,
    create_local_dataframe,
    materialize_to_storage,
)

# Up to this many floors, the system is built in one pass and solved directly. Larger systems are
# solved iteratively, which also keeps the per-floor values on the executors.
MAX_DIRECT_FLOORS = 1000
_RELATIVE_TOLERANCE = 1e-11


def adunit_floor_effects(rows: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return one row per ad unit and one per floor, with the raw and adjusted mean reward.

    ``adjusted_reward`` is the intercept plus the effect of that ad unit or floor.
    """
    totals_df = rows.groupBy("adunit", "upr").agg(*reward_totals())
    adunits_df = totals_df.groupBy("adunit").agg(
        (F.sum("examples") + penalty).alias("unit_weight"),
        F.sum("reward_sum").alias("unit_reward"),
        F.count("*").alias("unit_floors"),
    )
    cells_df = checkpoint(
        salted_join(totals_df, adunits_df, ["adunit"], "unit_floors", salt_by=["upr"])
    )
    floors = checkpoint(_floor_totals(cells_df))
    solve = (
        _solve_directly
        if floors.count() <= MAX_DIRECT_FLOORS
        else _solve_conjugate_gradient
    )
    solution_df = solve(cells_df, floors, penalty)
    floor_effects_df = floors.join(solution_df, "upr").selectExpr(
        "upr", "examples", "reward_sum / examples AS mean_reward", "adjusted_reward"
    )

    # Floor effects sum to 0, so the intercept is the mean of the floors' adjusted rewards.
    intercept = solution_df.agg(F.avg("adjusted_reward")).first()[0]
    residual_sum = F.sum(
        F.col("reward_sum") - F.col("examples") * F.col("adjusted_reward")
    )
    adunit_effects_df = (
        join_lookup(cells_df, solution_df, ["upr"])
        .groupBy("adunit")
        .agg(
            F.sum("examples").alias("examples"),
            (F.sum("reward_sum") / F.sum("examples")).alias("mean_reward"),
            (residual_sum / (F.sum("examples") + penalty) + intercept).alias(
                "adjusted_reward"
            ),
        )
    )
    return (
        adunit_effects_df.withColumn("kind", F.lit("adunit"))
        .unionByName(
            floor_effects_df.withColumn("kind", F.lit("floor")),
            allowMissingColumns=True,
        )
        .select("kind", "adunit", *floor_effects_df.columns)
    )


def _floor_totals(cells_df: DataFrame) -> DataFrame:
    """Aggregate each floor's row count, reward, and its equation's diagonal and right-hand side."""
    examples = F.col("examples")
    unit_weight = F.col("unit_weight")
    return cells_df.groupBy("upr").agg(
        F.sum(examples).alias("examples"),
        F.sum("reward_sum").alias("reward_sum"),
        F.sum(examples - examples / unit_weight * examples).alias("diagonal"),
        F.sum(
            F.col("reward_sum") - examples / unit_weight * F.col("unit_reward")
        ).alias("target"),
    )


def _solve_directly(
    cells_df: DataFrame, floors: DataFrame, penalty: float
) -> DataFrame:
    """Solve the dense linear system on the driver and return ``(upr, adjusted_reward)``."""
    spark = cells_df.sparkSession
    floors_pdf = floors.toArrow().sort_by("upr").to_pandas()
    num_floors = len(floors_pdf)
    positions_df = create_local_dataframe(
        spark, enumerate(floors_pdf["upr"]), "position int, upr double"
    )
    loading = (F.col("examples") / F.sqrt("unit_weight")).alias("loading")

    def sum_outer_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_gram = np.zeros((num_floors, num_floors))
        for batch in batches:
            for positions, loadings in zip(batch["position"], batch["loading"]):
                partial_gram[np.ix_(positions, positions)] += np.outer(
                    loadings, loadings
                )
        nonzero_indices = np.flatnonzero(partial_gram)
        yield pd.DataFrame(
            {"entry": nonzero_indices, "value": partial_gram.flat[nonzero_indices]}
        )

    gram_entries = (
        cells_df.join(broadcast_if_small(positions_df), "upr")
        .groupBy("adunit")
        .agg(F.collect_list(F.struct("position", loading)).alias("floors"))
        .select("floors.position", "floors.loading")
        .mapInPandas(sum_outer_products, "entry bigint, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    matrix = np.diag(floors_pdf["examples"] + float(penalty)) - penalty / max(
        num_floors, 1
    )
    matrix.flat[gram_entries["entry"].to_numpy()] -= gram_entries["value"].to_numpy()
    solution = zip(floors_pdf["upr"], np.linalg.solve(matrix, floors_pdf["target"]))
    return create_local_dataframe(spark, solution, "upr double, adjusted_reward double")


def _solve_conjugate_gradient(
    cells_df: DataFrame, floors: DataFrame, penalty: float
) -> DataFrame:
    """Solve for ``(upr, adjusted_reward)`` by conjugate gradient, storing vectors as columns."""
    examples = F.col("examples")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / (F.col("diagonal") + penalty)
    state_df = floors.select(
        "upr", examples, "diagonal", F.col("target").alias("residual")
    )
    state_df = state_df.withColumns(
        {"adjusted_reward": F.lit(0.0), "direction": preconditioned}
    )
    norm_sq, num_floors = state_df.agg(
        F.sum(residual * preconditioned), F.count("*")
    ).first()
    threshold = norm_sq * _RELATIVE_TOLERANCE**2
    for _ in range(10 * num_floors + 100):
        if norm_sq <= threshold:
            return state_df.select("upr", "adjusted_reward")
        centred_direction = direction - state_df.agg(F.avg(direction)).first()[0]
        matvec = examples * direction + penalty * centred_direction - F.col("absorbed")
        state_df = state_df.join(
            _absorbed_by_adunit_effects(cells_df, state_df.select("upr", direction)),
            "upr",
        )
        state_df = materialize_to_storage(
            state_df.withColumn("image", matvec).drop("absorbed")
        )
        step_size = norm_sq / state_df.agg(F.sum(direction * F.col("image"))).first()[0]
        state_df = state_df.withColumns(
            {
                "adjusted_reward": F.col("adjusted_reward") + step_size * direction,
                "residual": residual - step_size * F.col("image"),
            }
        )
        prev_norm_sq = norm_sq
        norm_sq = state_df.agg(F.sum(residual * preconditioned)).first()[0]
        state_df = state_df.withColumn(
            "direction", preconditioned + norm_sq / prev_norm_sq * direction
        )
    raise ArithmeticError("the floors' effects did not converge")


def _absorbed_by_adunit_effects(
    cells_df: DataFrame, directions_df: DataFrame
) -> DataFrame:
    """Compute, per floor, how much of a step along ``direction`` the ad unit effects absorb."""
    examples = F.col("examples")
    adunit_shifts_df = (
        join_lookup(cells_df, directions_df, ["upr"])
        .groupBy("adunit")
        .agg(
            F.sum(examples * F.col("direction") / F.col("unit_weight")).alias("shift"),
            F.count("*").alias("size"),
        )
    )
    joined_df = salted_join(
        cells_df, adunit_shifts_df, ["adunit"], "size", salt_by=["upr"]
    )
    return joined_df.groupBy("upr").agg(
        F.sum(examples * F.col("shift")).alias("absorbed")
    )
