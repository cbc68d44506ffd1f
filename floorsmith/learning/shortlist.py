"""Greedy selection of a small set of floors, for ad servers that support only a few rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.aggregates import summed
from floorsmith.numerics import SCORE_SCALE
from floorsmith.operators.scoring import with_scores
from floorsmith.plans.materialize import (
    checkpoint,
    create_local_dataframe,
    with_column_computed_once,
)
from floorsmith.plans.ordering import with_rank
from floorsmith.policy import Policy

# Totals can exceed a double's 53-bit precision. Splitting scores into high and low parts at this
# base keeps both sums exact over a hundred billion requests, and is much faster than decimals.
_SPLIT_BASE = 1 << 17


def shortlist_floors(
    combinations: DataFrame, policy: Policy, max_floors: int = 10
) -> DataFrame:
    """Greedily select the actions that reduce total predicted cost most; ties go to the lower id.

    Each request is assigned to its lowest-scoring selected action. Each iteration runs one
    aggregation over the feature combinations, weighted by ``requests``.

    Returns one row per ``pick_no``, with the ``mean_predicted_cost`` of the shortlist up to that
    pick and the number of ``requests`` assigned to the action in the final shortlist.
    """
    scored_df = checkpoint(
        with_scores(combinations, policy).select("requests", "scores")
    )
    action_count, request_count = scored_df.agg(
        F.max(F.size("scores")), F.sum("requests")
    ).first()

    selected: list[int] = []
    shortlist_rows = []
    total_cost = 0
    for pick_no in range(1, min(max_floors, action_count or 0) + 1):
        position, cost_delta = _select_next_action(scored_df, selected)
        selected.append(position)
        total_cost += cost_delta
        shortlist_rows.append(
            (pick_no, position, total_cost / request_count / SCORE_SCALE)
        )

    schema = "pick_no int, position int, mean_predicted_cost double"
    requests_by_action = scored_df.groupBy(
        _best_action_index(selected).alias("position")
    ).agg(*summed("requests"))
    return (
        create_local_dataframe(scored_df.sparkSession, shortlist_rows, schema)
        .join(with_rank(policy.action_vocab, ["action"], "position"), "position")
        .join(requests_by_action, "position", "left")
        .select("pick_no", "action", "upr", "mean_predicted_cost", "requests")
        .fillna(0, "requests")
    )


def _select_next_action(scored_df: DataFrame, selected: list[int]) -> tuple[int, int]:
    """Return the index of the next action to select and the exact change in total cost."""
    selected_scores = ", ".join(f"scores[{position}]" for position in selected) or "0D"
    best = (
        with_column_computed_once(
            scored_df, "current", F.expr(f"array_min(array({selected_scores}))")
        )
        .selectExpr("requests", "current", "posexplode(scores) AS (position, score)")
        .selectExpr("requests", "position", "score - current AS change")
        .filter("change < 0" if selected else "true")
        .selectExpr("*", f"rint(change / {_SPLIT_BASE}) AS high")
        .groupBy("position")
        .agg(
            F.expr("sum(high * requests) AS high"),
            F.expr(f"sum((change - high * {_SPLIT_BASE}) * requests) AS low"),
        )
        .orderBy(
            F.expr(f"high + floor(low / {_SPLIT_BASE})"),
            F.pmod("low", _SPLIT_BASE),
            "position",
        )
        .first()
    )
    if best is None:
        # No action reduces the cost, so break the tie by taking the lowest unselected index.
        return min(set(range(len(selected) + 1)) - set(selected)), 0
    return best.position, int(best.high) * _SPLIT_BASE + int(best.low)


def _best_action_index(selected: list[int]) -> Column:
    """Return the index of the lowest-scoring selected action."""
    candidates = [
        F.struct(F.get("scores", p).alias("score"), F.lit(p).alias("position"))
        for p in selected
    ]
    return (
        F.array_min(F.array(*candidates))["position"]
        if selected
        else F.lit(None).cast("int")
    )
