"""Expressions for the reward of a logged floor and the cost that the policy minimises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_SCALE = 1e4


def reward() -> Column:
    """Compute revenue per thousand ad calls as yield times fill rate."""
    return F.expr("yield * fill_rate")


def reward_totals() -> list[Column]:
    """Return the ``examples`` and ``reward_sum`` aggregates, from which means can be rolled up."""
    return [F.expr("count(*) AS examples"), F.sum(reward()).alias("reward_sum")]


def cost_units() -> Column:
    """Return the negated reward in whole units of 0.0001, rounded half to even.

    Whole numbers sum exactly, so totals do not depend on row order or partitioning.
    """
    return 0.0 - F.rint(reward() * COST_SCALE)


def cost() -> Column:
    """Return the negated reward, rounded to four decimals."""
    return cost_units() / COST_SCALE


def mean_sort_key(units: Column, count: Column) -> Column:
    """Build a sort key for ``units / count`` that distinguishes means beyond double precision."""
    remainder = F.pmod(units, count)
    return F.struct(
        ((units - remainder) / count).alias("whole"),
        (remainder / count).alias("fraction"),
    )


def ratio_to_positive(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)
