"""Formatting of contextual-bandit examples as ``action:cost:probability | features`` lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorsmith.functions.rewards import COST_SCALE

_MILLION = 10**6


def format_features(features: Sequence[str], named: bool = False) -> Column:
    """Format the feature codes as space-separated tokens after a ``|``.

    In learners that use feature hashing, a bare ``3`` for the day collides with a ``3`` for
    the hour. Set ``named`` to write ``day=3`` and ``hour=3`` instead.
    """
    tokens = [
        F.concat_ws("=", F.lit(name), name) if named else F.col(name)
        for name in features
    ]
    return F.concat_ws(" ", F.lit("|"), *tokens)


def format_label(
    action: Column, cost: Column, action_rows: Column, context_rows: Column
) -> Column:
    """Format the action, the cost (4 decimals) and the logging probability (12 decimals).

    The probability is rounded half up using integer arithmetic on the two counts, because
    floating-point division can land on the wrong side of a rounding tie. The division computes
    six decimals at a time to avoid overflow.
    """
    scaled = action_rows * _MILLION
    low_digits = _div(
        scaled % context_rows * (2 * _MILLION) + context_rows, 2 * context_rows
    )
    probability = _format_fixed_point(
        _div(scaled, context_rows) * _MILLION + low_digits, 12
    )
    cost_units = F.rint(cost * COST_SCALE).cast("bigint")
    cost_text = F.when(F.abs(cost) < 1e11, _format_fixed_point(cost_units, 4))
    return F.concat_ws(
        ":", action, cost_text.otherwise(F.format_string("%.4f", cost)), probability
    )


def _format_fixed_point(units: Column, decimals: int) -> Column:
    """Format ``units / 10**decimals``; integer arithmetic is far faster than ``format_string``."""
    magnitude = F.abs(units)
    scale = F.lit(10**decimals)
    sign = F.when(units < 0, "-").otherwise("")
    return F.concat(
        sign,
        _div(magnitude, scale),
        F.lit("."),
        F.lpad(magnitude % scale, decimals, "0"),
    )


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
