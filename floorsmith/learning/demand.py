"""Demand curves: how an ad unit's fill rate falls as its floor rises."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.numerics import fit_isotonic_decreasing


def monotone_fill_curves(feedback_df: DataFrame) -> DataFrame:
    """Compute mean fill rates per ad unit and floor, and fit a non-increasing curve to them.

    Uses isotonic regression weighted by ``examples``. Rows are aggregated first, so an ad
    unit's curve has one point per floor regardless of its row count.
    """

    @F.pandas_udf("array<double>")
    def fit_curves(means: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series(
            [fit_isotonic_decreasing(*curve) for curve in zip(means, weights)],
            dtype=object,
        )

    return (
        feedback_df.groupBy("adunit", "upr")
        .agg(F.count("*").alias("examples"), F.avg("fill_rate").alias("mean_fill_rate"))
        .groupBy("adunit")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("upr", "examples", "mean_fill_rate"))
            ).alias("point")
        )
        .withColumn(
            "fitted_fill_rate", fit_curves("point.mean_fill_rate", "point.examples")
        )
        .select("adunit", F.inline(F.arrays_zip("point", "fitted_fill_rate")))
        .select("adunit", "point.*", "fitted_fill_rate")
    )
