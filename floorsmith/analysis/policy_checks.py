"""Consistency checks on a policy, to be run before it is used for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.plans.materialize import create_local_dataframe
from floorsmith.policy import Policy
from floorsmith.schema import FIXED_CARDINALITIES, INTERCEPT


def find_policy_mismatches(policy: Policy) -> DataFrame:
    """Return mismatches between the weights and vocabularies, or no rows for a valid policy.

    ``problem`` is ``unknown_action`` or ``no_intercept`` for an action, and ``unknown_code`` or
    ``unweighted_code`` for a (feature, code) pair. ``weights`` is the number of affected weights.
    """
    is_expected = F.lit(True).alias("is_expected")
    is_intercept = (F.col("feature") == INTERCEPT) & (F.col("code") == 0)
    action_checks = (
        policy.weights.groupBy("action")
        .agg(
            F.count("*").alias("weights"), F.count_if(is_intercept).alias("intercepts")
        )
        .join(policy.action_vocab.select("action", is_expected), "action", "full")
        .withColumn(
            "problem",
            F.when(F.isnull("is_expected"), "unknown_action").when(
                F.zeroifnull("intercepts") == 0, "no_intercept"
            ),
        )
    )

    fixed_codes = [
        (name, code) for name, n in FIXED_CARDINALITIES.items() for code in range(n)
    ]
    expected = create_local_dataframe(
        policy.weights.sparkSession, fixed_codes, "feature string, code int"
    )
    expected = expected.unionByName(
        policy.feature_vocab.select("feature", "code")
    ).distinct()
    code_checks = (
        policy.weights.groupBy("feature", "code")
        .agg(F.count("*").alias("weights"))
        .join(expected.select("*", is_expected), ["feature", "code"], "full")
        .withColumn(
            "problem",
            F.when(F.isnull("is_expected"), "unknown_code").when(
                F.isnull("weights"), "unweighted_code"
            ),
        )
    )
    return (
        action_checks.unionByName(code_checks, allowMissingColumns=True)
        .filter(F.isnotnull("problem"))
        .select(
            "problem",
            "action",
            "feature",
            "code",
            F.zeroifnull("weights").alias("weights"),
        )
    )
