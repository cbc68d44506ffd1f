"""The floor policy: one linear cost model per floor, stored as three tables."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.parsing import is_finite
from floorsmith.functions.terms import stored_term
from floorsmith.operators.encoding import actions_by_floor
from floorsmith.settings import DEFAULT_RULES, FeatureRules


@dataclass(frozen=True)
class Policy:
    """A policy that predicts each floor's cost as a sum of weights and selects the cheapest.

    Attributes:
        weights: One ``weight`` per ``action``, ``feature`` and ``code``.
        feature_vocab: Mapping from each ``value`` of a text ``feature`` to its ``code``.
        action_vocab: Mapping from each ``action`` to its floor (``upr``).
        rules: The rules used to derive features during training.
    """

    weights: DataFrame
    feature_vocab: DataFrame
    action_vocab: DataFrame
    rules: FeatureRules = DEFAULT_RULES

    def knowing(self, columns: Collection[str]) -> Self:
        """Return the policy with its extra features restricted to those in ``columns``.

        Missing features contribute nothing to a score, so they can be dropped.
        """
        missing_features = [
            name for name in self.rules.extra_features if name not in columns
        ]
        if not missing_features:
            return self
        rules = replace(
            self.rules,
            extra_features=tuple(
                name for name in self.rules.extra_features if name in columns
            ),
            extra_bins=tuple(
                bins for bins in self.rules.extra_bins if bins[0] in columns
            ),
        )
        weights, vocab = (
            df.filter(~F.col("feature").isin(missing_features))
            for df in (self.weights, self.feature_vocab)
        )
        return replace(self, weights=weights, feature_vocab=vocab, rules=rules)

    def term_weights(self) -> DataFrame:
        """Return ``(action, term, weight)`` for finite weights with a valid term."""
        term = stored_term(self.rules.features)
        return self.weights.select("action", term.alias("term"), "weight").filter(
            F.col("term").isNotNull() & is_finite(F.col("weight"))
        )

    def floors(self) -> DataFrame:
        """Return one ``(upr, action)`` row per floor."""
        return actions_by_floor(self.action_vocab)

    def floor_weights(self) -> DataFrame:
        """Return ``(upr, term, weight)``, keyed by floor so it is independent of action IDs."""
        return (
            self.term_weights()
            .join(self.floors(), "action")
            .select("upr", "term", "weight")
        )
