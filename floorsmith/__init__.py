"""Learn advertising floor prices from logged feedback and publish them as weekly schedules."""

from floorsmith.policy import Policy
from floorsmith.settings import FeatureRules, RidgeSettings

__all__ = ["FeatureRules", "Policy", "RidgeSettings"]
