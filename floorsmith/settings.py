"""Settings stored with a policy to keep features consistent between training and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any, Self

from floorsmith.functions.calendar import public_holidays
from floorsmith.schema import CALENDAR_FEATURES, PLACEMENT_FEATURES

# Page type prefixes and ad positions recognised in short ad unit paths.
PAGE_PREFIXES = ("AA", "AT", "BT")
AD_POSITIONS = (
    "belly",
    "bot",
    "bottom",
    "feed",
    "gallery",
    "header",
    "img",
    "left",
    "map",
    "mid",
    "partnership",
    "right",
    "right1",
    "top",
)


def _as_tuples(value: Any) -> Any:
    return tuple(map(_as_tuples, value)) if isinstance(value, list | tuple) else value


@dataclass(frozen=True)
class FeatureRules:
    """Rules for deriving features from a report row.

    Attributes:
        holiday_years: Years whose Dutch public holidays set ``is_holiday``.
        weekend_days: Weekdays (Monday is 0) that set ``is_weekend``; only Sunday by default.
        own_holidays: Custom holiday dates, as ``yyyy-MM-dd``, that also set ``is_holiday``.
        page_prefixes: Prefixes that identify a page type in a short ad unit path.
        ad_positions: Positions recognised in a short ad unit path.
        extra_features: Additional columns that the policy uses as categorical features, named by
            :func:`floorsmith.operators.extras.feature_name`.
        extra_bins: ``(feature, bin_edges)`` pairs for the continuous extra features. All other
            extra features treat each distinct value as its own category.
    """

    holiday_years: tuple[int, ...] = (2022, 2023)
    weekend_days: tuple[int, ...] = (6,)
    own_holidays: tuple[str, ...] = ()
    page_prefixes: tuple[str, ...] = PAGE_PREFIXES
    ad_positions: tuple[str, ...] = AD_POSITIONS
    extra_features: tuple[str, ...] = ()
    extra_bins: tuple[tuple[str, tuple[float, ...]], ...] = ()

    @classmethod
    def from_json(cls, data: Mapping[str, Sequence]) -> Self:
        """Deserialise rules saved with ``asdict``, using defaults for missing fields."""
        return cls(**{name: _as_tuples(values) for name, values in data.items()})

    @property
    def holidays(self) -> list[date]:
        """Sorted public and custom holiday dates that set ``is_holiday``."""
        public_dates = {day for day, _ in public_holidays(self.holiday_years)}
        return sorted(public_dates.union(map(date.fromisoformat, self.own_holidays)))

    @property
    def text_features(self) -> list[str]:
        """The features whose values are numbered by the feature vocabulary."""
        return [*PLACEMENT_FEATURES, *self.extra_features]

    @property
    def features(self) -> list[str]:
        """Names of all features used by the policy."""
        return [*CALENDAR_FEATURES, *self.text_features]


@dataclass(frozen=True)
class RidgeSettings:
    """Hyperparameters for each floor's ridge regression cost model.

    Attributes:
        penalty: L2 penalty on the sum of squared weights; the intercept is not penalised.
        max_importance: Cap on a row's importance weight (its inverse propensity).
        min_examples: Floors with fewer training rows are excluded from the policy.
    """

    penalty: float = 1.0
    max_importance: float | None = None
    min_examples: int = 1

    def __post_init__(self) -> None:
        if self.penalty <= 0:
            raise ValueError("penalty must be positive, or the weights are not unique")
        if self.max_importance is not None and self.max_importance <= 0:
            raise ValueError("max_importance must be positive")


DEFAULT_RULES = FeatureRules()
DEFAULT_RIDGE = RidgeSettings()
