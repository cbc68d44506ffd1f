"""Extra features: additional report columns, such as device, that a policy is trained on."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorsmith.functions.parsing import finite_or_null, parse_number
from floorsmith.settings import FeatureRules

_PREFIX = "extra_"
_PLAIN_NAME_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")
_ESCAPED_NAME_PATTERN = re.compile(rf"{_PREFIX}\w*__((?:[0-9a-f]{{2}})+)")


def feature_name(column: str) -> str:
    """Return the feature name for a report column, e.g. ``extra_device`` for ``device``.

    Names that are not lowercase snake_case are suffixed with their hex-encoded UTF-8 bytes to
    prevent collisions between columns.
    """
    if _PLAIN_NAME_PATTERN.fullmatch(column):
        return _PREFIX + column
    slug = "_".join(re.findall("[a-z0-9]+", column.lower()))
    return f"{_PREFIX}{slug}__{column.encode().hex()}"


def source_column_name(feature: str) -> str:
    """Return the report column for a feature; the inverse of :func:`feature_name`."""
    match = _ESCAPED_NAME_PATTERN.fullmatch(feature)
    return bytes.fromhex(match[1]).decode() if match else feature.removeprefix(_PREFIX)


def available_extra_features(report: DataFrame, rules: FeatureRules) -> list[str]:
    """Return the extra features whose source column exists in the raw report."""
    return [
        name
        for name in rules.extra_features
        if source_column_name(name) in report.columns
    ]


def with_extra_features(report: DataFrame, rules: FeatureRules) -> DataFrame:
    """Add each extra feature to a raw report as a string column; null if empty or missing."""
    if not rules.extra_features:
        return report
    feature_exprs = dict.fromkeys(rules.extra_features, F.lit(None).cast("string"))
    for name in available_extra_features(report, rules):
        escaped_name = source_column_name(name).replace("`", "``")
        feature_exprs[name] = F.nullif(
            F.col(f"`{escaped_name}`").cast("string"), F.lit("")
        )
    return bucketize_extra_features(report.withColumns(feature_exprs), rules)


def bucketize_extra_features(df: DataFrame, rules: FeatureRules) -> DataFrame:
    """Bucketize extra features that have configured bins, leaving non-numeric values unchanged."""
    return df.withColumns(
        {name: _bucketize(name, sorted(edges)) for name, edges in rules.extra_bins}
    )


def _bucketize(name: str, edges: Sequence[float]) -> Column:
    number = finite_or_null(parse_number(name))
    bin_labels = [
        F.when(number >= edge, f"from {float(edge)}") for edge in reversed(edges)
    ]
    return F.coalesce(*bin_labels, F.when(number.isNotNull(), "lowest"), name)
