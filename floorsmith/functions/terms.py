"""Encoding and decoding of linear model terms.

A term is a (feature, code) pair. It is packed into a single integer, with the feature index in
the upper 32 bits, to make it a cheap grouping and join key. The intercept is term 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from floorsmith.schema import INTERCEPT, UNKNOWN_CODE

TERMS_PER_FEATURE = 1 << 32
INTERCEPT_TERM = 0


def term_range(features: Sequence[str], feature: str) -> range:
    """Return the range of term IDs reserved for the feature."""
    offset = (features.index(feature) + 1) * TERMS_PER_FEATURE
    return range(offset, offset + TERMS_PER_FEATURE)


def row_terms(features: Sequence[str]) -> dict[str, Column]:
    """Return an encoded row's term columns by name, intercept first; unknown codes give null."""
    terms = {
        f"_{name}_term": _encode_term(f"{term_range(features, name).start}L", name)
        for name in features
    }
    return {f"_{INTERCEPT}_term": F.expr(f"{INTERCEPT_TERM}L"), **terms}


def stored_term(features: Sequence[str]) -> Column:
    """Encode the ``feature`` and ``code`` columns as a term, or null if either is unknown."""
    feature_index_sql = (
        f"(nullif(array_position({_feature_names_sql(features)}, feature), 0) - 1)"
    )
    return _encode_term(f"{feature_index_sql} * {TERMS_PER_FEATURE}", "code")


def decode_term(features: Sequence[str]) -> list[Column]:
    """Decode the ``term`` column into ``feature`` and ``code`` columns."""
    return [
        F.expr(f"{_feature_names_sql(features)}[int(shiftright(term, 32))] AS feature"),
        F.expr("int(shiftright(shiftleft(term, 32), 32)) AS code"),
    ]


def _encode_term(offset_sql: str, code_col: str) -> Column:
    low_bits_sql = f"(bigint({code_col}) & {TERMS_PER_FEATURE - 1})"
    return F.expr(
        f"CASE WHEN {code_col} != {UNKNOWN_CODE} THEN {offset_sql} + {low_bits_sql} END"
    )


def _feature_names_sql(features: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, [INTERCEPT, *features]))})"
