"""Strict parsers for report values. Missing or malformed values become null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept "NaN", "1d", "0x1p3", "2023-4-1" and tabs around a value. These
# patterns reject those inputs and leave the remaining validation to the cast.
_NON_NUMERIC_PATTERN = "[^0-9 .eE+-]"
_ISO_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def is_missing(col_name: str) -> Column:
    """Return true where the column is null or an empty string."""
    return F.expr(f"coalesce(string({col_name}), '') = ''")


def parse_date(col_name: str) -> Column:
    """Parse the column as a valid ``yyyy-MM-dd`` date, ignoring surrounding spaces."""
    return F.expr(
        f"CASE WHEN {col_name} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({col_name} AS DATE) END"
    )


def parse_number(col_name: str) -> Column:
    """Parse the column as a double: ASCII digits with optional sign, decimal point and exponent.

    Surrounding spaces are ignored. Values too large for a double overflow to infinity.
    """
    return F.expr(
        f"CASE WHEN {col_name} NOT RLIKE '{_NON_NUMERIC_PATTERN}' THEN try_cast({col_name} AS DOUBLE) END"
    )


def parse_small_number(col_name: str, limit: int) -> Column:
    """Parse like :func:`parse_number`, with a fast path for plain integers in ``[0, limit)``."""
    int_literals = ", ".join(f"'{number}'" for number in range(limit))
    return F.when(
        F.expr(f"{col_name} IN ({int_literals})"), F.expr(f"int({col_name})")
    ).otherwise(parse_number(col_name))


def to_bounded_int(col_name: str, limit: int) -> Column:
    """Cast whole numbers in ``[0, limit)`` to int, returning null for any other value."""
    is_valid = (
        f"{col_name} >= 0 AND {col_name} < {limit} AND {col_name} = rint({col_name})"
    )
    return F.expr(f"CASE WHEN {is_valid} THEN int({col_name}) END")


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, and false for NaN and positive or negative infinity."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null and normalise negative zero to zero."""
    return F.when(is_finite(number), number + 0.0)
