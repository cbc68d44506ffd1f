"""Grouping keys optimised for sorting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_prefixed_keys(*keys: str) -> list[Column | str]:
    """Prefix the keys with their hash to speed up windows and sort-based aggregations.

    Grouping is unchanged. Spark sorts by the first eight bytes of the first key and compares full
    rows only on a tie. Ad unit paths start with similar network codes, so they would often tie.
    """
    return [F.hash(*keys), *keys]
