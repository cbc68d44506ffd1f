"""Parsing of ad unit paths, such as ``/network/site/page_type/position``.

Each slash starts a segment; any text before the first slash is ignored. The last two segments
of a full path are accepted without validation, while those of a shorter path must match known
values. Paths with too few or too many segments yield null features.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "not_available"
FULL_PATH_SEGMENTS = 5


def segment_count(adunit: Column) -> Column:
    """Return the number of path segments, which equals the number of slashes."""
    return F.octet_length(adunit) - F.octet_length(F.replace(adunit, F.lit("/")))


def segment_from_end(adunit: Column, n: int) -> Column:
    """Extract the ``n``-th segment from the end of the path, where 1 is the last segment."""
    return F.substring_index(F.substring_index(adunit, "/", -n), "/", 1)


def page_type(segment: Column, num_segments: Column, prefixes: Iterable[str]) -> Column:
    """Validate the next-to-last segment; short paths require a case-sensitive prefix match."""
    has_prefix = reduce(or_, map(segment.startswith, prefixes), F.lit(False))
    return _validate_segment(segment, num_segments, has_prefix)


def ad_position(
    segment: Column, num_segments: Column, positions: Iterable[str]
) -> Column:
    """Validate the last segment; short paths require a known position, ignoring ASCII case."""
    position_pattern = "|".join(map(re.escape, positions)) or "(?!)"
    return _validate_segment(
        segment, num_segments, segment.rlike(rf"(?i)^(?:{position_pattern})\z")
    )


def ancestors(adunit: Column) -> Column:
    """Return an array of path prefixes with 0, 1, 2, ... segments, indexed by depth."""
    parts = F.split(adunit, "/")
    return F.transform(
        parts,
        lambda _, depth: F.concat_ws("/", F.lit(""), F.slice(parts, F.lit(2), depth)),
    )


def _validate_segment(
    segment: Column, num_segments: Column, is_recognised: Column
) -> Column:
    is_valid = (num_segments == FULL_PATH_SEGMENTS) | is_recognised
    value = F.when(is_valid, segment).otherwise(NOT_AVAILABLE)
    return F.when(num_segments.between(2, FULL_PATH_SEGMENTS), value)
