"""Deterministic pseudo-random sampling based on the hash of a seed and key columns.

Unlike ``rand()``, the results do not depend on row order, partitioning or task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Poisson(1) tail probability above this value is below the resolution of a 53-bit uniform.
_MAX_POISSON = 18


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a deterministic uniform sample from ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(1 << 53)


def unit_poisson(uniform_sample: Column) -> Column:
    """Convert a uniform sample to a Poisson sample with mean 1 using the inverse CDF."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON)
    )
    poisson_sample = F.when(uniform_sample < next(cdf), 0)
    for count, threshold in enumerate(cdf, start=1):
        poisson_sample = poisson_sample.when(uniform_sample < threshold, count)
    return poisson_sample.otherwise(_MAX_POISSON)
