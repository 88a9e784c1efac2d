"""Key range filters for data skipping when looking up a small batch in a large sorted table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit

_MAX_RANGES = 64


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate matching every integer `key` in the batch, and few others if the batch is small or clustered.

    It uses only range comparisons, so it can be pushed down to Parquet to skip data using min/max statistics.
    """
    min_max = F.min(key), F.max(key)
    min_key, max_key = batch.agg(*min_max).first()
    if min_key is None:
        return lit(False)
    bucket = call_function("div", col(key), lit((max_key - min_key) // _MAX_RANGES + 1))
    key_ranges = sorted(
        batch.filter(col(key).isNotNull()).groupBy(bucket).agg(*min_max).collect()
    )
    return reduce(
        or_, (col(key).between(lower, upper) for _, lower, upper in key_ranges)
    )
