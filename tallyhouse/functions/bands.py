"""Bucketing of values into labelled ranges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def bucketize(
    value: Column, buckets: Sequence[tuple[float, str]], default: str
) -> Column:
    """Return the label of the first bucket whose upper bound exceeds the value, or `default` if null or unmatched."""
    return coalesce(
        *(when(value < upper_bound, label) for upper_bound, label in buckets),
        lit(default)
    )
