"""Plan size estimates from optimizer statistics. None of these functions triggers a Spark job."""

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def has_enough_input_splits(df: DataFrame) -> bool:
    """Return whether the estimated size provides a full input split for every core."""
    spark = df.sparkSession
    return (
        estimate_size_bytes(df)
        >= spark.sparkContext.defaultParallelism * spark._jconf.filesMaxPartitionBytes()
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions, before adaptive execution coalesces them."""
    return df.sparkSession._jconf.numShufflePartitions()
