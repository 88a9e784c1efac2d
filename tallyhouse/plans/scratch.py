"""Checkpointing of intermediate results to the cluster's shared scratch directory.

Lineage is truncated by writing Parquet under `spark.checkpoint.dir`. The result survives executor loss and,
unlike an RDD checkpoint, supports column pruning and provides accurate size statistics for join planning.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.sources import folders

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/tallyhouse-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet in the scratch directory and read it back.

    The files are deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "pinned")
    file_system, hadoop_path = folders.resolve_path(spark, path)
    if scope := _cleanup.get():
        scope.callback(lambda: file_system.delete(hadoop_path, True))
    df.write.parquet(path)
    if not scope:
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` with `pin` and collect small aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = pin(
        df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return checkpointed, observation.get


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's checkpoints on exit, so that long-running streams do not accumulate scratch files."""
    with ExitStack() as scope:
        scope.callback(_cleanup.reset, _cleanup.set(scope))
        yield
