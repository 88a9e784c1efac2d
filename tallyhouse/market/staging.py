"""Staging area between fetching and loading. Records are stored as JSON Lines, partitioned by batch."""

from collections.abc import Collection
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit, struct

from tallyhouse.functions.rows import EXACT_JSON_OPTIONS, row_to_json
from tallyhouse.operators.partitions import repartition_for_write
from tallyhouse.plans.together import run_concurrently
from tallyhouse.sources import folders
from tallyhouse.sources.literals import empty_table
from tallyhouse.sources.schemas import as_struct


def stage_batches(
    records_df: DataFrame,
    schema: str,
    fetched_df: DataFrame,
    batch_col: Column,
    staging_dir: str,
) -> list[str]:
    """Write the records with one partition per `batch_col` value in `fetched_df`, and return the batch names.

    Restaging a batch replaces only that partition; its previous files are moved aside, not deleted. Every batch has a
    `[]` marker line, which parses to zero records and distinguishes an empty run from one that never happened.
    """
    serialized_df = records_df.select(
        batch_col.alias("batch"),
        row_to_json(struct(*as_struct(schema).names)).alias("line"),
    )
    markers_df = fetched_df.select(
        batch_col.alias("batch"), lit("[]").alias("line")
    ).distinct()
    _set_aside_existing_batches(markers_df, staging_dir)
    observation = Observation()
    lines_df = repartition_for_write(serialized_df.union(markers_df), "batch", "line")
    writer = lines_df.observe(observation, collect_set("batch").alias("batches")).write
    # Existing partitions were already moved aside. Dynamic overwrite prevents the next job from committing files
    # left by a killed job.
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "batch"
    ).text(staging_dir)
    return sorted(observation.get["batches"])


def read_staged(
    spark: SparkSession,
    schema: str,
    staging_dir: str,
    batches: Collection[str] | None = None,
) -> DataFrame:
    """Read the given batches, or all by default. Empty batches are allowed; missing ones raise FileNotFoundError."""
    paths = [staging_dir]
    if batches is not None:
        paths = [
            folders.get_partition_path(spark, staging_dir, "batch", name)
            for name in batches
        ]
    if not paths:
        return empty_table(spark, schema)
    try:
        return (
            spark.read.schema(schema)
            .options(**EXACT_JSON_OPTIONS, mode="FAILFAST")
            .json(paths)
            .drop("batch")
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(
            f"Staged batch not found at {error.getMessageParameters()['path']}"
        ) from None


def _set_aside_existing_batches(batches_df: DataFrame, staging_dir: str) -> None:
    spark = batches_df.sparkSession
    if existing_paths := {
        f"{staging_dir}/{name}" for name in folders.list_child_names(spark, staging_dir)
    }:
        target_paths = {
            folders.get_partition_path(spark, staging_dir, "batch", row.batch)
            for row in batches_df.collect()
        }
        run_concurrently(
            spark,
            [
                partial(folders.set_aside, spark, path)
                for path in existing_paths & target_paths
            ],
        )
