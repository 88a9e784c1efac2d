"""Helpers for reading landing folders as streams and processing micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyhouse.plans.scratch import scratch_scope
from tallyhouse.sources import folders
from tallyhouse.sources.schemas import TABLE_SCHEMAS

_POLL_INTERVAL_SECONDS = 5


def read_landing(
    spark: SparkSession, landing_dir: str, table: str, max_bytes: int | None = None
) -> DataFrame:
    """Read the Parquet files in a table's landing subfolder as a stream, using the table's declared schema.

    Files that must be processed together can be delivered as one folder. By default Spark skips files more than a week
    older than the latest it has seen; `maxFileAge` is raised here so that none are skipped.

    With `max_bytes`, a backlog is processed in full, oldest files first, in batches of approximately that size.
    Files delivered together may then be split across batches, so order-sensitive data must be ordered across files.
    """
    path = f"{landing_dir}/{table}"
    folders.require_exists(spark, path, "Landing folder")
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return limit_batch_bytes(reader, max_bytes).parquet(path)


def limit_batch_bytes(
    reader: DataStreamReader, max_bytes: int | None
) -> DataStreamReader:
    """Limit the reader to approximately `max_bytes` of input per micro-batch, if a limit is given."""
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` with each micro-batch and its id.

    With a `trigger_interval` such as '1 minute', the query runs until stopped. Otherwise it processes all available
    data and terminates.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def await_queries(
    *queries: StreamingQuery, upkeep: Callable[[], None] = lambda: None
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    The `upkeep` maintenance callback runs periodically on the calling thread, so it does not block micro-batches.
    """
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
            ]
            upkeep()
    finally:
        for query in queries:
            query.stop()
