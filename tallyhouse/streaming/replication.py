"""Change data capture (CDC) replication of a live orders table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.migration.replica import Replica
from tallyhouse.streaming.runner import start


def replicate(
    snapshot: DataFrame,
    changes: DataFrame,
    replica: Replica,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Load the initial snapshot if the replica does not exist yet, then merge each micro-batch of changes."""
    if not replica.exists():
        replica.copy_from(snapshot)
    return start(
        changes,
        lambda batch_df, _: replica.apply(batch_df),
        f"{replica.folder}/checkpoint",
        trigger_interval,
    )
