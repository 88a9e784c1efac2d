"""Migration monitoring: source and target row counts, their difference and lag, per five-second event-time window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, make_dt_interval, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import time_bucket_start
from tallyhouse.migration.monitoring import build_lag_columns
from tallyhouse.operators.changes import to_base_images
from tallyhouse.operators.compare import SIDES, union_sides
from tallyhouse.operators.ordered import SortedRows
from tallyhouse.plans.scratch import checkpoint_with_metrics
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.streaming.runner import start

# Per side: the order count in the sample's window, plus the cumulative count and latest event time at the window end.
HISTORY_SCHEMA = "sample_time timestamp_ntz, " + ", ".join(
    f"{side}_added bigint, {side}_rows bigint, {side}_newest timestamp_ntz"
    for side in SIDES
)


class SyncMonitor:
    """Maintains sync metrics under `folder`, sampled at the end of each non-empty tumbling window of `window_seconds`.

    A late-arriving order affects all subsequent samples, so each batch rewrites the history from its earliest window.
    """

    def __init__(self, spark: SparkSession, folder: str, window_seconds: int = 5):
        self.history = KeyedTable(spark, f"{folder}/history", HISTORY_SCHEMA)
        self._checkpoint = f"{folder}/checkpoint"
        self._seconds = window_seconds

    def start(
        self, source: DataFrame, target: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over the source and target order streams."""
        orders = union_sides(source.select("created_at"), target.select("created_at"))
        return start(orders, self.add_batch, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return the samples with the row count difference, the replication lag and its status."""
        return self.history.read().select(
            "sample_time",
            "source_rows",
            "target_rows",
            (col("source_rows") - col("target_rows")).alias("difference"),
            *build_lag_columns(col("source_newest"), col("target_newest")),
        )

    def add_batch(self, orders: DataFrame, batch_id: int) -> None:
        """Update the history from a batch of orders with `side` and `created_at` columns."""
        if self.history.stored.state().has_reached(batch_id):
            return
        batch_windows, metrics = checkpoint_with_metrics(
            self._slots(orders), earliest=F.min("sample_time").cast("string")
        )
        is_affected = col("sample_time") >= lit(metrics["earliest"]).cast(
            "timestamp_ntz"
        )

        # Seed the running totals with the last unaffected sample, which covers all orders before the affected windows.
        history = self.history.read()
        baseline = history.filter(~is_affected).orderBy(desc("sample_time")).limit(1)
        baseline = baseline.withColumns(
            {f"{side}_added": col(f"{side}_rows") for side in SIDES}
        )
        existing_windows = baseline.union(history.filter(is_affected)).select(
            *batch_windows.columns
        )

        samples = _compute_running_totals(
            _aggregate_by_slot(existing_windows.union(batch_windows))
        )
        self.history.merge(
            to_base_images(samples.filter(is_affected)), progress=batch_id
        )

    def _slots(self, orders: DataFrame) -> DataFrame:
        created_at = col("created_at")
        columns = {
            "sample_time": time_bucket_start(created_at, self._seconds)
            + make_dt_interval(secs=lit(self._seconds))
        }
        for side in SIDES:
            columns |= {
                f"{side}_added": (col("side") == side).cast("bigint"),
                f"{side}_newest": created_at,
            }
        return _aggregate_by_slot(
            orders.filter(created_at.isNotNull()).withColumns(columns)
        )


def _aggregate_by_slot(df: DataFrame) -> DataFrame:
    """Compute the number of added orders and their latest event time per window and side."""
    count_aggs = [F.sum(f"{side}_added").alias(f"{side}_added") for side in SIDES]
    latest_time_aggs = [
        F.max(when(col(f"{side}_added") > 0, col(f"{side}_newest"))).alias(
            f"{side}_newest"
        )
        for side in SIDES
    ]
    return df.groupBy("sample_time").agg(*count_aggs, *latest_time_aggs)


def _compute_running_totals(window_stats: DataFrame) -> DataFrame:
    """Compute the cumulative row count and latest event time as of the end of each window."""
    with_preceding = SortedRows.of(window_stats, ["sample_time"]).look_back(
        sums={f"{side}_rows": col(f"{side}_added") for side in SIDES},
        latest={f"{side}_earlier": col(f"{side}_newest") for side in SIDES},
    )
    running_counts = {
        f"{side}_rows": col(f"{side}_rows") + col(f"{side}_added") for side in SIDES
    }
    latest_times = {
        f"{side}_newest": coalesce(f"{side}_newest", f"{side}_earlier")
        for side in SIDES
    }
    return with_preceding.with_columns(running_counts | latest_times).result()
