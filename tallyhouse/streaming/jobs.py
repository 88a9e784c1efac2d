"""Entry points for the file-based streaming jobs.

New Parquet files for a table land in `<landing_dir>/<table>`, and static tables are read from `data_dir`. Each job
stores its tables and checkpoint in `output_dir` and resumes from there on restart. If `every` is a trigger interval
such as '5 seconds', the job runs until stopped; otherwise it processes all available data and returns its result.
`max_bytes` splits a backlog into batches of approximately that size.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.accounts.book import CustomerStore
from tallyhouse.market.feeds import (
    BARS,
    FUNDAMENTALS,
    RecordSchema,
    get_feeds_for_schema,
)
from tallyhouse.market.landing import LandingFolder
from tallyhouse.market.store import MarketStore
from tallyhouse.migration.replica import Replica
from tallyhouse.sources.datasets import read_table, read_tables
from tallyhouse.streaming.audit import apply_statements
from tallyhouse.streaming.category_revenue import CategoryRevenue
from tallyhouse.streaming.market import (
    TRIGGER_INTERVALS,
    stream_feeds,
    stream_landing_folder,
)
from tallyhouse.streaming.replication import replicate
from tallyhouse.streaming.runner import read_landing, await_queries
from tallyhouse.streaming.sync_monitor import SyncMonitor
from tallyhouse.streaming.unpaid_rentals import UnpaidRentals


def run_bars_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    continuous: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Ingest price files and return the stored bars. If `continuous`, use one- and five-minute triggers."""
    staged_files = read_landing(spark, landing_dir, "staged_files", max_bytes)
    return _run_feed_streams(staged_files, output_dir, BARS, continuous).select(
        "feed", *BARS.columns
    )


def run_fundamentals_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    continuous: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Ingest fundamentals and return their history. If `continuous`, trigger every fifteen minutes."""
    staged_files = read_landing(spark, landing_dir, "staged_files", max_bytes)
    return _run_feed_streams(staged_files, output_dir, FUNDAMENTALS, continuous).select(
        *FUNDAMENTALS.columns
    )


def run_json_files_stream(
    spark: SparkSession,
    json_dir: str,
    output_dir: str,
    continuous: bool = False,
    archive: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """Ingest all three feeds from raw files named `<feed>_<run id>.json` and return the stored bars.

    With `archive`, loaded files are moved to `<output_dir>/archive`, which keeps the landing folder quick to list.
    """
    store = MarketStore(spark, output_dir)
    landing = LandingFolder(spark, json_dir, f"{output_dir}/archive")
    trigger_intervals = TRIGGER_INTERVALS if continuous else {}
    await_queries(
        *stream_landing_folder(
            landing, store, trigger_intervals, archive=archive, max_bytes=max_bytes
        )
    )
    return store.read(BARS).select("feed", *BARS.columns)


def run_order_changes_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Load an initial snapshot of the source orders, merge incoming changes and return the target table."""
    replica = Replica(spark, output_dir)
    changes = read_landing(spark, landing_dir, "order_changes", max_bytes)
    query = replicate(
        read_table(spark, data_dir, "source_orders"), changes, replica, every
    )
    await_queries(query, upkeep=replica.table.tidy)
    return replica.read_with_versions()


def run_sync_monitor_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Sample row counts and replication lag as source and target orders arrive, and return the history."""
    monitor = SyncMonitor(spark, output_dir)
    streams = (
        read_landing(spark, landing_dir, table, max_bytes)
        for table in ("source_orders", "replica_orders")
    )
    await_queries(monitor.start(*streams, every), upkeep=monitor.history.tidy)
    return monitor.read()


def run_customer_changes_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Apply and log incoming customer change statements, and return the audit trail."""
    store = CustomerStore(spark, output_dir)
    statements = read_landing(spark, landing_dir, "renter_changes", max_bytes)
    query = apply_statements(
        read_table(spark, data_dir, "renter"), statements, store, every
    )
    await_queries(query, upkeep=store.customers.tidy)
    return store.audit.read()


def run_category_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Aggregate incoming payments into revenue by month and category, and return the totals."""
    revenue = CategoryRevenue(spark, output_dir)
    revenue.map_rentals(*read_tables(spark, data_dir, "rental", "inventory", "film"))
    await_queries(
        revenue.start(read_landing(spark, landing_dir, "payment", max_bytes), every)
    )
    return revenue.totals.read()


def run_unpaid_rentals_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Match incoming rentals and payments, and return the rentals that were not paid within 24 hours."""
    unpaid_rentals = UnpaidRentals(spark, output_dir)
    rentals, payments = (
        read_landing(spark, landing_dir, table, max_bytes)
        for table in ("rental", "payment")
    )
    await_queries(
        unpaid_rentals.start(rentals, payments, every),
        upkeep=unpaid_rentals.matches.tidy,
    )
    return unpaid_rentals.read()


def _run_feed_streams(
    staged_files: DataFrame, output_dir: str, schema: RecordSchema, continuous: bool
) -> DataFrame:
    store = MarketStore(staged_files.sparkSession, output_dir)
    await_queries(
        *stream_feeds(
            staged_files,
            store,
            get_feeds_for_schema(schema),
            TRIGGER_INTERVALS if continuous else {},
        )
    )
    return store.read(schema)
