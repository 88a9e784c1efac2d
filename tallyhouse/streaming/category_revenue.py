"""Incremental aggregation of revenue by month and film category from a payment stream, avoiding a full refresh."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.ranges import build_key_range_filter
from tallyhouse.operators.totals import sum_by_key
from tallyhouse.rental.revenue import (
    aggregate_by_month_and_category,
    get_rental_categories,
)
from tallyhouse.sources import folders
from tallyhouse.sources.versioned import VersionedTable
from tallyhouse.streaming.runner import start

TOTALS_SCHEMA = (
    "year int, month int, category string, revenue decimal(38,2), payments bigint"
)
RENTAL_CATEGORIES_SCHEMA = "rental_id bigint, categories array<string>"


class CategoryRevenue:
    """Maintains the revenue `totals` and a `categories` lookup table, sorted by rental id, under `folder`.

    Each batch reads only the rental id ranges that its payments reference.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = VersionedTable(spark, f"{folder}/totals", TOTALS_SCHEMA)
        self.categories = VersionedTable(
            spark, f"{folder}/rental_categories", RENTAL_CATEGORIES_SCHEMA
        )
        self._checkpoint = f"{folder}/checkpoint"

    def map_rentals(
        self, rental: DataFrame, inventory: DataFrame, film: DataFrame
    ) -> None:
        """Rebuild the rental category lookup table, unless it was last built from the same input files."""
        input_files = [
            path for df in (rental, inventory, film) for path in sorted(df.inputFiles())
        ]
        fingerprint = hashlib.sha256("\n".join(input_files).encode()).hexdigest()

        def get_marker_path() -> str:
            return f"{self.categories.path}/sources/{self.categories.state().version}-{fingerprint}"

        if not input_files or not folders.exists(film.sparkSession, get_marker_path()):
            self.categories.replace(
                get_rental_categories(rental, inventory, film).orderBy("rental_id")
            )
            folders.make_folder(film.sparkSession, get_marker_path())

    def start(
        self, payments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that adds payments to the totals."""
        return start(payments, self.add_batch, self._checkpoint, trigger_interval)

    def revenue_of(self, payments: DataFrame) -> DataFrame:
        """Aggregate a batch of payments by month and category."""
        return aggregate_by_month_and_category(
            payments,
            self.categories.read().filter(
                build_key_range_filter(payments, "rental_id")
            ),
        )

    def add_batch(self, payments: DataFrame, batch_id: int) -> None:
        """Add a batch of payments to the totals, recording the batch id so that a replay is not double-counted."""
        new_totals = sum_by_key(
            self.totals.read().unionByName(self.revenue_of(payments)),
            "year",
            "month",
            "category",
        )
        self.totals.replace(new_totals, progress=batch_id)
