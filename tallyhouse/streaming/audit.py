"""Streaming updates to the customer table and its audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.accounts.book import CustomerStore
from tallyhouse.streaming.runner import start


def apply_statements(
    renter: DataFrame,
    statements: DataFrame,
    store: CustomerStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Initialize the store from `renter` if new, then apply and log each batch. Batches follow `change_id` order."""
    store.initialize(renter)
    return start(
        statements,
        lambda batch_df, _: store.apply(batch_df),
        f"{store.folder}/checkpoint",
        trigger_interval,
    )
