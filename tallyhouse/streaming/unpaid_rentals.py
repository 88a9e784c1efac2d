"""Match the rental and payment streams to find rentals that were not paid within 24 hours.

Only a rental's first and last payment of each calendar day are retained. A 24-hour window cannot fit between the
two, so if it contains any payment from that day it also contains one of them. This bounds the state to two
timestamps per rental per day, regardless of the number of payments.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    exists,
    explode_outer,
    flatten,
    lit,
    make_dt_interval,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import day_of
from tallyhouse.operators.changes import to_base_images
from tallyhouse.plans.scratch import pin
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.streaming.runner import start

MATCHES_SCHEMA = "rental_id bigint, customer_id bigint, rental_date timestamp_ntz, settled boolean, waiting array<timestamp_ntz>"

_RENTAL_COLUMNS = ("rental_id", "customer_id", "rental_date")


class UnpaidRentals:
    """Maintains the `matches` state table under `folder`: each rental's `settled` flag or its `waiting` payments.

    A rental is settled by any positive payment, from any customer, made within 24 hours after it starts. It remains
    unpaid until such a payment is ingested, however late it arrives. Payments are only buffered until their rental
    arrives. Each batch reads and writes only the rows for its own rental ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.matches = KeyedTable(spark, f"{folder}/matches", MATCHES_SCHEMA)
        self._checkpoint = f"{folder}/matches_checkpoint"

    def start(
        self,
        rentals: DataFrame,
        payments: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the rental and payment streams."""
        payment_events = payments.filter(col("amount") > 0).select(
            "rental_id", col("payment_date").alias("paid_at")
        )
        events = rentals.select(*_RENTAL_COLUMNS).unionByName(
            payment_events, allowMissingColumns=True
        )
        return start(events, self._add_batch, self._checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        """Return the rentals that have not been settled yet."""
        return (
            self.matches.read()
            .filter(col("rental_date").isNotNull() & ~col("settled"))
            .select(*_RENTAL_COLUMNS)
        )

    def _add_batch(self, events: DataFrame, batch_id: int) -> None:
        events = pin(events)
        existing_state = self.matches.read_keys(events).withColumn(
            "paid_at", explode_outer("waiting")
        )
        updated_state = _match_rental_payments(
            existing_state.unionByName(events, allowMissingColumns=True)
        )
        self.matches.merge(to_base_images(updated_state), progress=batch_id)


def _match_rental_payments(events: DataFrame) -> DataFrame:
    """Aggregate rows holding rental attributes, a `paid_at` timestamp or both into one state row per rental."""
    rental_aggs = [
        F.max(name).alias(name) for name in ("customer_id", "rental_date", "settled")
    ]
    daily_bounds = events.groupBy("rental_id", day_of("paid_at")).agg(
        *rental_aggs, array(F.min("paid_at"), F.max("paid_at")).alias("paid")
    )
    payment_times = array_distinct(array_compact(flatten(collect_list("paid"))))
    rental_date = col("rental_date")
    deadline = col("rental_date") + make_dt_interval(hours=lit(24))
    is_settled = col("settled") | exists(
        "paid", lambda paid_at: paid_at.between(rental_date, deadline)
    )
    rentals = daily_bounds.groupBy("rental_id").agg(
        *rental_aggs, payment_times.alias("paid")
    )
    return rentals.withColumns(
        {
            "settled": is_settled.eqNullSafe(True),
            "waiting": when(rental_date.isNull(), col("paid")),
        }
    )
