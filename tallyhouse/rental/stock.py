"""Inventory availability: which items are in stock and which are rented out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, shiftright, struct, when

from tallyhouse.functions.text import join_sorted

# ID lists are built in buckets that each cover 2**20 consecutive IDs.
_ID_BUCKET_BITS = 20


def copy_status(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Return each inventory item's `in_stock` flag and, if rented out, its current renter (`held_by`).

    An item is rented out while it has an open rental. If several are open, the latest determines `held_by`.
    """
    open_rentals = rental.filter(col("return_date").isNull())
    latest_renter = max_by("customer_id", struct("rental_date", "rental_id"))
    current_renters = open_rentals.groupBy("inventory_id").agg(
        latest_renter.alias("held_by")
    )
    return inventory.join(current_renters, "inventory_id", "left").select(
        "inventory_id",
        "film_id",
        "store_id",
        col("held_by").isNull().alias("in_stock"),
        "held_by",
    )


def aggregate_by_film_and_store(inventory_status: DataFrame) -> DataFrame:
    """Aggregate `copy_status` output into counts and ascending IDs of in-stock and rented items per film and store.

    IDs are first sorted and concatenated per range bucket, so for a film with very many copies the final task only
    has to merge the prebuilt strings.
    """
    inventory_id = col("inventory_id")
    in_stock = col("in_stock")
    per_bucket = inventory_status.groupBy(
        "film_id", "store_id", shiftright(inventory_id, _ID_BUCKET_BITS).alias("piece")
    ).agg(
        count_if(in_stock).alias("copies_in"),
        count_if(~in_stock).alias("copies_out"),
        join_sorted(when(in_stock, inventory_id), ",").alias("ids_in"),
        join_sorted(when(~in_stock, inventory_id), ",").alias("ids_out"),
    )
    return per_bucket.groupBy("film_id", "store_id").agg(
        F.sum("copies_in").alias("copies_in"),
        F.sum("copies_out").alias("copies_out"),
        join_sorted(col("ids_in"), ",", by=col("piece")).alias("ids_in"),
        join_sorted(col("ids_out"), ",", by=col("piece")).alias("ids_out"),
    )
