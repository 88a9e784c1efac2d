"""Recommend films that a customer has not rented yet.

Films are assigned to groups (the `shelf` column): one per category, plus one containing all films. A film's score for
a customer is its share of all rentals times the customer's highest lift across the film's groups. Lift measures how
much more the customer rents from a group than others do. Within a group, scores therefore follow popularity, so a
customer's exact top N is among the most popular unseen films of their preferred groups. This avoids a cross join of
customers with the full catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    transform,
)

from tallyhouse.operators.columns import union_with_label
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import add_row_numbers, top_k_per_group
from tallyhouse.plans.scratch import pin, checkpoint_with_metrics

# Lift is smoothed as if each customer had this many extra rentals following the global distribution.
PRIOR_RENTALS = 10

# Long candidate ranges are split into blocks of this many films so that several tasks can process them.
_BLOCK = 10_000

_ALL_FILMS = "all"


def count_film_rentals(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count `rentals` per customer and film."""
    film_rentals = skew_aware_join(
        rental, inventory.select("inventory_id", "film_id"), "inventory_id"
    )
    return film_rentals.groupBy("customer_id", "film_id").agg(
        count("*").alias("rentals")
    )


def history(
    renter: DataFrame, rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Count `rentals` per known customer and known film, and include the film's `categories`."""
    known_customer_rentals = skew_aware_join(
        rental, renter.select("customer_id"), "customer_id", "left_semi"
    )
    copies = skew_aware_join(
        inventory.select("inventory_id", "film_id"),
        film.select("film_id", "categories"),
        "film_id",
    )
    film_rentals = skew_aware_join(
        known_customer_rentals, copies, "inventory_id", keys_like=rental
    )
    return film_rentals.groupBy("customer_id", "film_id", "categories").agg(
        count("*").alias("rentals")
    )


def generate_candidates(rental_history: DataFrame, n: int) -> DataFrame:
    """Return the unseen films that could rank in each customer's top `n`, with their `score` and `popularity`.

    `rental_history` is the output of `history`. The `n` most popular unseen films are always included.
    """
    rental_history, metrics = checkpoint_with_metrics(
        rental_history, rentals=F.sum("rentals")
    )
    total_rentals = metrics["rentals"] or 1

    films = rental_history.groupBy("film_id", "categories").agg(
        F.sum("rentals").alias("popularity")
    )
    film_groups = films.select("film_id", "popularity", _explode_film_groups())
    ranked_films = add_row_numbers(
        film_groups, ["shelf", desc("popularity"), "film_id"], "slot"
    )
    ranges = pin(_get_candidate_ranges(rental_history, ranked_films, total_rentals, n))

    candidates = skew_aware_join(
        _explode_slot_ranges(ranges), ranked_films.drop("shelf"), "slot"
    )
    unseen = candidates.join(rental_history, ["customer_id", "film_id"], "left_anti")
    return unseen.groupBy("customer_id", "film_id").agg(
        F.max(col("popularity") / total_rentals * col("lift")).alias("score"),
        F.max("popularity").alias("popularity"),
    )


def select_top_n(candidates: DataFrame, n: int, by: str = "score") -> DataFrame:
    """Select each customer's top `n` rows from `generate_candidates`, by 'score' or, as a baseline, 'popularity'."""
    top_candidates = top_k_per_group(
        candidates, ["customer_id"], [desc(by), "film_id"], n
    )
    return top_candidates.select("customer_id", "position", "film_id", by)


def hits(rankings: dict[str, DataFrame], holdout_rentals: DataFrame) -> DataFrame:
    """Count the `suggestions` in each named ranking, and the `hits` among them that appear in `holdout_rentals`."""
    joined = union_with_label("ranking", rankings).join(
        holdout_rentals, ["customer_id", "film_id"], "left"
    )
    return joined.groupBy("ranking").agg(
        count("*").alias("suggestions"), count("rentals").alias("hits")
    )


def _explode_film_groups() -> Column:
    category_groups = transform(
        array_compact("categories"), lambda name: concat(lit("category "), name)
    )
    return explode(
        array_union(lit([_ALL_FILMS]), coalesce(category_groups, array()))
    ).alias("shelf")


def _get_candidate_ranges(
    rental_history: DataFrame, ranked_films: DataFrame, total_rentals: int, n: int
) -> DataFrame:
    """Return, per customer and group, the `lift` and the `first` to `last` slots covering the top `n` unseen films.

    Every film has lift 1 in the all-films group, so groups with a lower lift add nothing and are filtered out.
    """
    share = (F.sum("popularity") / total_rentals).alias("share")
    group_stats = pin(
        ranked_films.groupBy("shelf").agg(
            F.min("slot").alias("first"), F.max("slot").alias("end"), share
        )
    )
    customer_group_counts = (
        rental_history.select("customer_id", "rentals", _explode_film_groups())
        .groupBy("customer_id", "shelf")
        .agg(F.sum("rentals").alias("rentals"), count("*").alias("seen"))
    )
    # The maximum comes from the all-films group, so it is the customer's total. The window has one row per group.
    customer_rentals = F.max("rentals").over(Window.partitionBy("customer_id"))
    lift = (col("rentals") / col("share") + PRIOR_RENTALS) / (
        customer_rentals + PRIOR_RENTALS
    )
    # Among a group's first `seen + n` films, at least `n` are unseen.
    last_slot = least(col("first") + col("seen") + (n - 1), col("end"))
    ranges = skew_aware_join(customer_group_counts, group_stats, "shelf").select(
        "customer_id", lift.alias("lift"), "first", last_slot.alias("last")
    )
    return ranges.filter(col("lift") >= 1)


def _explode_slot_ranges(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per `slot` from `first` to `last`, inclusive."""
    blocks = ranges.withColumn("first", explode(sequence("first", "last", lit(_BLOCK))))
    slots = sequence("first", least("last", col("first") + (_BLOCK - 1)))
    return blocks.repartition("customer_id", "first").select(
        "customer_id", "lift", explode(slots).alias("slot")
    )
