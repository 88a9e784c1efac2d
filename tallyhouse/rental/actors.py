"""Casts, filmographies and actor rankings.

Actors are identified by ID, first name and last name. Duplicate roles are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, lit

from tallyhouse.functions.text import capitalize, full_name, join_sorted
from tallyhouse.operators.constraints import find_duplicate_keys
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.partitions import is_hot_key
from tallyhouse.operators.ranking import top_k
from tallyhouse.rental.films import explode_categories
from tallyhouse.rental.totals import aggregate_payments_by_film, total_paid

ACTOR_COLUMNS = ("actor_id", "first_name", "last_name")


def get_distinct_roles(film_actor: DataFrame) -> DataFrame:
    """Return distinct actor-film pairs. An actor without films has one row with a null `film_id`."""
    return film_actor.select(*ACTOR_COLUMNS, "film_id").distinct()


def find_duplicate_roles(film_actor: DataFrame) -> DataFrame:
    """The pairs of actor and film that are listed more than once."""
    return find_duplicate_keys(film_actor, ["actor_id", "film_id"])


def get_top_actors_by_film_count(film_actor: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` actors by film count."""
    film_counts = (
        get_distinct_roles(film_actor.dropna(subset="film_id"))
        .groupBy(*ACTOR_COLUMNS)
        .agg(count("*").alias("films"))
    )
    return top_k(film_counts, [desc("films"), *ACTOR_COLUMNS], n)


def get_top_actors_by_revenue(
    film_actor: DataFrame,
    film: DataFrame,
    inventory: DataFrame,
    rental: DataFrame,
    payment: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` actors by film revenue. A film's full revenue is attributed to each of its actors."""
    film_revenue = film.select("film_id", lit(True).alias("known")).join(
        aggregate_payments_by_film(payment, rental, inventory), "film_id", "left"
    )
    role_revenue = skew_aware_join(
        get_distinct_roles(film_actor),
        film_revenue,
        "film_id",
        "left",
        keys_like=film_actor,
    )
    actor_totals = role_revenue.groupBy(*ACTOR_COLUMNS).agg(
        F.sum("cents").alias("cents"), count("known").alias("films")
    )
    return top_k(
        actor_totals.select(*ACTOR_COLUMNS, total_paid().alias("revenue"), "films"),
        [desc("revenue"), *ACTOR_COLUMNS],
        n,
    )


def film_casts(
    film: DataFrame, film_actor: DataFrame, capitalized_separator: str = ""
) -> DataFrame:
    """Return one row per film and category, with the cast concatenated into plain and capitalized strings.

    Films without a cast are excluded. The strings are built once per film, before categories are exploded.
    """
    capitalized_name = concat(
        capitalize("first_name"), lit(capitalized_separator), capitalize("last_name")
    )
    casts = (
        get_distinct_roles(film_actor)
        .groupBy("film_id")
        .agg(
            join_sorted(full_name()).alias("actors"),
            join_sorted(capitalized_name).alias("actors_capitalized"),
        )
    )
    return explode_categories(film.join(casts, "film_id")).select(
        "film_id",
        "category",
        "title",
        "description",
        col("rental_rate").alias("price"),
        "length",
        "rating",
        "actors",
        "actors_capitalized",
    )


def filmographies(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Return each actor's films as a string of 'category: title, title' groups, or null if there are none.

    Repartitioning by actor lets both aggregations share one shuffle, which moves each role once regardless of its
    film's category count. Hot actor keys skip the repartition to avoid skew, so their titles are sorted by category
    across multiple tasks.
    """
    titles = film.select("film_id", "title", "categories")
    actor_titles = skew_aware_join(
        get_distinct_roles(film_actor), titles, "film_id", "left", keys_like=film_actor
    ).drop("film_id")
    is_hot_actor = is_hot_key(film_actor, "actor_id")
    partitioned_titles = actor_titles.filter(~is_hot_actor).repartition("actor_id")
    return _aggregate_film_info(partitioned_titles).unionByName(
        _aggregate_film_info(actor_titles.filter(is_hot_actor))
    )


def _aggregate_film_info(actor_titles: DataFrame) -> DataFrame:
    titles_by_category = (
        explode_categories(actor_titles, keep_uncategorized=True)
        .groupBy(*ACTOR_COLUMNS, "category")
        .agg(concat("category", lit(": "), join_sorted(col("title"))).alias("titles"))
    )
    return titles_by_category.groupBy(*ACTOR_COLUMNS).agg(
        join_sorted(col("titles")).alias("film_info")
    )
