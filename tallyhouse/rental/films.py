"""Film catalog and summary statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    explode,
    explode_outer,
    when,
)

from tallyhouse.functions.bands import bucketize
from tallyhouse.functions.numbers import mean
from tallyhouse.operators.ranking import add_row_numbers, top_k

# Length classes as (exclusive upper bound in minutes, label) pairs, followed by the labels for longer and null lengths.
LENGTH_CLASSES = ((60, "Corta"), (120, "Media"))
LONG_FILM, UNKNOWN_LENGTH = "Larga", "Desconocida"


def explode_categories(
    film: DataFrame, *, keep_uncategorized: bool = False
) -> DataFrame:
    """Explode each film's `categories` into one row per distinct non-null `category`.

    Films without categories are dropped, or kept with a null category if `keep_uncategorized` is set.
    """
    explode_fn = explode_outer if keep_uncategorized else explode
    return film.withColumn(
        "category", explode_fn(array_distinct(array_compact("categories")))
    )


def classify_length() -> Column:
    """Classify film length as short, medium or long. A null length is classified as long."""
    return bucketize(col("length"), LENGTH_CLASSES, LONG_FILM)


def catalog(film: DataFrame) -> DataFrame:
    """Return one row per film and category, with prices and length class, numbered in title order."""
    entries = explode_categories(film, keep_uncategorized=True).select(
        "film_id",
        "category",
        "title",
        "rental_rate",
        "replacement_cost",
        "length",
        classify_length().alias("length_class"),
    )
    return add_row_numbers(entries, ["title", asc_nulls_last("category"), "film_id"])


def select_prices(film: DataFrame) -> DataFrame:
    """Return each film's rental rate and replacement cost."""
    return film.select("film_id", "title", "rental_rate", "replacement_cost")


def count_films_by_category(
    film: DataFrame, *, keep_uncategorized: bool = True
) -> DataFrame:
    """Return the film count for each category in a `films` column."""
    return (
        explode_categories(film, keep_uncategorized=keep_uncategorized)
        .groupBy("category")
        .agg(_films())
    )


def summarize_top_categories(film: DataFrame, n: int = 5) -> DataFrame:
    """Return price and length statistics for the top `n` categories by film count."""
    category_stats = (
        explode_categories(film)
        .groupBy("category")
        .agg(
            _films(),
            _average_rate(),
            avg("length").alias("average_length"),
            F.max("rental_rate").alias("max_rate"),
            F.min("rental_rate").alias("min_rate"),
        )
    )
    return top_k(category_stats, [desc("films"), "category"], n)


def summarize_length_classes(film: DataFrame) -> DataFrame:
    """Return film count, length statistics and mean price per length class. Null lengths get their own class."""
    length_class = when(col("length").isNull(), UNKNOWN_LENGTH).otherwise(
        classify_length()
    )
    return film.groupBy(length_class.alias("length_class")).agg(
        _films(),
        F.sum("length").alias("total_length"),
        avg("length").alias("average_length"),
        _average_rate(),
    )


def _films() -> Column:
    return count("*").alias("films")


def _average_rate() -> Column:
    return mean(
        F.sum(col("rental_rate").cast("decimal(8,2)")), count("rental_rate")
    ).alias("average_rate")
