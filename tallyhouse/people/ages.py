"""Age reports on a people table (`id`, `name`, `age`, `city`). Cities with the same name are grouped together."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, stddev_samp

from tallyhouse.functions.bands import bucketize
from tallyhouse.operators.columns import union_with_label
from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.plans.catalog import register_temp_view

# Age bands as (exclusive upper bound, label), followed by the label for all higher ages.
AGE_BANDS = ((25, "Joven"), (35, "Adulto"))
OLDEST_BAND = "Senior"


def register_people_view(people: DataFrame) -> DataFrame:
    """Register and return the `people` temp view."""
    return register_temp_view("people", people)


def age_statistics(people: DataFrame) -> DataFrame:
    """Compute head count and age mean, min, max and sample stddev per city (`scope` 'city') and overall ('all')."""
    aggregates = [
        count("*").alias("people"),
        avg("age").alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        stddev_samp("age").alias("stddev_age"),
    ]
    return union_with_label(
        "scope",
        {
            "city": people.groupBy("city").agg(*aggregates),
            "all": people.agg(*aggregates),
        },
    )


def age_bands(people: DataFrame) -> DataFrame:
    """Count people per city and age band."""
    age_band = bucketize(col("age"), AGE_BANDS, OLDEST_BAND)
    return people.groupBy("city", age_band.alias("band")).agg(
        count("*").alias("people")
    )


def filter_older_than(
    people: DataFrame, age: int, city: str | None = None
) -> DataFrame:
    """Return people older than `age`, optionally filtered by `city`, numbered from oldest to youngest."""
    filtered = people if city is None else people.filter(col("city") == city)
    return add_row_numbers(filtered.filter(col("age") > age), [desc("age"), "id"])


def filter_older_than_by_scope(people: DataFrame, age: int, city: str) -> DataFrame:
    """Union the `filter_older_than` results for all cities (`scope` 'all') and the given city (`scope` 'city')."""
    return union_with_label(
        "scope",
        {
            "all": filter_older_than(people, age),
            "city": filter_older_than(people, age, city),
        },
    )
