"""The staff directory and salary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, concat, count, desc_nulls_first, lit

from tallyhouse.functions.numbers import rounded_mean, sum_money
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.ranking import add_summary_positions
from tallyhouse.plans.catalog import register_temp_view


def build_staff_directory(
    staff: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return staff with a matching city, adding the country and a one-line `label` (null if any part is null).

    The inputs are `staff` (id, name, city_id), `cities` (city_id, city, country_id) and `countries` (country_id,
    country).
    """
    joined = skew_aware_join(
        skew_aware_join(staff, cities, "city_id"), countries, "country_id", "left"
    )
    label = concat("name", lit(", "), "city", lit(", "), "country")
    return joined.select("id", "name", "city", "country", label.alias("label"))


def register_directory_view(
    staff: DataFrame, cities: DataFrame, countries: DataFrame
) -> DataFrame:
    """Register the result of `build_staff_directory` as the `staff_list` temp view and return it."""
    return register_temp_view(
        "staff_list", build_staff_directory(staff, cities, countries)
    )


def summarize_department_salaries(employees: DataFrame) -> DataFrame:
    """Compute head count and `salary` statistics per `department`, to the cent. Rank by highest mean, nulls first."""
    departments = employees.groupBy("department").agg(
        count("*").alias("employee_count"),
        rounded_mean(sum_money("salary"), count("salary"), 2)
        .cast("decimal(10,2)")
        .alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    return add_summary_positions(
        departments, [desc_nulls_first("avg_salary"), asc_nulls_last("department")]
    )
