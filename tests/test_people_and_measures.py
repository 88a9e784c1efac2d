"""All personal data in these tests is synthetic."""

import csv
import math
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest

from tallyhouse.measures import queries as measures
from tallyhouse.measures.calculations import make_pandas_calculation
from tallyhouse.people import ages, exchange, staff
from tallyhouse.retail import queries as retail
from tallyhouse.retail import sales
from tallyhouse.retail.warehouse import read_retail
from tallyhouse.sources.literals import from_rows
from tests.comparing import (
    assert_same_rows,
    sort_rows,
    read_records,
    collect_sorted_rows,
)

PEOPLE = [
    (1, " Ana ", 24, "Norte"),
    (2, 'Bo "B"', 25, "Norte"),
    (3, "Cy\r\nDee", 35, "Norte"),
    (4, "Éa", 34, ""),
]


@pytest.fixture
def people(spark):
    return from_rows(spark, PEOPLE, exchange.PERSON_SCHEMA)


def test_age_band_boundaries(people):
    expected = [
        ("Norte", "Joven", 1),
        ("Norte", "Adulto", 1),
        ("Norte", "Senior", 1),
        ("", "Adulto", 1),
    ]
    assert collect_sorted_rows(ages.age_bands(people)) == sort_rows(expected)


def test_age_statistics_for_multiple_rows_single_row_and_empty_input(people):
    assert_same_rows(
        collect_sorted_rows(ages.age_statistics(people)),
        [
            ("city", "Norte", 3, 28.0, 24, 35, math.sqrt(37)),
            ("city", "", 1, 34.0, 34, 34, None),
            ("all", None, 4, 29.5, 24, 35, math.sqrt(101 / 3)),
        ],
    )
    assert collect_sorted_rows(ages.age_statistics(people.limit(0))) == [
        ("all", None, 0, None, None, None, None)
    ]


def test_people_view_query_matches_age_report(spark, people):
    report = (
        ages.age_statistics(ages.register_people_view(people))
        .where("scope = 'city'")
        .select("city", "mean_age")
    )
    assert collect_sorted_rows(
        spark.sql("SELECT city, avg(age) FROM people GROUP BY city")
    ) == collect_sorted_rows(report)


def test_older_than_filter_ranks_by_age_descending(people):
    ranked = ages.filter_older_than_by_scope(people, 25, "Norte").select(
        "scope", "position", "id"
    )
    assert collect_sorted_rows(ranked) == [("all", 1, 3), ("all", 2, 4), ("city", 1, 3)]


@pytest.mark.parametrize(
    "csv_schema", [None, exchange.PERSON_SCHEMA], ids=["inferred", "declared"]
)
def test_people_round_trip_through_csv_and_json(spark, people, out, csv_schema):
    exchange.export_people(people, f"{out}/csv", f"{out}/json")
    imported = exchange.import_people(
        spark, f"{out}/csv", f"{out}/json", csv_schema, line_end="\n"
    )
    assert collect_sorted_rows(imported) == sort_rows(
        (file_format, *person) for file_format in ("csv", "json") for person in PEOPLE
    )


def test_department_average_salaries_sort_nulls_first_and_round_to_cents(spark):
    rows = [
        ("a", Decimal("1.00")),
        ("a", Decimal("1.01")),
        (None, Decimal("1.01")),
        ("b", None),
    ]
    departments = staff.summarize_department_salaries(
        from_rows(spark, rows, "department string, salary decimal(10,2)")
    )
    assert collect_sorted_rows(
        departments.select("position", "department", "avg_salary")
    ) == [
        (1, "b", None),
        (2, "a", Decimal("1.01")),
        (3, None, Decimal("1.01")),
    ]


def test_staff_directory_excludes_rows_with_unmatched_city(spark):
    staff.register_directory_view(
        from_rows(
            spark,
            [(1, "Ana", 1), (2, None, 1), (3, "Bo", 2)],
            "id int, name string, city_id int",
        ),
        from_rows(spark, [(1, "Norte", 1)], "city_id int, city string, country_id int"),
        from_rows(spark, [(1, "Nowhere")], "country_id int, country string"),
    )
    assert collect_sorted_rows(spark.sql("SELECT id, label FROM staff_list")) == [
        (1, "Ana, Norte, Nowhere"),
        (2, None),
    ]


def test_city_mean_age_is_weighted_by_sales(spark, awkward_dir):
    clients = from_rows(
        spark,
        [(1, "Norte", 20), (2, "Norte", 70)],
        "client_id bigint, city string, age int",
    )
    profile = sales.aggregate_by_city(
        *read_retail(spark, awkward_dir, "lines", "products", "orders"), clients
    )
    assert collect_sorted_rows(profile) == [("Norte", 40.0, 2, 12.0, 4.0)]


def test_export_overwrites_previous_output(spark, tiny_dir, awkward_dir, out):
    for input_dir in (tiny_dir, awkward_dir):
        retail.retail_top_clients_export(spark, input_dir, out)
    [csv_path] = Path(out, "top_clients").glob("*.csv")
    assert list(csv.reader(csv_path.read_text(encoding="utf-8").splitlines())) == [
        ["client", "city", "spend", "purchases"],
        ["Same", "Dordra", "12.0", "5"],
        ["", "", "4.0", "2"],
    ]


def test_measure_powers_accepts_custom_spark_and_pandas_calculations(
    spark, awkward_dir
):
    def negate(values: pd.Series) -> pd.Series:
        return -values

    actual = measures.measure_powers(
        spark,
        awkward_dir,
        {"half": lambda x: x / 2, "negated": make_pandas_calculation(negate)},
    )
    assert collect_sorted_rows(actual.where("event_id = 2")) == [(2, 5.0, 2.5, -5.0)]


def test_partition_sizes_sum_to_table_row_count(spark, tiny_dir):
    sizes = dict(measures.rental_partition_sizes(spark, tiny_dir).collect())
    assert sorted(sizes) == [0, 1, 2, 3] and sum(sizes.values()) == len(
        read_records(tiny_dir, "rental")
    )


def test_seed_tables_match_source_row_count_and_expected_distribution(spark, data_dir):
    source_count = len(read_records(data_dir, "source_orders"))
    ranges = {
        "measures": (0, 99),
        "orders": (0, 1_000),
        "employees": (40_000, 90_000),
        "sales": (1, 5),
    }
    for stats in measures.generate_seed_tables(spark, data_dir).collect():
        low, high = ranges.pop(stats.table_name)
        assert stats.row_count == stats.distinct_ids == source_count
        assert low <= stats.min_value < stats.max_value <= high
        assert stats.mean_value == pytest.approx(
            (low + high) / 2, abs=2 * (high - low) / math.sqrt(source_count)
        )
    assert not ranges


def test_import_preserves_numeric_names_and_cities_as_strings(spark, out):
    people = [(1, "1.50", 30, "007"), (2, "2e3", 40, "010")]
    exchange.export_people(
        from_rows(spark, people, exchange.PERSON_SCHEMA), f"{out}/csv", f"{out}/json"
    )
    imported = exchange.import_people(spark, f"{out}/csv", f"{out}/json")
    assert collect_sorted_rows(imported.drop("file_format")) == sort_rows(people * 2)
