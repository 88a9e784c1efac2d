import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.stemming import with_stems
from tallyhouse.functions.times import utc_now
from tallyhouse.quality.queries import rental_clean_load
from tallyhouse.rental import actors, duckdb_sql, queries, scheduled
from tallyhouse.rental.search import ENGLISH_STOP_WORDS
from tallyhouse.rental.sql_api import VIEWS, register_rental_sql
from tallyhouse.rental.summaries import MonthlyPayments
from tallyhouse.sources.datasets import read_table, read_tables
from tallyhouse.sources.literals import from_rows
from tallyhouse.sources.stored import read_stored_table
from tests.comparing import (
    assert_matches_sql,
    sort_rows,
    get_physical_plan,
    read_records,
    collect_sorted_rows,
)
from tests.tables import (
    make_records,
    make_failing_dataframe,
    make_dataframe,
    settings,
    write_tables,
)

AUGUST_START = datetime(2022, 8, 1)


class TestSql:
    @pytest.fixture(scope="class", autouse=True)
    @classmethod
    def published(cls, spark, awkward_dir):
        register_rental_sql(spark, awkward_dir)

    def test_every_view_can_be_queried(self, spark):
        assert all(spark.sql(f"SELECT * FROM {name}").collect() for name in VIEWS)

    def test_per_row_scalar_functions_match_reports(self, spark, awkward_dir):
        tiers_sql = """
            SELECT customer_id, first_name, last_name, customer_total_spent(customer_id) AS total_spent,
                   customer_rental_count(customer_id) AS total_rentals, customer_tier(customer_id) AS tier
            FROM renter"""
        assert_matches_sql(spark.sql(tiers_sql), awkward_dir, duckdb_sql.CUSTOMER_TIERS)

        status_sql = """
            SELECT inventory_id, film_id, store_id, inventory_in_stock(inventory_id) AS in_stock,
                   inventory_holder(inventory_id) AS held_by
            FROM inventory"""
        assert_matches_sql(
            spark.sql(status_sql), awkward_dir, duckdb_sql.INVENTORY_STATUS
        )

        balance_sql = "SELECT customer_id, customer_balance(customer_id, TIMESTAMP_NTZ '2022-06-01') AS balance FROM renter"
        expected_sql = (
            f"SELECT customer_id, balance FROM ({duckdb_sql.CUSTOMER_BALANCE})"
        )
        assert_matches_sql(spark.sql(balance_sql), awkward_dir, expected_sql)

    def test_scalar_functions_handle_unknown_id(self, spark):
        query = "SELECT customer_total_spent(0), customer_rental_count(0), customer_tier(0), inventory_in_stock(0)"
        assert collect_sorted_rows(spark.sql(query)) == [(None, 0, "Bronze", True)]

    def test_table_functions(self, spark, awkward_dir):
        assert collect_sorted_rows(spark.sql("SELECT * FROM film_in_stock(1, 1)")) == [
            (-3,),
            (1,),
            (10_000_000,),
        ]
        assert collect_sorted_rows(
            spark.sql("SELECT * FROM film_not_in_stock(1, 1)")
        ) == [(2,)]
        assert (
            collect_sorted_rows(spark.sql("SELECT * FROM films_by_category('No such')"))
            == []
        )
        assert_matches_sql(
            spark.sql("SELECT * FROM top_customers(6)"),
            awkward_dir,
            duckdb_sql.TOP_CUSTOMERS,
        )
        expected_sql = f"""
            SELECT * EXCLUDE (customer_id, position)
            FROM ({duckdb_sql.CUSTOMER_RENTAL_HISTORY}) WHERE customer_id = 3"""
        assert_matches_sql(
            spark.sql("SELECT * FROM customer_rental_history(3)"),
            awkward_dir,
            expected_sql,
        )

    def test_rewards_function_matches_report_and_validates_thresholds(
        self, spark, awkward_dir
    ):
        query_template = "SELECT * FROM rewards_report({}, 20, DATE '2022-07-15')"
        assert_matches_sql(
            spark.sql(query_template.format(7)), awkward_dir, duckdb_sql.REWARDS_REPORT
        )
        with pytest.raises(Exception, match="above zero"):
            spark.sql(query_template.format(0)).collect()


def test_late_fee_applies_after_one_full_day(spark, awkward_dir):
    fees = dict(
        queries.customer_balance(spark, awkward_dir)
        .select("customer_id", "late_fees")
        .collect()
    )
    assert (fees[1], fees[2], fees[3], fees[7]) == (0, 1, 27, 1)


@pytest.mark.parametrize(("purchases", "amount"), [(0, 20), (7, 0), (-1, 20)])
def test_reward_thresholds_must_be_positive(spark, tiny_dir, purchases, amount):
    with pytest.raises(ValueError, match="above zero"):
        queries.rewards_report(spark, tiny_dir, purchases, Decimal(amount))


def test_both_reward_thresholds_must_be_exceeded(spark, awkward_dir):
    def count_eligible(purchases, amount):
        return queries.rewards_report(
            spark, awkward_dir, purchases, Decimal(amount), date(2022, 7, 31)
        ).count()

    assert (
        count_eligible(30, "118.99"),
        count_eligible(31, "118.99"),
        count_eligible(30, "119"),
    ) == (1, 0, 0)


def test_spend_quantiles_are_within_one_percentage_point(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        spend_by_customer = Counter()
        totals_by_store = defaultdict(list)
        for payment in read_records(input_dir, "payment"):
            spend_by_customer[payment["customer_id"]] += payment["amount"]
        for renter in read_records(input_dir, "renter"):
            totals_by_store[renter["store_id"]].append(
                spend_by_customer[renter["customer_id"]]
            )

        quantiles = queries.approx_spend_quantiles(spark, input_dir).collect()
        assert len(quantiles) == 5 * len(totals_by_store)
        for store_id, percentile, customer_count, spend in quantiles:
            totals = totals_by_store[store_id]
            assert customer_count == len(totals) and spend in totals
            assert (
                100 * sum(total < spend for total in totals)
                <= (percentile + 1) * customer_count
            )
            assert (
                100 * sum(total <= spend for total in totals)
                >= (percentile - 1) * customer_count
            )


def test_report_run_replaces_previous_output(spark, tiny_dir, awkward_dir, out):
    queries.rental_report_run(spark, tiny_dir, out)
    assert_matches_sql(
        queries.rental_report_run(spark, awkward_dir, out),
        awkward_dir,
        duckdb_sql.RENTAL_REPORT_RUN,
    )
    reports = {"films", "customers", "categories", "ratings"}
    assert {path.name for path in Path(out).iterdir()} == {*reports, "_replaced"}
    assert {path.name for path in Path(out).glob("_replaced/*/*")} == reports


def test_duplicate_roles_are_reported(spark, awkward_dir, out, caplog):
    queries.busiest_actors(spark, awkward_dir, out)
    assert collect_sorted_rows(read_stored_table(spark, f"{out}/repeated_roles")) == [
        (1, 1, 2)
    ]
    assert "listed more than once" in caplog.text


class TestFilmographies:
    # All names and titles in these tests are synthetic.
    FILM = "film_id bigint, title string, categories array<string>"
    FILM_ACTOR = "actor_id bigint, first_name string, last_name string, film_id bigint"

    @staticmethod
    def of_numbered_films(spark, actor_id):
        """Build filmographies for 100,000 films, each with two categories and one actor given by `actor_id`."""
        film_ids = spark.range(0, 100_000, 1, 4).toDF("film_id")
        film = film_ids.withColumns(
            {"title": col("film_id").cast("string"), "categories": lit(["B", "A"])}
        )
        film_actor = film_ids.withColumns(
            {
                "actor_id": actor_id,
                "first_name": lit("Ann"),
                "last_name": lit("Example"),
            }
        )
        return actors.filmographies(film, film_actor)

    def test_titles_are_shuffled_once_between_join_and_explode(
        self, spark, as_if_large
    ):
        plan = get_physical_plan(self.of_numbered_films(spark, col("film_id") % 1000))
        assert re.findall("Generate|Exchange|Union", plan.partition("Join")[0]) == [
            "Generate",
            "Exchange",
        ]
        assert "Broadcast" not in plan

    @pytest.mark.parametrize("star", [-1, None])
    def test_hot_actor_key_is_partitioned_by_category_without_losing_films(
        self, spark, as_if_large, star
    ):
        film_id = col("film_id")
        actual = self.of_numbered_films(
            spark, when(film_id % 5 == 0, star).otherwise(film_id % 1000)
        )
        assert "REPARTITION_BY_COL" in get_physical_plan(actual)
        assert re.search(
            "Exchange hashpartitioning.*category", get_physical_plan(actual)
        )

        titles_by_actor = defaultdict(list)
        for n in range(100_000):
            titles_by_actor[n % 1000 if n % 5 else star].append(str(n))
        joined_titles = {
            actor: ", ".join(sorted(titles))
            for actor, titles in titles_by_actor.items()
        }
        assert collect_sorted_rows(actual) == sort_rows(
            (n, "Ann", "Example", f"A: {text}, B: {text}")
            for n, text in joined_titles.items()
        )

    @pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
    def test_null_duplicate_and_empty_values(self, spark, tmp_path, broadcast_limit):
        films = [
            (1, "Twin", ["Noir", None, "Noir", "Noir Plus"]),
            (2, "Twin", ["Noir"]),
            (3, "Twice", ["Noir"]),
            (3, "Twice", ["Noir"]),
            (3, "Recut", ["Epic"]),
            (4, None, ["Epic"]),
            (5, "", [""]),
            (6, "Unsorted", []),
            (7, "Unsorted", None),
            (None, "Unnumbered", ["Noir"]),
        ]
        cases_by_actor = {
            (1, "Ann", "Example"): ([1, 1, 2, 4], "Noir Plus: Twin, Noir: Twin, Twin"),
            (1, "Ann", "Renamed"): ([2], "Noir: Twin"),
            (2, None, None): ([3, 3], "Epic: Recut, Noir: Twice, Twice"),
            (None, "", ""): ([5, None], ": "),
            (3, "No", "Groups"): ([4, 6, 7, 99], None),
            (4, "No", "Films"): ([None, None], None),
        }
        roles = [
            (*actor, film_id)
            for actor, (film_ids, _) in cases_by_actor.items()
            for film_id in film_ids
        ]
        spark.createDataFrame(films, self.FILM).write.parquet(
            f"{tmp_path}/film.parquet"
        )
        spark.createDataFrame(roles, self.FILM_ACTOR).write.parquet(
            f"{tmp_path}/film_actor.parquet"
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            actual = collect_sorted_rows(queries.actor_info(spark, str(tmp_path)))
        assert actual == sort_rows(
            (*actor, text) for actor, (_, text) in cases_by_actor.items()
        )

    @pytest.mark.parametrize(
        ("roles", "expected"), [([], []), ([(1, 1)], [(1, "Ann", "Example", None)])]
    )
    def test_empty_tables(self, spark, tmp_path, as_if_large, roles, expected):
        input_dir = write_tables(
            tmp_path, film=[], film_actor=make_records("actor_id film_id", *roles)
        )
        assert collect_sorted_rows(queries.actor_info(spark, input_dir)) == expected


class TestSearch:
    @pytest.fixture
    def films(self, spark, tmp_path):
        rows = [
            (1, "Battling Dinosaurs", "A dinosaur who must battle 2x cats"),
            (2, "The Battle", None),
            (3, "Into It", ""),
            (4, "Long", "word " * 20_000 + "dinosaurs battled"),
        ]
        return write_tables(
            tmp_path,
            film=make_records("film_id title description", *rows),
            film_english=[],
            film_searches=[],
        )

    def test_index_stems_words_and_does_not_truncate_long_text(self, spark, films):
        vectors = collect_sorted_rows(queries.film_search_lexemes(spark, films))
        assert vectors[0] == (
            1,
            5,
            "'2x':8 'battl':1,7 'cat':9 'dinosaur':2,4 'must':6",
        )
        assert vectors[1:3] == [(2, 1, "'battl':2"), (3, 0, "")]
        assert vectors[3][2].startswith(
            "'battl':20003 'dinosaur':20002 'long':1 'word':2,3,4,"
        )

    def test_search_requires_all_stemmed_terms(self, spark, films, out):
        assert queries.search_films(spark, films, out).count() == 0
        matches = queries.find_films(spark, out, "the battles of DINOSAURS").collect()
        assert [(row.film_id, row.hits) for row in matches] == [(1, 4), (4, 2)]
        assert queries.find_films(spark, out, "into it").count() == 0

    def test_search_log_results_match_brute_force_search(self, spark, tiny_dir):
        def tokenize(text):
            return [
                word
                for word in re.findall(r"[^\W_]+", text.lower())
                if word not in ENGLISH_STOP_WORDS
            ]

        translations = {
            row["film_id"]: row for row in read_records(tiny_dir, "film_english")
        }
        films_by_id = {
            row["film_id"]: translations.get(row["film_id"], row)
            for row in read_records(tiny_dir, "film")
        }
        film_tokens = {
            film_id: tokenize(f"{row['title']} {row['description'] or ''}")
            for film_id, row in films_by_id.items()
        }
        phrase_tokens = {
            row["phrase"]: tokenize(row["phrase"] or "")
            for row in read_records(tiny_dir, "film_searches")
        }
        vocabulary = from_rows(
            spark,
            zip(set().union(*film_tokens.values(), *phrase_tokens.values())),
            "word string",
        )
        stems = dict(
            with_stems(vocabulary, "word")
            .filter("word NOT RLIKE '[0-9]'")
            .select("word", "stem")
            .collect()
        )

        term_frequencies = {
            film_id: Counter(stems.get(word, word) for word in words)
            for film_id, words in film_tokens.items()
        }
        expected = []
        for phrase, words in phrase_tokens.items():
            for film_id, counts in term_frequencies.items():
                if (
                    hits := [
                        counts[stem]
                        for stem in {stems.get(word, word) for word in words}
                    ]
                ) and all(hits):
                    expected.append(
                        (phrase, film_id, films_by_id[film_id]["title"], sum(hits))
                    )
        assert expected and collect_sorted_rows(
            queries.search_films(spark, tiny_dir)
        ) == sort_rows(expected)


class TestStoredTables:
    def test_late_arriving_payments_modify_only_their_month_partition(
        self, spark, awkward_dir, out
    ):
        payments = MonthlyPayments(spark, out)
        for _ in range(2):
            payments.add(read_table(spark, awkward_dir, "payment"))
        original_mtimes = {
            path: path.stat().st_mtime_ns for path in Path(out).rglob("*.parquet")
        }
        payments.add(
            make_dataframe(
                spark, "payment", [{"payment_id": 99, "payment_date": "2021-12-01"}]
            )
        )

        [new_file] = set(Path(out).rglob("*.parquet")) - set(original_mtimes)
        assert "month=2021-12" in new_file.parts and all(
            path.stat().st_mtime_ns == mtime for path, mtime in original_mtimes.items()
        )
        december = payments.read("2021-12")
        assert december.count() == 2 and all(
            "month=2021-12" in name for name in december.inputFiles()
        )

    def test_rerun_adds_late_arriving_payments_exactly_once(self, spark, tmp_path, out):
        march, april = make_records(
            "payment_id payment_date",
            (1, "2022-03-31 23:59:59.999999"),
            (2, "2022-04-02"),
        )
        queries.payments_by_month(
            spark, write_tables(tmp_path, payment=[march, april]), out
        )
        march_files = set(Path(out).glob("payment/month=2022-03/**/*"))

        late_payments = make_records(
            "payment_id payment_date", (2, "2022-04-01"), (3, "2022-05-01")
        )
        for _ in range(2):
            summary = queries.payments_by_month(
                spark,
                write_tables(tmp_path, payment=[march, april, *late_payments]),
                out,
            )
        assert collect_sorted_rows(summary.select("month", "payments")) == [
            ("2022-03", 1),
            ("2022-04", 2),
            ("2022-05", 1),
        ]
        assert set(Path(out).glob("payment/month=2022-03/**/*")) == march_files

    def test_scheduled_job_runs_once_with_current_timestamp(self, spark, tiny_dir):
        start_time = utc_now()
        [entry] = queries.log_table_counts(spark, tiny_dir).collect()
        assert start_time <= entry.log_timestamp <= utc_now()

    def test_materialized_views_are_stale_until_refreshed_together(
        self, spark, awkward_dir, tmp_path, out
    ):
        static_tables = {
            name: read_records(awkward_dir, name)
            for name in ("rental", "inventory", "film")
        }
        april, may = make_records(
            "payment_id payment_date", (1, "2022-04-01"), (2, "2022-05-01")
        )
        input_dir = write_tables(tmp_path, payment=[april], **static_tables)
        queries.monthly_revenue_view(spark, input_dir, out)
        queries.film_revenue_view(spark, input_dir, out)

        write_tables(tmp_path, payment=[april, may])
        assert collect_sorted_rows(
            queries.monthly_revenue_view(spark, input_dir, out)
        ) == [(2022, 4, 1)]
        assert collect_sorted_rows(
            queries.refresh_summaries(spark, input_dir, out).dropna(
                subset="fresh_revenue"
            )
        ) == [
            ("film_revenue", "Twin", 1, 2),
            ("monthly_revenue", "2022-04", 1, 1),
            ("monthly_revenue", "2022-05", None, 1),
        ]

    def test_count_log_write_failure_warns_without_raising(
        self, spark, tiny_dir, tmp_path, caplog
    ):
        (tmp_path / "count_log").write_text("a file where the table's folder should be")
        scheduled.log_table_counts(
            *read_tables(spark, tiny_dir, "renter", "rental", "payment"),
            str(tmp_path),
            AUGUST_START,
        )
        assert "were not logged" in caplog.text

    def test_failed_rebuild_preserves_existing_metrics(self, spark, tiny_dir, out):
        renter, rental, payment = read_tables(
            spark, tiny_dir, "renter", "rental", "payment"
        )
        table = scheduled.rebuild_customer_metrics(
            renter, rental, payment, out, AUGUST_START
        )
        with pytest.raises(Exception, match="broken input"):
            scheduled.rebuild_customer_metrics(
                make_failing_dataframe(renter),
                rental,
                payment,
                out,
                datetime(2022, 9, 1),
            )
        assert [row.calculated_at for row in table.read().collect()] == [
            AUGUST_START
        ] * renter.count()

    def test_suggestions_exceeding_max_length_are_quarantined(
        self, spark, awkward_dir, out
    ):
        queries.film_suggestions_append(spark, awkward_dir, out, AUGUST_START)
        assert collect_sorted_rows(
            read_stored_table(spark, f"{out}/rejected_suggestions")
        ) == [(6, "x" * 256, AUGUST_START)]
