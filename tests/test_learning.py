from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest

from tallyhouse.learning import queries, recommendations
from tallyhouse.learning.queries import DEFAULT_CUTOFF
from tallyhouse.sources.stored import read_stored_table
from tests.comparing import assert_same_rows, read_records, collect_sorted_rows
from tests.tables import write_tables


def read_film_rentals(input_dir):
    """Return (rental, film) pairs, dropping rentals with no matching film."""
    films = {film["film_id"]: film for film in read_records(input_dir, "film")}
    films_by_inventory_id = {
        item["inventory_id"]: films.get(item["film_id"])
        for item in read_records(input_dir, "inventory")
    }
    return [
        (rental, film)
        for rental in read_records(input_dir, "rental")
        if (film := films_by_inventory_id.get(rental["inventory_id"]))
    ]


def area_under_curve(scores, labels):
    late, on_time = (
        Counter(scores[key] for key in scores if labels[key] is label)
        for label in (True, False)
    )
    u_statistic = sum(
        late[a] * on_time[b] * ((a > b) + (a == b) / 2) for a in late for b in on_time
    )
    return u_statistic / (late.total() * on_time.total())


class TestLateReturns:
    def test_model_outperforms_duration_baseline_on_held_out_rentals(
        self, spark, data_dir, out
    ):
        labels, baseline_scores = {}, {}
        for rental, film in read_film_rentals(data_dir):
            rental_id = rental["rental_id"]
            rented_at = rental["rental_date"]
            returned_at = rental["return_date"]
            if rented_at >= DEFAULT_CUTOFF:
                labels[rental_id] = returned_at and returned_at - rented_at > timedelta(
                    film["rental_duration"]
                )
                baseline_scores[rental_id] = -film["rental_duration"]
        scored = queries.late_return_model(spark, data_dir, out).collect()
        assert {row.rental_id: row.was_late for row in scored} == labels

        model_auc = area_under_curve(
            {row.rental_id: row.late_probability for row in scored}, labels
        )
        baseline_auc = area_under_curve(baseline_scores, labels)
        assert model_auc > baseline_auc + 0.03
        reported_auc = dict(read_stored_table(spark, f"{out}/quality").collect())
        assert reported_auc == pytest.approx(
            {"model": model_auc, "baseline": baseline_auc}
        )

    def test_predictions_are_independent_of_post_cutoff_returns_and_row_order(
        self, spark, tiny_dir, tmp_path
    ):
        masked_rentals = [
            (
                rental | {"return_date": None}
                if rental["return_date"] and rental["return_date"] >= DEFAULT_CUTOFF
                else rental
            )
            for rental in read_records(tiny_dir, "rental")
        ]
        tables = {name: read_records(tiny_dir, name) for name in ("inventory", "film")}
        masked_dir = write_tables(tmp_path, rental=masked_rentals[::-1], **tables)
        original_df, masked_df = (
            queries.late_return_model(spark, input_dir).drop("was_late")
            for input_dir in (tiny_dir, masked_dir)
        )
        assert collect_sorted_rows(original_df) == collect_sorted_rows(masked_df)

    def test_probability_defaults_to_half_without_training_data(self, spark, tmp_path):
        input_dir = write_tables(
            tmp_path,
            film=[{"film_id": 1, "rental_duration": 0}],
            inventory=[{"inventory_id": 1, "film_id": 1}],
            rental=[{"rental_id": 1, "rental_date": DEFAULT_CUTOFF}],
        )
        assert collect_sorted_rows(queries.late_return_model(spark, input_dir)) == [
            (1, 1, None, 0.5)
        ]


class TestRecommendations:
    @staticmethod
    def brute_force(input_dir, n):
        """Score every film for every customer. Return the model's and baseline's top n, and the held-out rentals."""
        customers = {
            renter["customer_id"] for renter in read_records(input_dir, "renter")
        }
        history = defaultdict(list)
        film_categories = {}
        held_out = set()
        for rental, film in read_film_rentals(input_dir):
            if rental["rental_date"] >= DEFAULT_CUTOFF:
                held_out.add((rental["customer_id"], film["film_id"]))
            elif rental["customer_id"] in customers:
                history[rental["customer_id"]].append(film["film_id"])
                film_categories[film["film_id"]] = {None, *(film["categories"] or [])}
        popularity = Counter(film for films in history.values() for film in films)
        global_counts = Counter(
            category
            for film in popularity.elements()
            for category in film_categories[film]
        )
        total = popularity.total()

        model_recs = []
        baseline_recs = []
        prior = recommendations.PRIOR_RENTALS
        for customer, films in history.items():
            category_counts = Counter(
                category for film in films for category in film_categories[film]
            )
            lift = {
                category: (
                    category_counts[category] / (global_counts[category] / total)
                    + prior
                )
                / (len(films) + prior)
                for category in global_counts
            }
            unseen = sorted(set(popularity) - set(films))
            scores = {
                film: popularity[film]
                / total
                * max(map(lift.get, film_categories[film]))
                for film in unseen
            }
            top_films = sorted(unseen, key=scores.get, reverse=True)[:n]
            model_recs += [
                (customer, position, film, scores[film])
                for position, film in enumerate(top_films, start=1)
            ]
            baseline_recs += [
                (customer, film)
                for film in sorted(unseen, key=popularity.get, reverse=True)[:n]
            ]
        return model_recs, baseline_recs, held_out

    def test_matches_brute_force_and_outperforms_popularity_baseline(
        self, spark, data_dir, out
    ):
        model_recs, baseline_recs, held_out = self.brute_force(data_dir, 10)
        assert_same_rows(
            collect_sorted_rows(queries.film_recommendations(spark, data_dir, out)),
            model_recs,
        )

        hits = {
            "model": len({(row[0], row[2]) for row in model_recs} & held_out),
            "baseline": len(set(baseline_recs) & held_out),
        }
        assert hits["model"] > 1.2 * hits["baseline"]
        assert (
            dict(
                read_stored_table(spark, f"{out}/quality")
                .select("ranking", "hits")
                .collect()
            )
            == hits
        )

    def test_matches_brute_force_with_few_candidates_and_small_block_size(
        self, spark, as_if_large, awkward_dir
    ):
        with patch.object(recommendations, "_BLOCK", 2):
            actual = collect_sorted_rows(
                queries.film_recommendations(spark, awkward_dir)
            )
        assert actual
        assert_same_rows(actual, self.brute_force(awkward_dir, 10)[0])
