"""Train and evaluate the models on the tables in a data directory.

Both models train on data before `cutoff` and are evaluated on data from `cutoff` onward. Models, results and quality
reports are written to `output_dir`, or to a new directory under the cluster's shared directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.times import timestamp_literal
from tallyhouse.learning import late_returns, recommendations
from tallyhouse.plans.scratch import new_scratch_path, pin, scratch_scope
from tallyhouse.sources.datasets import read_tables
from tallyhouse.sources.folders import build_run_path
from tallyhouse.sources.stored import store_table

DEFAULT_CUTOFF = datetime(2022, 6, 1)


def late_return_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the predicted late-return probability and the actual outcome for each rental from the cutoff onward."""
    base_dir = output_dir or new_scratch_path(spark, "late-returns")
    model_dir = build_run_path(f"{base_dir}/models")
    with scratch_scope():
        rentals = pin(
            late_returns.label_late_returns(
                *read_tables(spark, data_dir, "rental", "inventory", "film")
            )
        )
        late_returns.train(rentals, cutoff, model_dir)
        scored = late_returns.score(
            rentals.filter(col("rental_date") >= timestamp_literal(cutoff)), model_dir
        )
        scored = store_table(
            scored.drop("rental_date", "return_date"), f"{base_dir}/scores"
        )
    store_table(late_returns.evaluate_auc(scored), f"{base_dir}/quality")
    return scored.select("rental_id", "customer_id", "was_late", "late_probability")


def film_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    n: int = 10,
) -> DataFrame:
    """Return the top `n` film recommendations for each customer who rented before the cutoff."""
    renter, rental, inventory, film = read_tables(
        spark, data_dir, "renter", "rental", "inventory", "film"
    )
    base_dir = output_dir or new_scratch_path(spark, "recommendations")
    before_cutoff = col("rental_date") < timestamp_literal(cutoff)
    with scratch_scope():
        history = recommendations.history(
            renter, rental.filter(before_cutoff), inventory, film
        )
        candidates = pin(recommendations.generate_candidates(history, n))
        suggestions = store_table(
            recommendations.select_top_n(candidates, n), f"{base_dir}/suggestions"
        )
        rankings = {
            "model": suggestions,
            "baseline": recommendations.select_top_n(candidates, n, by="popularity"),
        }
        holdout_rentals = recommendations.count_film_rentals(
            rental.filter(~before_cutoff), inventory
        )
        store_table(
            recommendations.hits(rankings, holdout_rentals), f"{base_dir}/quality"
        )
    return suggestions
