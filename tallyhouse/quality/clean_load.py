"""Load the rental extracts, enforcing the schema's column rules, foreign keys and unique keys.

Invalid keys are found by aggregating key columns and joined back, so full rows are not shuffled if violations are few.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.numbers import MONEY_TYPE, sum_money
from tallyhouse.operators.columns import union_with_label
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.plans.scratch import pin, scratch_scope
from tallyhouse.plans.together import run_concurrently
from tallyhouse.quality.schema_rules import FOREIGN_KEYS, UNIQUE_KEYS, get_column_rules
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.stored import store_table

# Tables in each stage only reference tables from earlier stages.
_LOAD_STAGES = (
    ("film", "renter"),
    ("film_actor", "inventory"),
    ("rental",),
    ("payment",),
)

_LOADED = "loaded"


def load_clean(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write valid rows to `loaded/<table>` and rejected rows, with their `outcome`, to `quarantine/<table>`.

    A rerun overwrites both. Returns control totals for the written rows, per table and outcome.
    """
    loaded_tables: dict[str, DataFrame] = {}

    def load_table(table: str) -> tuple[str, DataFrame]:
        classified = classify_rows(
            table, read_table(spark, data_dir, table), loaded_tables
        )
        is_valid = col("outcome") == _LOADED
        outputs = {
            _LOADED: classified.filter(is_valid).drop("outcome"),
            "quarantine": classified.filter(~is_valid),
        }
        writes = [
            partial(store_table, df, f"{output_dir}/{subdir}/{table}")
            for subdir, df in outputs.items()
        ]
        loaded_tables[table], rejected = run_concurrently(spark, writes)
        return table, _compute_control_totals(
            rejected.unionByName(
                loaded_tables[table].withColumn("outcome", lit(_LOADED))
            )
        )

    with scratch_scope():
        reports = [
            run_concurrently(spark, [partial(load_table, table) for table in stage])
            for stage in _LOAD_STAGES
        ]
    return union_with_label(
        "table_name", [report for stage_reports in reports for report in stage_reports]
    )


def classify_rows(
    table: str, df: DataFrame, parents: dict[str, DataFrame]
) -> DataFrame:
    """Add an `outcome` column: 'rule', 'orphan', 'duplicate' or 'loaded', in that order of precedence.

    A row is an orphan if a non-null foreign key has no match in the loaded `parents`, so rejections cascade.
    """
    flagged = _mark_duplicates(df, UNIQUE_KEYS[table]) if table in UNIQUE_KEYS else df
    violations = [when(rule.broken, "rule") for rule in get_column_rules(table)]
    for key, parent in (
        (key, parent) for child, key, parent in FOREIGN_KEYS if child == table
    ):
        orphan_keys = (
            df.select(key)
            .dropna()
            .distinct()
            .join(parents[parent].select(key), key, "left_anti")
        )
        flagged = skew_aware_join(
            flagged,
            pin(orphan_keys).withColumn(f"_{key}_fault", lit("orphan")),
            key,
            "left",
            keys_like=df,
        )
        violations.append(col(f"_{key}_fault"))
    if table in UNIQUE_KEYS:
        violations.append(when(col("_duplicate"), "duplicate"))
    return flagged.select(
        *df.columns, coalesce(*violations, lit(_LOADED)).alias("outcome")
    )


def _mark_duplicates(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Set `_duplicate` on all but the lowest-id row per key. If the key includes the id, flag exact duplicates."""
    id_column = df.columns[0]
    if id_column in keys:
        row_counts = df.groupBy(df.columns).count()
        numbered = row_counts.withColumn("_number", explode(sequence(lit(1), "count")))
        return numbered.withColumn("_duplicate", col("_number") > 1)
    keyed = df.withColumn("_unique", struct(*keys))
    key_stats = keyed.groupBy("_unique").agg(
        F.min(id_column).alias("_first"), count("*").alias("_rows")
    )
    joined = skew_aware_join(
        keyed, pin(key_stats.filter(col("_rows") > 1)), "_unique", "left"
    )
    return joined.withColumn("_duplicate", col(id_column) > col("_first"))


def _compute_control_totals(classified: DataFrame) -> DataFrame:
    amount_total = sum_money("amount") if "amount" in classified.columns else lit(None)
    return classified.groupBy("outcome").agg(
        count("*").alias("row_count"),
        F.sum(col(classified.columns[0]).cast("decimal(38,0)")).alias("id_total"),
        amount_total.cast(MONEY_TYPE).alias("amount_total"),
    )
