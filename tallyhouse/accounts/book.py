"""Storage for the customer table and its audit trail."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tallyhouse.accounts.statements import resolve_statements
from tallyhouse.functions.rows import row_to_json
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.changes import DELETED, to_base_images
from tallyhouse.operators.columns import update_where
from tallyhouse.operators.joins import unseen
from tallyhouse.operators.keys import get_latest_per_key
from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.plans.scratch import pin, scratch_scope
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.schemas import CUSTOMER_SCHEMA
from tallyhouse.sources.versioned import VersionedTable

DEFAULT_USER = "batch"

AUDIT_SCHEMA = (
    "audit_id bigint, change_id bigint, customer_id bigint, operation_type string, changed_at timestamp_ntz, "
    "changed_by string, old_data string, new_data string"
)
SKIPPED_SCHEMA = "change_id bigint, customer_id bigint, op string, changed_at timestamp_ntz, skip_reason string"


class CustomerStore:
    """Manages the `customers`, `audit` and `skipped` tables under one directory.

    Each table tracks its last processed change as a high-water mark, and `customers` is committed last. A failed run
    can therefore be retried, even with additional changes, without logging a change twice or losing one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.customers = KeyedTable(spark, f"{folder}/customers", CUSTOMER_SCHEMA)
        self.audit = VersionedTable(spark, f"{folder}/audit", AUDIT_SCHEMA)
        self.skipped = VersionedTable(spark, f"{folder}/skipped", SKIPPED_SCHEMA)

    def initialize(self, customers: DataFrame) -> None:
        """Create the customer table from the matching columns of `customers` if it does not exist yet."""
        if not self.customers.stored.exists():
            self.customers.replace(customers)

    def apply(self, statements: DataFrame) -> None:
        """Apply new statements in `change_id` order, recording each in `audit` or, with a reason, in `skipped`."""
        first_id, last_id = statements.agg(
            F.min("change_id"), F.max("change_id")
        ).first()
        if first_id is None:
            return
        state = self.customers.stored.state()
        if state.has_reached(first_id):
            self._set_aside_late(statements.filter(col("change_id") <= state.progress))
        if state.has_reached(last_id):
            return

        with scratch_scope():
            pending = _filter_unprocessed_changes(self.customers.stored, statements)
            outcomes = pin(
                resolve_statements(self.customers.read_keys(pending), pending)
            )
            applied = outcomes.filter(col("skip_reason").isNull())
            skipped = _filter_unprocessed_changes(
                self.skipped, outcomes.filter(col("skip_reason").isNotNull())
            )
            log_writers = [
                lambda: self._log(
                    _filter_unprocessed_changes(self.audit, applied), last_id
                ),
                lambda: self.skipped.append(skipped, progress=last_id),
            ]
            self.customers.merge(
                self._final_images(applied), progress=last_id, after=log_writers
            )

    def update_where(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        at: datetime,
        user: str,
    ) -> DataFrame:
        """Update, timestamp and audit the matching customers, and return the new table with an `updated` flag."""
        before = self.customers.read()
        row_struct = struct(*before.columns)
        flagged = before.withColumns(
            {"updated": condition.eqNullSafe(True), "old_row": row_struct}
        )
        after = update_where(
            flagged,
            col("updated"),
            {**assignments, "last_update": timestamp_literal(at)},
        )
        changes = after.filter("updated").withColumns(
            {
                "change_id": lit(None).cast("bigint"),
                "op": lit("UPDATE"),
                "changed_at": timestamp_literal(at),
                "changed_by": lit(user),
                "new_row": row_struct,
            }
        )
        already_logged = self.audit.read().filter(
            col("changed_at") == timestamp_literal(at)
        )
        entries = _build_audit_entries(changes).join(
            already_logged, ["old_data", "new_data"], "left_anti"
        )
        self.audit.append_numbered(entries, "audit_id", ["customer_id"])
        return self.customers.replace_flagged(after, "updated")

    def _log(self, applied: DataFrame, progress: int) -> None:
        """Append audit entries, sorting only change ids to number them. Row images are serialized once, on write."""
        audit_ids = add_row_numbers(
            applied.select("change_id"),
            ["change_id"],
            "audit_id",
            self.audit.state().rows + 1,
        )
        self.audit.append(
            _build_audit_entries(applied.join(audit_ids, "change_id"), "audit_id"),
            progress=progress,
        )

    def _set_aside_late(self, statements: DataFrame) -> None:
        """Record late-arriving statements as skipped, since they cannot be applied in order. Duplicates are ignored."""
        processed_ids = (
            self.audit.read()
            .select("change_id")
            .union(self.skipped.read().select("change_id"))
        )
        late_statements = unseen(statements.distinct(), processed_ids, ["change_id"])
        self.skipped.append(
            late_statements.withColumn("skip_reason", lit("arrived_late"))
        )

    def _final_images(self, applied: DataFrame) -> DataFrame:
        latest = get_latest_per_key(
            applied.select("customer_id", "change_id", "new_row"),
            ["customer_id"],
            ["change_id"],
        )
        value_cols = [
            col("new_row")[name].alias(name)
            for name in self.customers.columns
            if name != "customer_id"
        ]
        return to_base_images(
            latest.select("customer_id", "new_row", *value_cols)
        ).withColumn(DELETED, col("new_row").isNull())


def _filter_unprocessed_changes(table: VersionedTable, changes: DataFrame) -> DataFrame:
    high_water_mark = table.state().progress
    return (
        changes
        if high_water_mark is None
        else changes.filter(col("change_id") > high_water_mark)
    )


def _build_audit_entries(applied: DataFrame, *extra_cols: str) -> DataFrame:
    return applied.select(
        *extra_cols,
        "change_id",
        "customer_id",
        col("op").alias("operation_type"),
        "changed_at",
        coalesce("changed_by", lit(DEFAULT_USER)).alias("changed_by"),
        row_to_json(col("old_row")).alias("old_data"),
        row_to_json(col("new_row")).alias("new_data"),
    )
