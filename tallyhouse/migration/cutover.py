"""Cut over to the target table and keep an audit log of cutovers."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from tallyhouse.operators.compare import compare_table_checksums
from tallyhouse.sources.literals import from_rows
from tallyhouse.sources.versioned import VersionedTable

MARKER_SCHEMA = "cutover_time timestamp_ntz, source_row_count bigint, target_row_count bigint, executed_by string"

ATTEMPT_SCHEMA = (
    "forced boolean, source_row_count bigint, target_row_count bigint, consistent boolean, recorded boolean, "
    "markers bigint, cutover_time timestamp_ntz, executed_by string"
)


class CutoverAttempt(NamedTuple):
    """The result of a cutover attempt, including the resulting marker count and the latest marker's time and user."""

    forced: bool
    source_row_count: int
    target_row_count: int
    consistent: bool
    recorded: bool
    markers: int
    cutover_time: datetime | None
    executed_by: str | None


class CutoverLog:
    """The cutover marker table under `base_dir`, created on first write."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.markers = VersionedTable(
            spark, f"{base_dir}/cutover_marker", MARKER_SCHEMA
        )

    def record(
        self, cutover_time: datetime, source_count: int, target_count: int, user: str
    ) -> None:
        """Append a cutover marker."""
        self.markers.append(
            from_rows(
                self.markers.spark,
                [(cutover_time, source_count, target_count, user)],
                MARKER_SCHEMA,
            )
        )

    def latest(self) -> tuple[int, datetime | None, str | None]:
        """Return the marker count and the latest marker's time and user."""
        if not self.markers.exists():
            return 0, None, None
        summary_df = self.markers.read().agg(
            count("*"), F.max("cutover_time"), max_by("executed_by", "cutover_time")
        )
        return tuple(summary_df.first())

    def attempt(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        cutover_time: datetime,
        user: str,
        *,
        force: bool = False,
    ) -> CutoverAttempt:
        """Compare row counts and checksums, and record the cutover if they match or `force` is set."""
        comparison = compare_table_checksums(source_df, target_df).first()
        should_record = comparison.matches or force
        if should_record:
            self.record(
                cutover_time, comparison.source_rows, comparison.target_rows, user
            )
        return CutoverAttempt(
            force,
            comparison.source_rows,
            comparison.target_rows,
            comparison.matches,
            should_record,
            *self.latest(),
        )
