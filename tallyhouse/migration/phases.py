"""A three-phase migration. Each phase is validated and journaled so that an interrupted run can be resumed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.migration.cutover import CutoverLog
from tallyhouse.migration.replica import KEY_COLUMN, OutOfSyncError, Replica
from tallyhouse.operators.compare import count_differences
from tallyhouse.sources.literals import from_rows
from tallyhouse.sources.versioned import VersionedTable

PHASES = ("copy", "catch_up", "cutover")

JOURNAL_SCHEMA = "phase string, source_rows bigint, target_rows bigint, differing_rows bigint, valid boolean, markers bigint"


class Migration:
    """A resumable migration that stores its target table, cutover markers and phase journal under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.replica = Replica(spark, base_dir)
        self.cutovers = CutoverLog(spark, base_dir)
        self.journal = VersionedTable(spark, f"{base_dir}/journal", JOURNAL_SCHEMA)

    def run(
        self,
        snapshot: DataFrame,
        change_log: DataFrame,
        live_source: DataFrame,
        cutover_time: datetime,
        user: str,
        *,
        until: str = "cutover",
    ) -> DataFrame:
        """Run the pending phases through `until` and return the journal with each phase's validation results.

        'copy' loads `snapshot`, 'catch_up' merges the later changes in `change_log`, and 'cutover' records a marker.
        If the target differs from `live_source` at cutover, `OutOfSyncError` is raised instead and the phase stays
        pending, so the run can be resumed after a repair.
        """
        for phase in PHASES[self.journal.state().rows : PHASES.index(until) + 1]:
            if phase == "copy":
                self.replica.copy_from(snapshot)
            elif phase == "catch_up":
                self.replica.apply(change_log)
                self.replica.table.compact()
            source_rows, target_rows, diff_count = count_differences(
                live_source, self.replica.read(), KEY_COLUMN
            )
            if phase == "cutover":
                if diff_count:
                    raise OutOfSyncError(
                        f"No cutover: {diff_count} orders differ between source and target."
                    )
                if not self.cutovers.markers.exists():
                    self.cutovers.record(cutover_time, source_rows, target_rows, user)
            entry = (
                phase,
                source_rows,
                target_rows,
                diff_count,
                not diff_count,
                self.cutovers.markers.state().rows,
            )
            self.journal.append(from_rows(self.journal.spark, [entry], JOURNAL_SCHEMA))
        return self.journal.read()
