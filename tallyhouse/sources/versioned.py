"""A versioned Parquet table with atomic appends and overwrites.

Each write goes to a new folder and is committed by a small, numbered manifest file that lists the table's folders.
Readers use the latest manifest, so they never see a partial write, and a DataFrame stays on the snapshot it was read
from. Only one writer is supported at a time, and data is never deleted.
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tallyhouse.operators.ranking import add_row_numbers
from tallyhouse.plans.scratch import scratch_scope
from tallyhouse.plans.together import run_concurrently
from tallyhouse.sources import folders
from tallyhouse.sources.literals import empty_table
from tallyhouse.sources.schemas import as_struct, require_schema

_REWRITE_SUFFIX = "-r"


def _count_rewrites(folder: str) -> int:
    return folder.count(_REWRITE_SUFFIX)


class TableState(NamedTuple):
    """Table metadata at `version`: the base folders, the folders appended since, and their row counts."""

    version: int = 0
    base: Sequence[str] = ()
    appends: Sequence[str] = ()
    rows: int = 0
    progress: int | None = None
    schema: str = ""
    appended_rows: int = 0

    def appends_of_one_size(self) -> list[str]:
        """Return the largest group of appended folders at the same compaction level (number of rewrites)."""
        levels = groupby(sorted(self.appends, key=_count_rewrites), _count_rewrites)
        return max((list(names) for _, names in levels), key=len, default=[])

    def has_reached(self, progress: int | None) -> bool:
        """Return whether `progress` has already been committed, which would make the write a replay."""
        return (
            progress is not None
            and self.progress is not None
            and progress <= self.progress
        )


class VersionedTable:
    """A versioned table stored at `path`.

    For idempotent writes, pass `progress`: the writer's offset in its input, such as a streaming batch id.
    A write at or below the committed offset is a replay and is skipped. Every `pack_after` appends are compacted
    into a single base folder, so that streaming writes do not accumulate small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        pack_after: int | None = 256,
    ):
        self.spark = spark
        self.path = path
        self.schema = as_struct(schema)
        self._pack_after = pack_after
        self._turn = threading.RLock()

    def state(self) -> TableState:
        """Return the latest committed state. Uses binary search, since a stream can create many versions."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, self._state_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_version:
            return TableState()
        return TableState(
            **json.loads(
                folders.read_text(self.spark, self._state_file(latest_version))
            )
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return folders.exists(self.spark, self._state_file(1))

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if the table does not exist."""
        state = self.state()
        return self.scan([*state.base, *state.appends])

    def scan(self, names: Sequence[str]) -> DataFrame:
        """Read the given data folders, named as in a `TableState`."""
        if not names:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/data/{name}" for name in names)
        )

    def replace(
        self,
        rows: DataFrame,
        *,
        progress: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the table with `rows`. `check` validates the written data and can raise to abort the commit."""
        with self._turn:
            state = self.state()
            if state.has_reached(progress):
                return
            name, row_count = self._write(rows, state)
            if check:
                check(self.scan([name]))
            self._publish(
                state._replace(
                    base=[name], appends=[], rows=row_count, appended_rows=0
                ),
                progress,
            )

    def append(
        self,
        rows: DataFrame,
        *,
        progress: int | None = None,
        after: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Append `rows`, creating the table if it does not exist.

        The actions in `after` run concurrently with the write, which is only committed if all of them succeed.
        """
        with self._turn:
            state = self.state()
            if state.has_reached(progress):
                return
            (name, row_count), *_ = run_concurrently(
                self.spark, [lambda: self._write(rows, state), *after]
            )
            if row_count:
                counts = {
                    "rows": state.rows + row_count,
                    "appended_rows": state.appended_rows + row_count,
                }
                state = state._replace(appends=[*state.appends, name], **counts)
            if self._pack_after and len(state.appends) >= self._pack_after:
                compacted_folder, _ = self._write(self.scan(state.appends), state)
                state = state._replace(
                    base=[*state.base, compacted_folder], appends=[], appended_rows=0
                )
            self._publish(state, progress)

    def rewrite(
        self, names: Sequence[str], rows: DataFrame, *, as_base: bool = False
    ) -> None:
        """Replace the given data folders with `rows`. Another thread may write concurrently through this instance."""
        initial_state = self.state()
        removed_base_rows = self.scan(
            [name for name in initial_state.base if name in names]
        ).count()
        removed_append_rows = self.scan(
            [name for name in initial_state.appends if name in names]
        ).count()
        level = 0 if as_base else max(map(_count_rewrites, names)) + 1
        new_folder, row_count = self._write(
            rows, initial_state, _REWRITE_SUFFIX * level
        )
        with self._turn:
            state = self.state()
            if not set(names) <= {*state.base, *state.appends}:
                return
            base, appends = (
                [name for name in group if name not in names]
                for group in (state.base, state.appends)
            )
            (base if as_base else appends).append(new_folder)
            total = state.rows - removed_base_rows - removed_append_rows + row_count
            appended = state.appended_rows - removed_append_rows
            counts = {
                "rows": total,
                "appended_rows": appended if as_base else appended + row_count,
            }
            self._publish(state._replace(base=base, appends=appends, **counts), None)

    def append_numbered(
        self,
        rows: DataFrame,
        id_column: str,
        order_by: Sequence[Column | str],
        *,
        progress: int | None = None,
    ) -> None:
        """Append `rows` with sequential ids in `order_by` order. Assumes existing ids run from 1 to the row count."""
        with scratch_scope():
            self.append(
                add_row_numbers(rows, order_by, id_column, start=self.state().rows + 1),
                progress=progress,
            )

    def obsolete_folders(self) -> list[str]:
        """List folders of superseded or failed writes, for a retention job to delete once their readers have finished.

        The output of an in-progress `rewrite` is listed too, so only delete folders that were not modified recently.
        """
        state = self.state()
        unreferenced = set(
            folders.list_child_names(self.spark, f"{self.path}/data")
        ) - {*state.base, *state.appends}
        return sorted(
            f"{self.path}/data/{name}"
            for name in unreferenced
            if int(name.split("-")[0]) <= state.version
        )

    def _write(
        self, rows: DataFrame, state: TableState, suffix: str = ""
    ) -> tuple[str, int]:
        name = f"{state.version + 1}-{uuid.uuid4().hex}{suffix}"
        observation = Observation()
        rows = require_schema(rows, self.schema, f"Rows for {self.path}")
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            f"{self.path}/data/{name}"
        )
        return name, observation.get["rows"]

    def _publish(self, state: TableState, progress: int | None) -> None:
        new_progress = state.progress if progress is None else progress
        state = state._replace(
            version=state.version + 1,
            progress=new_progress,
            schema=self.schema.toNullable().toDDL(),
        )
        folders.write_text_atomically(
            self.spark, self._state_file(state.version), json.dumps(state._asdict())
        )

    def _state_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"
