"""Materialized views: named, persisted query results that are updated only on refresh."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.constraints import require_unique
from tallyhouse.plans.together import run_concurrently
from tallyhouse.sources.versioned import VersionedTable


class NotPopulatedError(LookupError):
    """Raised when a materialized view is read before its first refresh."""


@dataclass(frozen=True)
class _MaterializedView:
    definition: Callable[[], DataFrame]
    unique: Sequence[str]
    table: VersionedTable

    def refresh(self) -> None:
        self.table.replace(self.definition(), check=self._check)

    def _check(self, rows: DataFrame) -> None:
        if self.unique:
            require_unique(rows, self.unique)


class MaterializedViewStore:
    """A collection of materialized views stored under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._declared: dict[str, _MaterializedView] = {}

    def declare(
        self,
        name: str,
        definition: Callable[[], DataFrame],
        *,
        unique: Sequence[str] = (),
        populate: bool = True,
    ) -> None:
        """Register a materialized view. Data persisted by an earlier run is kept until the next refresh.

        `definition` is called on every refresh, so it should re-read its inputs.
        """
        table = VersionedTable(
            self._spark, f"{self._folder}/{name}", definition().schema
        )
        self._declared[name] = _MaterializedView(definition, unique, table)
        if populate and not table.exists():
            self.refresh(name)

    def refresh(self, *names: str) -> None:
        """Refresh the named views (default: all). A view that fails or violates its unique key keeps its old data."""
        run_concurrently(
            self._spark,
            [self._declared[name].refresh for name in names or self._declared],
        )

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the view as of its last refresh, unaffected by later refreshes."""
        table = self._declared[name].table
        if not table.exists():
            raise NotPopulatedError(
                f"Summary {name!r} has no data yet; refresh it first."
            )
        return table.read()
