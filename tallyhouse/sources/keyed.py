"""A merge-on-read table with one row per key. Upsert and delete cost scales with batch size, not table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tallyhouse.operators.changes import DELETED, VERSION, to_base_images, merge_images
from tallyhouse.operators.keys import get_latest_per_key
from tallyhouse.operators.ranges import build_key_range_filter
from tallyhouse.plans.sizes import can_broadcast
from tallyhouse.sources.schemas import as_struct
from tallyhouse.sources.versioned import VersionedTable

_WRITE_COLUMN = "_write"


class KeyedTable:
    """A table stored at `path` whose primary key is the first column of `schema`.

    Merges only append row images. Reads select the highest version of each key, with ties going to the latest merge.
    Deletes are retained as tombstones, so a late-arriving older change cannot restore a deleted row. `tidy` runs
    compaction to keep reads fast; it is separate from merging and may run concurrently with a merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        data_schema = as_struct(schema)
        metadata_schema = as_struct(
            f"{VERSION} bigint, {DELETED} boolean, {_WRITE_COLUMN} int"
        )
        self.key = data_schema.names[0]
        self.columns = data_schema.names
        self.stored = VersionedTable(
            spark,
            path,
            StructType(data_schema.fields + metadata_schema.fields),
            pack_after=None,
        )

    def replace(
        self, df: DataFrame, *, check: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with `df`. See `VersionedTable.replace` for `check`."""
        self.stored.replace(self._stamped(to_base_images(df)), check=check)

    def replace_flagged(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Overwrite the table with `df` and return its rows with `flag_col`. Only flagged rows get a write version."""
        versioned_df = self._stamped(to_base_images(df))
        self.stored.replace(
            versioned_df.withColumn(
                _WRITE_COLUMN, when(col(flag_col), col(_WRITE_COLUMN))
            )
        )
        return self.images().select(
            *self.columns, col(_WRITE_COLUMN).isNotNull().alias(flag_col)
        )

    def merge(
        self,
        images_df: DataFrame,
        *,
        progress: int | None = None,
        after: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Apply row images atomically. See `VersionedTable` for `progress` and `after`."""
        self.stored.append(
            self._stamped(images_df).sortWithinPartitions(self.key),
            progress=progress,
            after=after,
        )

    def tidy(self, *, min_change_ratio: float = 0.25, merges: int = 32) -> None:
        """Once `merges` appends accumulate, compact similarly sized ones together or, if large enough, all into the base.

        The base is only rewritten once appended rows reach `min_change_ratio` of its rows, so cost scales with the changes.
        """
        state = self.stored.state()
        if len(state.appends) < merges:
            return
        if state.appended_rows >= min_change_ratio * (state.rows - state.appended_rows):
            self.compact()
        elif len(same_tier_appends := state.appends_of_one_size()) >= merges:
            self.stored.rewrite(
                same_tier_appends,
                self._latest(self.stored.scan(same_tier_appends)).sortWithinPartitions(
                    self.key
                ),
            )

    def compact(self) -> None:
        """Compact all existing appends into the base."""
        state = self.stored.state()
        if state.appends:
            compacted_df = self._images(state.base, state.appends).sortWithinPartitions(
                self.key
            )
            self.stored.rewrite(
                [*state.base, *state.appends], compacted_df, as_base=True
            )

    def images(self) -> DataFrame:
        """Return the latest row image for each key, including tombstones."""
        state = self.stored.state()
        return self._images(state.base, state.appends)

    def read(self) -> DataFrame:
        """Return the current rows, excluding deleted ones."""
        return self._rows(self.images())

    def read_keys(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the integer keys in `batch_df`, skipping files and pages with no matching keys."""
        state = self.stored.state()
        stored_df = self.stored.scan([*state.base, *state.appends])
        candidates_df = (
            stored_df
            if can_broadcast(stored_df)
            else stored_df.filter(build_key_range_filter(batch_df, self.key))
        )
        images_df = candidates_df.join(
            batch_df.select(self.key).distinct(), self.key, "left_semi"
        )
        return self._rows(self._latest(images_df) if state.appends else images_df)

    def _images(self, base: list[str], appends: list[str]) -> DataFrame:
        if not appends:
            return self.stored.scan(base)
        return merge_images(
            self.stored.scan(base),
            self.stored.scan(appends),
            self.key,
            [VERSION, _WRITE_COLUMN],
        )

    def _latest(self, images_df: DataFrame) -> DataFrame:
        return get_latest_per_key(images_df, [self.key], [VERSION, _WRITE_COLUMN])

    def _rows(self, images_df: DataFrame) -> DataFrame:
        return images_df.filter(~col(DELETED)).select(*self.columns)

    def _stamped(self, images_df: DataFrame) -> DataFrame:
        return images_df.withColumn(_WRITE_COLUMN, lit(self.stored.state().version))
