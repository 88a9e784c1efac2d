"""Row numbering and running aggregates that scale to tables and groups of any size.

A window function processes each group in a single task. This module range-partitions rows into evenly sized slices
instead, so a large group spans many tasks. Each slice is processed independently; the state it needs from preceding
slices is one small row, computed separately and broadcast. There are no more slices than shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.numbers import null_to_zero
from tallyhouse.plans.scratch import checkpoint_with_metrics

_PLACE = "_place"
_SLICE = "_slice"
_GROUP = "_group"

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition id in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class SortedRows:
    """A builder over globally sorted rows. Create it with `of`, chain transformations, then call `result`."""

    _stored: DataFrame
    _rows: DataFrame
    _keys: Sequence[str]
    _opening_groups: Sequence[int]
    _task_per_slice: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
    ) -> SortedRows:
        """Sort the rows. `order_by` must start with the `group_by` columns and should end with a unique key.

        The slices are checkpointed because their range boundaries are sampled and could differ between jobs.
        """
        sorted_df = df.orderBy(*order_by).withColumn(
            _PLACE, monotonically_increasing_id()
        )
        first_group_hash = when(
            _row_index_in_partition() == 0, xxhash64(_build_group_key(group_by))
        )
        checkpointed, metrics = checkpoint_with_metrics(
            sorted_df, opening_groups=collect_list(first_group_hash)
        )
        sliced_df = checkpointed.withColumn(
            _SLICE, shiftright(_PLACE, _ROW_BITS).cast("int")
        )
        return cls(sliced_df, sliced_df, group_by, list(metrics["opening_groups"]))

    def with_columns(self, columns: Mapping[str, Column]) -> SortedRows:
        """Add or replace columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(dict(columns)))

    def numbered(self, name: str, start: int = 1) -> SortedRows:
        """Add a global row number without reshuffling the rows."""
        if self._slices <= 1:
            return self.with_columns({name: _row_index_in_partition() + start})
        slice_sizes = self._stored.groupBy(_SLICE).agg(count("*").alias(name))
        offsets = slice_sizes.withColumns(
            _build_preceding_aggregates([], _SLICE, [name], [])
        )
        joined = self._rows.join(broadcast(offsets), _SLICE)
        return replace(
            self,
            _rows=joined.withColumn(
                name, col(name) + _row_index_in_partition() + start
            ),
        )

    def look_back(
        self,
        *,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> SortedRows:
        """Add running aggregates over the preceding rows of each group, excluding the current row.

        `sums` defines running totals, which are 0 for the first row. `latest` columns take the last non-null value.
        """
        sums, latest = sums or {}, latest or {}
        values_df = self._rows.withColumns({**sums, **latest})
        slice_aggregates = _build_preceding_aggregates(
            [_SLICE, *self._keys], _PLACE, list(sums), list(latest)
        )
        if self._slices <= 1:
            return replace(self, _rows=values_df.withColumns(slice_aggregates))

        partitioned = (
            values_df
            if self._task_per_slice
            else values_df.repartitionById(self._slices, _SLICE)
        )
        result_df = (
            partitioned.withColumns(
                {**slice_aggregates, _GROUP: _build_group_key(self._keys)}
            )
            .join(
                broadcast(self._carried(values_df, list(sums), list(latest))),
                [_SLICE, _GROUP],
                "left",
            )
            .withColumns(
                {name: col(name) + null_to_zero(f"_carried.{name}") for name in sums}
            )
            .withColumns({name: coalesce(name, f"_carried.{name}") for name in latest})
            .drop(_GROUP, "_carried")
        )
        return replace(self, _rows=result_df, _task_per_slice=True)

    def result(self) -> DataFrame:
        """Return the resulting DataFrame without the internal columns."""
        return self._rows.drop(_PLACE, _SLICE)

    @property
    def _slices(self) -> int:
        return len(self._opening_groups)

    def _carried(
        self, values_df: DataFrame, sums: Sequence[str], latest: Sequence[str]
    ) -> DataFrame:
        """Compute the group aggregates carried over from preceding slices, at most two rows per slice.

        Only the first group in a slice can have started in an earlier one. These groups are identified by hash.
        """
        group_key = _build_group_key(self._keys)
        boundary_groups = values_df.filter(
            xxhash64(group_key).isin(*set(self._opening_groups))
        )
        per_slice = boundary_groups.groupBy(_SLICE, *self._keys).agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                max_by(name, when(col(name).isNotNull(), col(_PLACE))).alias(name)
                for name in latest
            ),
        )
        carryover = per_slice.withColumns(
            _build_preceding_aggregates(self._keys, _SLICE, sums, latest)
        )
        return carryover.select(
            _SLICE, group_key.alias(_GROUP), struct(*sums, *latest).alias("_carried")
        )


def _build_group_key(keys: Sequence[str]) -> Column:
    return struct(*keys) if keys else lit(0)


def _row_index_in_partition() -> Column:
    return col(_PLACE).bitwiseAND((1 << _ROW_BITS) - 1)


def _build_preceding_aggregates(
    partition_by: Sequence[str],
    order_by: str,
    sums: Sequence[str],
    latest: Sequence[str],
) -> dict[str, Column]:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        **{name: null_to_zero(F.sum(name).over(window)) for name in sums},
        **{name: last(name, ignorenulls=True).over(window) for name in latest},
    }
