"""Reshape wide price frames from a quote service: one column per ticker and field, for any number of tickers.

The frames table has one record per frame row. Its `cells` array holds that row's columns as (`ticker`, `field`,
`value`) structs, where a null ticker falls back to the frame's `default_ticker`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.plans.sizes import get_shuffle_partitions
from tallyhouse.sources.schemas import FRAME_CELLS_TYPE

# Target column for each frame field, or None if the field is not stored.
FIELDS = {
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Adj Close": None,
    "Volume": "volume",
}

_FRAME_ROW_COLUMNS = ("row_id", "frame_id", "run_id", "frequency", "bar_time")


def with_cells(wide_df: DataFrame) -> DataFrame:
    """Pack columns such as `ACME_Open` or `BRK_B_Adj Close` into the `cells` array.

    Unprefixed columns such as `Open` belong to the default ticker.
    """
    cells = {}
    for name in wide_df.columns:
        ticker, _, field = name.rpartition("_")
        if field in FIELDS:
            value = wide_df[f"`{name.replace('`', '``')}`"].try_cast("double")
            cells[name] = struct(
                lit(ticker or None).cast("string"), lit(field), value.alias("value")
            )
    return wide_df.withColumn(
        "cells", array(*cells.values()).cast(FRAME_CELLS_TYPE)
    ).drop(*cells)


def frames_to_bars(frames_df: DataFrame) -> DataFrame:
    """Return one bar per frame row and ticker with any non-null field, in the format of `downloads.to_bars`.

    NaN is treated as null, and duplicate columns keep their first value. Rows are shuffled before exploding and cells
    are then aggregated within each partition, so the cost per cell does not depend on the number of tickers.
    """
    rows_df = frames_df.filter(col("bar_time").isNotNull()).repartition(
        get_shuffle_partitions(frames_df), "row_id"
    )
    cells_df = rows_df.select("*", posexplode("cells").alias("place", "cell")).filter(
        col("cell").isNotNull()
    )
    deduplicated_df = cells_df.groupBy(
        *_FRAME_ROW_COLUMNS,
        coalesce("cell.ticker", "default_ticker").alias("ticker"),
        "cell.field",
    ).agg(
        nan_to_null(min_by("cell.value", "place")).alias("value"),
        F.min("place").alias("place"),
    )
    pivot_exprs = {
        name: when(col("field") == field, col("value"))
        for field, name in FIELDS.items()
        if name
    }
    bars_df = deduplicated_df.groupBy(*_FRAME_ROW_COLUMNS, "ticker").agg(
        (F.min("place") + 1).alias("slot"),
        count("value").alias("filled"),
        *(F.max(expr).alias(name) for name, expr in pivot_exprs.items()),
    )
    return (
        bars_df.filter(col("filled") > 0)
        .drop("filled")
        .withColumnRenamed("frame_id", "download_id")
    )
