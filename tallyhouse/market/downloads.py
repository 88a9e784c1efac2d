"""Unpivot wide price downloads into bars, and stage the latest bars as JSON for a later load."""

from collections.abc import Collection
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    struct,
)

from tallyhouse.functions.numbers import nan_to_null
from tallyhouse.functions.rows import row_to_json
from tallyhouse.functions.times import day_of, format_timestamp_seconds
from tallyhouse.market.feeds import BAR_VALUES, BARS
from tallyhouse.market.staging import read_staged, stage_batches
from tallyhouse.market.validation import check_records
from tallyhouse.operators.keys import get_latest_per_key
from tallyhouse.sources.schemas import QUOTE_FIELDS

STAGED_BAR_SCHEMA = (
    "download_id bigint, frequency string, run_id string, row_id bigint, slot int, ticker string, "
    "bar_time timestamp_ntz, bar_time_text string, open double, high double, low double, close double, volume double"
)

_DOWNLOAD_ROW_COLUMNS = (
    "download_id",
    "frequency",
    "run_id",
    "row_id",
    "bar_time",
    "utc_offset",
)


def to_bars(downloads: DataFrame) -> DataFrame:
    """Unpivot downloads to one bar per row and ticker `slot`, converting NaN to null.

    The number of slots is inferred from the columns. Rows with a null `bar_time`, unused slots and tickers that did not
    trade are dropped. Partially populated bars are kept.
    """

    def build_bar_struct(slot: int) -> Column:
        values = [col(f"{field}_{slot}").alias(field) for field in QUOTE_FIELDS]
        return struct(
            lit(slot).alias("slot"), get("tickers", slot - 1).alias("ticker"), *values
        )

    slots = takewhile(
        lambda slot: f"{QUOTE_FIELDS[0]}_{slot}" in downloads.columns, count(1)
    )
    timestamped = downloads.filter(col("bar_time").isNotNull())
    unpivoted = timestamped.select(
        *_DOWNLOAD_ROW_COLUMNS, inline(array(*map(build_bar_struct, slots)))
    )
    bars = unpivoted.withColumns(
        {field: nan_to_null(col(field)) for field in QUOTE_FIELDS}
    )
    return bars.filter(
        col("ticker").isNotNull() & coalesce(*QUOTE_FIELDS).isNotNull()
    ).drop("adj_close")


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Return the full row of the latest bar per download and ticker, breaking time ties by `row_id`, then `slot`."""
    return get_latest_per_key(
        bars, ["download_id", "frequency", "ticker"], ["bar_time", "row_id", "slot"]
    )


def stage_latest_bars(downloads: DataFrame, staging_dir: str) -> list[str]:
    """Stage the output of `get_latest_bars` in one batch per frequency and run, and return the batch names."""
    time_text = concat(format_timestamp_seconds(col("bar_time")), "utc_offset")
    bars = get_latest_bars(to_bars(downloads)).withColumn("bar_time_text", time_text)
    return stage_batches(
        bars,
        STAGED_BAR_SCHEMA,
        downloads,
        concat_ws("@", "frequency", "run_id"),
        staging_dir,
    )


def read_staged_bars(
    spark: SparkSession, staging_dir: str, batches: Collection[str] | None = None
) -> DataFrame:
    """Read staged bars from the given batches, or from all batches by default."""
    return read_staged(spark, STAGED_BAR_SCHEMA, staging_dir, batches)


def validate_bars(bars: DataFrame, origin: str = "download") -> DataFrame:
    """Convert bars from `to_bars` or `read_staged_bars` to records and validate them.

    Arrival order is by download, row and slot. Record IDs are prefixed with `origin` to avoid collisions across sources.
    """
    records = bars.withColumns(
        {
            "feed": col("frequency"),
            "id": concat_ws("-", lit(origin), "download_id", "row_id", "slot"),
            "source_id": col("download_id"),
            "position": col("slot"),
            "arrival": struct("download_id", "row_id", "slot"),
            "received_on": day_of("bar_time"),
            "timestamp": col("bar_time"),
        }
    )
    return check_records(
        records, BARS, row_to_json(struct("ticker", "bar_time", *BAR_VALUES))
    )
