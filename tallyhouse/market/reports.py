"""Reports on bars and fundamentals that have been deduplicated by ticker and timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    create_map,
    explode,
    floor,
    lag,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    struct,
    when,
)

from tallyhouse.functions.times import day_of, seconds_between, time_bucket_start
from tallyhouse.market.feeds import BAR_SECONDS, BAR_VALUES, FUNDAMENTALS, PRICES
from tallyhouse.operators.keys import get_latest_per_key

_MINUTES_PER_BAR = 5
_VOLUME_TYPE = "decimal(38,0)"


def build_latest_snapshot(bars_df: DataFrame, fundamentals_df: DataFrame) -> DataFrame:
    """Full outer join each ticker's latest bar and latest fundamentals. Each side is a single record or all null."""
    latest_bars_df = get_latest_per_key(
        bars_df.select("ticker", "bar_time", "close", "volume"),
        ["ticker"],
        ["bar_time"],
    )
    latest_fundamentals_df = get_latest_per_key(
        fundamentals_df.select(*FUNDAMENTALS.columns), ["ticker"], ["fetch_timestamp"]
    )
    return latest_bars_df.join(latest_fundamentals_df, "ticker", "full")


def reconcile_five_minute_bars(
    minute_bars_df: DataFrame, five_minute_bars_df: DataFrame
) -> DataFrame:
    """Aggregate the minute bars within each five-minute bar and label the result 'incomplete', 'match' or 'mismatch'.

    The join keys are ticker and clock-aligned five-minute bucket. A bar that starts between boundaries spans two
    buckets.
    """
    start = col("bar_time")
    duration = make_dt_interval(mins=lit(_MINUTES_PER_BAR))
    bucket = time_bucket_start(start, 60 * _MINUTES_PER_BAR)
    ohlcv = struct(*PRICES, col("volume").cast(_VOLUME_TYPE).alias("volume"))

    spanned_buckets = explode(
        when(bucket == start, array(bucket)).otherwise(array(bucket, bucket + duration))
    )
    reported_df = five_minute_bars_df.select(
        "ticker", "bar_time", ohlcv.alias("reported"), spanned_buckets.alias("slot")
    )
    bucketed_minutes_df = minute_bars_df.select(
        col("ticker").alias("minute_ticker"),
        bucket.alias("minute_slot"),
        start.alias("minute"),
        *BAR_VALUES
    )
    join_conditions = [
        col("ticker") == col("minute_ticker"),
        col("slot") == col("minute_slot"),
        col("minute") >= start,
        col("minute") < start + duration,
    ]
    aggregated_df = (
        reported_df.join(bucketed_minutes_df, join_conditions, "left")
        .groupBy("ticker", "bar_time", "reported")
        .agg(
            count("minute").alias("minute_bars"),
            min_by("open", "minute").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "minute").alias("close"),
            F.sum(col("volume").cast(_VOLUME_TYPE)).alias("volume"),
        )
    )
    status = (
        when(col("minute_bars") < _MINUTES_PER_BAR, "incomplete")
        .when(ohlcv == col("reported"), "match")
        .otherwise("mismatch")
    )
    return aggregated_df.select(
        "ticker", "bar_time", "minute_bars", *BAR_VALUES, status.alias("status")
    )


def find_bar_gaps(bars_df: DataFrame) -> DataFrame:
    """Find gaps between consecutive bars for each `feed`, `ticker` and day. The input may contain duplicates.

    A gap cannot fit within one bar interval, so bars are pre-aggregated to the earliest and latest timestamp per time
    bucket. This caps each window partition at 1,440 rows, regardless of input size.
    """
    interval_seconds = create_map(
        *(lit(item) for pair in BAR_SECONDS.items() for item in pair)
    )[col("feed")]
    bucket = floor(
        seconds_between(day_of("bar_time").cast("timestamp_ntz"), col("bar_time"))
        / interval_seconds
    )
    buckets_df = bars_df.groupBy(
        "feed", "ticker", day_of("bar_time").alias("day"), bucket.alias("slot")
    ).agg(F.min("bar_time").alias("first_after"), F.max("bar_time").alias("latest"))
    previous_bar_time = lag("latest").over(
        Window.partitionBy("feed", "ticker", "day").orderBy("slot")
    )
    missing_count = (
        ceil(
            seconds_between(col("last_before"), col("first_after")) / interval_seconds
        ).cast("bigint")
        - 1
    )
    adjacent_bars_df = buckets_df.select(
        "feed", "ticker", previous_bar_time.alias("last_before"), "first_after"
    )
    return adjacent_bars_df.withColumn("missing_bars", missing_count).filter(
        col("missing_bars") > 0
    )
