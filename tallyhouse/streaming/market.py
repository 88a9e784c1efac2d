"""Streaming ingestion of market feed files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.market.feeds import FEEDS
from tallyhouse.market.landing import LandingFolder
from tallyhouse.market.loading import load_files
from tallyhouse.market.store import MarketStore
from tallyhouse.streaming.runner import limit_batch_bytes, start

TRIGGER_INTERVALS = {name: feed.cadence for name, feed in FEEDS.items()}


def stream_feeds(
    staged_files: DataFrame,
    store: MarketStore,
    feeds: Sequence[str] = tuple(FEEDS),
    trigger_intervals: Mapping[str, str] = TRIGGER_INTERVALS,
) -> list[StreamingQuery]:
    """Start one query per feed on a stream of staged files. Feeds without a trigger interval use `availableNow`."""

    def start_feed(feed: str) -> StreamingQuery:
        return start(
            staged_files.filter(col("feed") == feed),
            lambda batch_df, _: load_files(store, batch_df, FEEDS[feed].layout),
            f"{store.folder}/checkpoints/{feed}",
            trigger_intervals.get(feed),
        )

    return [start_feed(feed) for feed in feeds]


def stream_landing_folder(
    landing: LandingFolder,
    store: MarketStore,
    trigger_intervals: Mapping[str, str] = TRIGGER_INTERVALS,
    *,
    archive: bool = False,
    max_bytes: int | None = None,
) -> list[StreamingQuery]:
    """Start one query per feed on its raw JSON files. With `archive`, each file is archived after it is loaded."""
    on_loaded = landing.retire if archive else None

    def start_feed(feed: str) -> StreamingQuery:
        # A batch replayed after a restart may reference files that it has already loaded and archived.
        reader = limit_batch_bytes(store.spark.readStream, max_bytes).option(
            "ignoreMissingFiles", archive
        )
        return start(
            landing.read(reader, f"{feed}_*.json"),
            lambda batch_df, _: load_files(
                store, batch_df, FEEDS[feed].layout, then=on_loaded
            ),
            f"{store.folder}/checkpoints/{feed}",
            trigger_intervals.get(feed),
        )

    return [start_feed(feed) for feed in FEEDS]
