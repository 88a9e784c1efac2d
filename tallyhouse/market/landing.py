"""Load and archive plain JSON files named `<feed>_<run id>.json` from a landing folder.

In run IDs, the percent sign and any characters the file system disallows in file names are percent-encoded.
"""

import logging
import re
from functools import partial
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count_if,
    current_timezone,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.times import timestamp_literal, utc_now
from tallyhouse.market.feeds import FEEDS
from tallyhouse.market.loading import load_and_count
from tallyhouse.market.store import MarketStore
from tallyhouse.plans.scratch import pin, checkpoint_with_metrics
from tallyhouse.plans.together import run_concurrently
from tallyhouse.sources import folders
from tallyhouse.sources.literals import from_rows

logger = logging.getLogger(__name__)

_READ_OPTIONS = {
    # Load files regardless of age.
    "maxFileAge": "36500d",
    # Run IDs contain colons, which break the checksum layer of Hadoop's local file system.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_FILE_NAME_PATTERN = re.compile(
    rf"(?P<feed>{'|'.join(FEEDS)})_(?P<run>.*)\.json", re.DOTALL
)
_RUN = ["feed", "run_id"]
_NAMED_RUN = "feed string, run_id string, name string"
_MOVE_BATCH_SIZE = 1000


class LandingFolder:
    """A folder of pending files at `path`. Loaded files are moved to `archive` and are never deleted."""

    def __init__(self, spark: SparkSession, path: str, archive: str):
        folders.require_exists(spark, path, "Landing folder")
        self.spark = spark
        self.path = path
        self.archive = archive

    def read(
        self, reader: DataFrameReader | DataStreamReader, pattern: str
    ) -> DataFrame:
        """Read the files matching the glob `pattern` as staged files with a `name` column.

        Pass `spark.read` or `spark.readStream` as `reader`. The `turn` column defines the processing order:
        full-precision modification time, then file name.
        """
        files_df = reader.options(**_READ_OPTIONS, pathGlobFilter=pattern).text(
            self.path, wholetext=True
        )
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        modified_at = col("_metadata.file_modification_time")
        return files_df.select(
            file_name.alias("name"),
            xxhash64(file_name, modified_at).alias("file_id"),
            substring_index(file_name, "_", 1).alias("feed"),
            regexp_extract(file_name, r"(?s)_(.*)\.json$", 1).alias("run_id"),
            convert_timezone(current_timezone(), lit("UTC"), modified_at).alias(
                "landed_at"
            ),
            struct(modified_at, file_name).alias("turn"),
            col("value").alias("body"),
        )

    def drain(
        self, store: MarketStore, expected_df: DataFrame | None = None
    ) -> DataFrame:
        """Load the files for the runs in `expected_df` (by default all pending files) and archive those that loaded.

        `expected_df` has one row per `feed` and `run_id`, with an optional `turn` column for the processing order. The
        returned report has each run's `status`, its `inserted`, `skipped` and `rejected` counts, and a `left_in_folder`
        flag. Missing or unreadable files do not block the others. Files are moved only after all records are stored,
        and the load is idempotent, so retrying after an interruption adds no duplicates.
        """
        pending_df = self._waiting()
        return self._drain(
            store,
            (
                pending_df
                if expected_df is None
                else expected_df.join(pending_df, _RUN, "left")
            ),
            "*_*.json",
        )

    def load_run(self, store: MarketStore, feed: str, run_id: str) -> DataFrame:
        """Process one run's file like `drain`, without reading other files. Raise FileNotFoundError if it is missing."""
        if not (file_name := self._names().get((feed, run_id))):
            raise FileNotFoundError(
                f"No file of feed {feed!r} and run {run_id!r} in {self.path}"
            )
        escaped_glob = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_name)
        return self._drain(
            store,
            from_rows(self.spark, [(feed, run_id, file_name)], _NAMED_RUN),
            escaped_glob,
        )

    def retire(self, files_df: DataFrame) -> None:
        """Move the files listed in the `name` column into a new archive subfolder."""
        file_names = (
            row.name for row in pin(files_df.select("name")).toLocalIterator()
        )
        destination = folders.build_run_path(self.archive)
        while batch := list(islice(file_names, _MOVE_BATCH_SIZE)):
            folders.make_folder(self.spark, destination)
            move_tasks = (
                partial(
                    folders.move,
                    self.spark,
                    f"{self.path}/{name}",
                    f"{destination}/{name}",
                )
                for name in batch
            )
            run_concurrently(self.spark, move_tasks)

    def _drain(self, store: MarketStore, runs_df: DataFrame, pattern: str) -> DataFrame:
        contents_df = self.read(self.spark.read, pattern).drop(
            *set(runs_df.columns) - {"name"}
        )
        files_df = runs_df.join(contents_df, "name", "left").withColumns(
            {
                # Spark skips zero-byte files, so only the listed name distinguishes them from missing files.
                "body": coalesce("body", when(col("name").isNotNull(), "")),
                "file_id": coalesce("file_id", xxhash64(*_RUN)),
                "landed_at": coalesce("landed_at", timestamp_literal(utc_now())),
            }
        )
        results_df = load_and_count(store, files_df).join(
            runs_df.select(*_RUN, "name"), _RUN
        )
        report_df, metrics = checkpoint_with_metrics(
            results_df, failed=count_if(col("status").isin("missing", "unreadable"))
        )
        if metrics["failed"]:
            logger.error(
                "%d files in %s are missing or unreadable", metrics["failed"], self.path
            )

        self.retire(report_df.filter(col("status") == "loaded"))
        remaining_df = self._waiting().select("name", lit(True).alias("left_in_folder"))
        return (
            report_df.join(remaining_df, "name", "left")
            .drop("name", "file_id", "received_on")
            .fillna(False)
        )

    def _waiting(self) -> DataFrame:
        return from_rows(
            self.spark,
            [(*run_key, name) for run_key, name in self._names().items()],
            _NAMED_RUN,
        )

    def _names(self) -> dict[tuple[str, str], str]:
        """Return the pending file names, keyed by feed and run ID."""
        matches = (
            _FILE_NAME_PATTERN.fullmatch(name)
            for name in folders.list_child_names(self.spark, self.path)
        )
        return {
            (match["feed"], unquote(match["run"])): match[0]
            for match in matches
            if match
        }
