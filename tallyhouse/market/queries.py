"""Market data loads and reports over the tables in a data directory.

Loads write their tables to `output_dir`, and rerunning one against the same directory inserts only new records. If
`output_dir` is omitted, they use a new scratch directory on the cluster's shared storage.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.market import downloads, frames, reports
from tallyhouse.market.feeds import BAR_VALUES, BARS, FEEDS, FUNDAMENTALS, RecordSchema
from tallyhouse.market.landing import LandingFolder
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.sources import folders
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.literals import from_rows


def market_stage_latest_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the latest bar of each ticker in every download as JSON, and return the staged records."""
    staging_dir = f"{output_dir or new_scratch_path(spark, 'market')}/staging"
    batches = downloads.stage_latest_bars(
        read_table(spark, data_dir, "quote_downloads"), staging_dir
    )
    staged_df = downloads.read_staged_bars(spark, staging_dir, batches)
    return staged_df.select(
        "download_id", "frequency", "ticker", "run_id", "bar_time_text", *BAR_VALUES
    )


def _open_landing_folder(
    spark: SparkSession, json_dir: str, output_dir: str
) -> LandingFolder:
    return LandingFolder(spark, json_dir, f"{output_dir}/archive")
