"""The staged files in these tests are synthetic, and many are intentionally malformed."""

import json
from datetime import date
from math import nan
from pathlib import Path

import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tallyhouse.market import downloads, queries
from tallyhouse.sources.schemas import QUOTE_FIELDS
from tests.comparing import collect_sorted_rows
from tests.tables import make_records, make_dataframe, make_staged_file

JSON_FRAGMENTS = [
    *'[]{},:"\\ \n-+.e/',
    "0",
    "1",
    "1.50",
    "NaN",
    "Infinity",
    "null",
    "true",
    '"end"',
    '["end"]',
    "é",
    "",
]
JSON_VALUES = st.recursive(
    st.sampled_from([None, True, 0, -1.5e-30, nan, 'a"1', "\\", "/2", '{"a": 1}']),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["a", "1"]), children, max_size=2),
    max_leaves=4,
)


def parse_json_array_in_python(text):
    """Parse a JSON array, preserving numeric literals as raw bytes. Return None for any other text."""
    try:
        value = json.loads(
            text,
            **dict.fromkeys(("parse_int", "parse_float", "parse_constant"), str.encode),
        )
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def test_restaging_run_overwrites_only_its_batch_partition(spark, out):
    def stage_and_read(*rows):
        wide_df = make_dataframe(
            spark,
            "quote_downloads",
            make_records("row_id download_id run_id tickers bar_time open_1", *rows),
        )
        downloads.stage_latest_bars(wide_df, out)
        return collect_sorted_rows(
            downloads.read_staged_bars(spark, out).select("run_id", "open")
        )

    bar_time = "2026-03-10 09:30"
    assert stage_and_read(
        (1, 1, "a:1", ["A"], bar_time, 1.0), (2, 2, "a:2", ["A"], bar_time, 2.0)
    ) == [("a:1", 1.0), ("a:2", 2.0)]
    assert stage_and_read((1, 1, "a:1", ["A"], bar_time, 3.0)) == [
        ("a:1", 3.0),
        ("a:2", 2.0),
    ]
    assert stage_and_read(
        (2, 2, "a:2", ["A"], None, None), (3, 3, "a:3", ["A"], None, None)
    ) == [("a:1", 3.0)]
    assert len(list(Path(out).glob("batch=*"))) == 3
    assert (
        len(
            {
                part_file.parent
                for part_file in Path(out).glob("_replaced/*/batch=*/part-*")
            }
        )
        == 2
    )
    with pytest.raises(FileNotFoundError, match="Staged batch"):
        downloads.read_staged_bars(spark, out, ["1min@a:1", "1min@never"])


def test_to_bars_supports_more_than_five_tickers(spark):
    wide_df = make_dataframe(
        spark,
        "quote_downloads",
        [{"row_id": 1, "tickers": list("ABCDEF"), "bar_time": "2026-03-10"}],
    )
    six_ticker_df = wide_df.withColumns(
        {f"{field}_6": lit(6.0) for field in QUOTE_FIELDS}
    )
    assert collect_sorted_rows(
        downloads.to_bars(six_ticker_df).select("ticker", "open")
    ) == [("F", 6.0)]
