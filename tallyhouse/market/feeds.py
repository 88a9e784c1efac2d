"""Market data feed definitions and their record schemas."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """Mapping from a source record's `key` to its target column and data type."""

    key: str
    column: str
    data_type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class RecordSchema:
    """The fields of a record type, in validation order. Records are unique on ticker and the `time` column."""

    name: str
    fields: tuple[Field, ...]
    time: str

    @property
    def keys(self) -> list[str]:
        return ["ticker", self.time]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.data_type}" for field in self.fields)


@dataclass(frozen=True)
class Feed:
    """A feed's record schema and delivery interval."""

    layout: RecordSchema
    cadence: str


PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*PRICES, "volume")

# Mappings from source record keys to target columns and data types.
TICKER = Field("ticker", "ticker", "string", required=True, max_length=20)

BARS = RecordSchema(
    name="bars",
    fields=(
        TICKER,
        Field("timestamp", "bar_time", "timestamp_ntz", required=True),
        *(Field(price, price, "decimal(12,4)") for price in PRICES),
        Field("volume", "volume", "bigint"),
    ),
    time="bar_time",
)

FUNDAMENTALS = RecordSchema(
    name="fundamentals",
    fields=(
        TICKER,
        Field("fetch_timestamp", "fetch_timestamp", "timestamp_ntz", required=True),
        Field("marketCap", "market_cap", "bigint"),
        Field("trailingPE", "trailing_pe", "decimal(10,2)"),
        Field("dividendYield", "dividend_yield", "decimal(8,4)"),
        Field("sector", "sector", "string", max_length=100),
    ),
    time="fetch_timestamp",
)

FEEDS = {
    "1min": Feed(BARS, "1 minute"),
    "5min": Feed(BARS, "5 minutes"),
    "fundamental": Feed(FUNDAMENTALS, "15 minutes"),
}

# Bar interval of each price feed, in seconds.
BAR_SECONDS = {"1min": 60, "5min": 300}


def get_feeds_for_schema(record_schema: RecordSchema) -> list[str]:
    """Return the names of the feeds that use the given record schema."""
    return [name for name, feed in FEEDS.items() if feed.layout == record_schema]
