"""Independent DuckDB SQL reference implementations of the market queries, run against the input tables."""

_PRICES = ("open", "high", "low", "close")
_BAR_COLUMNS = "ticker, bar_time, open, high, low, close, volume"
_FUNDAMENTAL_COLUMNS = (
    "ticker, fetch_timestamp, market_cap, trailing_pe, dividend_yield, sector"
)


def _text(key: str) -> str:
    return f"nullif(element ->> '$.{key}', 'NaN')"


def _parse_timestamp_sql(key: str) -> str:
    iso_pattern = (
        r"^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)?$"
    )
    return f"try_cast(regexp_extract({_text(key)}, '{iso_pattern}', 1) AS TIMESTAMP)"


def _parse_number_sql(text_expr: str, target_type: str) -> str:
    return f"try_cast(try_cast({text_expr} AS DECIMAL(38,18)) AS {target_type})"


def _number_check_sql(key: str, column: str) -> str:
    reason = f"if(isfinite(try_cast({_text(key)} AS DOUBLE)), 'overflow', 'invalid')"
    return (
        f"WHEN {_text(key)} IS NOT NULL AND {column} IS NULL THEN ['{key}', {reason}]"
    )


def _key_checks_sql(time_key: str, time_column: str) -> str:
    return f"""
        WHEN ticker IS NULL THEN ['ticker', 'null'] WHEN length(ticker) > 20 THEN ['ticker', 'too_long']
        WHEN {_text(time_key)} IS NULL THEN ['{time_key}', 'null']
        WHEN {time_column} IS NULL THEN ['{time_key}', 'invalid']"""


_STAGED_CTES = f"""
WITH files AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL) END
        AS elements
    FROM staged_files WHERE feed IN ('1min', '5min', 'fundamental')
), records AS (
    SELECT file_id, feed, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS position FROM files
), bars AS (
    SELECT file_id, feed, position, element ->> '$.ticker' AS ticker, {_parse_timestamp_sql("timestamp")} AS bar_time,
           {", ".join(f"{_parse_number_sql(_text(price), 'DECIMAL(12,4)')} AS {price}" for price in _PRICES)},
           {_parse_number_sql(_text("volume"), "BIGINT")} AS volume,
           CASE {_key_checks_sql("timestamp", "bar_time")}
                {" ".join(_number_check_sql(name, name) for name in (*_PRICES, "volume"))} END AS fault
    FROM records WHERE feed <> 'fundamental'
), fundamentals AS (
    SELECT file_id, feed, position, element ->> '$.ticker' AS ticker, {_parse_timestamp_sql("fetch_timestamp")} AS fetch_timestamp,
           {_parse_number_sql(_text("marketCap"), "BIGINT")} AS market_cap,
           {_parse_number_sql(_text("trailingPE"), "DECIMAL(10,2)")} AS trailing_pe,
           {_parse_number_sql(_text("dividendYield"), "DECIMAL(8,4)")} AS dividend_yield, {_text("sector")} AS sector,
           CASE {_key_checks_sql("fetch_timestamp", "fetch_timestamp")} {_number_check_sql("marketCap", "market_cap")}
                {_number_check_sql("trailingPE", "trailing_pe")} {_number_check_sql("dividendYield", "dividend_yield")}
                WHEN length(sector) > 100 THEN ['sector', 'too_long'] END AS fault
    FROM records WHERE feed = 'fundamental'
), stored_bars AS (
    SELECT * FROM bars WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY feed, ticker, bar_time ORDER BY file_id, position) = 1
), stored_fundamentals AS (
    SELECT * FROM fundamentals WHERE fault IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, fetch_timestamp ORDER BY file_id, position) = 1
), faults AS (
    SELECT file_id, position, feed, fault FROM bars WHERE fault IS NOT NULL
    UNION ALL SELECT file_id, position, feed, fault FROM fundamentals WHERE fault IS NOT NULL
)"""

MARKET_LOAD_BARS = f"{_STAGED_CTES} SELECT feed, {_BAR_COLUMNS} FROM stored_bars"

MARKET_LOAD_FUNDAMENTALS = (
    f"{_STAGED_CTES} SELECT {_FUNDAMENTAL_COLUMNS} FROM stored_fundamentals"
)

MARKET_BARS_TO_DATABASE = (
    f"{_STAGED_CTES} SELECT {_BAR_COLUMNS} FROM stored_bars WHERE feed = '5min'"
)

MARKET_LOAD_RUN = f"""{_STAGED_CTES}, counted AS (
    SELECT *, (SELECT count(*) FROM stored_bars s WHERE s.file_id = f.file_id)
              + (SELECT count(*) FROM stored_fundamentals s WHERE s.file_id = f.file_id) AS inserted,
           (SELECT count(*) FROM faults r WHERE r.file_id = f.file_id) AS rejected
    FROM files f
)
SELECT file_id, feed, run_id,
       CASE WHEN body IS NULL THEN 'missing' WHEN elements IS NULL THEN 'unreadable'
            WHEN len(elements) = 0 THEN 'empty' ELSE 'loaded' END AS status,
       inserted, coalesce(len(elements), 0) - inserted - rejected AS skipped, rejected
FROM counted"""

# Quarantined records, excluding `raw_record` because its format is Spark-specific.
QUARANTINE_REASONS = f"""{_STAGED_CTES}
SELECT file_id, position, feed, fault[1] AS field, fault[2] AS reason FROM faults
UNION ALL SELECT file_id, 0, feed, 'body', if(body IS NULL, 'null', 'invalid') FROM files WHERE elements IS NULL"""

MARKET_LATEST_BOARD = f"""{_STAGED_CTES}
SELECT ticker, bar_time, close, volume, fetch_timestamp, market_cap, trailing_pe, dividend_yield, sector
FROM (SELECT DISTINCT ON (ticker) * FROM stored_bars WHERE feed = '1min' ORDER BY ticker, bar_time DESC)
FULL JOIN (SELECT DISTINCT ON (ticker) * FROM stored_fundamentals ORDER BY ticker, fetch_timestamp DESC)
USING (ticker)"""

MARKET_FIVE_MINUTE_CHECK = f"""{_STAGED_CTES}, rolled_up AS (
    SELECT f.ticker, f.bar_time, count(m.bar_time) AS minute_bars, first(m.open ORDER BY m.bar_time) AS open,
           max(m.high) AS high, min(m.low) AS low, last(m.close ORDER BY m.bar_time) AS close,
           sum(m.volume)::DECIMAL(38,0) AS volume
    FROM stored_bars f LEFT JOIN stored_bars m
        ON m.feed = '1min' AND m.ticker = f.ticker
        AND m.bar_time >= f.bar_time AND m.bar_time < f.bar_time + INTERVAL 5 MINUTE
    WHERE f.feed = '5min' GROUP BY ALL
)
SELECT r.*, CASE WHEN minute_bars < 5 THEN 'incomplete'
                 WHEN {" AND ".join(f"r.{name} IS NOT DISTINCT FROM f.{name}" for name in (*_PRICES, "volume"))}
                 THEN 'match' ELSE 'mismatch' END AS status
FROM rolled_up r JOIN stored_bars f USING (ticker, bar_time) WHERE f.feed = '5min'"""

_SLOT_SELECT_TEMPLATE = """
    SELECT download_id, frequency, run_id, row_id, bar_time, utc_offset, {k} AS slot, tickers[{k}] AS ticker,
           if(isnan(open_{k}), NULL, open_{k}) AS o, if(isnan(high_{k}), NULL, high_{k}) AS h,
           if(isnan(low_{k}), NULL, low_{k}) AS l, if(isnan(close_{k}), NULL, close_{k}) AS c,
           if(isnan(adj_close_{k}), NULL, adj_close_{k}) AS a, if(isnan(volume_{k}), NULL, volume_{k}) AS v
    FROM quote_downloads
"""

_DOWNLOAD_CTES = f"""
WITH bars AS (
    SELECT *, {", ".join(f"{_parse_number_sql(price[0] + '::VARCHAR', 'DECIMAL(12,4)')} AS {price}" for price in _PRICES)},
           {_parse_number_sql("v::VARCHAR", "BIGINT")} AS volume,
           length(ticker) <= 20
               AND {" AND ".join(f"({name[0]} IS NULL) = ({name} IS NULL)" for name in (*_PRICES, "volume"))}
               AS accepted
    FROM ({"UNION ALL".join(_SLOT_SELECT_TEMPLATE.format(k=slot) for slot in range(1, 6))})
    WHERE ticker IS NOT NULL AND bar_time IS NOT NULL AND coalesce(o, h, l, c, a, v) IS NOT NULL
), latest AS (
    SELECT * FROM bars QUALIFY row_number() OVER (
        PARTITION BY download_id, frequency, ticker ORDER BY bar_time DESC, row_id DESC, slot DESC) = 1
)"""

_FIRST_ACCEPTED = """WHERE accepted
QUALIFY row_number() OVER (PARTITION BY frequency, ticker, bar_time ORDER BY download_id, row_id, slot) = 1"""

MARKET_STAGE_LATEST_BARS = f"""{_DOWNLOAD_CTES}
SELECT download_id, frequency, ticker, run_id, strftime(bar_time, '%Y-%m-%d %H:%M:%S') || utc_offset AS bar_time_text,
       o AS open, h AS high, l AS low, c AS close, v AS volume
FROM latest"""

MARKET_DOWNLOAD_TO_TABLE = (
    f"{_DOWNLOAD_CTES} SELECT frequency, {_BAR_COLUMNS} FROM latest {_FIRST_ACCEPTED}"
)

MARKET_BACKFILL_BARS = f"{_DOWNLOAD_CTES} SELECT frequency, {_BAR_COLUMNS}, download_id FROM bars {_FIRST_ACCEPTED}"

MARKET_BAR_GAPS = f"""{_STAGED_CTES}
SELECT feed, ticker, lag(bar_time) OVER (PARTITION BY feed, ticker, bar_time::DATE ORDER BY bar_time) AS last_before,
       bar_time AS first_after,
       (epoch_us(first_after) - epoch_us(last_before) - 1) // if(feed = '1min', 60_000_000, 300_000_000) AS missing_bars
FROM stored_bars QUALIFY missing_bars > 0"""

_PIVOT_FIELD_TEMPLATE = "max(value) FILTER (field = '{}')::VARCHAR"

MARKET_LOAD_FRAMES = f"""
WITH cells AS (
    SELECT row_id, frame_id, frequency, bar_time, coalesce(cell.ticker, default_ticker) AS ticker, cell.field AS field,
           if(isnan(cell.value), NULL, cell.value) AS value
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place FROM quote_frames)
    WHERE bar_time IS NOT NULL AND cell IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id, ticker, field ORDER BY place) = 1
), bars AS (
    SELECT row_id, frame_id, frequency, ticker, bar_time,
           {", ".join(f"{_parse_number_sql(_PIVOT_FIELD_TEMPLATE.format(price.title()), 'DECIMAL(12,4)')} AS {price}" for price in _PRICES)},
           {_parse_number_sql(_PIVOT_FIELD_TEMPLATE.format("Volume"), "BIGINT")} AS volume,
           count(value) FILTER (field IN ('Open', 'High', 'Low', 'Close', 'Volume')) AS given
    FROM cells GROUP BY ALL HAVING count(value) > 0
)
SELECT frequency, {_BAR_COLUMNS}, frame_id FROM bars
WHERE length(ticker) <= 20 AND given = list_count([open, high, low, close, volume])
QUALIFY row_number() OVER (PARTITION BY frequency, ticker, bar_time ORDER BY frame_id, row_id) = 1"""

MARKET_PROFILES_TO_TABLE = f"""
WITH facts AS (
    SELECT profile_id, ticker, fetched_at AS fetch_timestamp, {_parse_number_sql(_text("marketCap"), "BIGINT")} AS market_cap,
           {_parse_number_sql(_text("trailingPE"), "DECIMAL(10,2)")} AS trailing_pe,
           {_parse_number_sql(_text("dividendYield"), "DECIMAL(8,4)")} AS dividend_yield, {_text("sector")} AS sector,
           list_count([{_text("marketCap")}, {_text("trailingPE")}, {_text("dividendYield")}]) AS given
    FROM (SELECT *, try_cast(body AS JSON) AS element FROM company_profiles) WHERE json_type(element) = 'OBJECT'
)
SELECT {_FUNDAMENTAL_COLUMNS} FROM facts
WHERE length(ticker) <= 20 AND coalesce(length(sector), 0) <= 100
    AND given = list_count([market_cap, trailing_pe, dividend_yield])
QUALIFY row_number() OVER (PARTITION BY ticker, fetch_timestamp ORDER BY profile_id) = 1"""
