"""Common table expressions (CTEs) shared by the queries' reference SQL.

They are written for clarity, not for performance or scale.
"""

_DEVIATION_SQL = """CASE WHEN prev_avg <> 0 THEN abs(prev_avg - stockpriceavg) / prev_avg
                     WHEN prev_avg = 0 AND stockpriceavg <> 0 THEN 'Infinity'::DOUBLE END"""

_VALUE_CHECKS_SQL = """WHEN NOT coalesce(isfinite(currentstockprice), false) THEN 'bad_price'
                   WHEN NOT coalesce(lastupdatedate >= 0, false) THEN 'bad_time'"""


def _json_quote_sql(price_path: str, time_path: str) -> str:
    return f"""
        try_cast(doc ->> '{price_path}' AS DOUBLE) AS currentstockprice,
        try_cast(floor(try_cast(doc ->> '{time_path}' AS DECIMAL(38, 9))) AS BIGINT) AS lastupdatedate"""


# records: every raw log record with its parsed fields and rejection reason, if any.
RECORDS_CTE = f"""
decoded AS MATERIALIZED (SELECT *, try(decode(log_value)) AS body FROM quote_log),
texts AS (SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc FROM decoded),
fields AS (
    SELECT *, decode(log_key) AS record_key, doc ->> '$.entityname' AS entityname,
           {_json_quote_sql("$.currentstockprice", "$.lastupdatedate")}
    FROM texts),
records AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed_json'
                   WHEN log_key IS NULL THEN 'missing_key'
                   WHEN entityname IS NULL THEN 'missing_entity'
                   {_VALUE_CHECKS_SQL} END AS reason
    FROM fields)"""

# polls: every distinct provider response with its parsed fields and rejection reason, if any.
POLLS_CTE = f"""
responses AS (
    SELECT DISTINCT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS doc FROM provider_payloads),
fields AS (
    SELECT *, {_json_quote_sql("$.price.regularMarketPrice", "$.price.regularMarketTime")} FROM responses),
polls AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed_json' {_VALUE_CHECKS_SQL} END AS reason FROM fields)"""

# valid: the quotes that pass validation, for each of the three feeds.
STORED_QUOTES_CTE = """
valid AS (
    SELECT * FROM raw_quotes
    WHERE record_key IS NOT NULL AND entityname IS NOT NULL AND isfinite(currentstockprice) AND lastupdatedate >= 0)"""
LOGGED_QUOTES_CTE = (
    f"{RECORDS_CTE}, valid AS (SELECT * FROM records WHERE reason IS NULL)"
)
POLLED_QUOTES_CTE = f"""{POLLS_CTE},
valid AS (SELECT *, entityname AS record_key FROM polls JOIN watchlist USING (symbol) WHERE reason IS NULL)"""

# State from a previous run: the last timestamp per key and the last average per series.
STORED_TIME_SQL = "(SELECT lastupdatedate FROM quote_store WHERE quote_store.record_key = valid.record_key)"
STORED_AVG_SQL = """(
    SELECT arg_max(stored.stockpriceavg, stored.seq) FROM average_log stored
    WHERE stored.entityname = averages.entityname AND stored.windowtime = averages.windowtime
      AND isfinite(stored.stockpriceavg))"""


def build_monitor_ctes(
    quotes_cte: str = STORED_QUOTES_CTE,
    *,
    rules: str = "window_rules",
    clock: str = "shard",
    minute: int = 60,
    stored_time: str = "NULL",
    stored_avg: str = "NULL",
) -> str:
    """Build the CTEs for the monitor stages: flagged, kept, clocked, windowed, counted, averages, scored and alarms.

    ``stored_time`` and ``stored_avg`` are SQL expressions for the initial state of a key and a series, respectively.
    """
    return f"""{quotes_cte},
looked_up AS (
    SELECT *, coalesce(lag(lastupdatedate) OVER (PARTITION BY record_key ORDER BY seq), {stored_time})
              AS prev_lastupdatedate
    FROM valid),
flagged AS (SELECT *, lastupdatedate IS NOT DISTINCT FROM prev_lastupdatedate AS isduplicate FROM looked_up),
kept AS (SELECT * FROM flagged WHERE NOT isduplicate),
clocked AS (SELECT *, max(lastupdatedate) OVER (PARTITION BY {clock} ORDER BY seq) AS stream_time FROM kept),
windowed AS (
    SELECT *, lastupdatedate - lastupdatedate % (windowtime * {minute}) AS window_start,
           stream_time - window_start - (windowtime + grace) * {minute} AS overdue
    FROM clocked, {rules}),
counted AS (SELECT * FROM windowed WHERE overdue < 0),
averages AS (
    SELECT *, avg(currentstockprice) OVER (PARTITION BY entityname, windowtime, window_start ORDER BY seq)
              AS stockpriceavg
    FROM counted),
paired AS (
    SELECT *, coalesce(lag(stockpriceavg) OVER (PARTITION BY entityname, windowtime ORDER BY seq), {stored_avg})
              AS prev_avg
    FROM averages),
scored AS (SELECT *, {_DEVIATION_SQL} AS deviation FROM paired),
alarms AS (SELECT * FROM scored WHERE deviation >= tolerance)"""


def build_published_ctes(log_table: str = "average_log") -> str:
    """Build the CTEs that derive alarms from a stored averages log: usable, scored and alarms."""
    return f"""
usable AS (SELECT * FROM {log_table} WHERE entityname IS NOT NULL AND isfinite(stockpriceavg)),
paired AS (
    SELECT *, lag(stockpriceavg) OVER (PARTITION BY entityname, windowtime ORDER BY seq) AS prev_avg FROM usable),
scored AS (SELECT *, {_DEVIATION_SQL} AS deviation FROM paired LEFT JOIN window_rules USING (windowtime)),
alarms AS (SELECT * FROM scored WHERE deviation >= tolerance)"""


MONITOR_CTE = build_monitor_ctes()
PUBLISHED_CTE = build_published_ctes()

# ticks: updates with a positive price, deduplicated to the first arrival per entity and event time.
TICKS_CTE = """
ticks AS (
    SELECT seq, entityname, lastupdatedate, currentstockprice
    FROM raw_quotes
    WHERE entityname IS NOT NULL AND isfinite(currentstockprice) AND currentstockprice > 0
      AND lastupdatedate >= 0 AND lastupdatedate < 10000000000
    QUALIFY row_number() OVER (PARTITION BY entityname, lastupdatedate ORDER BY seq) = 1)"""

# returns: the log return between the closes of adjacent five-minute windows.
RETURNS_CTE = f"""{TICKS_CTE},
closes AS (
    SELECT entityname, lastupdatedate // 300 * 300 AS window_start, arg_max(currentstockprice, lastupdatedate) AS price
    FROM ticks GROUP BY ALL),
returns AS (
    SELECT own.entityname, own.window_start, ln(own.price / earlier.price) AS log_return
    FROM closes own
    JOIN closes earlier ON earlier.entityname = own.entityname AND earlier.window_start = own.window_start - 300)"""

# listings: one watchlist row per entity, keeping the symbol that sorts first.
LISTINGS_CTE = """
listings AS (SELECT * FROM watchlist QUALIFY row_number() OVER (PARTITION BY entityname ORDER BY symbol) = 1)"""


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def epoch_date(seconds: str) -> str:
    """Return SQL that converts non-negative epoch seconds to a UTC date."""
    return f"DATE '1970-01-01' + ({seconds} // 86400)::INTEGER"
