"""Schema definitions as DDL strings."""

_QUOTE = "entityname string, currentstockprice double, lastupdatedate bigint"
_SERIES = "entityname string, windowtime int"

# Inputs
RAW_QUOTES = (
    f"seq bigint, shard int, record_key string, {_QUOTE}, received_at timestamp"
)
QUOTE_LOG = (
    "seq bigint, shard int, log_key binary, log_value binary, received_at timestamp"
)
PROVIDER_PAYLOADS = "seq bigint, symbol string, payload string, fetched_at timestamp"
WATCHLIST = "symbol string, entityname string, market string, peer_group string"
WINDOW_RULES = "windowtime int, grace int, tolerance double"
QUOTE_STORE = f"record_key string, {_QUOTE}"
AVERAGE_LOG = f"seq bigint, {_SERIES}, stockpriceavg double, published_at timestamp"
TOLERANCE_CHANGES = (
    f"change_id bigint, {_SERIES}, tolerance double, effective_at timestamp"
)
ALARM_SUBSCRIPTIONS = (
    f"subscription_id bigint, user_id bigint, {_SERIES}, tolerance double"
)
QUOTE_REVIEWS = "seq bigint, is_bad boolean"

# Logs that jobs write
KEYED_RECORDS = "seq bigint, log_key binary, log_value binary, received_at timestamp"
SERIES_RECORDS = f"{KEYED_RECORDS}, source string"
TYPED_QUOTES = (
    f"seq bigint, shard int, record_key string, {_QUOTE}, event_time timestamp"
)
KEPT_QUOTES = f"{RAW_QUOTES}, isduplicate boolean"
AVERAGES = f"seq bigint, {_SERIES}, window_start bigint, stockpriceavg double, published_at timestamp"
SCORED_AVERAGES = f"{AVERAGES}, deviation double"
ALARMS = f"seq bigint, {_SERIES}, deviation double"
REJECTED_QUOTES = f"{RAW_QUOTES}, reason string"
REJECTED_RECORDS = f"{QUOTE_LOG}, reason string"
REJECTED_PAYLOADS = f"{PROVIDER_PAYLOADS}, entityname string, reason string"

# Keyed tables that jobs maintain
LATEST_QUOTES = f"{QUOTE_STORE}, seq bigint"
BASELINES = f"{_SERIES}, stockpriceavg double, seq bigint"
WINDOW_TOTALS = f"{_SERIES}, window_start bigint, stockpricecounter bigint, stockpriceaccumulator double"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return [field.split()[0] for field in schema.split(",")]
