"""Schemas, source tags, topic names and limits used across the pipeline."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Source tags written on every envelope and tick.
LISTING_SOURCE = "COIN_MARKET_CAP_API"
CANDLE_SOURCE = "KRAKEN_API"

# Topic names, one per provider.
LISTING_TOPIC = "mkt.listings.raw"
CANDLE_TOPIC = "mkt.candles.raw"

# Quote currency appended to a symbol to form the pair the candle poller requests.
QUOTE_CURRENCY = "USD"

# Coins taken from each listing poll, in the provider's order.
LISTING_LIMIT = 25

# Stored column length limits (characters) of the raw tick table.
MAX_CURRENCY_LEN = 10
MAX_SOURCE_LEN = 50
MAX_NAME_LEN = 255

# Days raw ticks and candles are kept.
RETENTION_DAYS = 14

# Required keys of a listed coin (every coin key but maxSupply), in payload order.
REQUIRED_COIN_KEYS = [
    "id", "name", "symbol", "cmcRank", "marketPairCount", "circulatingSupply",
    "totalSupply", "isActive", "lastUpdated", "dateAdded", "quotes",
]

# Required keys of a quote, in payload order.
REQUIRED_QUOTE_KEYS = [
    "name", "price", "volume24h", "marketCap", "percentChange1h",
    "percentChange24h", "percentChange7d", "lastUpdated",
]

# Payload coin fields and their snake-case names, in payload order.
COIN_FIELDS = [
    ("id", "id", "bigint"),
    ("name", "name", "string"),
    ("symbol", "symbol", "string"),
    ("cmcRank", "cmc_rank", "bigint"),
    ("marketPairCount", "market_pair_count", "bigint"),
    ("circulatingSupply", "circulating_supply", "double"),
    ("totalSupply", "total_supply", "double"),
    ("maxSupply", "max_supply", "double"),
    ("isActive", "is_active", "bigint"),
    ("lastUpdated", "last_updated", "string"),
    ("dateAdded", "date_added", "string"),
]

# Payload quote fields and their snake-case names, in payload order. The provider
# spells one key "fullyDilluttedMarketCap"; it is stored as fully_diluted_market_cap.
QUOTE_FIELDS = [
    ("name", "name", "string"),
    ("price", "price", "double"),
    ("volume24h", "volume_24h", "double"),
    ("marketCap", "market_cap", "double"),
    ("percentChange1h", "percent_change_1h", "double"),
    ("percentChange24h", "percent_change_24h", "double"),
    ("percentChange7d", "percent_change_7d", "double"),
    ("lastUpdated", "last_updated", "string"),
    ("percentChange30d", "percent_change_30d", "double"),
    ("percentChange60d", "percent_change_60d", "double"),
    ("percentChange90d", "percent_change_90d", "double"),
    ("fullyDilluttedMarketCap", "fully_diluted_market_cap", "double"),
    ("marketCapByTotalSupply", "market_cap_by_total_supply", "double"),
    ("dominance", "dominance", "double"),
    ("turnover", "turnover", "double"),
    ("ytdPriceChangePercentage", "ytd_price_change_percentage", "double"),
    ("percentChange1y", "percent_change_1y", "double"),
]


def _ddl(fields, pick) -> str:
    return ", ".join(f"`{pick(f)}` {f[2]}" for f in fields)


# A coin as the provider sends it; quotes stay JSON text until their keys are checked.
PAYLOAD_COIN_DDL = _ddl(COIN_FIELDS, lambda f: f[0]) + ", `quotes` array<string>"
PAYLOAD_QUOTE_DDL = _ddl(QUOTE_FIELDS, lambda f: f[0])

# A normalized coin as it travels in a listing envelope.
QUOTE_RECORD_DDL = _ddl(QUOTE_FIELDS, lambda f: f[1])
COIN_RECORD_DDL = _ddl(COIN_FIELDS, lambda f: f[1]) + f", `quotes` array<struct<{QUOTE_RECORD_DDL}>>"

# A candle record as it travels in a candle envelope.
CANDLE_RECORD_DDL = (
    "name string, symbol string, open double, high double, low double, close double, "
    "record_datetime string"
)

RAW_TICK_COLUMNS = [
    "currency", "timestamp", "source", "name",
    "circulating_supply", "total_supply", "max_supply",
    "price", "volume_24", "market_cap",
    "percent_change_1h", "percent_change_24h", "percent_change_7d",
    "percent_change_30d", "percent_change_60d", "percent_change_90d", "percent_change_1y",
]

RAW_TICK_DDL = (
    "currency string, timestamp timestamp, source string, name string, "
    "circulating_supply double, total_supply double, max_supply double, "
    "price double, volume_24 double, market_cap double, "
    "percent_change_1h double, percent_change_24h double, percent_change_7d double, "
    "percent_change_30d double, percent_change_60d double, percent_change_90d double, "
    "percent_change_1y double"
)

RAW_CANDLE_COLUMNS = ["id", "name", "symbol", "open", "high", "low", "close", "record_datetime"]

RAW_CANDLE_DDL = (
    "id string, name string, symbol string, open double, high double, low double, "
    "close double, record_datetime timestamp"
)

PRICE_HISTORY_COLUMNS = ["record_datetime", "name", "symbol", "price", "volume", "market_cap", "source"]
OHLC_HISTORY_COLUMNS = ["record_datetime", "name", "symbol", "open", "high", "low", "close"]

RESPONSE_DDL = "poll_id bigint, source string, polled_at timestamp, pair string, status int, body string"

TOPIC_MESSAGE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)

POLL_LOG_DDL = (
    "poll_id bigint, source string, polled_at timestamp, requests bigint, failed_requests bigint, "
    "items bigint, payload_bytes bigint, fetch_seconds double, total_seconds double"
)


def struct_type(ddl: str) -> StructType:
    """Parse a Spark DDL column list into a StructType."""
    return StructType.fromDDL(ddl)
