"""Explicit schemas of the landing tables and of the three warehouse tables.

Inputs are always read with these schemas, never inferred, so that a drifting
upstream file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(12, 4)
VOLATILITY = DecimalType(8, 4)

# Raw provider responses as landed: one row per bar, all rows of one response
# share delivery_id and fetched_at.
BAR_DELIVERIES = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("symbol", StringType()),
        StructField("Date", DateType()),
        StructField("Datetime", TimestampNTZType()),
        StructField("Open", DoubleType()),
        StructField("High", DoubleType()),
        StructField("Low", DoubleType()),
        StructField("Close", DoubleType()),
        StructField("Volume", DoubleType()),
    ]
)

TICKER_UNIVERSE = StructType(
    [
        StructField("symbol", StringType()),
        StructField("name", StringType()),
    ]
)

SECTOR_ASSIGNMENTS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("sector", StringType()),
        StructField("assigned_at", TimestampNTZType()),
    ]
)

SQL_STATEMENTS = StructType(
    [
        StructField("stmt_id", LongType()),
        StructField("asked_at", TimestampNTZType()),
        StructField("question", StringType()),
        StructField("raw_sql", StringType()),
    ]
)

PRICE_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampNTZType()),
        StructField("subject", StringType()),
        StructField("as_of", DateType()),
    ]
)

FACT_OHLCV = StructType(
    [
        StructField("symbol", StringType()),
        StructField("date", DateType()),
        StructField("open_price", PRICE),
        StructField("high_price", PRICE),
        StructField("low_price", PRICE),
        StructField("close_price", PRICE),
        StructField("volume", LongType()),
        StructField("adj_close", PRICE),
        StructField("volatility", VOLATILITY),
        StructField("year", IntegerType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_OHLCV.fields]
FACT_COLUMNS_NO_YEAR = [c for c in FACT_COLUMNS if c != "year"]

DIM_TICKERS = StructType(
    [
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("market", StringType()),
        StructField("sector", StringType()),
        StructField("first_date", DateType()),
        StructField("last_date", DateType()),
        StructField("avg_volume", LongType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

TICKER_COLUMNS = [f.name for f in DIM_TICKERS.fields]

DIMTIME = StructType(
    [
        StructField("date", DateType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("day", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("is_weekend", BooleanType()),
        StructField("is_month_end", BooleanType()),
    ]
)

CALENDAR_COLUMNS = [f.name for f in DIMTIME.fields]

# Storage limits of the warehouse columns.
SYMBOL_MAX_CHARS = 20
NAME_MAX_CHARS = 100
MARKET_MAX_CHARS = 20
SECTOR_MAX_CHARS = 50

# Tables a query writer may read, and the fact table among them.
WAREHOUSE_TABLES = ("dim_tickers", "dimtime", "fact_ohlcv")
FACT_TABLE = "fact_ohlcv"
