"""Landed tables: names, schemas and a loader.

Every job reads Parquet tables named ``<data_dir>/<name>.parquet``. Schemas
are fixed here so that codes keep their leading zeros and dates stay dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSION_DAYS = T.StructType([T.StructField("trade_date", T.DateType())])

SZSE_DAILY = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("total_value", T.DoubleType()),
        T.StructField("float_value", T.DoubleType()),
    ]
)

SSE_DAILY = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("metric", T.StringType()),
        T.StructField("stock", T.DoubleType()),
        T.StructField("main_a", T.DoubleType()),
        T.StructField("main_b", T.DoubleType()),
        T.StructField("star", T.DoubleType()),
        T.StructField("repurchase", T.DoubleType()),
    ]
)

_OHLC = [
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
]

DAILY_BARS = T.StructType(
    [
        T.StructField("market", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *_OHLC,
        T.StructField("volume", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

BOARD_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *_OHLC,
        T.StructField("volume", T.LongType()),
        T.StructField("amount", T.DoubleType()),
    ]
)

INDEX_BARS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        *_OHLC,
        T.StructField("amount", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("hk_stock_amount", T.DoubleType()),
    ]
)

QUOTE_MEASURES = [
    "open",
    "close",
    "high",
    "low",
    "volume",
    "amount",
    "amplitude",
    "change_pct",
    "change",
    "turnover_rate",
]

QUOTE_SNAPSHOTS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("board", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("amplitude", T.DoubleType()),
        T.StructField("change_pct", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("turnover_rate", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

STATEMENT_ROWS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("contract", T.StringType()),
        T.StructField("trade_date", T.StringType()),
        T.StructField("trade_time", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("offset_flag", T.StringType()),
        T.StructField("lots", T.IntegerType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("fill_no", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "session_days": SESSION_DAYS,
    "szse_daily": SZSE_DAILY,
    "sse_daily": SSE_DAILY,
    "daily_bars": DAILY_BARS,
    "board_bars": BOARD_BARS,
    "index_bars": INDEX_BARS,
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "statement_rows": STATEMENT_ROWS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table; columns are selected in the fixed schema's order."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
