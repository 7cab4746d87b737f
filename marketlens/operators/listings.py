"""Listing snapshots: the security universe, conforming quotes to bars, backfill.

A listing snapshot is one row per (day, board, security). Rows not yet filled
carry NULL measures, marked by a NULL turnover rate; they can be completed
from that day's bar of the same security.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import nan_to_null
from marketlens.operators.bars import unique_bars

# The four board code lists that make up the A-share universe:
# Shanghai A, Shenzhen A, ChiNext and STAR.
LISTING_BOARDS = ("沪A", "深A", "创业板", "科创板")

# The twelve columns of a quote conformed to the bar schema, in order.
BAR_LIKE_COLUMNS = [
    "symbol",
    "name",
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

# Measures a backfill takes from the day's bar.
FILLED_FROM_BAR = ["open", "close", "high", "low", "volume", "amount"]
# Quote volume is in lots of 100 shares; bar volume is in shares.
SHARES_PER_LOT = 100


def listing_union(quotes: DataFrame, boards: Sequence[str] = LISTING_BOARDS) -> DataFrame:
    """One row per symbol listed under any of ``boards`` on any day, with ``board_count``."""
    listed = quotes.filter(F.col("board").isin(list(boards))).select("symbol", "board").distinct()
    return listed.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("board_count"))


def listed_symbols(quotes: DataFrame) -> DataFrame:
    """Distinct symbols listed under any board on any day."""
    return quotes.select("symbol").distinct()


def quote_to_bar(quotes: DataFrame) -> DataFrame:
    """Quotes in the bar schema: today's open as open, last price as close."""
    return quotes.select("trade_date", "board", *BAR_LIKE_COLUMNS)


def market_of(symbol: str | F.Column) -> F.Column:
    """'sh' for codes starting with 6, else 'sz'."""
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.when(s.startswith("6"), F.lit("sh")).otherwise(F.lit("sz"))


def fill_from_bars(quotes: DataFrame, bars: DataFrame, missing: F.Column | None = None) -> DataFrame:
    """Complete unfilled quote rows from the same security's bar of that day.

    A row is unfilled when ``missing`` holds (default: NULL turnover rate).
    It takes open, close, high, low and amount from the bar (NaN as NULL) and
    volume = bar volume // 100; the other measures stay NULL. Rows without a
    bar, and filled rows, are unchanged. Adds ``filled``. Only bars of days that
    ``quotes`` has are looked at, so a faulty bar of another day does no harm.
    """
    missing = F.col("turnover_rate").isNull() if missing is None else missing
    bars = bars.join(quotes.select("trade_date").distinct(), "trade_date", "left_semi")
    day_bars = unique_bars(bars).select(
        F.col("market").alias("__market"),
        F.col("symbol").alias("__symbol"),
        F.col("trade_date").alias("__date"),
        *[F.col(c).alias(f"__bar_{c}") for c in FILLED_FROM_BAR],
    )
    flagged = quotes.withColumn("__missing", missing).withColumn("__market_key", market_of("symbol"))
    joined = flagged.join(
        day_bars,
        (F.col("__missing"))
        & (F.col("__market_key") == F.col("__market"))
        & (F.col("symbol") == F.col("__symbol"))
        & (F.col("trade_date") == F.col("__date")),
        "left",
    )
    filled = F.col("__missing") & F.col("__symbol").isNotNull()
    out = joined
    for c in FILLED_FROM_BAR:
        bar_value = F.col(f"__bar_{c}")
        if c == "volume":
            bar_value = F.floor(bar_value / F.lit(SHARES_PER_LOT)).cast("long")
        elif c == "amount":
            bar_value = nan_to_null(bar_value)
        out = out.withColumn(c, F.when(filled, bar_value).otherwise(F.col(c)))
    out = out.withColumn("filled", filled)
    return out.select(*quotes.columns, "filled")


def fill_progress(quotes: DataFrame) -> DataFrame:
    """Per day and board: rows, rows missing measures, percent missing, last fetch."""
    return (
        quotes.groupBy("trade_date", "board")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("turnover_rate").isNull()).alias("missing"),
            F.max("fetched_at").alias("last_fetched"),
        )
        .select(
            "trade_date",
            "board",
            F.col("total").cast("long"),
            F.col("missing").cast("long"),
            (F.col("missing") / F.col("total") * F.lit(100.0)).alias("pct_missing"),
            "last_fetched",
        )
    )


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The latest fetch per (day, board, security); a row without a turnover rate
    never replaces one that has it."""
    rank = F.struct(F.col("turnover_rate").isNotNull(), F.col("fetched_at"))
    cols = [c for c in quotes.columns if c not in ("trade_date", "board", "symbol")]
    latest = quotes.groupBy("trade_date", "board", "symbol").agg(
        F.max_by(F.struct(*cols), rank).alias("__row")
    )
    return latest.select("trade_date", "board", "symbol", "__row.*")


def live_snapshot(quotes: DataFrame, start, as_of) -> DataFrame:
    """The listing snapshot as the live feed shows it at ``as_of``.

    Keeps the fetches of ``as_of``'s day made from ``start`` up to ``as_of``
    (both local timestamps) and, per board and security, the latest of them
    (a fetch with a turnover rate beats one without), in the bar layout with
    the quote time beside it: ``trade_date``, ``board``, the twelve bar
    columns and ``fetched_at``. The day is a literal, so the scan reads only
    that day's partition or row groups.
    """
    day = as_of.date()
    fetched = F.col("fetched_at")
    today = quotes.filter(
        (F.col("trade_date") == F.lit(day))
        & (fetched >= F.lit(start).cast("timestamp_ntz"))
        & (fetched <= F.lit(as_of).cast("timestamp_ntz"))
    )
    latest = latest_quotes(today.select("trade_date", *BAR_LIKE_COLUMNS, "board", "fetched_at"))
    return latest.select("trade_date", "board", *BAR_LIKE_COLUMNS, "fetched_at")
