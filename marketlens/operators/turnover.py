"""Turnover segments, shares of the market total and their changes.

Segments are kept long, ``(trade_date, segment, segment_yi)``, and only the
final report is pivoted to one column per segment. Every frame here is keyed
by session, so after the bar scans the work is on at most a few thousand rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import YI, ratio_pct, relative_change_pct, round_half_even, sign_label, starts_with_any
from marketlens.operators.bars import UNIVERSE_PREFIXES, unique_rows
from marketlens.operators.sessions import align_to_sessions, in_dates

# The report's segments: CSI 300 index, micro-cap board, hundred-yuan board
# and the day's 20 most traded securities, in report column order.
SEGMENTS = ("csi300", "micro_cap", "hundred_yuan", "top20")
CSI300_SYMBOL = "62#000300"
MICRO_CAP_BOARD = "880823"
HUNDRED_YUAN_BOARD = "880878"
MICRO_CAP_NAME = "微盘股"
HUNDRED_YUAN_NAME = "百元股"
# The index field hk_stock_amount is in millions of yuan: / 100 gives yi.
INDEX_AMOUNT_TO_YI = 100.0

INDEX_VALUES = ("open", "high", "low", "close", "amount", "volume", "hk_stock_amount")
BOARD_VALUES = ("name", "open", "high", "low", "close", "volume", "amount")


def index_turnover(index_bars: DataFrame, dates: Sequence[dt.date], symbol: str = CSI300_SYMBOL) -> DataFrame:
    """One index's turnover in yi per session; NULL when it has no bar that day."""
    bars = index_bars.filter((F.col("symbol") == F.lit(symbol)) & in_dates("trade_date", dates))
    keyed = unique_rows(bars, ["symbol", "trade_date"], INDEX_VALUES, "index_bars")
    values = keyed.select("symbol", "trade_date", (F.col("hk_stock_amount") / F.lit(INDEX_AMOUNT_TO_YI)).alias("amount_yi"))
    entities = index_bars.sparkSession.createDataFrame([(symbol,)], "symbol string")
    return align_to_sessions(values, entities, ["symbol"], dates).select("trade_date", "amount_yi")


def board_turnover(
    board_bars: DataFrame, dates: Sequence[dt.date], boards: Sequence[str] = (MICRO_CAP_BOARD, HUNDRED_YUAN_BOARD)
) -> DataFrame:
    """Given boards' turnover in yi per session, all boards in one pass."""
    bars = board_bars.filter(F.col("symbol").isin(list(boards)) & in_dates("trade_date", dates))
    keyed = unique_rows(bars, ["symbol", "trade_date"], BOARD_VALUES, "board_bars")
    values = keyed.select("symbol", "trade_date", (F.col("amount") / F.lit(YI)).alias("amount_yi"))
    entities = board_bars.sparkSession.createDataFrame([(b,) for b in boards], "symbol string")
    return align_to_sessions(values, entities, ["symbol"], dates).select("symbol", "trade_date", "amount_yi")


def board_turnover_by_name(board_bars: DataFrame, dates: Sequence[dt.date], names: Sequence[str]) -> DataFrame:
    """Boards chosen by exact name: ``name``, ``trade_date``, ``amount_yi``."""
    bars = board_bars.filter(F.col("name").isin(list(names)) & in_dates("trade_date", dates))
    keyed = unique_rows(
        bars, ["name", "trade_date"], [c for c in BOARD_VALUES if c != "name"] + ["symbol"], "board_bars"
    )
    values = keyed.select("name", "trade_date", (F.col("amount") / F.lit(YI)).alias("amount_yi"))
    entities = board_bars.sparkSession.createDataFrame([(n,) for n in names], "name string")
    return align_to_sessions(values, entities, ["name"], dates).select("name", "trade_date", "amount_yi")


def segment_frame(trade_dates: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """Union per-segment ``(trade_date, amount_yi)`` frames into the long layout."""
    frames = [df.select("trade_date", F.lit(name).alias("segment"), F.col("amount_yi").alias("segment_yi")) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def turnover_share(segments: DataFrame, totals: DataFrame) -> DataFrame:
    """Each segment as a percent of the market total; NULL on a NULL or zero total."""
    joined = segments.join(totals.select("trade_date", "total_yi"), "trade_date", "left")
    return joined.select(
        "trade_date", "segment", "segment_yi", "total_yi", ratio_pct("segment_yi", "total_yi").alias("share")
    )


def share_change(shares: DataFrame) -> DataFrame:
    """Relative change of each segment's share against the previous session, in percent.

    NULL on the first session, when either share is NULL and when the previous
    share is 0. The frame is one row per session and segment, so the window
    per segment holds one row per session.
    """
    w = Window.partitionBy("segment").orderBy("trade_date")
    return shares.withColumn("change", relative_change_pct(F.col("share"), F.lag("share").over(w)))


def turnover_movers(amounts: DataFrame, totals: DataFrame, n: int) -> DataFrame:
    """Per session, the ``n`` securities whose share of the market total rose most since the session before.

    ``totals`` has one row per session. A security without a share on the
    session just before has no gain; an earlier session never stands in.
    Equal gains rank by market, then symbol.
    """
    sessions = totals.select("trade_date", "total_yi", F.lag("trade_date").over(Window.orderBy("trade_date")).alias("__before"))
    shares = (
        amounts.withColumn("__yi", F.col("amount") / F.lit(YI))
        .join(sessions, "trade_date")
        .withColumn("share", ratio_pct("__yi", "total_yi"))
        .filter(F.col("share").isNotNull())
    )
    w = Window.partitionBy("market", "symbol").orderBy("trade_date")
    last = F.when(F.lag("trade_date").over(w) == F.col("__before"), F.lag("share").over(w))
    rank = F.row_number().over(Window.partitionBy("trade_date").orderBy(F.desc("gain"), "market", "symbol"))
    gains = shares.withColumn("gain", F.col("share") - last).filter(F.col("gain") > 0)
    return gains.withColumn("rank", rank).filter(F.col("rank") <= n).select("trade_date", "rank", "market", "symbol", "share", "gain")


def turnover_reconciliation(bars: DataFrame, totals: DataFrame, universe: Sequence[str] = UNIVERSE_PREFIXES) -> DataFrame:
    """Per session and exchange: the published turnover against the sum of its securities' bars.

    ``bars`` holds one row per A share and day; ``universe_yi`` is the part of
    their turnover with a market + code prefix in ``universe``.
    """
    published = totals.select(
        "trade_date", F.explode(F.create_map(F.lit("sh"), "sh_yi", F.lit("sz"), "sz_yi")).alias("market", "published_yi")
    )
    inside = starts_with_any(F.concat("market", "symbol"), universe)
    summed = bars.groupBy("trade_date", "market").agg(
        F.count_if(F.col("amount") > 0).alias("securities"),
        (F.sum("amount") / F.lit(YI)).alias("bars_yi"),
        (F.sum(F.when(inside, F.col("amount"))) / F.lit(YI)).alias("universe_yi"),
    )
    return (
        published.join(summed, ["trade_date", "market"], "left")
        .fillna(0, ["securities", "bars_yi", "universe_yi"])
        .withColumn("coverage", ratio_pct("bars_yi", "published_yi"))
    )


def pivot_report(changes: DataFrame, segments: Sequence[str] = SEGMENTS, places: int = 2) -> DataFrame:
    """One row per session: ``<segment>_share`` and ``<segment>_change``, rounded."""
    cols = []
    for s in segments:
        is_s = F.col("segment") == F.lit(s)
        cols.append(round_half_even(F.max(F.when(is_s, F.col("share"))), places).alias(f"{s}_share"))
        cols.append(round_half_even(F.max(F.when(is_s, F.col("change"))), places).alias(f"{s}_change"))
    return changes.groupBy("trade_date").agg(*cols)


def sign_labels(report: DataFrame, segments: Sequence[str] = SEGMENTS, places: int = 2) -> DataFrame:
    """Label each rounded change column: red above 0, green below, black otherwise."""
    return report.select(
        "trade_date",
        *[sign_label(round_half_even(F.col(f"{s}_change"), places)).alias(f"{s}_label") for s in segments],
    )


def amount_panel(
    amounts: DataFrame, dates: Sequence[dt.date], fill_zero: bool = False
) -> DataFrame:
    """Wide matrix: one row per ``code``, one ``d_yyyyMMdd`` column per session.

    ``amounts`` is keyed by ``code`` and ``trade_date``. The columns are the
    window's sessions, known before the scan, so the pivot needs no extra
    pass to discover them.
    """
    windowed = amounts.filter(in_dates("trade_date", dates))
    cols = []
    for d in dates:
        v = F.max(F.when(F.col("trade_date") == F.lit(d), F.col("amount")))
        cols.append((F.coalesce(v, F.lit(0.0)) if fill_zero else v).alias(f"d_{d:%Y%m%d}"))
    codes = amounts.select("code").distinct()
    if not cols:
        return codes
    return codes.join(windowed.groupBy("code").agg(*cols), "code", "left").select(
        "code",
        *[
            (F.coalesce(F.col(f"d_{d:%Y%m%d}"), F.lit(0.0)) if fill_zero else F.col(f"d_{d:%Y%m%d}")).alias(f"d_{d:%Y%m%d}")
            for d in dates
        ],
    )
