"""The turnover report and the per-session series it is built from.

``turnover_report`` answers: over the last 28 sessions, what share of
Shanghai + Shenzhen A-share turnover went to the CSI 300, micro-caps,
hundred-yuan securities and the day's 20 most traded securities, and how did each
share move from the session before?

The window's dates are known before any bar is read, so every bar scan
carries ``trade_date IN (...)`` down to Parquet; the one exchange fed by the
large bar table is the per-day top-N, which Spark limits map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import tables
from marketlens.functions import YI, nan_to_null, ratio_pct
from marketlens.operators import bars as B
from marketlens.operators import sessions as S
from marketlens.operators import summaries as X
from marketlens.operators import turnover as T
from marketlens.operators.listings import listed_symbols
from marketlens.storage import new_output_dir


@dataclass
class MarketTables:
    calendar: DataFrame
    szse: DataFrame
    sse: DataFrame
    daily_bars: DataFrame
    board_bars: DataFrame
    index_bars: DataFrame
    quotes: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> MarketTables:
        return cls(
            calendar=tables.load(spark, data_dir, "session_days"),
            szse=tables.load(spark, data_dir, "szse_daily"),
            sse=tables.load(spark, data_dir, "sse_daily"),
            daily_bars=tables.load(spark, data_dir, "daily_bars"),
            board_bars=tables.load(spark, data_dir, "board_bars"),
            index_bars=tables.load(spark, data_dir, "index_bars"),
        )


@dataclass
class ReportSettings:
    """Where the report's sessions and segments come from."""

    as_of: str = S.DEFAULT_AS_OF
    close_hour: int | None = S.DEFAULT_CLOSE_HOUR
    floor: str | None = S.DEFAULT_FLOOR
    n: int = S.DEFAULT_SESSIONS
    today_counts: bool = True
    index_symbol: str = T.CSI300_SYMBOL
    micro_cap_board: str = T.MICRO_CAP_BOARD
    hundred_yuan_board: str = T.HUNDRED_YUAN_BOARD
    boards_by_name: bool = False
    micro_cap_name: str = T.MICRO_CAP_NAME
    hundred_yuan_name: str = T.HUNDRED_YUAN_NAME
    prefixes: Sequence[str] = B.UNIVERSE_PREFIXES
    universe_from_listings: bool = False
    top_n: int = B.TOP_N
    min_rows: int = X.SZSE_MIN_ROWS


DRAFT = ReportSettings(close_hour=None, floor=None, n=S.DRAFT_SESSIONS, today_counts=False,
                       boards_by_name=True, universe_from_listings=True)


def report_dates(t: MarketTables, cfg: ReportSettings) -> list[dt.date]:
    window = S.recent_sessions(t.calendar, cfg.as_of, cfg.close_hour, cfg.floor, cfg.n, cfg.today_counts)
    return S.window_dates(window)


def period_dates(t: MarketTables, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST) -> list[dt.date]:
    return S.window_dates(S.session_range(t.calendar, first, last))


def top_n_for_dates(
    daily_bars: DataFrame,
    dates: Sequence[dt.date],
    n: int = B.TOP_N,
    prefixes: Sequence[str] | None = B.UNIVERSE_PREFIXES,
    universe: DataFrame | None = None,
    strict: bool = True,
) -> DataFrame:
    """Per-day top-N members over the universe rows dated in ``dates``.

    ``strict`` fails on a bar key that holds differing rows; otherwise the
    largest amount of a key counts, so a security takes one place a day.
    """
    bars = daily_bars.filter(S.in_dates("trade_date", dates))
    if prefixes is not None:
        bars = B.universe_filter(bars, prefixes)
    if universe is not None:
        bars = bars.join(universe, "symbol", "left_semi")
    if strict:
        clean = B.unique_bars(bars)
    else:
        clean = bars.groupBy("trade_date", "market", "symbol").agg(F.max(nan_to_null("amount")).alias("amount"))
    return B.top_n_members(clean, n)


def top_n_turnover_series(
    t: MarketTables, dates: Sequence[dt.date], cfg: ReportSettings, strict: bool = True
) -> DataFrame:
    """Per session: the top-N turnover sum in yi (0 on an empty day) and members."""
    universe = listed_symbols(t.quotes) if cfg.universe_from_listings else None
    prefixes = None if cfg.universe_from_listings else cfg.prefixes
    members = top_n_for_dates(t.daily_bars, dates, cfg.top_n, prefixes, universe, strict)
    sessions = S.dates_frame(t.calendar.sparkSession, dates)
    per_day = B.top_n_sums(members)
    return B.fill_sessions(per_day, sessions, {"amount_yi": "double", "members": "int"})


def segment_series(t: MarketTables, dates: Sequence[dt.date], cfg: ReportSettings) -> DataFrame:
    """Long per-session segment turnover: ``trade_date``, ``segment``, ``segment_yi``."""
    csi = T.index_turnover(t.index_bars, dates, cfg.index_symbol)
    if cfg.boards_by_name:
        key, micro, hundred = "name", cfg.micro_cap_name, cfg.hundred_yuan_name
        boards = T.board_turnover_by_name(t.board_bars, dates, [micro, hundred])
    else:
        key, micro, hundred = "symbol", cfg.micro_cap_board, cfg.hundred_yuan_board
        boards = T.board_turnover(t.board_bars, dates, [micro, hundred])
    # Both boards come from one scan; each row is labelled with its segment.
    label = F.when(F.col(key) == F.lit(micro), F.lit("micro_cap")).otherwise(F.lit("hundred_yuan"))
    board_segments = boards.select("trade_date", label.alias("segment"), F.col("amount_yi").alias("segment_yi"))
    top = top_n_turnover_series(t, dates, cfg)
    sessions = S.dates_frame(t.calendar.sparkSession, dates)
    return T.segment_frame(sessions, {"csi300": csi, "top20": top}).unionByName(board_segments)


def exchange_totals(t: MarketTables, dates: Sequence[dt.date], cfg: ReportSettings) -> DataFrame:
    sessions = S.dates_frame(t.calendar.sparkSession, dates)
    szse = t.szse.filter(S.in_dates("trade_date", dates))
    sse = t.sse.filter(S.in_dates("trade_date", dates))
    return X.exchange_totals(sessions, szse, sse, cfg.min_rows)


@dataclass
class ReportOutputs:
    report: DataFrame
    readiness: DataFrame
    labels: DataFrame
    shares: DataFrame


def build_report(t: MarketTables, cfg: ReportSettings) -> ReportOutputs:
    dates = report_dates(t, cfg)
    totals = exchange_totals(t, dates, cfg)
    shares = T.turnover_share(segment_series(t, dates, cfg), totals)
    changes = T.share_change(shares)
    report = T.pivot_report(changes)
    readiness = totals.select("trade_date", "szse_rows", "sse_ok", "ready")
    return ReportOutputs(report, readiness, T.sign_labels(report), changes)


def _with_quotes(spark: SparkSession, data_dir: str, cfg: ReportSettings) -> MarketTables:
    t = MarketTables.load(spark, data_dir)
    t.quotes = tables.load(spark, data_dir, "quote_snapshots") if cfg.universe_from_listings else None
    return t


def run_report(spark: SparkSession, data_dir: str, cfg: ReportSettings, out_dir: str | None = None) -> ReportOutputs:
    """Build the report; with ``out_dir``, also write it with its readiness and labels."""
    out = build_report(_with_quotes(spark, data_dir, cfg), cfg)
    if out_dir is not None:
        # The report is computed once; what is returned, and the labels, come from the written rows.
        out.report.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
        out.report = spark.read.schema(out.report.schema).parquet(f"{out_dir}/report")
        out.labels = T.sign_labels(out.report)
        out.readiness.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/readiness")
        out.labels.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/labels")
    return out


def turnover_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, **settings) -> DataFrame:
    """Per recent session: each segment's share of A-share turnover and its change (%).

    Written beside the report, to ``out_dir`` or a new shared folder: which
    sessions' exchange summaries are not ready yet, and the changes' sign labels.
    """
    out_dir = out_dir or new_output_dir(spark, "turnover-report")
    return run_report(spark, data_dir, ReportSettings(**settings), out_dir).report


def draft_turnover_report(spark: SparkSession, data_dir: str, as_of: str = S.DEFAULT_AS_OF) -> DataFrame:
    """The report with draft settings: ten sessions before today, boards by name,
    and the top-20 universe taken from the listing snapshots."""
    cfg = ReportSettings(**{**DRAFT.__dict__, "as_of": as_of})
    return run_report(spark, data_dir, cfg).report


def turnover_share(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per report session and segment: segment and total turnover in yi and the share (%)."""
    return run_report(spark, data_dir, ReportSettings(**settings)).shares.select(
        "trade_date", "segment", "segment_yi", "total_yi", "share"
    )


def share_change(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per report session and segment: unrounded share and its relative change (%)."""
    return run_report(spark, data_dir, ReportSettings(**settings)).shares.select(
        "trade_date", "segment", "share", "change"
    )


def sign_labels(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Per report session: red / green / black label of each rounded change column."""
    return run_report(spark, data_dir, ReportSettings(**settings)).labels


def segment_turnover_history(
    spark: SparkSession, data_dir: str, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST
) -> DataFrame:
    """Long table of the market total and every report segment in yi, every session."""
    t = MarketTables.load(spark, data_dir)
    return segment_history(t, period_dates(t, first, last))


def segment_history(t: MarketTables, dates: Sequence[dt.date]) -> DataFrame:
    """The market total and every report segment in yi on the given sessions: ``trade_date``, ``segment``, ``amount_yi``."""
    cfg = ReportSettings()
    totals = exchange_totals(t, dates, cfg).select(
        "trade_date", F.lit("total").alias("segment"), F.col("total_yi").alias("amount_yi")
    )
    segments = segment_series(t, dates, cfg).select(
        "trade_date", "segment", F.col("segment_yi").alias("amount_yi")
    )
    return totals.unionByName(segments)


def board_share_all(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Every concept board's turnover as a percent of the market total, per report session."""
    cfg = ReportSettings(**settings)
    t = MarketTables.load(spark, data_dir)
    dates = report_dates(t, cfg)
    totals = exchange_totals(t, dates, cfg)
    bars = B.unique_rows(t.board_bars.filter(S.in_dates("trade_date", dates)), ["symbol", "trade_date"], ["amount"], "board_bars")
    values = bars.select("symbol", "trade_date", (F.col("amount") / F.lit(YI)).alias("amount_yi"))
    boards = t.board_bars.select("symbol").distinct()
    aligned = S.align_to_sessions(values, boards, ["symbol"], dates)
    return aligned.join(totals.select("trade_date", "total_yi"), "trade_date", "left").select(
        "symbol", "trade_date", "amount_yi", ratio_pct("amount_yi", "total_yi").alias("share")
    )


# Series the report is built from, each as its own job.


def recent_sessions(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The last N completed sessions as of a local time, with a close hour and floor."""
    return S.recent_sessions(tables.load(spark, data_dir, "session_days"), **kw)


def calendar_align(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """One amount per security per report session: gaps NULL, other dates dropped."""
    cfg = ReportSettings(**settings)
    t = MarketTables.load(spark, data_dir)
    dates = report_dates(t, cfg)
    bars = t.daily_bars.filter(S.in_dates("trade_date", dates)).withColumn("amount", nan_to_null("amount"))
    keyed = B.unique_rows(bars, ["market", "symbol", "trade_date"], ["amount"], "daily_bars")
    symbols = t.daily_bars.select("market", "symbol").distinct()
    aligned = S.align_to_sessions(keyed.select("market", "symbol", "trade_date", "amount"), symbols, ["market", "symbol"], dates)
    return aligned.select("market", "symbol", "trade_date", "amount")


def index_turnover(spark: SparkSession, data_dir: str, symbol: str = T.CSI300_SYMBOL, **settings) -> DataFrame:
    """One index's turnover in yi per report session."""
    t = MarketTables.load(spark, data_dir)
    return T.index_turnover(t.index_bars, report_dates(t, ReportSettings(**settings)), symbol)


def board_turnover(
    spark: SparkSession, data_dir: str, boards: Sequence[str] = (T.MICRO_CAP_BOARD, T.HUNDRED_YUAN_BOARD), **settings
) -> DataFrame:
    """Given boards' turnover in yi per report session, all boards in one pass."""
    t = MarketTables.load(spark, data_dir)
    return T.board_turnover(t.board_bars, report_dates(t, ReportSettings(**settings)), boards)


def board_turnover_by_name(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = (T.MICRO_CAP_NAME, T.HUNDRED_YUAN_NAME),
    as_of: str = S.DEFAULT_AS_OF,
) -> DataFrame:
    """Boards chosen by exact name, turnover in yi per draft session.

    The draft report finds its boards by name rather than code; this is that
    series on its own (``name``, ``trade_date``, ``amount_yi``, NULL on a
    session without the board), so the name-to-board mapping can be checked
    session by session. A name holding differing rows on one day fails.
    """
    t = MarketTables.load(spark, data_dir)
    cfg = ReportSettings(**{**DRAFT.__dict__, "as_of": as_of})
    return T.board_turnover_by_name(t.board_bars, report_dates(t, cfg), list(names))


def _period_sessions(t: MarketTables, first: str, last: str) -> DataFrame:
    return S.session_range(t.calendar, first, last)


def market_total(spark: SparkSession, data_dir: str, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST) -> DataFrame:
    """Shenzhen + Shanghai A-share turnover per session; NULL until both have published."""
    t = MarketTables.load(spark, data_dir)
    return X.market_total(_period_sessions(t, first, last), t.szse, t.sse)


def snapshot_readiness(
    spark: SparkSession, data_dir: str, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST, min_rows: int = X.SZSE_MIN_ROWS
) -> DataFrame:
    """Per session: Shenzhen row count, Shanghai turnover row present, ready."""
    t = MarketTables.load(spark, data_dir)
    return X.snapshot_readiness(_period_sessions(t, first, last), t.szse, t.sse, min_rows)


def szse_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: Shenzhen main-board A + ChiNext A turnover in yi."""
    return X.szse_turnover(tables.load(spark, data_dir, "szse_daily"))


def sse_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: Shanghai main-board A + STAR turnover in yi from the first turnover row."""
    return X.sse_turnover(tables.load(spark, data_dir, "sse_daily"))


def sse_metric_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose Shanghai summary repeats the turnover row: value used, spread of the rest."""
    return X.sse_metric_conflicts(tables.load(spark, data_dir, "sse_daily"))


def universe_filter(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = B.UNIVERSE_PREFIXES) -> DataFrame:
    """Bars of the top-20 universe: market + code starts with a given prefix."""
    return B.universe_filter(tables.load(spark, data_dir, "daily_bars"), prefixes)


def top_n_turnover(
    spark: SparkSession, data_dir: str, n: int = B.TOP_N, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST
) -> DataFrame:
    """Per session: the summed turnover of the day's N most traded universe securities."""
    t = MarketTables.load(spark, data_dir)
    dates = period_dates(t, first, last)
    cfg = ReportSettings(top_n=n)
    return top_n_turnover_series(t, dates, cfg, strict=False)


def top_n_members(
    spark: SparkSession, data_dir: str, n: int = B.TOP_N, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST
) -> DataFrame:
    """The securities making up each session's top N by turnover, with their rank."""
    t = MarketTables.load(spark, data_dir)
    return top_n_for_dates(t.daily_bars, period_dates(t, first, last), n, strict=False)


def _period_bars(t: MarketTables, first: str, last: str, prefixes: Sequence[str]) -> DataFrame:
    """Bars of the sessions from ``first`` to ``last``; bars on other days play no part, not even in the checks."""
    in_period = F.col("trade_date").between(S.to_date(first), S.to_date(last))
    bars = B.universe_filter(t.daily_bars.filter(in_period), prefixes)
    return B.unique_bars(bars.join(_period_sessions(t, first, last), "trade_date", "left_semi"))


def turnover_movers(
    spark: SparkSession, data_dir: str, n: int = B.TOP_N, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST
) -> DataFrame:
    """Per session: the universe securities whose share of market turnover rose most since the session before."""
    t = MarketTables.load(spark, data_dir)
    bars = _period_bars(t, first, last, B.UNIVERSE_PREFIXES)
    return T.turnover_movers(bars, X.market_total(_period_sessions(t, first, last), t.szse, t.sse), n)


def turnover_reconciliation(
    spark: SparkSession, data_dir: str, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST
) -> DataFrame:
    """Per session and exchange: published A-share turnover, the sum of its bars, and the top-N universe's part."""
    t = MarketTables.load(spark, data_dir)
    totals = X.market_total(_period_sessions(t, first, last), t.szse, t.sse)
    return T.turnover_reconciliation(_period_bars(t, first, last, B.A_SHARE_PREFIXES), totals)


def amount_panel(
    spark: SparkSession, data_dir: str, n: int = 10, last: str = S.PERIOD_LAST, fill_zero: bool = False
) -> DataFrame:
    """Wide amount matrix: universe securities by the last ``n`` sessions up to ``last``."""
    t = MarketTables.load(spark, data_dir)
    window = S.recent_sessions(t.calendar, f"{last} 23:59", floor=None, n=n)
    dates = S.window_dates(window)
    universe = B.universe_filter(t.daily_bars)
    keyed = B.unique_bars(universe.filter(S.in_dates("trade_date", dates)))
    amounts = keyed.select(F.concat("market", "symbol").alias("code"), "trade_date", "amount")
    codes = universe.select(F.concat("market", "symbol").alias("code"), F.lit(None).cast("date").alias("trade_date"), F.lit(None).cast("double").alias("amount"))
    return T.amount_panel(amounts.unionByName(codes), dates, fill_zero)
