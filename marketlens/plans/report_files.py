"""The turnover report straight from its source files.

A desk keeps what the report needs as files: the session calendar as CSV, each
day's exchange summaries in a folder named for the day, and binary bar files,
one per security, board or index. This job reads them and returns the report
without landing anything. The report's sessions are worked out from the
calendar first, so only their summary folders are looked at, and only the
board and index files that the report shows are opened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import sessions as S
from marketlens.plans.report import MarketTables, ReportSettings, build_report, exchange_totals, report_dates
from marketlens.sources.bar_files import EXACT_EXTENDED, EXACT_STANDARD, RecordLayout, read_bar_files
from marketlens.sources.files import SSE_SUMMARY_COLUMNS, SZSE_SUMMARY_COLUMNS, read_calendar_csv, read_daily_tables


@dataclass(frozen=True)
class ReportFiles:
    """Where the source files lie, and the record layouts of the bar files.

    A day's exchange summary is ``<root>/<yyyyMMdd>/<file>``; a bar file is named
    for its security (market and code), board or index.
    """

    calendar: str
    szse_root: str
    sse_root: str
    securities: str
    boards: str
    indexes: str
    szse_file: str = "szse_summary.csv"
    sse_file: str = "shse_summary.csv"
    standard: RecordLayout = EXACT_STANDARD
    extended: RecordLayout = EXACT_EXTENDED


class UnpublishedSessions(ValueError):
    """Sessions of the report whose exchange summaries are missing or incomplete."""


def _tables(spark: SparkSession, files: ReportFiles, cfg: ReportSettings) -> MarketTables:
    calendar = read_calendar_csv(spark, files.calendar)
    dates = S.window_dates(S.recent_sessions(calendar, cfg.as_of, cfg.close_hour, cfg.floor, cfg.n, cfg.today_counts))
    boards = read_bar_files(
        spark, files.boards, files.standard, named_by_market=False, turnover={"amount": "amount"},
        symbols=[cfg.micro_cap_board, cfg.hundred_yuan_board],
    )
    index_turnover = {"amount": "amount", "hk_stock_amount": "hk_stock_amount"}
    return MarketTables(
        calendar=S.dates_frame(spark, dates),
        szse=read_daily_tables(spark, files.szse_root, files.szse_file, SZSE_SUMMARY_COLUMNS, dates),
        sse=read_daily_tables(spark, files.sse_root, files.sse_file, SSE_SUMMARY_COLUMNS, dates),
        daily_bars=read_bar_files(spark, files.securities, files.standard, cfg.prefixes, turnover={"amount": "amount"}),
        board_bars=boards.withColumn("name", F.col("symbol")),  # the files hold no names
        index_bars=read_bar_files(
            spark, files.indexes, files.extended, named_by_market=False, turnover=index_turnover, symbols=[cfg.index_symbol]
        ),
    )


def report_from_files(spark: SparkSession, files: ReportFiles, strict: bool = False, **settings) -> DataFrame:
    """The rows of ``turnover_report`` for the same settings, from source files alone.

    A session whose summaries are missing or incomplete keeps its row, with
    NULL shares; with ``strict`` it fails the job, which names the sessions.
    """
    cfg = ReportSettings(**settings)
    tables = _tables(spark, files, cfg)
    if strict:
        totals = exchange_totals(tables, report_dates(tables, cfg), cfg)
        missing = S.window_dates(totals.filter(~F.col("ready")))
        if missing:
            raise UnpublishedSessions(f"not published yet: {', '.join(map(str, missing))}")
    return build_report(tables, cfg).report
