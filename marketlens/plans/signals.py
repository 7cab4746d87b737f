"""What shifts in turnover foretell: for the indexes, and for the trades of each account.

Every session has a label for each report segment: red if the segment's share
of market turnover rose, green if it fell, black otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import round_half_even, sign_label
from marketlens.operators import journal_stats as JS
from marketlens.operators import sessions as S
from marketlens.operators import turnover as T
from marketlens.operators.bars import unique_rows
from marketlens.plans.journal import stored_reconciled_journal
from marketlens.plans.report import MarketTables, ReportSettings, exchange_totals, period_dates, segment_series


def flow_labels(t: MarketTables, segments: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """``trade_date``, ``segment`` and ``label`` of the given segments' turnover (see ``segment_series``)."""
    totals = exchange_totals(t, dates, ReportSettings())
    changes = T.share_change(T.turnover_share(segments, totals))
    return changes.select("trade_date", "segment", sign_label(round_half_even("change")).alias("label"))


def next_returns(index_bars: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Per index and session, the index's return in percent on the session after it, where both have a close."""
    bars = index_bars.filter(S.in_dates("trade_date", dates))
    keyed = unique_rows(bars, ["symbol", "trade_date"], T.INDEX_VALUES, "index_bars")
    closes = keyed.filter((F.col("close") > 0) & ~F.isnan("close")).select("symbol", "trade_date", "close")
    following = index_bars.sparkSession.createDataFrame(list(zip(dates, dates[1:])), "trade_date date, next date")
    after = closes.select("symbol", F.col("trade_date").alias("next"), F.col("close").alias("after"))
    both = closes.join(following, "trade_date").join(after, ["symbol", "next"])
    return both.select("symbol", "trade_date", ((F.col("after") / F.col("close") - 1) * 100).alias("next_return"))


def flow_signal_test(spark: SparkSession, data_dir: str, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST) -> DataFrame:
    """Per segment, label and index: how the index moved on the sessions that followed."""
    t = MarketTables.load(spark, data_dir)
    dates = period_dates(t, first, last)
    labels = flow_labels(t, segment_series(t, dates, ReportSettings()), dates)
    return (
        labels.join(next_returns(t.index_bars, dates), "trade_date")
        .groupBy("segment", "label", "symbol")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("next_return") > 0).alias("up"), F.avg("next_return").alias("mean_return"))
    )


def label_before(labels: DataFrame, day: Column, dates: Sequence[dt.date]) -> tuple[DataFrame, Column]:
    """Labels by calendar day, each up to the next session, and the key under which ``day`` finds the last one before it."""
    beyond = dates[-1] + dt.timedelta(days=1) if dates else None
    spans = labels.sparkSession.createDataFrame(list(zip(dates, [*dates[1:], beyond])), "trade_date date, until date")
    days = labels.join(spans, "trade_date").select(F.explode(F.sequence(F.date_add("trade_date", 1), "until")).alias("day"), "label")
    return days, F.when(day.isNotNull(), F.least(day, F.lit(beyond)))


def journal_by_flow(spark: SparkSession, data_dir: str, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST) -> DataFrame:
    """Per account, opening side and flow: round trips opened after micro-caps had gained or lost turnover share.

    The flow is the label of the last session before the day of opening, black
    if there is none.
    """
    t = MarketTables.load(spark, data_dir)
    dates = period_dates(t, first, last)
    board = T.board_turnover(t.board_bars, dates, [T.MICRO_CAP_BOARD])
    micro_cap = board.select("trade_date", F.lit("micro_cap").alias("segment"), F.col("amount_yi").alias("segment_yi"))
    days, key = label_before(flow_labels(t, micro_cap, dates), F.col("open_date"), dates)
    trips = stored_reconciled_journal(spark, data_dir)[0].trips
    return (
        trips.withColumn("day", key)
        .join(days, "day", "left")
        .withColumn("flow", F.coalesce("label", F.lit("black")))
        .groupBy("account", "open_side", "flow")
        .agg(*JS.trip_totals(trips))
        .fillna(0, ["pnl"])
    )
