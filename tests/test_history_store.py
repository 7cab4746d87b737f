"""The stored turnover history on small made-up sources."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from marketlens import tables
from marketlens.plans import history_store as H
from marketlens.plans.report import MarketTables, period_dates, segment_history
from marketlens.storage import new_output_dir, partition_values

DAYS = [dt.date(2025, 11, d) for d in (3, 4, 5)]
PERIOD = ("2025-11-03", "2025-11-05")


@pytest.fixture
def sources(spark):
    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)

    bars = [{"market": "sh", "symbol": f"60000{i}", "trade_date": d, "amount": 1e8 * (i + 1)} for d in DAYS for i in range(3)]
    boards = [{"symbol": "880823", "name": "微盘股", "trade_date": d, "amount": 2e8} for d in DAYS]
    return MarketTables(
        calendar=spark.createDataFrame([(d,) for d in DAYS], "trade_date date"),
        szse=table(tables.SZSE_DAILY, [{"trade_date": d, "row_no": i, "category": "主板A股", "amount": 1e8} for d in DAYS for i in range(14)]),
        sse=table(tables.SSE_DAILY, [{"trade_date": d, "row_no": 0, "metric": "成交金额", "main_a": 5.0} for d in DAYS]),
        daily_bars=table(tables.DAILY_BARS, bars),
        board_bars=table(tables.BOARD_BARS, boards),
        index_bars=table(tables.INDEX_BARS, []),
    )


def _changes(spark, t, store):
    return sorted((r.trade_date.day, r.segment, r.old_yi, r.new_yi) for r in H.refresh_history(spark, t, store, *PERIOD).collect())


def test_only_changed_sessions_are_computed_and_only_changed_figures_listed(spark, sources, monkeypatch):
    store, computed = new_output_dir(spark, "test-history"), []
    monkeypatch.setattr(H, "segment_history", lambda t, dates: computed.append([d.day for d in dates]) or segment_history(t, dates))
    fourth = F.col("trade_date") == DAYS[1]
    late = replace(
        sources,
        daily_bars=sources.daily_bars.filter(~fourth | (F.col("symbol") != "600002")),
        szse=sources.szse.filter(~fourth),
        board_bars=sources.board_bars.withColumn("high", F.when(fourth, 1.0)),  # changes no figure
    )
    assert len(_changes(spark, late, store)) == 3 * 3 - 1
    assert _changes(spark, sources, store) == [(4, "top20", 3.0, 6.0), (4, "total", None, 19.0)]
    assert _changes(spark, replace(sources, daily_bars=sources.daily_bars.repartition(3)), store) == []
    assert computed == [[3, 4, 5], [4]]
    assert partition_values(spark, store, "version") == {"1", "2"}
    stored = H.read_version(spark, store, "history", H.HISTORY)
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, segment_history(sources, period_dates(sources, *PERIOD)).collect()), key=repr)


def test_a_session_that_left_the_calendar_goes(spark, sources):
    store = new_output_dir(spark, "test-history")
    _changes(spark, sources, store)
    gone = _changes(spark, replace(sources, calendar=sources.calendar.filter(F.col("trade_date") != DAYS[2])), store)
    assert gone == [(5, "micro_cap", 2.0, None), (5, "top20", 6.0, None), (5, "total", 19.0, None)]
    assert H.read_version(spark, store, "history", H.HISTORY).filter(F.col("trade_date") == DAYS[2]).count() == 0
