"""Which rows count, on small made-up tables: repeats, off-session days, unfilled quotes."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens import tables
from marketlens.operators import sessions as S
from marketlens.plans import market, report
from marketlens.storage import new_output_dir

DAY, SATURDAY = dt.date(2025, 11, 5), dt.date(2025, 11, 8)


def _folder(spark, **rows) -> str:
    """A data folder of whole tables; cells not given are NULL."""
    folder = new_output_dir(spark, "test-tables")
    for name, cells in rows.items():
        schema = getattr(tables, name.upper())
        data = [tuple(row.get(f.name) for f in schema) for row in cells]
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _bar(**values):
    return {"open": 1.0, "high": 1.0, "low": 1.0, "close": 1.0, "volume": 100, "amount": 5e8} | values


def test_rows_that_differ_in_another_column_stay_apart(spark):
    board = _bar(symbol="880823", name="微盘股", trade_date=DAY)
    security = _bar(market="sz", symbol="000001", trade_date=DAY)
    folder = _folder(
        spark,
        board_bars=[board, board, board | {"open": 2.0}],
        daily_bars=[security, security, security | {"volume": 7}],
        session_days=[{"trade_date": DAY}],
    )
    scanned = [(r.source, r.symbol, r.amount) for r in market.bar_range_scan(spark, folder).collect()]
    assert sorted(scanned) == [("board", "880823", 5e8)] * 2 + [("stock", "000001", 5e8)] * 2
    covered = market.board_coverage(spark, folder, "2025-11-05", "2025-11-08")
    assert [tuple(r) for r in covered.collect()] == [("880823", "微盘股", DAY, 5e8)] * 2


def test_bars_on_other_days_play_no_part_in_the_reconciliation(spark):
    bar = _bar(market="sh", symbol="600000", trade_date=DAY)
    clash = [bar | {"trade_date": SATURDAY}, bar | {"trade_date": SATURDAY, "amount": 1.0}]
    folder = _folder(spark, daily_bars=[bar, *clash], session_days=[{"trade_date": DAY}], szse_daily=[], sse_daily=[], board_bars=[], index_bars=[])
    got = {r.market: r.bars_yi for r in report.turnover_reconciliation(spark, folder).collect()}
    assert got == {"sh": 5.0, "sz": 0.0}


def test_now_is_the_exchange_clock():
    now = S.to_datetime("now")
    assert now.tzinfo is None
    assert abs(now - (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=8)).replace(tzinfo=None)) < dt.timedelta(minutes=1)
    with pytest.raises(ValueError):
        S.to_datetime("soon")
