"""Listing snapshots on small hand-built quote fetches."""

from __future__ import annotations

import datetime as dt

from marketlens import tables
from marketlens.operators import listings as L

T = dt.datetime
D = dt.date


def _quote(day, board, symbol, fetched, close, rate, name="x"):
    return (day, board, symbol, name, 10.0, close, 11.0, 9.0, 100, 1e6, 1.0, 0.5, 0.05, rate, fetched)


def test_live_snapshot_takes_the_newest_fetch_of_the_day(spark):
    today = D(2025, 12, 31)
    rows = [
        # Two fetches during the session: the later one wins.
        _quote(today, "沪A", "600000", T(2025, 12, 31, 10, 0), 10.1, 0.3),
        _quote(today, "沪A", "600000", T(2025, 12, 31, 14, 0), 10.4, 0.5),
        # A later fetch without a turnover rate never replaces one with it.
        _quote(today, "深A", "000001", T(2025, 12, 31, 11, 0), 12.0, 0.7),
        _quote(today, "深A", "000001", T(2025, 12, 31, 14, 30), 12.5, None),
        # Only a fetch after the as-of time: the security is not in the snapshot.
        _quote(today, "创业板", "300001", T(2025, 12, 31, 16, 30), 20.0, 1.0),
        # The same security under a second board is its own row.
        _quote(today, "深A", "300001", T(2025, 12, 31, 9, 45), 19.5, None),
        # Yesterday's listing, and a copy of today's key dated yesterday.
        _quote(D(2025, 12, 30), "沪A", "600000", T(2025, 12, 30, 14, 0), 9.9, 0.4),
        _quote(today, "科创板", "688001", T(2025, 12, 30, 23, 0), 30.0, 0.9),
        # An exact repeat.
        _quote(today, "沪A", "600000", T(2025, 12, 31, 14, 0), 10.4, 0.5),
    ]
    quotes = spark.createDataFrame(rows, tables.QUOTE_SNAPSHOTS)
    out = L.live_snapshot(quotes, T(2025, 12, 31), T(2025, 12, 31, 16, 0))
    assert out.columns == ["trade_date", "board", *L.BAR_LIKE_COLUMNS, "fetched_at"]
    got = {(r.board, r.symbol): (r.close, r.turnover_rate, r.fetched_at) for r in out.collect()}
    assert got == {
        ("沪A", "600000"): (10.4, 0.5, T(2025, 12, 31, 14, 0)),
        ("深A", "000001"): (12.0, 0.7, T(2025, 12, 31, 11, 0)),
        ("深A", "300001"): (19.5, None, T(2025, 12, 31, 9, 45)),
    }


def test_live_snapshot_of_a_day_without_fetches_is_empty(spark):
    rows = [_quote(D(2025, 12, 30), "沪A", "600000", T(2025, 12, 30, 14, 0), 9.9, 0.4)]
    quotes = spark.createDataFrame(rows, tables.QUOTE_SNAPSHOTS)
    assert L.live_snapshot(quotes, T(2025, 12, 31), T(2025, 12, 31, 16, 0)).count() == 0
