"""Turnover report pieces on small hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.functions import round_half_even, sign_label
from marketlens.operators import bars as B
from marketlens.operators import sessions as S
from marketlens.operators import summaries as X
from marketlens.operators import turnover as T

D = dt.date


def _calendar(spark):
    """Weekdays from 2025-09-01 to 2025-12-31, less a holiday week."""
    days = []
    d = D(2025, 9, 1)
    while d <= D(2025, 12, 31):
        if d.weekday() < 5 and not D(2025, 10, 1) <= d <= D(2025, 10, 8):
            days.append((d,))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(days, "trade_date date")


@pytest.mark.parametrize(
    "as_of, kwargs, first, last, n",
    [
        ("2025-12-05 15:00", {}, D(2025, 10, 29), D(2025, 12, 5), 28),
        ("2025-12-05 14:59", {}, D(2025, 10, 28), D(2025, 12, 4), 28),
        ("2025-10-15 16:00", {}, D(2025, 10, 13), D(2025, 10, 15), 3),
        ("2025-10-13 09:00", {}, None, None, 0),
    ],
)
def test_recent_sessions(spark, as_of, kwargs, first, last, n):
    rows = S.recent_sessions(_calendar(spark), as_of, **kwargs).collect()
    dates = sorted(r.trade_date for r in rows)
    assert len(dates) == n
    if n:
        assert (dates[0], dates[-1]) == (first, last)
        assert {r.trade_date: r.rank for r in rows}[last] == 1


def test_draft_sessions(spark):
    dates = sorted(r.trade_date for r in S.draft_sessions(_calendar(spark), "2025-12-05 16:00").collect())
    assert (dates[0], dates[-1], len(dates)) == (D(2025, 11, 21), D(2025, 12, 4), 10)


def test_rounding_follows_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (0.575,), (1.015,), (-0.001,)], "x double")
    got = [r.y for r in df.select(round_half_even("x", 2).alias("y")).collect()]
    assert got == [0.12, 0.55, 0.57, 1.01, 0.0]
    assert str(got[-1]) == "0.0"


def test_share_change_and_labels(spark):
    days = [D(2025, 10, 13), D(2025, 10, 14), D(2025, 10, 15), D(2025, 10, 16), D(2025, 10, 17),
            D(2025, 10, 20), D(2025, 10, 21), D(2025, 10, 22)]
    totals = [20000.0, 25000.0, 20000.0, 16000.0, 20000.0, 20000.0, 20000.0, 20000.0]
    segment = [5000.0, 5000.0, None, 0.0, 4000.0, 5000.0, 5000.1, 5000.9]
    seg = spark.createDataFrame([(d, "csi300", v) for d, v in zip(days, segment)], "trade_date date, segment string, segment_yi double")
    tot = spark.createDataFrame(list(zip(days, totals)), "trade_date date, total_yi double")
    changes = T.share_change(T.turnover_share(seg, tot))
    report = T.pivot_report(changes, segments=["csi300"])
    labels = T.sign_labels(report, segments=["csi300"])
    got = {r.trade_date: (r.csi300_share, r.csi300_change) for r in report.collect()}
    assert [got[d] for d in days] == [
        (25.0, None), (20.0, -20.0), (None, None), (0.0, None),
        (20.0, None), (25.0, 25.0), (25.0, 0.0), (25.0, 0.02),
    ]
    lab = {r.trade_date: r.csi300_label for r in labels.collect()}
    assert [lab[d] for d in days] == ["black", "green", "black", "black", "black", "red", "black", "red"]


def test_sign_label_treats_nan_and_text_as_black(spark):
    df = spark.createDataFrame([("1.5",), ("-0.2",), ("0",), ("NaN",), ("abc",), (None,)], "v string")
    assert [r.l for r in df.select(sign_label("v").alias("l")).collect()] == ["red", "green", "black", "black", "black", "black"]


def test_top_n_sums_skip_missing_and_never_add_a_tie(spark):
    rows = [
        (D(2025, 1, 2), "sh", "600001", 5e8), (D(2025, 1, 2), "sh", "600002", 3e8),
        (D(2025, 1, 2), "sh", "600003", 3e8), (D(2025, 1, 2), "sh", "600004", 1e8),
        (D(2025, 1, 3), "sh", "600001", 4e8), (D(2025, 1, 3), "sh", "600002", None),
        (D(2025, 1, 6), "sh", "600001", None), (D(2025, 1, 6), "sh", "600002", float("nan")),
    ]
    amounts = spark.createDataFrame(rows, "trade_date date, market string, symbol string, amount double")
    sessions = spark.createDataFrame([(D(2025, 1, 2),), (D(2025, 1, 3),), (D(2025, 1, 6),)], "trade_date date")
    sums = B.fill_sessions(B.top_n_sums(B.top_n_members(amounts, 2)), sessions, {"amount_yi": "double", "members": "int"})
    got = {r.trade_date: (r.amount_yi, r.members) for r in sums.collect()}
    assert got == {D(2025, 1, 2): (8.0, 2), D(2025, 1, 3): (4.0, 1), D(2025, 1, 6): (0.0, 0)}


def test_universe_prefixes(spark):
    codes = [("sh", "600000"), ("sh", "688001"), ("sz", "000001"), ("sz", "300001"), ("sh", "000001"), ("sz", "002001")]
    df = spark.createDataFrame(codes, "market string, symbol string")
    assert sorted(tuple(r) for r in B.universe_filter(df).collect()) == sorted(codes[:4])


def test_exchange_totals_and_readiness(spark):
    day, short_day, empty_day = D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 6)
    cats = ["主板A股", "创业板A股", "股票"] + [f"other{i}" for i in range(11)]
    amounts = [6e11, 4e11, 1e11] + [1e9] * 11
    szse = [(day, i, c, 1, a, None, None) for i, (c, a) in enumerate(zip(cats, amounts))]
    szse += [(short_day, i, c, 1, a, None, None) for i, (c, a) in enumerate(zip(cats[:13], amounts[:13]))]
    sse = [(day, 0, "成交金额", None, 7000.0, None, 1500.0, None), (day, 1, "成交金额", None, 1.0, None, 1.0, None)]
    sse += [(short_day, 0, "成交金额", None, 7000.0, None, None, None)]
    szse_df = spark.createDataFrame(szse, "trade_date date, row_no int, category string, quantity bigint, amount double, total_value double, float_value double")
    sse_df = spark.createDataFrame(sse, "trade_date date, row_no int, metric string, stock double, main_a double, main_b double, star double, repurchase double")
    sessions = spark.createDataFrame([(day,), (short_day,), (empty_day,)], "trade_date date")
    got = {r.trade_date: r for r in X.exchange_totals(sessions, szse_df, sse_df).collect()}
    assert (got[day].sz_yi, got[day].sh_yi, got[day].total_yi, got[day].ready) == (10000.0, 8500.0, 18500.0, True)
    assert (got[short_day].szse_rows, got[short_day].ready, got[short_day].total_yi) == (13, False, None)
    assert (got[empty_day].szse_rows, got[empty_day].sse_ok, got[empty_day].ready) == (0, False, False)


def test_conflicting_bar_rows_fail(spark):
    rows = [("sh", "600000", D(2025, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, 5.0), ("sh", "600000", D(2025, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, 6.0)]
    bars = spark.createDataFrame(rows, "market string, symbol string, trade_date date, open double, high double, low double, close double, volume bigint, amount double")
    with pytest.raises(Exception, match="differing rows"):
        B.unique_bars(bars).collect()
    assert B.unique_bars(bars.limit(1).union(bars.limit(1))).count() == 1


def test_align_to_sessions_fills_gaps_with_null(spark):
    values = spark.createDataFrame([("880878", D(2025, 11, 11), 1.0), ("880878", D(2025, 11, 15), 9.0)], "symbol string, trade_date date, amount double")
    entities = spark.createDataFrame([("880878",), ("880823",)], "symbol string")
    dates = [D(2025, 11, 11), D(2025, 11, 12)]
    got = sorted((r.symbol, r.trade_date, r.amount) for r in S.align_to_sessions(values, entities, ["symbol"], dates).collect())
    assert got == [("880823", dates[0], None), ("880823", dates[1], None), ("880878", dates[0], 1.0), ("880878", dates[1], None)]


def test_movers_compare_with_the_session_just_before(spark):
    days = [dt.date(2025, 1, d) for d in (2, 3, 6)]
    totals = spark.createDataFrame(list(zip(days, (10.0, 10.0, 20.0))), "trade_date date, total_yi double")
    amounts = {"000001": (1e8, 2e8, 6e8), "000002": (1e8, None, 9e8), "000003": (3e8, 4e8, 2e8), "000004": (1e8, 1.5e8, 3e8)}
    rows = [("sz", symbol, day, x) for symbol, xs in amounts.items() for day, x in zip(days, xs)]
    bars = spark.createDataFrame(rows, "market string, symbol string, trade_date date, amount double")
    found = [(r.trade_date, r["rank"], r.symbol, round(r.share, 6), round(r.gain, 6)) for r in T.turnover_movers(bars, totals, 2).collect()]
    assert sorted(found) == [(days[1], 1, "000001", 20.0, 10.0), (days[1], 2, "000003", 40.0, 10.0), (days[2], 1, "000001", 30.0, 10.0)]


def test_published_turnover_against_bars(spark):
    day, empty = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    totals = spark.createDataFrame([(day, 8.0, None), (empty, 0.0, 5.0)], "trade_date date, sz_yi double, sh_yi double")
    bars = [("sz", "000001", 4e8), ("sz", "002001", 2e8), ("sz", "300001", None), ("sz", "300002", 0.0), ("sh", "600001", 1e8)]
    table = spark.createDataFrame([(*bar, day) for bar in bars], "market string, symbol string, amount double, trade_date date")
    assert {tuple(r) for r in T.turnover_reconciliation(table, totals).collect()} == {
        (day, "sz", 8.0, 2, 6.0, 4.0, 75.0),
        (day, "sh", None, 1, 1.0, 1.0, None),
        (empty, "sz", 0.0, 0, 0.0, 0.0, None),
        (empty, "sh", 5.0, 0, 0.0, 0.0, 0.0),
    }
