"""LIFO journal: a hand-worked statement, laws on random books, and a brute-force stack."""

from __future__ import annotations

import datetime as dt
import glob
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.operators import journal as J
from marketlens.operators import journal_stats as JS
from marketlens.plans.journal import write_ledger

ROW_SCHEMA = (
    "account string, file_name string, row_no int, contract string, trade_date string, trade_time string, "
    "side string, price double, offset_flag string, lots int, fee double"
)

# A made-up monthly statement: (row_no, contract, date, side, price, flag, lots, fee).
HAND_FILLS = [
    (1, "IM2512", "2025-10-13", "买", 7000.0, "开", 2, 60.0),
    (2, "IF2512", "2025-10-13", "买", 4500.0, "开", 1, 30.0),
    (3, "IM2512", "2025-10-13", "买", 7010.0, "开", 1, 31.0),
    (4, "IM2512", "2025-10-13", "卖", 7030.0, "平", 1, 32.0),
    (5, "IM2512", "2025-10-14", "卖", 6990.0, " 平", 3, 90.0),
    (6, "IM2603", "2025-10-15", "买", 6950.0, "开", 2, 62.0),
    (7, "IM2603", "2025-10-16", "卖", 6950.0, "平", 1, 30.0),
    (8, "IM2603", "2025-10-16", "卖　", 6960.0, "开", 1, 30.0),
]


def _rows(spark, fills, account="a", file_name="月度对账单202510.xlsx"):
    data = [(account, file_name, r, c, d, "10:00:00", s, p, f, n, fee) for r, c, d, s, p, f, n, fee in fills]
    return spark.createDataFrame(data, ROW_SCHEMA)


def _journal(spark, fills, book=J.ACCOUNT_BOOK):
    norm = J.normalize_fills(_rows(spark, fills))
    legs = J.pair_legs(J.match_lifo(norm, book), book)
    return norm, legs, J.pairs_from_legs(legs, book), J.open_lots_from_legs(legs, book)


def test_hand_worked_pairs_follow_lifo(spark):
    _, _, pairs, open_lots = _journal(spark, HAND_FILLS)
    got = sorted(
        (r.close_row_no, r.close_lot_no, r.open_row_no, r.open_lot_no, r.contract, r.open_fee, r.close_fee, r.pnl)
        for r in pairs.collect()
    )
    assert got == [
        (4, 1, 3, 1, "IM2512", 31.0, 32.0, 20.0),
        (5, 1, 1, 2, "IM2512", 30.0, 30.0, -10.0),
        (5, 2, 1, 1, "IM2512", 30.0, 30.0, -10.0),
        (6, 1, 5, 3, "IM2512", 30.0, 31.0, 40.0),
        (7, 1, 6, 2, "IM2603", 31.0, 30.0, 0.0),
    ]
    lots = [(r.row_no, r.lot_no, r.side, r.depth) for r in open_lots.collect()]
    assert lots == [(8, 1, "卖", 1)]


def test_hand_worked_statistics(spark):
    norm, legs, pairs, open_lots = _journal(spark, HAND_FILLS)
    stats = JS.overnight_stats(pairs, norm).collect()[0]
    assert (stats.pairs, stats.wins, stats.win_rate, stats.pnl) == (4, 1, 25.0, 20.0)
    status = JS.position_status(legs, pairs, open_lots).collect()[0]
    assert (status.status, status.open_lots, status.as_of_date) == ("short", 1, dt.date(2025, 10, 16))


def test_flat_book_is_dated_by_last_pair_opening(spark):
    norm, legs, pairs, open_lots = _journal(spark, HAND_FILLS[:7])
    status = JS.position_status(legs, pairs, open_lots).collect()[0]
    assert status.status == "flat"
    assert status.as_of_date == dt.date(2025, 10, 15)
    assert status.last_fill_date == dt.date(2025, 10, 16)


def test_no_overnight_pairs_gives_null_rate(spark):
    norm, _, pairs, _ = _journal(spark, HAND_FILLS[:4])
    stats = JS.overnight_stats(pairs, norm).collect()[0]
    assert stats.pairs == 0 and stats.win_rate is None and stats.pnl == 0.0


def test_per_contract_books_never_cross_expiries(spark):
    _, _, pairs, open_lots = _journal(spark, HAND_FILLS, J.CONTRACT_BOOK)
    assert sorted(r.pnl for r in pairs.collect()) == [-10.0, -10.0, 0.0, 10.0, 20.0]
    assert all(r.contract in ("IM2512", "IM2603") for r in pairs.collect())
    assert [(r.row_no, r.lot_no) for r in open_lots.collect()] == [(5, 3)]


def test_bad_side_fails_the_job(spark):
    bad = [(1, "IM2512", "2025-10-13", None, 7000.0, "开", 1, 30.0)]
    with pytest.raises(Exception, match="neither"):
        J.pair_legs(J.match_lifo(J.normalize_fills(_rows(spark, bad)))).collect()


def _brute_force(fills):
    """The plain semantics: one stack per account, walked fill by fill, lot by lot."""
    out, stacks = [], {}
    for acct, fname, row, contract, date, side, price, lots in sorted(fills, key=lambda f: (f[0], f[4], f[1], f[2])):
        stack = stacks.setdefault(acct, [])
        for lot in range(1, lots + 1):
            if not stack or stack[-1][3] == side:
                stack.append((fname, row, lot, side, price))
            else:
                o = stack.pop()
                pnl = price - o[4] if o[3] == "买" else o[4] - price
                out.append((acct, o[0], o[1], o[2], fname, row, lot, pnl))
    opens = sorted((a, s[0], s[1], s[2], i + 1) for a, st in stacks.items() for i, s in enumerate(st))
    return sorted(out), opens


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_books_match_a_stack(spark, seed):
    rng = random.Random(seed)
    fills = []
    for acct in ("A", "B", "C"):
        for f in range(rng.randint(1, 4)):
            day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 5))
            fname = f"交易明细_{day:%Y-%m-%d}_{f}.xlsx"
            for row in range(rng.randint(1, 12)):
                fills.append((acct, fname, row, "IM2503", day.isoformat(), rng.choice("买卖"), float(rng.randint(5000, 5100)), rng.randint(1, 4)))
    data = [(a, fn, r, c, d, "09:30:00", s, p, "开", n, 10.0 * n) for a, fn, r, c, d, s, p, n in fills]
    rows = spark.createDataFrame(data, ROW_SCHEMA)
    legs = J.pair_legs(J.match_lifo(J.normalize_fills(rows)))
    pairs = J.pairs_from_legs(legs).select(
        "account", "open_file_name", "open_row_no", "open_lot_no", "close_file_name", "close_row_no", "close_lot_no", "pnl"
    )
    expected_pairs, expected_open = _brute_force(fills)
    assert sorted(tuple(r) for r in pairs.collect()) == expected_pairs
    opens = J.open_lots_from_legs(legs).select("account", "file_name", "row_no", "lot_no", "depth")
    assert sorted(tuple(r) for r in opens.collect()) == expected_open
    total_lots = sum(f[-1] for f in fills)
    assert 2 * len(expected_pairs) + len(expected_open) == total_lots
    sides = {r.account: r.side for r in J.open_lots_from_legs(legs).select("account", "side").distinct().collect()}
    assert len(sides) == J.open_lots_from_legs(legs).select("account").distinct().count()


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_matching_continues_from_carried_open_lots(spark, seed):
    rng = random.Random(seed)
    fills = []
    for acct in ("A", "B", "C", "D"):
        for f in range(rng.randint(1, 6)):
            day = dt.date(2025, 1, 1) + dt.timedelta(days=f)
            fname = f"交易明细_{day:%Y-%m-%d}.xlsx"
            for row in range(rng.randint(1, 8)):
                fills.append((acct, fname, row, "IM2503", day.isoformat(), rng.choice("买卖"), float(rng.randint(5000, 5100)), rng.randint(1, 4)))
    data = [(a, fn, r, c, d, "09:30:00", s, p, "开", n, 10.0 * n) for a, fn, r, c, d, s, p, n in fills]
    norm = J.normalize_fills(spark.createDataFrame(data, ROW_SCHEMA))
    cut = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 4))
    # The earlier days are matched first; the later ones continue from the lots left open.
    first = J.pair_legs(J.match_lifo(norm.filter(F.col("trade_date") <= F.lit(cut))))
    carried = J.open_lots_from_legs(first)
    later = J.pair_legs(J.match_lifo(norm.filter(F.col("trade_date") > F.lit(cut)), carried=carried))
    cols = ["account", "open_file_name", "open_row_no", "open_lot_no", "close_file_name", "close_row_no", "close_lot_no", "pnl"]
    pairs = J.pairs_from_legs(first).select(*cols).unionByName(J.pairs_from_legs(later).select(*cols))
    expected_pairs, expected_open = _brute_force(fills)
    assert sorted(tuple(r) for r in pairs.collect()) == expected_pairs
    opens = J.open_lots_from_legs(later).select("account", "file_name", "row_no", "lot_no", "depth")
    assert sorted(tuple(r) for r in opens.collect()) == expected_open


def test_dates_from_file_names_and_cells(spark):
    rows = spark.createDataFrame(
        [
            ("a", "a_2025-10-13.xlsx", 0, "IM2512", "2025-10-09", "t", "买", 1.0, "开", 1, 1.0),
            ("a", "a_2025-10.xlsx", 0, "IM2512", "2025-10-09", "t", "买", 1.0, "开", 1, 1.0),
            ("a", "b_2024-13-01_2024-05-06.xlsx", 0, "IM2512", None, "t", "买", 1.0, "开", 1, 1.0),
            ("a", "m.xlsx", 1, "IM2512", "20250110", "t", "买", 1.0, "开", 1, 1.0),
            ("a", "m.xlsx", 2, "IM2512", "45943", "t", "买", 1.0, "开", 1, 1.0),
            ("a", "m.xlsx", 3, "IM2512", "2025-02-30", "t", "买", 1.0, "开", 1, 1.0),
        ],
        ROW_SCHEMA,
    )
    got = [r.trade_date for r in J.normalize_fills(rows).orderBy("file_name", "row_no").collect()]
    assert got == [
        dt.date(2025, 10, 13),
        dt.date(2025, 10, 9),
        dt.date(2024, 5, 6),
        dt.date(2025, 1, 10),
        dt.date(1899, 12, 30) + dt.timedelta(days=45943),
        None,
    ]


def test_white_space_is_removed_everywhere(spark):
    rows = _rows(spark, [(1, "IM2512", "2025-10-13", "\t买　", 1.0, " 平 今", 2, 3.0)])
    r = J.normalize_fills(rows).collect()[0]
    assert (r.side, r.offset_flag, r.fee_per_lot) == ("买", "平今", 1.5)


def test_zero_lot_fills_are_dropped(spark):
    rows = _rows(spark, [(1, "IM2512", "2025-10-13", "买", 1.0, "开", 0, 0.0)])
    assert J.normalize_fills(rows).count() == 0
    assert J.expand_lots(J.normalize_fills(rows)).count() == 0


def test_total_row_and_repeats_are_dropped(spark):
    rows = _rows(spark, [HAND_FILLS[0], HAND_FILLS[0], HAND_FILLS[2], (9, "合计", None, None, None, None, 3, 91.0)])
    kept = J.journal_fills(rows)
    assert sorted(r.row_no for r in kept.collect()) == [1, 3]
    with_total_last = J.journal_fills(_rows(spark, [HAND_FILLS[0], HAND_FILLS[2]]))
    assert [r.row_no for r in with_total_last.collect()] == [1]


def test_large_account_ledger_spans_several_ordered_files(spark, tmp_path):
    # Made-up statements: one account trading far more than the other.
    fills = []
    for day in range(10):
        name = f"交易明细_2025-03-{day + 1:02d}.xlsx"
        for row in range(40):
            fills.append(("hot", name, row, "IM2506", "买" if row % 2 == 0 else "卖", 5000.0 + row))
    fills += [("cold", "交易明细_2025-03-01.xlsx", r, "IM2506", s, 5000.0) for r, s in ((0, "买"), (1, "卖"))]
    data = [(a, fn, r, c, None, "09:30:00", s, p, "开", 1, 1.0) for a, fn, r, c, s, p in fills]
    pairs = J.pairs_from_legs(J.pair_legs(J.match_lifo(J.normalize_fills(spark.createDataFrame(data, ROW_SCHEMA)))))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_ledger(pairs, str(tmp_path / "ledger"))
    finally:
        spark.conf.set(key, before)
    files = sorted(glob.glob(str(tmp_path / "ledger" / "account=hot" / "*.parquet")))
    assert len(files) > 1
    lines = [n for f in files for n in pq.read_table(f).column("line_no").to_pylist()]
    assert lines == list(range(1, 201))
    cold = glob.glob(str(tmp_path / "ledger" / "account=cold" / "*.parquet"))
    assert [n for f in cold for n in pq.read_table(f).column("line_no").to_pylist()] == [1]


def test_copies_of_a_statement_spread_over_partitions_count_once(spark):
    # Made-up monthly statement landed five times, plus its total row.
    fills = [HAND_FILLS[0], HAND_FILLS[1], HAND_FILLS[2], (9, "合计", None, None, None, None, 4, 121.0)]
    rows = _rows(spark, fills)
    for _ in range(4):
        rows = rows.unionByName(_rows(spark, fills))
    got = J.journal_fills(rows.repartition(6)).select("row_no", "contract", "lots", "fee_per_lot").collect()
    assert sorted(tuple(r) for r in got) == [(1, "IM2512", 2, 30.0), (3, "IM2512", 1, 31.0)]


@pytest.mark.parametrize("report", [J.journal_fills, JS.account_activity, JS.statement_total_check])
def test_whole_rows_are_not_compared_before_they_are_dealt(spark, report):
    plan = report(_rows(spark, HAND_FILLS))._jdf.queryExecution().executedPlan().toString()
    dealt = [keys.count("#") for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)]
    assert 3 in dealt and max(dealt) == 3  # by a row's place in its file


def test_a_fill_at_the_end_of_a_file_counts_as_its_total_row(spark):
    # Made-up statement that was cut short, landed twice.
    rows = _rows(spark, HAND_FILLS[:3]).union(_rows(spark, HAND_FILLS[:3]))
    last = max(r.row_no for r in rows.collect())
    assert last not in {r.row_no for r in J.journal_fills(rows).collect()}


def test_fees_of_both_legs_come_off_the_result(spark):
    pairs = spark.createDataFrame(
        [("a", dt.date(2025, 1, 2), 3.0, 10.0, 12.0), ("a", dt.date(2025, 1, 2), None, None, 5.0), ("a", dt.date(2025, 1, 3), -1.0, 4.0, None)],
        "account string, close_date date, pnl double, open_fee double, close_fee double",
    )
    found = {tuple(r) for r in JS.ledger_fee_net(pairs, yuan_per_point=200).collect()}
    assert found == {("a", dt.date(2025, 1, 2), 2, 600.0, 27.0, 573.0), ("a", dt.date(2025, 1, 3), 1, -200.0, 4.0, -204.0)}


def test_drawdown_is_the_deepest_fall_from_a_high(spark):
    results = {"falls": [5.0, -3.0, 10.0, -4.0, -2.0, 1.0], "rises": [1.0, 2.0], "first loss": [-7.0, 3.0]}
    daily = [(a, dt.date(2025, 1, 1 + i), x) for a, xs in results.items() for i, x in enumerate(xs)]
    found = JS.journal_drawdown(spark.createDataFrame(daily, "account string, close_date date, net_yuan double")).collect()
    assert {tuple(r) for r in found} == {
        ("falls", 7.0, 6.0, dt.date(2025, 1, 5)),
        ("rises", 3.0, 0.0, None),
        ("first loss", -4.0, 7.0, dt.date(2025, 1, 1)),
    }


def test_statement_files_are_checked_against_their_total_row(spark):
    # Made-up files: (file, row_no, contract, lots, fee).
    rows = [("ok", 1, "IM2512", 2, 10.0), ("ok", 1, "IM2512", 2, 10.0), ("ok", 2, "IF2512", 1, None), ("ok", 3, "合计", 3, 10.004)]
    rows += [("cut", 1, "合计", 1, 1.0), ("cut", 2, None, 2, 3.0), ("empty", 1, "合计", 0, 0.0)]
    rows += [("lots", 1, "IM2512", 2, 1.0), ("lots", 2, "合计", None, 5.0), ("fee", 1, "IM2512", 2, 1.0), ("fee", 2, "合计", 2, None)]
    table = spark.createDataFrame([("a", *r) for r in rows], "account string, file_name string, row_no int, contract string, lots int, fee double")
    assert {tuple(r)[1:] for r in JS.statement_total_check(table).collect()} == {
        ("ok", 2, 3, 10.0, 3, 10.004, "ok"),
        ("cut", 2, 3, 4.0, None, None, "no_total"),
        ("empty", 0, 0, 0.0, 0, 0.0, "ok"),
        ("lots", 1, 2, 1.0, None, 5.0, "lots_differ"),
        ("fee", 1, 2, 1.0, 2, None, "fee_differs"),
    }
