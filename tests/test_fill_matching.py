"""Matching whole fills gives what a plain stack of single lots gives."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from marketlens.operators import fill_matching as M
from marketlens.operators import journal as J
from marketlens.plans.journal import match_journal, write_ledger
from marketlens.storage import TableCache

SCHEMA = (
    "account string, file_name string, row_no int, contract string, trade_date date, trade_time string, "
    "side string, price double, offset_flag string, lots int, fee_per_lot double"
)


def _fills(spark, rows):
    """Made-up fills from (account, day, file, row, contract, side, lots)."""
    days = [None, *(dt.date(2025, 1, d) for d in range(1, 29))]
    data = [(a, f, r, c, days[d], "10:00:00", s, float(r), "开", n, 1.0) for a, d, f, r, c, s, n in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(5)


def _plain_stack(rows, by_contract):
    pairs, stacks = [], {}
    for a, _, f, r, c, side, lots in sorted(rows, key=lambda x: (x[1], x[2], x[3])):
        stack = stacks.setdefault((a, c) if by_contract else a, [])
        for lot in range(1, lots + 1):
            if stack and stack[-1][4] != side:
                opened = stack.pop()
                pairs.append((*opened[:4], f, r, lot))
            else:
                stack.append((a, f, r, lot, side))
    return sorted(pairs), sorted((*lot[:4], i) for stack in stacks.values() for i, lot in enumerate(stack, 1))


def _matched(spark, rows, book):
    runs = M.match_fills(_fills(spark, rows), book)
    pairs = M.single_lots(J.pairs_from_legs(runs, book))
    lots = M.single_lots(J.open_lots_from_legs(runs, book))
    return (
        sorted((r.account, r.open_file_name, r.open_row_no, r.open_lot_no, r.close_file_name, r.close_row_no, r.close_lot_no) for r in pairs.collect()),
        sorted((r.account, r.file_name, r.row_no, r.lot_no, r.depth) for r in lots.collect()),
    )


@pytest.mark.parametrize("book", [J.ACCOUNT_BOOK, J.CONTRACT_BOOK])
@pytest.mark.parametrize("ranges", [False, True])
def test_equals_a_plain_stack(spark, monkeypatch, book, ranges):
    if ranges:  # leftovers of every book are matched in several ranges of slots, days in small batches
        monkeypatch.setattr(M, "RANGE_RUNS", 3)
        monkeypatch.setattr(M, "RANGES", 5)
    rng = random.Random(5)
    rows = []
    for account, drift in (("flat", 0.5), ("long", 0.7), ("short", 0.2)):
        for number in range(150):
            side = "买" if rng.random() < drift else "卖"
            rows.append((account, rng.randint(0, 9), f"f{rng.randint(1, 2)}", number, rng.choice(["IM1", "IM2"]), side, rng.randint(1, 9)))
    assert _matched(spark, rows, book) == _plain_stack(rows, book == J.CONTRACT_BOOK)


def test_a_large_fill_stays_one_row_until_the_ledger(spark):
    rows = [("a", 1, "f", 1, "IM", "买", 1_000_000), ("a", 2, "f", 1, "IM", "卖", 400_000), ("a", 2, "f", 2, "IM", "卖", 700_000)]
    runs = M.match_fills(_fills(spark, rows))
    assert sorted((r.depth, r.lots, r.o.row_no, r.o.lot_no, r.c and (r.c.row_no, r.c.lot_no)) for r in runs.collect()) == [
        (1, 100_000, 2, 600_001, None), (1, 600_000, 1, 1, (2, 600_000)), (600_001, 400_000, 1, 600_001, (1, 400_000)),
    ]
    assert M.single_lots(J.pairs_from_legs(runs)).count() == 1_000_000


@pytest.mark.parametrize("book", [J.ACCOUNT_BOOK, J.CONTRACT_BOOK])
def test_continues_from_carried_runs_and_numbers_lines(spark, book):
    rng = random.Random(11)
    rows = [
        (account, rng.randint(0, 9), "f", number, rng.choice(["IM1", "IM2"]), "买" if rng.random() < drift else "卖", rng.randint(1, 9))
        for account, drift in (("flat", 0.5), ("long", 0.7)) for number in range(120)
    ]
    whole = M.single_lots(J.pairs_from_legs(M.match_fills(_fills(spark, rows), book), book))
    plain = J.number_in_closing_order(whole.drop("line_no"), book)
    line = ("account", "contract", "line_no", "close_file_name", "close_row_no", "close_lot_no", "open_row_no", "open_lot_no")
    assert sorted(whole.select(*line).collect()) == sorted(plain.select(*line).collect())

    first = M.match_fills(_fills(spark, [r for r in rows if r[1] < 5]), book)
    later = M.match_fills(_fills(spark, [r for r in rows if r[1] >= 5]), book, carried=J.open_lots_from_legs(first, book))
    pairs = [M.single_lots(J.pairs_from_legs(runs, book)).drop("line_no") for runs in (first, later)]
    assert sorted(map(str, pairs[0].union(pairs[1]).collect())) == sorted(map(str, whole.drop("line_no").collect()))


def test_the_ledger_of_runs_is_exchanged_once(spark, tmp_path):
    rows = [("a", 1, "f", 1, "IM", "买", 3), ("a", 2, "f", 1, "IM", "卖", 2), ("a", 2, "f", 2, "IM", "卖", 2)]
    trips = J.pairs_from_legs(M.match_fills(_fills(spark, rows)))
    trips = spark.createDataFrame(trips.collect(), trips.schema)  # leaves only the ledger's own steps in the plan
    written = write_ledger(trips, str(tmp_path / "ledger"))
    assert written._jdf.queryExecution().sparkPlan().toString().count("Window") == 0
    assert [(r.line_no, r.open_price, r.close_price) for r in written.orderBy("line_no").collect()] == [(1, 1.0, 1.0), (2, 1.0, 1.0), (3, 1.0, 2.0)]


def test_round_trips_are_written_once(spark, monkeypatch):
    written, write = [], TableCache.__call__

    def record(cache, table, name):
        stored = write(cache, table, name)
        written.append(stored.localCheckpoint())  # the cache deletes some tables later
        return stored

    monkeypatch.setattr(TableCache, "__call__", record)
    rows = [("a", day, "f", row, "IM", "买" if row % 2 else "卖", 1 + day % 3) for day in range(1, 9) for row in range(1, 5)]
    trips = match_journal(_fills(spark, rows)).trips.count()
    assert trips == sum(t.filter("o IS NOT NULL AND c IS NOT NULL").count() for t in written if "o" in t.columns) > 8


def test_fills_without_an_order_fail(spark):
    twice = [("a", 1, "f", 1, "IM", "买", 1), ("a", 1, "f", 1, "IM", "卖", 2)]
    with pytest.raises(Exception, match="order is not known"):
        M.match_fills(_fills(spark, twice)).collect()


def test_groups_are_never_split_between_batches(spark):
    import pyarrow as pa

    keys = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5]
    batches = pa.table({"k": keys}).to_batches(max_chunksize=3)
    tables = [t["k"].to_pylist() for t in M.whole_groups(iter(batches), "k", least_rows=2)]
    assert sum(tables, []) == keys
    assert all(a[-1] != b[0] for a, b in zip(tables, tables[1:]))
    assert len(tables) > 2
