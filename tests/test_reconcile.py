"""Overlapping statements: each trade counts in one file, however it is spread over them."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from marketlens.plans import journal
from marketlens.storage import TableCache, new_output_dir

SCHEMA = (
    "account string, file_name string, row_no int, contract string, trade_date string, trade_time string, "
    "side string, price double, offset_flag string, lots int, fee double, fill_no string"
)


def _made_up_statements():
    """Daily and monthly statements that share some trades; identical fills, NULL times and prices included."""
    rng = random.Random(6)
    rows = []
    for account in ("a", "b"):
        files = defaultdict(list)
        for day in range(1, 8):
            for _ in range(12):
                trade = (f"2025-01-0{day}", rng.choice(["10:00:00", None]), rng.choice(["买", "卖"]), rng.choice([1.0, 2.0, None]), rng.randint(1, 2))
                kinds = [f"2025-01-0{day}.xlsx", "monthly.xlsx", "z monthly again.xlsx"] if account == "a" else [f"2025-01-0{day}.xlsx"]
                for name in rng.sample(kinds, rng.randint(1, len(kinds))):
                    files[name] += [trade] * rng.randint(1, 2)
        for name, trades in files.items():
            for row, (day, time, side, price, lots) in enumerate(trades):
                rows.append((account, name, row, "IM2501", day, time, side, price, rng.choice(["开", "平"]), lots, 1.0, str(rng.random())))
            rows.append((account, name, len(trades), "合计", None, None, None, None, None, 0, 0.0, None))
    return rows


def _plain_choice(rows):
    """Rows kept and dropped, by counting every trade's rows in plain Python."""
    fills = [r for r in rows if r[3] != "合计"]
    trade = lambda r: (r[0], r[4], r[5], r[3], r[6], r[7], r[9])
    counts = defaultdict(Counter)
    for r in fills:
        counts[trade(r)][r[1]] += 1
    keeper = {t: min(c, key=lambda name: (-c[name], name)) for t, c in counts.items()}
    return {r[:3]: keeper[trade(r)] for r in fills}


def test_result_and_both_outputs(spark, data_root):
    data_dir, out = f"{data_root}/sf0.001", new_output_dir(spark, "test-reconciled")
    results = {r.account: r for r in journal.reconciled_journal(spark, data_dir, out).collect()}
    dropped = spark.read.parquet(f"{out}/dropped_fills")
    assert dropped.filter("kept_in = file_name").count() == 0
    assert {r.account: r["count"] for r in dropped.groupBy("account").count().collect()} == {a: r.dropped for a, r in results.items() if r.dropped}
    ledger = spark.read.schema(journal._export_schema()).parquet(f"{out}/ledger")
    assert {r.account: r["count"] for r in ledger.groupBy("account").count().collect()} == {a: r.pairs for a, r in results.items() if r.pairs}
    plain = journal.trade_journal(spark, data_dir).groupBy("account").count().collect()
    untouched = {a for a, r in results.items() if not r.dropped}
    assert untouched and untouched != set(results)
    assert {r.account: r["count"] for r in plain if r.account in untouched} == {a: results[a].pairs for a in untouched if results[a].pairs}


def test_reports_match_again_only_when_a_statement_changed(spark, data_root, monkeypatch):
    data_dir = new_output_dir(spark, "test-statements").removeprefix("file:")
    os.makedirs(data_dir)
    table = pq.read_table(f"{data_root}/sf0.001/statement_rows.parquet")
    pq.write_table(table, f"{data_dir}/statement_rows.parquet")
    matched = []
    monkeypatch.setattr(journal, "match_fills", lambda *args, f=journal.match_fills: matched.append(1) or f(*args))
    first = journal.overnight_stats(spark, data_dir).count()
    assert journal.position_status(spark, data_dir).count() == first and len(matched) == 1
    journal.per_contract_journal(spark, data_dir)
    assert len(matched) == 2
    pq.write_table(table.slice(0, table.num_rows // 2), f"{data_dir}/statement_rows.parquet")
    spark.catalog.clearCache()
    assert journal.position_status(spark, data_dir).count() < first and len(matched) == 3


def test_fills_are_exchanged_once_until_repeats_are_marked(spark):
    cache, plans = TableCache(spark), {}

    def persist(table, name):
        plans[name] = table._jdf.queryExecution().executedPlan().toString()
        return cache(table, name)

    kept, dropped = journal.reconciled_fills(spark.createDataFrame(_made_up_statements(), SCHEMA), persist)
    assert kept.count() and dropped.count()
    assert plans["marked"].count("Exchange hashpartitioning") == 1
