"""Hand-worked cases: conflicting bar keys, market codes, long periods and resumed stores."""

import datetime as dt
import os

import pytest

from marketlens import storage, tables
from marketlens.operators import sessions as S
from marketlens.plans import journal, market, report
from marketlens.storage import commit_partitions, new_output_dir

DAY = dt.date(2025, 12, 30)
BAR = "market string, symbol string, trade_date date, open double, high double, low double, close double, volume bigint, amount double"


def bar(market_code, symbol, amount, day=DAY, close=2.0):
    return (market_code, symbol, day, 1.0, 3.0, 1.0, close, 1000, amount)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def data_dir(spark, data_root):
    """A folder of the small tables whose daily bars a test replaces."""
    folder = new_output_dir(spark, "test-data")
    for name in ("session_days", "szse_daily", "sse_daily", "board_bars", "index_bars", "quote_snapshots"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_range_scan_keeps_to_its_market(spark, data_dir):
    write(spark, data_dir, "daily_bars", [bar("sz", "000001", 5.0), bar("sh", "000001", 7.0)], BAR)
    found = market.bar_range_scan(spark, data_dir, "2025-12-30", "2025-12-30").where("source != 'board'").collect()
    assert [(r.symbol, r.amount) for r in found] == [("000001", 5.0)]


def test_alignment_compares_amounts_only(spark, data_dir):
    write(spark, data_dir, "daily_bars", [bar("sz", "000001", 5.0), bar("sz", "000001", 5.0, close=2.5)], BAR)
    found = report.calendar_align(spark, data_dir).where("amount is not null").collect()
    assert [(r.trade_date, r.amount) for r in found] == [(DAY, 5.0)]
    write(spark, data_dir, "daily_bars", [bar("sz", "000001", 5.0), bar("sz", "000001", 6.0)], BAR)
    with pytest.raises(Exception, match="differing rows"):
        report.calendar_align(spark, data_dir).collect()


def test_a_security_takes_one_place_a_day(spark, data_dir):
    rows = [bar("sz", "000001", 9.0), bar("sz", "000001", 8.0), bar("sz", "000002", 7.0), bar("sz", "000003", 6.0)]
    write(spark, data_dir, "daily_bars", rows, BAR)
    found = report.top_n_members(spark, data_dir, n=2).collect()
    assert sorted((r["rank"], r.symbol, r.amount) for r in found) == [(1, "000001", 9.0), (2, "000002", 7.0)]


def test_long_periods_have_no_limit(spark):
    first = dt.date(1960, 1, 1)
    calendar = spark.createDataFrame([(first + dt.timedelta(days=n),) for n in range(21_000)], "trade_date date")
    dates = S.window_dates(S.session_range(calendar, first, "2100-01-01"))
    assert len(dates) == 21_000
    values = spark.createDataFrame([("a", dates[0], 1), ("a", dates[-1], 2), ("a", dt.date(1950, 1, 1), 3)], "k string, trade_date date, v int")
    aligned = S.align_to_sessions(values, values, ["k"], dates)
    assert aligned.count() == 21_000 and aligned.where("v is not null").count() == 2


def test_backfill_resumes_with_bars_that_came_later(spark, data_dir):
    fields = {f.name: None for f in tables.QUOTE_SNAPSHOTS.fields}
    quotes = [tuple((fields | {"trade_date": DAY, "board": "深A", "symbol": s}).values()) for s in ("000001", "000002")]
    write(spark, data_dir, "quote_snapshots", quotes, tables.QUOTE_SNAPSHOTS)
    out = new_output_dir(spark, "test-backfill")
    amounts = lambda rows: {r.symbol: r.amount for r in rows.collect()}
    write(spark, data_dir, "daily_bars", [bar("sz", "000001", 5.0)], BAR)
    assert amounts(market.snapshot_backfill(spark, data_dir, out_dir=out)) == {"000001": 5.0, "000002": None}
    write(spark, data_dir, "daily_bars", [bar("sz", "000002", 6.0)], BAR)
    assert amounts(market.snapshot_backfill(spark, data_dir, out_dir=out)) == {"000001": 5.0, "000002": 6.0}
    progress = spark.read.parquet(f"{out}/run=*/progress").collect()
    assert sorted((r.missing_measures, r.total) for r in progress) == [(0, 2), (1, 2)]


def test_report_writes_readiness_and_labels(spark, data_root):
    out = new_output_dir(spark, "test-report")
    rows = report.turnover_report(spark, f"{data_root}/sf0.001", out_dir=out).count()
    assert spark.read.parquet(f"{out}/readiness").count() == spark.read.parquet(f"{out}/labels").count() == rows


def test_journal_leaves_only_its_legs(spark, data_root):
    out = new_output_dir(spark, "test-journal")
    built = journal.build_journal(journal.statement_rows(spark, f"{data_root}/sf0.001"), out_dir=out)
    assert built.pairs.count() > 0
    assert os.listdir(out.removeprefix("file:")) == ["legs"]


def test_of_two_commits_of_a_partition_the_first_counts(spark, monkeypatch):
    table = new_output_dir(spark, "two-commits")
    staged = [new_output_dir(spark, "staged") for _ in range(2)]
    for value, path in enumerate(staged):
        spark.createDataFrame([(value, "x")], "id int, part string").write.partitionBy("part").parquet(path)
    monkeypatch.setattr(storage, "partition_values", lambda *_: set())  # neither run sees the other's partition yet
    assert [commit_partitions(spark, path, table, "part") for path in staged] == [["x"], []]
    assert [r.id for r in spark.read.parquet(table).collect()] == [0]


def test_failed_move_is_an_error_and_keeps_the_rows(spark):
    staged, table = (new_output_dir(spark, name) for name in ("staged", "table"))
    spark.range(3).selectExpr("id", "'x' AS part").write.partitionBy("part").parquet(staged)
    os.makedirs(table.removeprefix("file:"))
    open(f"{table.removeprefix('file:')}/part=x", "w").close()  # a file where the folder should go
    with pytest.raises(Exception):
        commit_partitions(spark, staged, table, "part")
    assert spark.read.parquet(staged).count() == 3
