"""Market data audits, board and listing jobs, and approximate summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import tables
from marketlens.functions import YI, nan_to_null
from marketlens.operators import bars as B
from marketlens.operators import listings as L
from marketlens.operators import sessions as S
from marketlens.operators.sessions import CalendarIndex
from marketlens.storage import new_output_dir, partition_values


def _load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.load(spark, data_dir, name)


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per security: repeats, conflicting dates, off-calendar dates, missing sessions,
    halted rows and NaN amounts in its bar file."""
    bars = _load(spark, data_dir, "daily_bars")
    calendar = _load(spark, data_dir, "session_days")
    # Exact rows with their multiplicity, then one row per (security, date).
    distinct = bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_date = distinct.groupBy("market", "symbol", "trade_date").agg(
        F.sum("__copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("volume") == 0).alias("halted"),
        F.count_if(F.col("amount").isNull() | F.isnan("amount")).alias("nan_amount"),
    )
    sessions = calendar.select("trade_date").distinct().withColumn("is_session", F.lit(True))
    flagged = per_date.join(sessions, "trade_date", "left")
    is_session = F.coalesce(F.col("is_session"), F.lit(False))
    securities = flagged.groupBy("market", "symbol").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count_if(F.col("distinct_rows") > 1).alias("conflicts"),
        F.count_if(~is_session).alias("off_calendar"),
        F.min(F.when(is_session, F.col("trade_date"))).alias("first_date"),
        F.max(F.when(is_session, F.col("trade_date"))).alias("last_date"),
        F.count_if(is_session).alias("session_days"),
        F.sum("halted").alias("halted"),
        F.sum("nan_amount").alias("nan_amount"),
    )
    cal = CalendarIndex(calendar)
    looked = cal.lookup(cal.lookup(securities, "first_date", "f"), "last_date", "l")
    span = F.col("l_upto") - F.col("f_upto") + F.lit(1)
    missing = F.when(F.col("first_date").isNotNull(), span - F.col("session_days")).otherwise(F.lit(0))
    return looked.select(
        "market",
        "symbol",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("repeats"),
        F.col("conflicts").cast("long"),
        F.col("off_calendar").cast("long"),
        "first_date",
        "last_date",
        missing.cast("long").alias("missing"),
        F.col("halted").cast("long"),
        F.col("nan_amount").cast("long"),
    )


def board_gap_report(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """Per concept board: the report-window sessions on which it has no bar."""
    boards = _load(spark, data_dir, "board_bars")
    calendar = _load(spark, data_dir, "session_days")
    dates = S.window_dates(S.recent_sessions(calendar, **window))
    names = boards.groupBy("symbol").agg(F.max_by("name", "trade_date").alias("name"))
    present = boards.filter(S.in_dates("trade_date", dates)).select("symbol", "trade_date").distinct()
    grid = S.explode_dates(boards.select("symbol").distinct(), dates)
    gaps = grid.join(present, ["symbol", "trade_date"], "left_anti")
    return gaps.join(names, "symbol").select("symbol", "trade_date", "name")


def board_coverage(
    spark: SparkSession, data_dir: str, first: str = "2025-11-03", last: str = S.PERIOD_LAST
) -> DataFrame:
    """Board rows in a range, only for boards present on every requested session."""
    boards = _load(spark, data_dir, "board_bars")
    calendar = _load(spark, data_dir, "session_days")
    dates = S.window_dates(S.session_range(calendar, first, last))
    in_range = boards.filter(
        F.col("trade_date").between(F.lit(S.to_date(first)), F.lit(S.to_date(last)))
    ).dropDuplicates()
    return covered_boards(in_range, dates).select("symbol", "name", "trade_date", "amount")


def covered_boards(rows: DataFrame, dates: Sequence) -> DataFrame:
    """Rows of the boards (by symbol) that have a row on every one of ``dates``."""
    present = rows.select("symbol", "trade_date").distinct()
    grid = S.explode_dates(rows.select("symbol").distinct(), dates)
    gapped = grid.join(present, ["symbol", "trade_date"], "left_anti").select("symbol").distinct()
    return rows.join(gapped, "symbol", "left_anti")


def bar_range_scan(
    spark: SparkSession,
    data_dir: str,
    first: str = "2025-11-03",
    last: str = "2025-12-05",
    board_name: str = "微盘股",
    market: str = "sz",
) -> DataFrame:
    """Date and amount of a named board and of given securities, first to last inclusive.

    The securities are every daily-bar symbol of ``market``; gaps stay gaps.
    """
    lo, hi = S.to_date(first), S.to_date(last)
    # Whole rows are compared, so rows that differ in another column stay apart.
    boards = (
        _load(spark, data_dir, "board_bars")
        .filter((F.col("name") == F.lit(board_name)) & F.col("trade_date").between(F.lit(lo), F.lit(hi)))
        .dropDuplicates()
        .select(F.lit("board").alias("source"), "symbol", "trade_date", nan_to_null("amount").alias("amount"))
    )
    in_market = F.col("market") == F.lit(market)
    securities = (
        _load(spark, data_dir, "daily_bars")
        .filter(in_market & F.col("trade_date").between(F.lit(lo), F.lit(hi)))
        .dropDuplicates()
        .select(F.lit("stock").alias("source"), "symbol", "trade_date", nan_to_null("amount").alias("amount"))
    )
    return boards.unionByName(securities)


# Listing snapshots.


def listing_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The security universe: symbols of the four board lists, with how many list each."""
    return L.listing_union(_load(spark, data_dir, "quote_snapshots"))


def quote_to_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing snapshots conformed to the twelve-column bar layout."""
    return L.quote_to_bar(_load(spark, data_dir, "quote_snapshots"))


def live_snapshot_today(
    spark: SparkSession, data_dir: str, as_of: str = S.DEFAULT_AS_OF, start_hour: int = 0
) -> DataFrame:
    """Today's listing snapshot from the quote feed, conformed to the bar layout.

    "Today" is ``as_of``'s date: per board and security, the newest quote fetched
    that day from ``start_hour`` up to ``as_of``. Past days come from the
    stored snapshots and their backfill instead (``snapshot_backfill``).
    """
    t = S.to_datetime(as_of)
    start = dt.datetime.combine(t.date(), dt.time(hour=start_hour))
    return L.live_snapshot(_load(spark, data_dir, "quote_snapshots"), start, t)


def quote_fill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot day and board: rows still missing their measures."""
    return L.fill_progress(_load(spark, data_dir, "quote_snapshots"))


def snapshot_backfill(
    spark: SparkSession, data_dir: str, day: str = "2025-12-30", out_dir: str | None = None
) -> DataFrame:
    """One day's listing snapshot with unfilled rows completed from that day's bars.

    The result is saved under ``out_dir``: the rows in ``snapshot``, and in
    ``progress`` how many there are and how many still lack a turnover rate or
    every measure. A later run with the same folder takes up the saved rows and
    fills those whose bars have arrived since.
    """
    d = S.to_date(day)
    out_dir = out_dir or new_output_dir(spark, "snapshot-backfill")
    runs = sorted(partition_values(spark, out_dir, "run"), key=int)
    if runs:
        partial = spark.read.parquet(f"{out_dir}/run={runs[-1]}/snapshot").drop("filled")
    else:
        partial = _load(spark, data_dir, "quote_snapshots").filter(F.col("trade_date") == F.lit(d))
    bars = _load(spark, data_dir, "daily_bars").filter(F.col("trade_date") == F.lit(d))
    run_dir = f"{out_dir}/run={int(runs[-1]) + 1 if runs else 1}"
    L.fill_from_bars(partial, bars).write.parquet(f"{run_dir}/snapshot")
    filled = spark.read.parquet(f"{run_dir}/snapshot")
    filled.agg(
        F.count_if(F.col("turnover_rate").isNull()).alias("missing_turnover_rate"),
        F.count_if(F.col("close").isNull()).alias("missing_measures"),
        F.count(F.lit(1)).alias("total"),
    ).write.parquet(f"{run_dir}/progress")
    return filled.select(
        "board", "symbol", "name", "open", "close", "high", "low", "volume", "amount", "turnover_rate", "filled"
    )


# Approximate summaries: sketches sized by an accuracy parameter, merged
# map-side, so memory stays fixed however many rows a day holds.


def approx_traded_symbols(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per session and market: estimated number of securities that traded (volume > 0)."""
    bars = _load(spark, data_dir, "daily_bars")
    return bars.groupBy("trade_date", "market").agg(
        F.approx_count_distinct(F.when(F.col("volume") > 0, F.col("symbol")), rsd).alias("symbols")
    )


def _universe_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = B.universe_filter(_load(spark, data_dir, "daily_bars")).dropDuplicates()
    return bars.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))


def approx_turnover_quantiles(
    spark: SparkSession, data_dir: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per session: approximate quantiles of universe security turnover in yi."""
    amounts = _universe_amounts(spark, data_dir).select("trade_date", (F.col("amount") / F.lit(YI)).alias("a"))
    qs = amounts.groupBy("trade_date").agg(F.percentile_approx("a", list(quantiles), accuracy).alias("__v"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("__v").alias("amount_yi"))
    return qs.select("trade_date", F.explode(zipped).alias("__z")).select("trade_date", "__z.q", "__z.amount_yi")


def approx_top_n_members(spark: SparkSession, data_dir: str, n: int = B.TOP_N) -> DataFrame:
    """Per bar date: the top-N universe securities by turnover.

    The per-day limit runs map-side before the exchange (a partial
    ``WindowGroupLimit``), so the full history ships at most N rows per day
    per task; the answer is exact, which is inside any error bound.
    """
    return B.top_n_members(_universe_amounts(spark, data_dir), n)
