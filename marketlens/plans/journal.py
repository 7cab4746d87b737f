"""Futures trade journal jobs: from statement rows to ledgers and statistics.

``trade_journal`` cleans the statement rows, pairs single lots
last-in-first-out per account and writes the ledger (one folder per
account, closing order), the open lots, the position status and the
overnight statistics. The pair legs are written once to shared storage for
each state of the statements, and every output of every report is derived from
that table, so later stages restart from it rather than from the raw statements.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import tables
from marketlens.functions import first_valid_iso_date, statement_date, strip_unicode_space
from marketlens.operators import journal as J
from marketlens.operators import journal_stats as JS
from marketlens.operators.equity import equity_daily
from marketlens.operators.fill_matching import match_fills, matched_runs, single_lots
from marketlens.operators.reconcile import DEALT_BY, mark_repeats
from marketlens.operators.sessions import CalendarIndex, window_dates
from marketlens.storage import TableCache, input_fingerprint, new_output_dir, stored_once


def statement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "statement_rows")


@dataclass
class Journal:
    """A matched journal. ``trips`` and ``open_runs`` are runs of alike lots, for statistics; ``pairs`` and
    ``open_lots`` list every lot."""

    legs: DataFrame
    book: tuple[str, ...]

    @property
    def trips(self) -> DataFrame:
        return J.pairs_from_legs(self.legs, self.book)

    @property
    def open_runs(self) -> DataFrame:
        return J.open_lots_from_legs(self.legs, self.book)

    @property
    def pairs(self) -> DataFrame:
        return single_lots(self.trips)

    @property
    def open_lots(self) -> DataFrame:
        return single_lots(self.open_runs)


def match_journal(
    fills: DataFrame, book: Sequence[str] = J.ACCOUNT_BOOK, out_dir: str | None = None, stored: bool = False
) -> Journal:
    """Match normalized fills; ``stored`` ones are read from a table, so they are not written again.

    The legs of all round trips are written to ``out_dir`` (default: a new
    folder under the shared checkpoint folder). Pairs, open lots and every
    statistic read them, so the matching runs once however many outputs use
    it, and a lost executor recomputes from these tables.
    """
    cache = TableCache(fills.sparkSession, out_dir)
    legs = match_fills(fills, book, lambda table, name: table if stored and name == "fills" else cache(table, name))
    cache.drop_all_but("legs/by_day", "legs/over_days")  # what the legs were matched from
    return Journal(legs, tuple(book))


def read_journal(spark: SparkSession, folder: str, book: Sequence[str] = J.ACCOUNT_BOOK) -> Journal:
    """The journal that ``match_journal`` wrote to a folder."""
    return Journal(matched_runs(*(spark.read.parquet(f"{folder}/legs/{name}") for name in ("by_day", "over_days")), book), tuple(book))


def build_journal(
    rows: DataFrame, book: Sequence[str] = J.ACCOUNT_BOOK, product: str = J.PRODUCT, out_dir: str | None = None
) -> Journal:
    """Clean the statement rows and match their fills (see ``match_journal``)."""
    needed = rows.drop("fill_no", "exchange", "landed_at")  # copies of a row are told by its place in its file
    return match_journal(J.journal_fills(needed, product), book, out_dir)


def stored_journal(
    spark: SparkSession, data_dir: str, book: Sequence[str] = J.ACCOUNT_BOOK, product: str = J.PRODUCT
) -> Journal:
    """The journal of a data folder, matched once for each state of its statements.

    All journal reports share its legs: they are found by a fingerprint of the
    statement files and the settings, and only statements that changed since
    start a new matching. Legs of earlier states stay in the shared folder.
    """
    rows = statement_rows(spark, data_dir)
    state = input_fingerprint(rows, product, *book)
    if state is None:
        return build_journal(rows, book, product)
    folder = stored_once(spark, "journal-runs", state, lambda path: build_journal(rows, book, product, path))
    return read_journal(spark, folder, book)


def write_ledger(trips: DataFrame, path: str, book: Sequence[str] = J.ACCOUNT_BOOK, fmt: str = "parquet") -> DataFrame:
    """Write the ledger one folder per account, rows in closing order.

    Rows are range-partitioned on ``(book, line_no)``: a large account is split
    over many tasks, each writing one file holding a contiguous run of its lines
    in order, and file names follow the range order. Round trips of a ``Journal``
    have their line numbers from the matching and are exchanged as runs, which
    become single lots only where they are written; pairs without numbers are
    numbered first. Returns the exported columns with ``line_no``.
    """
    numbered = trips if "line_no" in trips.columns else J.number_in_closing_order(trips, book)
    order = [*book, "line_no"]
    runs = [c for c in ("lots",) if c in trips.columns]
    dealt = numbered.select(*EXPORT_COLUMNS, *runs).repartitionByRange(*order)
    export = (single_lots(dealt) if runs else dealt).select(*EXPORT_COLUMNS)
    (
        export.sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy("account")
        .format(fmt)
        .option("header", "true")
        .save(path)
    )
    return export


EXPORT_COLUMNS = [
    "account",
    "line_no",
    "contract",
    *[f"open_{f}" for f in J.LEG_FIELDS],
    *[f"close_{f}" for f in J.LEG_FIELDS],
    "pnl",
]


def run_trade_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, book: Sequence[str] = J.ACCOUNT_BOOK
) -> Journal:
    """The full journal job: pair legs, ledger, open lots, status and statistics."""
    out_dir = out_dir or new_output_dir(spark, "trade-journal")
    journal = stored_journal(spark, data_dir, book)
    write_ledger(journal.trips, f"{out_dir}/ledger", book)
    journal.open_lots.write.mode("overwrite").parquet(f"{out_dir}/open_lots")
    JS.position_status(journal.legs, journal.trips, journal.open_runs, book).write.mode("overwrite").parquet(
        f"{out_dir}/position_status"
    )
    JS.overnight_stats(journal.trips, journal.legs, book).write.mode("overwrite").parquet(
        f"{out_dir}/overnight_stats"
    )
    return journal


def trade_journal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """LIFO round-trip ledger per account; side outputs are written beside it."""
    return J.ledger(run_trade_journal(spark, data_dir, out_dir).pairs)


def reconciled_fills(rows: DataFrame, persist: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The journal's fills with every trade in one statement file only, and the fills dropped for that.

    A dropped fill names the file that keeps its trade in ``kept_in``.
    """
    fills = J.journal_fills(rows, persist=persist, dealt_by=DEALT_BY)
    return split_repeats(persist(mark_repeats(fills), "marked"))


def split_repeats(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fills that their own file keeps, and the others."""
    stays = F.col("kept_in") == F.col("file_name")
    return marked.filter(stays).drop("kept_in"), marked.filter(~stays)


def stored_reconciled_fills(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``reconciled_fills`` of a data folder, worked out once for each state of its statements."""
    rows = statement_rows(spark, data_dir)

    def build(folder: str) -> None:
        cache = TableCache(spark, folder)
        reconciled_fills(rows, cache)
        cache.drop_all_but("marked")

    state = input_fingerprint(rows, J.PRODUCT)
    if state:
        folder = stored_once(spark, "reconciled-fills", state, build)
    else:
        build(folder := new_output_dir(spark, "reconciled-fills"))
    return split_repeats(spark.read.parquet(f"{folder}/marked"))


def stored_reconciled_journal(spark: SparkSession, data_dir: str) -> tuple[Journal, DataFrame, DataFrame]:
    """The journal without repeated trades, its fills and the dropped fills, matched once for each state of the statements."""
    fills, dropped = stored_reconciled_fills(spark, data_dir)
    folder = stored_once(spark, "reconciled-runs", input_fingerprint(fills), lambda path: match_journal(fills, out_dir=path, stored=True))
    return read_journal(spark, folder), fills, dropped


def reconciled_journal(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per account: its result once trades repeated across overlapping statements count a single time.

    Written to ``out_dir`` or a new shared folder: the ledger of the fills
    left, one folder per account, and the dropped fills with the file that
    keeps their trade.
    """
    out_dir = out_dir or new_output_dir(spark, "reconciled-journal-report")
    journal, fills, dropped = stored_reconciled_journal(spark, data_dir)
    write_ledger(journal.trips, f"{out_dir}/ledger")
    dropped.write.mode("overwrite").parquet(f"{out_dir}/dropped_fills")
    return JS.journal_results(journal.trips, journal.open_runs, fills, dropped)


def journal_equity_daily(spark: SparkSession, data_dir: str, yuan_per_point: float = JS.YUAN_PER_POINT) -> DataFrame:
    """Per account and session: result to date in yuan, open positions valued at the market, each trade counted once."""
    fills, _ = stored_reconciled_fills(spark, data_dir)  # fills of an unknown side don't matter here, so nothing is matched
    dates = window_dates(tables.load(spark, data_dir, "session_days"))
    return equity_daily(fills, dates, yuan_per_point)


def per_contract_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """LIFO ledger matched within each (account, contract): expiries never close each other."""
    journal = stored_journal(spark, data_dir, J.CONTRACT_BOOK)
    return J.ledger(journal.pairs)


def ledger_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the ledger per account in closing order and return what was written."""
    out_dir = out_dir or new_output_dir(spark, "ledger-export")
    journal = stored_journal(spark, data_dir)
    write_ledger(journal.trips, f"{out_dir}/ledger", fmt=fmt)
    # An explicit schema keeps the account folder names as text.
    reader = spark.read.format(fmt).option("header", "true").schema(_export_schema())
    written = reader.load(f"{out_dir}/ledger")
    return written.select(*EXPORT_COLUMNS)


def _export_schema() -> T.StructType:
    fields = [T.StructField("line_no", T.LongType()), T.StructField("contract", T.StringType())]
    for leg in ("open", "close"):
        fields += [
            T.StructField(f"{leg}_date", T.DateType()),
            T.StructField(f"{leg}_time", T.StringType()),
            T.StructField(f"{leg}_side", T.StringType()),
            T.StructField(f"{leg}_price", T.DoubleType()),
            T.StructField(f"{leg}_flag", T.StringType()),
            T.StructField(f"{leg}_fee", T.DoubleType()),
        ]
    fields += [T.StructField("pnl", T.DoubleType()), T.StructField("account", T.StringType())]
    return T.StructType(fields)


def lot_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept fill of n lots as n single-lot rows carrying the per-lot fee."""
    lots = J.expand_lots(J.journal_fills(statement_rows(spark, data_dir)))
    return lots.select(
        "account", "file_name", "row_no", F.col("lot_no").cast("int"), "contract", "trade_date",
        "trade_time", "side", "price", "offset_flag", "fee_per_lot",
    )


def lifo_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of single lots matched last-in-first-out per account, with P&L."""
    pairs = stored_journal(spark, data_dir).pairs
    return pairs.select(
        "account", "open_file_name", "open_row_no", "open_lot_no",
        "close_file_name", "close_row_no", "close_lot_no", "pnl",
    )


def open_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots still unmatched after each account's last fill; depth 1 is the oldest."""
    lots = stored_journal(spark, data_dir).open_lots
    return lots.select(
        "account", "file_name", "row_no", F.col("lot_no").cast("int"), "contract", "trade_date",
        "trade_time", "side", "price", "fee_per_lot", F.col("depth").cast("int"),
    )


def overnight_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trips opened and closed on different dates."""
    pairs = JS.overnight_trades(stored_journal(spark, data_dir).pairs)
    return pairs.select(
        "account", "close_file_name", "close_row_no", "close_lot_no", "contract",
        "open_date", "close_date", "open_price", "close_price", "pnl",
    )


def overnight_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: overnight pairs, wins, win rate (%) and P&L."""
    j = stored_journal(spark, data_dir)
    return JS.overnight_stats(j.trips, j.legs)


def position_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: flat, long or short, open lots, as-of date and last fill date."""
    j = stored_journal(spark, data_dir)
    return JS.position_status(j.legs, j.trips, j.open_runs)


def realized_pnl_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and closing date: pairs, wins, P&L, fees and running P&L."""
    return JS.realized_pnl_daily(stored_journal(spark, data_dir).trips)


def ledger_fee_net(spark: SparkSession, data_dir: str, yuan_per_point: float = JS.YUAN_PER_POINT) -> DataFrame:
    """Per account and closing date: P&L in yuan net of the fees of both legs."""
    return JS.ledger_fee_net(stored_journal(spark, data_dir).trips, yuan_per_point)


def journal_drawdown(spark: SparkSession, data_dir: str, yuan_per_point: float = JS.YUAN_PER_POINT) -> DataFrame:
    """Per account: net result in yuan and its deepest fall from an earlier high."""
    return JS.journal_drawdown(ledger_fee_net(spark, data_dir, yuan_per_point))


def holding_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and sessions held: pairs, wins and P&L."""
    trips = stored_journal(spark, data_dir).trips
    return JS.holding_period_stats(trips, CalendarIndex(tables.load(spark, data_dir, "session_days")))


def intraday_overnight_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: round trips, win rate and P&L for same-day and overnight pairs."""
    return JS.intraday_overnight_split(stored_journal(spark, data_dir).trips)


def fee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: fills, lots and fees of kept fills."""
    return JS.fee_summary(J.journal_fills(statement_rows(spark, data_dir)))


def fill_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept product fills, dated, with stripped side and flag and the fee per lot.

    Exact repeats are kept; total rows drop out by their contract text.
    """
    return J.normalize_fills(statement_rows(spark, data_dir)).select(*J.FILL_COLUMNS)


def contract_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract and date: fills, lots, bought lots, accounts and VWAP."""
    return JS.contract_activity_daily(J.journal_fills(statement_rows(spark, data_dir)))


def duplicate_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills appearing in more than one statement file of an account."""
    return JS.duplicate_fill_audit(J.journal_fills(statement_rows(spark, data_dir)))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: statement files by kind, fill rows, product rows, lots, active days."""
    return JS.account_activity(statement_rows(spark, data_dir))


def journal_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and session between its first and last fill: end-of-day position."""
    j = stored_journal(spark, data_dir)
    return JS.journal_daily_replay(j.legs, j.trips, tables.load(spark, data_dir, "session_days"))


def approx_pair_pnl_quantiles(
    spark: SparkSession, data_dir: str, quantiles: Sequence[float] = (0.05, 0.5, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Per account: approximate P&L quantiles of its round trips."""
    pairs = stored_journal(spark, data_dir).pairs
    qs = pairs.groupBy("account").agg(
        F.percentile_approx("pnl", list(quantiles), accuracy).alias("__v")
    )
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("__v").alias("pnl"))
    return qs.select("account", F.explode(zipped).alias("__z")).select("account", "__z.q", "__z.pnl")


# Statement quality reports.

def statement_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement rows the journal cannot use, each with its first failing reason."""
    rows = statement_rows(spark, data_dir).drop("trade_time", "price", "offset_flag", "fill_no", "exchange", "landed_at")
    with_last = J.distinct_rows(rows).join(J.last_rows(rows), ["account", "file_name"])
    return (
        with_last.withColumn("reason", J.rejection_reason(J.QUARANTINE_CHECKS))
        .filter(F.col("reason").isNotNull())
        .select("account", "file_name", "row_no", "reason")
    )


def statement_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement file checked against its own total row, to find cut or incomplete ones."""
    return JS.statement_total_check(statement_rows(spark, data_dir))


def late_statement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statement files landed after the session following their date."""
    rows = statement_rows(spark, data_dir)
    files = (
        J.distinct_rows(rows).join(J.last_rows(rows), ["account", "file_name"])
        .groupBy("account", "file_name")
        .agg(
            F.min("landed_at").alias("landed"),
            F.count_if(F.col("row_no") < F.col("last_row_no")).alias("fills"),
        )
        .withColumn("file_date", first_valid_iso_date("file_name"))
        .filter(F.col("file_date").isNotNull())
        .withColumn("__landed_day", F.to_date("landed"))
        .withColumn("__landed_prev", F.date_sub("__landed_day", 1))
    )
    cal = CalendarIndex(tables.load(spark, data_dir, "session_days"))
    looked = cal.lookup(cal.lookup(files, "file_date", "f"), "__landed_prev", "l")
    late = looked.filter(F.col("__landed_day") > F.col("f_next"))
    return late.select(
        "account",
        "file_name",
        "file_date",
        "landed",
        F.greatest(F.col("l_upto") - F.col("f_upto"), F.lit(0)).cast("long").alias("sessions_late"),
        F.col("fills").cast("long"),
    )
