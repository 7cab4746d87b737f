"""Summaries over the round-trip ledger and the fills behind it.

All of these are hash aggregates keyed by account (or account and day); the
only windows run over per-account daily tables, which hold one row per
trading day, not one per fill. Round trips and open lots come as single lots or
as runs of ``lots`` alike ones; every figure is per lot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import first_valid_iso_date, round_half_even, statement_date
from marketlens.operators.journal import ACCOUNT_BOOK, BUY, PRODUCT, UNDATED, distinct_rows, last_rows
from marketlens.operators.sessions import CalendarIndex

#: Contract multiplier of the CSI 1000 index future.
YUAN_PER_POINT = 200.0

#: What a statement file's total row has in place of a contract.
TOTAL_LABEL = "合计"
#: Yuan by which a file's fees may differ from its total row.
FEE_TOLERANCE = 0.005


def _win() -> F.Column:
    """A winning round trip: positive P&L (break-even is not a win)."""
    return F.col("pnl") > 0


def _lots(rows: DataFrame) -> F.Column:
    """Lots that a row stands for: one, or those of a run."""
    return F.col("lots") if "lots" in rows.columns else F.lit(1)


def trip_totals(pairs: DataFrame) -> list[F.Column]:
    """Aggregates over round trips, counted per lot: ``pairs``, ``wins`` and the summed ``pnl``."""
    lots = _lots(pairs)
    return [F.sum(lots).alias("pairs"), F.sum(F.when(_win(), lots).otherwise(0)).alias("wins"), F.sum(F.col("pnl") * lots).alias("pnl")]


def overnight_trades(pairs: DataFrame) -> DataFrame:
    """Round trips whose opening and closing dates differ."""
    return pairs.filter(~F.col("open_date").eqNullSafe(F.col("close_date")))


def overnight_stats(pairs: DataFrame, books: DataFrame, book: Sequence[str] = ACCOUNT_BOOK) -> DataFrame:
    """Per book with a kept fill: overnight pairs, wins, win rate (%) and P&L.

    ``books`` is any table holding the book columns of every book with a
    kept fill: the fills, or the pair legs (every lot is the opener of one
    leg or the closer of one). ``win_rate`` is rounded to 2 places and is
    NULL without overnight pairs; ``pnl`` is rounded to 4 places and is 0
    without them.
    """
    stats = overnight_trades(pairs).groupBy(*book).agg(*trip_totals(pairs))
    joined = books.select(*book).distinct().join(stats, list(book), "left")
    pairs_n = F.coalesce(F.col("pairs"), F.lit(0)).cast("long")
    return joined.select(
        *book,
        pairs_n.alias("pairs"),
        F.coalesce(F.col("wins"), F.lit(0)).cast("long").alias("wins"),
        round_half_even(F.try_divide(F.col("wins"), pairs_n) * F.lit(100.0), 2).alias("win_rate"),
        F.coalesce(round_half_even(F.col("pnl"), 4), F.lit(0.0)).alias("pnl"),
    )


def journal_results(trips: DataFrame, open_lots: DataFrame, fills: DataFrame, dropped: DataFrame) -> DataFrame:
    """Per account with a fill: fills used and dropped, round trips, wins, P&L in points (0 without any), lots still open."""
    one = F.count(F.lit(1))
    parts = [
        fills.groupBy("account").agg(one.alias("fills")),
        dropped.groupBy("account").agg(one.alias("dropped")),
        trips.groupBy("account").agg(*trip_totals(trips)),
        open_lots.groupBy("account").agg(F.sum(_lots(open_lots)).alias("open_lots")),
    ]
    joined = reduce(lambda a, b: a.join(b, "account", "left"), parts).fillna(0)
    return joined.select("account", "fills", "dropped", "pairs", "wins", "pnl", "open_lots")


def _sign(side: F.Column) -> F.Column:
    return F.when(side == BUY, F.lit(1)).otherwise(F.lit(-1))


def lot_moves(legs: DataFrame) -> DataFrame:
    """Every lot once: ``account``, ``trade_date``, ``sign`` (+1 for each lot bought, -1 for each sold)."""
    def moved(leg: str) -> list[F.Column]:
        return [F.col(f"{leg}.trade_date").alias("trade_date"), (_sign(F.col(f"{leg}.side")) * _lots(legs)).alias("sign")]

    opened = legs.select("account", *moved("o"))
    closed = legs.filter(F.col("legs") == 2).select("account", *moved("c"))
    return opened.unionByName(closed)


def position_status(
    legs: DataFrame, pairs: DataFrame, open_lots: DataFrame, book: Sequence[str] = ACCOUNT_BOOK
) -> DataFrame:
    """Per book: flat / long / short, open lot count, as-of date, last fill date.

    Open books are dated by their newest open lot; flat books by the opening
    date of their last pair in closing order.
    """
    book = list(book)
    # The book's last lot is the opener or closer of one of its legs.
    last_fill = legs.groupBy(*book).agg(
        F.max(F.greatest(F.col("o.trade_date"), F.col("c.trade_date"))).alias("last_fill_date")
    )
    opened = open_lots.groupBy(*book).agg(
        F.sum(_lots(open_lots)).alias("open_lots"),
        F.max_by("side", "depth").alias("__side"),
        F.max_by("trade_date", "depth").alias("__newest_open"),
    )
    close_order = F.struct(
        F.col("close_date"), F.col("close_file_name"), F.col("close_row_no"), F.col("close_lot_no")
    )
    last_pair = pairs.groupBy(*book).agg(F.max_by("open_date", close_order).alias("__last_pair_open"))
    joined = last_fill.join(opened, book, "left").join(last_pair, book, "left")
    n_open = F.coalesce(F.col("open_lots"), F.lit(0)).cast("long")
    status = (
        F.when(n_open == 0, F.lit("flat"))
        .when(F.col("__side") == BUY, F.lit("long"))
        .otherwise(F.lit("short"))
    )
    return joined.select(
        *book,
        status.alias("status"),
        n_open.alias("open_lots"),
        F.when(n_open > 0, F.col("__newest_open")).otherwise(F.col("__last_pair_open")).alias("as_of_date"),
        "last_fill_date",
    )


def realized_pnl_daily(pairs: DataFrame) -> DataFrame:
    """Per account and closing date: pairs, wins, P&L, fees and running P&L."""
    fees = F.coalesce(F.col("open_fee"), F.lit(0.0)) + F.coalesce(F.col("close_fee"), F.lit(0.0))
    daily = pairs.groupBy("account", "close_date").agg(*trip_totals(pairs), F.sum(fees * _lots(pairs)).alias("fees"))
    w = Window.partitionBy("account").orderBy("close_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "account",
        "close_date",
        F.col("pairs").cast("long"),
        F.col("wins").cast("long"),
        "pnl",
        "fees",
        F.sum("pnl").over(w).alias("cum_pnl"),
    )


def ledger_fee_net(pairs: DataFrame, yuan_per_point: float = YUAN_PER_POINT) -> DataFrame:
    """Per account and closing date: P&L in yuan, the fees of both legs, and what is left.

    P&L is in index points, so ``yuan_per_point`` (the contract multiplier)
    turns it into yuan. A NULL P&L or fee counts as 0. Fees of lots still open
    are not subtracted.
    """
    pnl, open_fee, close_fee = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("pnl", "open_fee", "close_fee"))
    daily = pairs.groupBy("account", "close_date").agg(
        F.sum(_lots(pairs)).alias("pairs"),
        F.sum(pnl * F.lit(float(yuan_per_point)) * _lots(pairs)).alias("gross_yuan"),
        F.sum((open_fee + close_fee) * _lots(pairs)).alias("fees_yuan"),
    )
    return daily.withColumn("net_yuan", F.col("gross_yuan") - F.col("fees_yuan"))


def journal_drawdown(daily: DataFrame) -> DataFrame:
    """Per account: net result, and its deepest fall from an earlier high.

    ``daily`` has ``account``, ``close_date`` and ``net_yuan``. Every account
    starts at 0, so a first loss is a fall too. ``trough_date`` is the day of
    the deepest fall, NULL if there is none.
    """
    w = Window.partitionBy("account").orderBy("close_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.withColumn("cum", F.sum("net_yuan").over(w))
    high = F.greatest(F.max("cum").over(w), F.lit(0.0))
    fall = F.col("max_drawdown") > 0
    return (
        running.withColumn("drawdown", high - F.col("cum"))
        .groupBy("account")
        .agg(
            F.max_by("cum", F.struct("close_date")).alias("net_yuan"),  # a struct, so that an undated day has a place
            F.max("drawdown").alias("max_drawdown"),
            F.max_by("close_date", "drawdown").alias("trough_date"),
        )
        .withColumn("trough_date", F.when(fall, F.col("trough_date")))
    )


def holding_period_stats(pairs: DataFrame, calendar: CalendarIndex) -> DataFrame:
    """Per account and holding length in sessions: pairs, wins and P&L.

    ``held`` counts sessions d with open_date < d <= close_date.
    """
    looked = calendar.lookup(pairs, "open_date", "o")
    looked = calendar.lookup(looked, "close_date", "c")
    held = (F.col("c_upto") - F.col("o_upto")).cast("int")
    return (
        looked.withColumn("held", held)
        .groupBy("account", "held")
        .agg(*trip_totals(pairs))
        .select("account", "held", F.col("pairs").cast("long"), F.col("wins").cast("long"), "pnl")
    )


def intraday_overnight_split(pairs: DataFrame) -> DataFrame:
    """Per account and kind (intraday / overnight): pairs, wins, win rate, P&L."""
    kind = F.when(F.col("open_date").eqNullSafe(F.col("close_date")), F.lit("intraday")).otherwise(F.lit("overnight"))
    agg = pairs.withColumn("kind", kind).groupBy("account", "kind").agg(*trip_totals(pairs))
    return agg.select(
        "account",
        "kind",
        F.col("pairs").cast("long"),
        F.col("wins").cast("long"),
        (F.col("wins") / F.col("pairs") * F.lit(100.0)).alias("win_rate"),
        "pnl",
    )


def fee_summary(fills: DataFrame) -> DataFrame:
    """Per account and month of the fill date: fills, lots, fees, fills without a fee."""
    return (
        fills.withColumn("month", F.trunc("trade_date", "month"))
        .groupBy("account", "month")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("lots").alias("lots"),
            F.sum(F.coalesce(F.col("fee"), F.lit(0.0))).alias("fee"),
            F.count_if(F.col("fee").isNull()).alias("null_fee_fills"),
        )
        .select(
            "account",
            "month",
            F.col("fills").cast("long"),
            F.col("lots").cast("long"),
            "fee",
            F.col("null_fee_fills").cast("long"),
        )
    )


def contract_activity_daily(fills: DataFrame) -> DataFrame:
    """Per contract and date: fills, lots, bought lots, accounts and VWAP."""
    return (
        fills.groupBy("contract", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.sum("lots").alias("lots"),
            F.coalesce(F.sum(F.when(F.col("side") == BUY, F.col("lots"))), F.lit(0)).alias("buy_lots"),
            F.count_distinct("account").alias("accounts"),
            F.sum(F.col("price") * F.col("lots")).alias("__notional"),
        )
        .select(
            "contract",
            "trade_date",
            F.col("fills").cast("long"),
            F.col("lots").cast("long"),
            F.col("buy_lots").cast("long"),
            F.col("accounts").cast("long"),
            F.try_divide(F.col("__notional"), F.col("lots")).alias("vwap"),
        )
    )


FILL_IDENTITY = ["account", "trade_date", "trade_time", "contract", "side", "price", "lots", "fill_no"]


def duplicate_fill_audit(fills: DataFrame) -> DataFrame:
    """Fill identities held by rows of two or more statement files of an account."""
    return (
        fills.groupBy(*FILL_IDENTITY)
        .agg(F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("files") >= 2)
        .select(*FILL_IDENTITY, F.col("files").cast("long"), F.col("rows").cast("long"))
    )


def account_activity(rows: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Per account: statement files by kind, fill rows, product rows, lots and active days.

    Exact repeats in ``rows`` count once; each file's highest row_no is its
    total row.
    """
    files = (
        rows.select("account", "file_name")
        .distinct()
        .withColumn("daily", first_valid_iso_date("file_name").isNotNull())
        .groupBy("account")
        .agg(
            F.count_if(F.col("daily")).alias("daily_files"),
            F.count_if(~F.col("daily")).alias("monthly_files"),
        )
    )
    used = rows.select("account", "file_name", "row_no", "contract", "trade_date", "lots")  # a row's place tells it from others
    body = distinct_rows(used).join(last_rows(rows), ["account", "file_name"]).filter(F.col("row_no") < F.col("last_row_no"))
    is_product = F.col("contract").contains(product)
    day = statement_date(F.col("file_name"), F.col("trade_date"))
    fills = (
        body.withColumn("__day", F.when(is_product, day))
        .groupBy("account")
        .agg(
            F.count(F.lit(1)).alias("fill_rows"),
            F.count_if(is_product).alias("im_fill_rows"),
            F.sum(F.when(is_product, F.col("lots"))).alias("lots"),
            F.min("__day").alias("first_date"),
            F.max("__day").alias("last_date"),
            F.count_distinct("__day").alias("active_days"),
        )
    )
    out = files.join(fills, "account", "left")
    return out.select(
        "account",
        F.col("daily_files").cast("long"),
        F.col("monthly_files").cast("long"),
        F.coalesce(F.col("fill_rows"), F.lit(0)).cast("long").alias("fill_rows"),
        F.coalesce(F.col("im_fill_rows"), F.lit(0)).cast("long").alias("im_fill_rows"),
        F.col("lots").cast("long"),
        "first_date",
        "last_date",
        F.coalesce(F.col("active_days"), F.lit(0)).cast("long").alias("active_days"),
    )


def journal_daily_replay(legs: DataFrame, pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per account and session from its first to last fill date: end-of-day state.

    State after all lots dated on or before the day: ``open_lots``, ``side``,
    ``realized`` P&L to date and ``day_pairs`` closed that day. Changes are
    aggregated per account and day first, so the running windows see one row
    per account-day.
    """
    # Undated lots sort before every dated one, so they count from the first day.
    undated = F.lit(UNDATED).cast("date")
    moves = lot_moves(legs)
    day_moves = moves.groupBy("account", F.coalesce("trade_date", undated).alias("trade_date")).agg(
        F.sum("sign").alias("net")
    )
    closed = pairs.groupBy("account", F.coalesce("close_date", undated).alias("trade_date")).agg(
        F.sum(F.col("pnl") * _lots(pairs)).alias("pnl"), F.sum(_lots(pairs)).alias("closed")
    )
    span = moves.groupBy("account").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    sessions = calendar.select("trade_date").distinct().withColumn("is_session", F.lit(True))
    days = (
        span.select("account", F.explode(F.sequence("first", "last")).alias("trade_date"))
        .join(sessions, "trade_date")
    )
    changes = (
        day_moves.join(closed, ["account", "trade_date"], "full")
        .join(days, ["account", "trade_date"], "full")
        .filter(F.col("trade_date").isNotNull())
    )
    w = Window.partitionBy("account").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pos = F.coalesce(F.sum("net").over(w), F.lit(0))
    state = changes.select(
        "account",
        "trade_date",
        "is_session",
        pos.alias("pos"),
        F.coalesce(F.sum("pnl").over(w), F.lit(0.0)).alias("realized"),
        F.coalesce(F.col("closed"), F.lit(0)).alias("day_pairs"),
    )
    side = F.when(F.col("pos") == 0, F.lit("flat")).when(F.col("pos") > 0, F.lit("long")).otherwise(F.lit("short"))
    return state.filter(F.col("is_session")).select(
        "account",
        "trade_date",
        F.abs("pos").cast("long").alias("open_lots"),
        side.alias("side"),
        "realized",
        F.col("day_pairs").cast("long"),
    )


def statement_total_check(rows: DataFrame) -> DataFrame:
    """Per statement file: its fills summed, its own total row, and whether the two agree.

    The row with the highest ``row_no`` is the total row if it is labelled so;
    without one the file was cut short (``no_total``), and all its rows are fills.
    """
    is_total = F.coalesce((F.col("row_no") == F.col("last_row_no")) & (F.col("contract") == TOTAL_LABEL), F.lit(False))
    files = (
        distinct_rows(rows.select("account", "file_name", "row_no", "contract", "lots", "fee"))  # a row's place tells it from others
        .join(last_rows(rows), ["account", "file_name"])
        .groupBy("account", "file_name")
        .agg(
            F.count_if(~is_total).alias("fills"),
            F.coalesce(F.sum(F.when(~is_total, F.col("lots"))), F.lit(0)).cast("long").alias("lots"),
            F.coalesce(F.sum(F.when(~is_total, F.col("fee"))), F.lit(0.0)).alias("fee"),
            F.max(F.when(is_total, F.col("lots"))).cast("long").alias("total_lots"),
            F.max(F.when(is_total, F.col("fee"))).alias("total_fee"),
            F.max(is_total).alias("__has_total"),
        )
    )
    fee_differs = F.col("total_fee").isNull() | (F.abs(F.col("total_fee") - F.col("fee")) > FEE_TOLERANCE)
    status = (
        F.when(~F.col("__has_total"), "no_total")
        .when(~F.col("lots").eqNullSafe(F.col("total_lots")), "lots_differ")
        .when(fee_differs, "fee_differs")
        .otherwise("ok")
    )
    return files.withColumn("status", status).drop("__has_total")
