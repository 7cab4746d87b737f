"""Futures trade journal: statement rows to LIFO round trips.

Pipeline: ``journal_fills`` (drop exact repeats and each file's
total row) -> ``normalize_fills`` (keep one product, date each fill, strip
white space, fee per lot) -> ``match_lifo`` (single lots paired
last-in-first-out per book) -> ``lifo_pairs`` / ``lifo_open_lots``.

Matching without a stack
------------------------
Within a book the open lots always lie on one side, so the stack height is
the absolute net position. With ``sign`` = +1 for a buy and -1 for a sell and
``pos`` the running net position after a lot, a lot opens when ``|pos|``
grows; its stack slot is ``depth = max(|pos|, |pos - sign|)``. A slot is
emptied before it is filled again, so the lots of one ``(book, depth)``
alternate open, close, open, close: the k-th opener at a depth pairs with the
k-th closer there. Both running sums are chunked (see
``marketlens.operators.ordering``), and the pairs come from an equi-join on
``(book, depth, pair_no)``, which spreads even one huge account evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import fail_unless, statement_date, strip_unicode_space
from marketlens.operators.ordering import chunked_row_number, chunked_running_sum
from marketlens.storage import no_cache

# Contracts kept by the journal: those whose code contains this text
# (case-sensitive), i.e. CSI 1000 index futures.
PRODUCT = "IM"
BUY = "买"
SELL = "卖"
ACCOUNT_BOOK = ("account",)
CONTRACT_BOOK = ("account", "contract")

# Undated fills (neither the file name nor the cell gives a date) sort first,
# as NULLs do in an ascending Spark sort; chunk keys need a non-NULL value.
UNDATED = "0001-01-01"

FILL_COLUMNS = [
    "account",
    "file_name",
    "row_no",
    "contract",
    "trade_date",
    "trade_time",
    "side",
    "price",
    "offset_flag",
    "lots",
    "fee_per_lot",
]

LEG_FIELDS = ["date", "time", "side", "price", "flag", "fee"]


def last_rows(rows: DataFrame) -> DataFrame:
    """Each file's highest row_no: ``account``, ``file_name``, ``last_row_no``."""
    return rows.groupBy("account", "file_name").agg(F.max("row_no").alias("last_row_no"))


#: What tells the rows of a statement apart.
PLACE = ("account", "file_name", "row_no")


def distinct_rows(rows: DataFrame, dealt_by: Sequence[str] = PLACE) -> DataFrame:
    """Statement rows without exact repeats.

    Repeats are rare, so collapsing them before the exchange would only fill
    memory with nearly all rows of a task's input. Rows are dealt by their place
    in their file instead: copies of a row meet in one task, while a file landed
    many times still spreads over many. ``dealt_by`` names other columns that do
    the same, for a step that groups by them next.
    """
    return rows.repartition(*dealt_by).dropDuplicates()


def normalize_fills(rows: DataFrame, product: str = PRODUCT) -> DataFrame:
    """Fills of ``product`` with lots above 0, dated and stripped, with fee per lot.

    ``trade_date`` is the first valid yyyy-mm-dd in the file name (daily
    statements), else the date cell read as yyyy-mm-dd, yyyymmdd or a
    spreadsheet day serial. Side and flag lose every Unicode white-space
    character. Extra input columns (``fill_no``, ``landed_at``) are kept, and a
    ``fill_date`` that the rows have already is taken as their date.
    """
    kept = rows.filter(F.col("contract").contains(product) & (F.col("lots") > 0))
    date = F.col("fill_date") if "fill_date" in rows.columns else statement_date(F.col("file_name"), F.col("trade_date"))
    return kept.select(
        "account",
        "file_name",
        "row_no",
        "contract",
        date.alias("trade_date"),
        "trade_time",
        strip_unicode_space("side").alias("side"),
        "price",
        strip_unicode_space("offset_flag").alias("offset_flag"),
        "lots",
        (F.col("fee") / F.col("lots")).alias("fee_per_lot"),
        *[c for c in ("fee", "fill_no", "landed_at") if c in rows.columns],
    )


def journal_fills(
    rows: DataFrame,
    product: str = PRODUCT,
    persist: Callable[[DataFrame, str], DataFrame] = no_cache,
    dealt_by: Sequence[str] = PLACE,
) -> DataFrame:
    """Statement rows to the fills the journal matches.

    Exact repeats collapse (see ``distinct_rows``) and each file's last row, its
    total row, drops. A total row is no fill of the product, so only files that
    end with such a fill need looking up; they are found by a partial aggregate
    of the raw rows and joined on the columns that the rows are dealt by already,
    so every row is exchanged once.

    Rows can be dealt by other columns (see ``distinct_rows``), the date of the
    fill (``fill_date``) included. ``persist`` then stores the few rows looked up,
    so that Spark knows they are few and leaves the others where they are.
    """
    place = list(PLACE)
    is_fill = F.col("contract").contains(product) & (F.col("lots") > 0)
    files = rows.groupBy("account", "file_name").agg(F.max("row_no").alias("row_no"), F.max(F.when(is_fill, F.col("row_no"))).alias("last_fill"))
    ends = persist(files.filter(F.col("row_no") == F.col("last_fill")).select(*place), "last_fills")
    fills = rows.filter(is_fill)
    if "fill_date" in dealt_by:
        fills = fills.withColumn("fill_date", statement_date(F.col("file_name"), F.col("trade_date")))
    known = distinct_rows(fills, dealt_by).dropna(subset=place)
    return normalize_fills(known.join(ends, place, "left_anti"), product)


def expand_lots(fills: DataFrame) -> DataFrame:
    """One row per fill and ``lot_no`` in 1..lots; fills with lots <= 0 give none."""
    positive = fills.filter(F.col("lots") > 0)
    return positive.withColumn("lot_no", F.explode(F.sequence(F.lit(1), F.col("lots"))))


def _side_sign(side: Column) -> Column:
    message = F.concat(F.lit("statement side is neither 买 nor 卖: "), F.coalesce(side, F.lit("NULL")))
    return F.when(side == BUY, F.lit(1)).when(side == SELL, F.lit(-1)).otherwise(F.raise_error(message).cast("int"))


def fill_order_key(date: str = "trade_date", file_name: str = "file_name", row_no: str = "row_no") -> Column:
    """A fill's place in its book's order, as one comparable struct."""
    sd = F.coalesce(F.col(date), F.lit(UNDATED).cast("date"))
    return F.struct(sd.alias("date"), F.col(file_name).alias("file_name"), F.col(row_no).alias("row_no"))


def match_lifo(
    fills: DataFrame,
    book: Sequence[str] = ACCOUNT_BOOK,
    persist: Callable[[DataFrame, str], DataFrame] = no_cache,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Single lots with their LIFO role.

    Input: normalized fills. Output: one row per lot with the fill columns,
    ``lot_no``, ``sign``, ``is_open``, ``depth`` (stack slot, 1 = bottom) and
    ``pair_no`` (the opener and closer of one round trip share
    ``book + depth + pair_no``). Lots are ordered per book by
    ``(trade_date, file_name, row_no, lot_no)``. A side other than 买 or 卖
    fails the job. ``persist`` (for example a ``TableCache``) stores the two
    fill-level tables that the chunked sums read twice.

    ``carried`` continues earlier matching: the lots a book still held open
    (book columns, ``LOT_FIELDS`` and ``depth``), all of which come before
    every fill. The book then starts at the position they add up to, a
    carried lot is the first opener at its depth, and the output keeps only
    the book columns, ``LOT_FIELDS``, ``sign``, ``is_open``, ``depth`` and
    ``pair_no``, carried lots included.
    """
    book = list(book)
    sd = F.coalesce(F.col("trade_date"), F.lit(UNDATED).cast("date"))
    fills = persist(fills.withColumn("__sd", sd).withColumn("sign", _side_sign(F.col("side"))), "fills")
    # A chunk is one file on one day of a book.
    chunk = ["__sd", "file_name"]
    positioned = chunked_running_sum(
        fills, book, chunk, ["row_no"], F.col("sign") * F.col("lots"), "__pos_before"
    )
    if carried is not None:
        # One row per book: the position the carried lots add up to.
        start = carried.groupBy(*book).agg(F.sum(_side_sign(F.col("side"))).cast("long").alias("__start"))
        positioned = (
            positioned.join(start, book, "left")
            .withColumn("__pos_before", F.col("__pos_before") + F.coalesce(F.col("__start"), F.lit(0)))
            .drop("__start")
        )
    # Stored per fill, not per lot: both reads below re-split it, which costs
    # less than writing and reading every single lot.
    positioned = persist(positioned, "positioned")
    lots = positioned.withColumn("lot_no", F.explode(F.sequence(F.lit(1), F.col("lots"))))
    prev = F.col("__pos_before") + F.col("sign") * (F.col("lot_no") - 1)
    pos = prev + F.col("sign")
    lots = lots.select(
        "*",
        (F.abs(pos) > F.abs(prev)).alias("is_open"),
        F.greatest(F.abs(pos), F.abs(prev)).cast("long").alias("depth"),
    ).drop("__pos_before")
    numbered = chunked_row_number(lots, [*book, "depth"], chunk, ["row_no", "lot_no"], "__ordinal")
    if carried is not None:
        # At a depth holding a carried lot, that lot was the first opener.
        held = start.select(*book, F.abs("__start").alias("__held"))
        shift = F.when(F.col("depth") <= F.coalesce(F.col("__held"), F.lit(0)), F.lit(1)).otherwise(F.lit(0))
        kept = [*book, *[c for c in LOT_FIELDS if c not in book], "sign", "is_open", "depth", "__ordinal"]
        numbered = (
            numbered.join(held, book, "left").withColumn("__ordinal", F.col("__ordinal") + shift).select(*kept)
        )
        carried_lots = carried.select(
            *book,
            *[c for c in LOT_FIELDS if c not in book],
            _side_sign(F.col("side")).alias("sign"),
            F.lit(True).alias("is_open"),
            F.col("depth").cast("long").alias("depth"),
            F.lit(1).cast("long").alias("__ordinal"),
        )
        numbered = numbered.unionByName(carried_lots)
    # Openers hold the odd positions at their depth; a failure here would mean
    # the input order is not total within the book.
    alternating = fail_unless(
        F.col("is_open") == (F.col("__ordinal") % 2 == 1),
        F.lit("LIFO matching saw two openers in a row at one depth; fill order is not unique"),
    )
    return (
        numbered.filter(alternating)
        .withColumn("pair_no", F.floor((F.col("__ordinal") + 1) / 2).cast("long"))
        .drop("__ordinal", "__sd")
    )


LOT_FIELDS = ["file_name", "row_no", "lot_no", "contract", "trade_date", "trade_time", "side", "price", "offset_flag", "fee_per_lot"]


def pair_legs(matched: DataFrame, book: Sequence[str] = ACCOUNT_BOOK) -> DataFrame:
    """One row per round trip or still-open lot, from one exchange of the lots.

    Lots sharing ``book + depth + pair_no`` are an opener and, if it was
    closed, its closer. ``legs`` is 2 for a round trip and 1 for an open lot;
    ``o`` and ``c`` hold the opening and closing lot's fields.
    """
    lot = F.struct(*[F.col(c) for c in LOT_FIELDS])
    return matched.groupBy(*book, "depth", "pair_no").agg(
        F.count(F.lit(1)).alias("legs"),
        F.max_by(lot, F.col("is_open")).alias("o"),
        F.min_by(lot, F.col("is_open")).alias("c"),
    )


def _leg(prefix: str, src: str) -> list[Column]:
    return [
        F.col(f"{src}.trade_date").alias(f"{prefix}_date"),
        F.col(f"{src}.trade_time").alias(f"{prefix}_time"),
        F.col(f"{src}.side").alias(f"{prefix}_side"),
        F.col(f"{src}.price").alias(f"{prefix}_price"),
        F.col(f"{src}.offset_flag").alias(f"{prefix}_flag"),
        F.col(f"{src}.fee_per_lot").alias(f"{prefix}_fee"),
        F.col(f"{src}.file_name").alias(f"{prefix}_file_name"),
        F.col(f"{src}.row_no").alias(f"{prefix}_row_no"),
        F.col(f"{src}.lot_no").cast("int").alias(f"{prefix}_lot_no"),
    ]


def pairs_from_legs(legs: DataFrame, book: Sequence[str] = ACCOUNT_BOOK) -> DataFrame:
    """Round trips (or runs of alike ones): both legs, the opener's contract and ``pnl`` per lot.

    ``pnl`` = close price - open price when the opener bought, else the
    reverse: gross index points per lot, fees not subtracted.
    """
    extra = [F.col("o.contract").alias("contract")] if "contract" not in book else []
    pairs = legs.filter(F.col("legs") == 2).select(
        *book, "depth", *[c for c in ("pair_no", "lots", "line_no") if c in legs.columns], *extra, *_leg("open", "o"), *_leg("close", "c")
    )
    pnl = F.when(
        F.col("open_side") == BUY, F.col("close_price") - F.col("open_price")
    ).otherwise(F.col("open_price") - F.col("close_price"))
    return pairs.withColumn("pnl", pnl)


def open_lots_from_legs(legs: DataFrame, book: Sequence[str] = ACCOUNT_BOOK) -> DataFrame:
    """Lots never closed, with ``depth`` 1 for the oldest open lot of the book."""
    fields = [F.col(f"o.{c}").alias(c) for c in LOT_FIELDS if c not in book]
    return legs.filter(F.col("legs") == 1).select(*book, *fields, "depth", *[c for c in ("lots",) if c in legs.columns])


def lifo_pairs(matched: DataFrame, book: Sequence[str] = ACCOUNT_BOOK) -> DataFrame:
    """Round trips of matched lots (see ``pairs_from_legs``)."""
    return pairs_from_legs(pair_legs(matched, book), book)


def lifo_open_lots(matched: DataFrame, book: Sequence[str] = ACCOUNT_BOOK) -> DataFrame:
    """Open lots of matched lots (see ``open_lots_from_legs``)."""
    return open_lots_from_legs(pair_legs(matched, book), book)


LEDGER_COLUMNS = [
    "account",
    "close_file_name",
    "close_row_no",
    "close_lot_no",
    "contract",
    *[f"open_{f}" for f in LEG_FIELDS],
    *[f"close_{f}" for f in LEG_FIELDS],
    "pnl",
]


def ledger(pairs: DataFrame) -> DataFrame:
    """The round-trip ledger in its published column order."""
    return pairs.select(*LEDGER_COLUMNS)


def closing_order_keys(prefix: str = "close") -> list[Column]:
    """Sort keys of the closing order: closing lot's date, file, row, lot number."""
    return [
        F.col(f"{prefix}_date").asc_nulls_first(),
        F.col(f"{prefix}_file_name"),
        F.col(f"{prefix}_row_no"),
        F.col(f"{prefix}_lot_no"),
    ]


def number_in_closing_order(pairs: DataFrame, book: Sequence[str] = ACCOUNT_BOOK, out: str = "line_no") -> DataFrame:
    """Add ``out`` = position of the pair in its book's closing order (1 = first)."""
    df = pairs.withColumn("__cd", F.coalesce(F.col("close_date"), F.lit(UNDATED).cast("date")))
    numbered = chunked_row_number(
        df, list(book), ["__cd", "close_file_name"], ["close_row_no", "close_lot_no"], out
    )
    return numbered.drop("__cd")


# Checks a statement row must pass, in the order they are reported.
QUARANTINE_CHECKS = ("total_row", "not_im", "bad_lots", "no_date", "bad_side", "no_fee")


def rejection_reason(checks: Sequence[str], product: str = PRODUCT) -> Column:
    """The first failing check of a statement row, in the order given; NULL if none.

    ``total_row`` needs ``last_row_no`` (the file's highest row_no).
    """
    side = strip_unicode_space("side")
    tests = {
        "total_row": F.col("row_no") >= F.col("last_row_no") if "total_row" in checks else None,
        "not_im": ~F.coalesce(F.col("contract").contains(product), F.lit(False)),
        "bad_lots": F.col("lots").isNull() | (F.col("lots") <= 0),
        "no_date": statement_date(F.col("file_name"), F.col("trade_date")).isNull(),
        "bad_side": ~F.coalesce(side.isin(BUY, SELL), F.lit(False)),
        "no_fee": F.col("fee").isNull(),
    }
    reason = None
    for check in checks:
        reason = (F.when(tests[check], F.lit(check)) if reason is None else reason.when(tests[check], F.lit(check)))
    return reason
