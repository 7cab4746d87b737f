"""Last-in-first-out matching of whole fills.

A book's open lots lie in a stack, so a fill takes or frees a run of stack
slots: the slots between the position before it and the position after it. A
fill of a million lots is one run, and a round trip is a run that one fill
opened and another closed. Lots become rows of their own only where a ledger
lists them.

A book is matched in two steps, so that even one that holds a large share of
all fills spreads over many tasks. First every day of a book is matched by
itself, starting from the position at which the day before ended. What a day
leaves over are runs it closed but did not open, and runs it opened but did not
close; within a day neither overlap. Then these are matched over all days,
for each range of slots by itself. A slot is left over at most twice a day, so
a range of slots never grows with the number of fills. Both steps store their
round trips once, where they find them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.operators.journal import ACCOUNT_BOOK, BUY, LOT_FIELDS, SELL, UNDATED
from marketlens.storage import no_cache

#: Leftover runs of a book above which its slots are split into ranges.
RANGE_RUNS = 100_000
#: Ranges that the slots of such a book are split into.
RANGES = 200
#: Rows that are matched at once, or more if one day or range has more.
BATCH_ROWS = 50_000


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = BATCH_ROWS) -> Iterator[pa.Table]:
    """Regroup batches, in which equal keys follow each other, into tables that split no key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while batch.num_rows:
            if sum(b.num_rows for b in held) < least_rows:
                held.append(batch)
                break
            other = pc.index(pc.not_equal(batch[key], held[-1][key][-1]), True).as_py()
            if other < 0:
                held.append(batch)
                break
            yield pa.Table.from_batches([*held, batch.slice(0, other)])
            held, batch = [], batch.slice(other)
    if held:
        yield pa.Table.from_batches(held)


def pair_runs(group: np.ndarray, opens: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Match runs of slots ``low`` (exclusive) to ``high``, given in order within each group.

    Gives rows of opener, closer, low and high; opener or closer is -1 for a
    run that has none in its group.
    """
    found: list[tuple[int, int, int, int]] = []
    stack: list[tuple[int, int, int]] = []
    current = None
    for run, (key, is_open, bottom, top) in enumerate(zip(group.tolist(), opens.tolist(), low.tolist(), high.tolist())):
        if key != current:
            found += [(opener, -1, start, end) for opener, start, end in stack]
            stack, current = [], key
        if is_open:
            stack.append((run, bottom, top))
            continue
        while top > bottom:
            if not stack:
                found.append((-1, run, bottom, top))
                break
            opener, start, _ = stack.pop()
            if start < bottom:
                stack.append((opener, start, bottom))
                start = bottom
            found.append((opener, run, start, top))
            top = start
    found += [(opener, -1, start, end) for opener, start, end in stack]
    return np.array(found, np.int64).reshape(-1, 4)


def _runs_of_day(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Runs of slots that fills take or free: fill, group, opens, low, high, the lot number at the lowest slot, and
    how many lots the book had closed before the fill."""
    group, moved = table["group"].to_numpy(), table["moved"].to_numpy()
    same_row = [pc.equal(table[c][1:], table[c][:-1]) for c in ("group", "file_name", "row_no")]
    if pc.any(pc.and_(pc.and_(*same_row[:2]), same_row[2])).as_py():
        raise ValueError("two fills share an account, file name and row number, so their order is not known")
    first = np.r_[True, group[1:] != group[:-1]]

    def running(values: np.ndarray, start: str) -> np.ndarray:
        """Sum of a group's earlier values, counted on from the start of its day."""
        total = np.cumsum(values) - values
        return total - total[first][np.cumsum(first) - 1] + table[start].to_numpy()

    before = running(moved, "start")
    after = before + moved
    closed = (running(abs(moved), "traded") - abs(before)) // 2  # a lot that isn't open any more was traded twice
    crossing = before * after < 0
    floor = np.where(crossing, 0, np.minimum(abs(before), abs(after)))
    fill = np.arange(len(moved))
    closes, opened = abs(before) > floor, abs(after) > floor
    runs = [
        (fill[closes], np.zeros(closes.sum(), bool), floor[closes], abs(before)[closes], (abs(before) - floor)[closes]),
        (fill[opened], np.ones(opened.sum(), bool), floor[opened], abs(after)[opened], np.where(crossing, abs(before), 0)[opened] + 1),
    ]
    fill, opens, low, high, lot = (np.concatenate(both) for both in zip(*runs))
    order = np.lexsort((opens, fill))  # a fill that turns the position closes first
    return tuple(values[order] for values in (fill, group[fill], opens, low, high, lot, closed[fill]))


def _leftover_runs(table: pa.Table) -> tuple[np.ndarray, ...]:
    opens, low, high, lot, closed = (table[c].to_numpy() for c in ("opens", "low", "high", "lot_no", "closed"))
    return np.arange(len(opens)), table["group"].to_numpy(), opens, low, high, lot, closed


def _matcher(runs: Callable[[pa.Table], tuple[np.ndarray, ...]], schema: pa.Schema, kept: Sequence[str]):
    """Match each group of a partition; ``kept`` names columns copied from the opener, or else the closer."""

    def legs(table: pa.Table, fill: np.ndarray, run: np.ndarray, lots: np.ndarray) -> pa.Array:
        none = run < 0
        at = pa.array(np.where(none, 0, fill[run]), mask=none)
        parts = [pa.array(lots.astype(np.int32), mask=none) if c == "lot_no" else table[c].take(at).combine_chunks() for c in LOT_FIELDS]
        return pa.StructArray.from_arrays(parts, names=LOT_FIELDS, mask=pa.array(none))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            fill, group, opens, low, high, lot, closed = runs(table)
            opener, closer, start, end = pair_runs(group, opens, low, high).T
            own = np.where(opener >= 0, opener, closer)
            close_lot = lot[closer] - start + low[closer]
            columns = {c: table[c].take(pa.array(fill[own])).combine_chunks() for c in kept}
            columns |= {
                "seq": pa.array(own),
                "depth": pa.array(start + 1),
                "lots": pa.array(end - start),
                "o": legs(table, fill, opener, lot[opener] + start - low[opener]),
                "line_no": pa.array(closed[closer] + close_lot, mask=closer < 0),
                "c": legs(table, fill, closer, close_lot),
            }
            yield from pa.Table.from_arrays([columns[f.name].cast(f.type) for f in schema], schema=schema).to_batches()

    return match


def _by_group(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    return rows.repartition(*group).withColumn("group", F.xxhash64(*group)).sortWithinPartitions(*group, *order)


def match_fills(
    fills: DataFrame,
    book: Sequence[str] = ACCOUNT_BOOK,
    persist: Callable[[DataFrame, str], DataFrame] = no_cache,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Runs of lots that normalized fills opened and closed.

    A row is a run of ``lots`` slots from ``depth`` up: its opening fill ``o``
    and its closing fill ``c``, which is NULL while the run is open (``legs`` is
    then 1, else 2). ``lot_no``
    is the fill's lot at ``depth``; it rises with the slot in an opening fill and
    falls in a closing one. ``line_no`` is the place of the closed lot at ``depth`` in
    the book's closing order, from 1. A side other than 买 or 卖 fails the job.
    ``persist`` stores the fills and what each step matched, so the result only
    reads tables (see ``matched_runs``).

    ``carried`` continues earlier matching: the runs that books still held open
    (see ``open_lots_from_legs``), all of which come before every fill.
    """
    book = list(book)
    side = F.col("side")
    bad_side = F.raise_error(F.concat(F.lit("statement side is neither 买 nor 卖: "), F.coalesce(side, F.lit("NULL")))).cast("int")
    sign = F.when(side == BUY, F.lit(1)).when(side == SELL, F.lit(-1)).otherwise(bad_side)
    fills = fills.select(
        *dict.fromkeys([*book, *(c for c in LOT_FIELDS if c != "lot_no")]),
        F.coalesce("trade_date", F.lit(UNDATED).cast("date")).alias("day"),
        (sign * F.col("lots")).cast("long").alias("moved"),
    )
    fills = persist(fills, "fills")
    earlier = Window.partitionBy(*book).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = fills.groupBy(*book, "day").agg(F.sum("moved").alias("moved"), F.sum(F.abs("moved")).alias("traded"))
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(name) for c, name in (("moved", "start"), ("traded", "traded"))]
    starts = days.select(*book, "day", *sums)
    if carried is not None:
        held = carried.groupBy(*book).agg(F.sum(sign * F.col("lots")).cast("long").alias("held"))
        holding = starts.join(held, book, "left").fillna(0, ["held"])
        starts = holding.select(*book, "day", (F.col("start") + F.col("held")).alias("start"), (F.col("traded") + F.abs("held")).alias("traded"))

    lot = T.StructType([fills.schema[c] if c != "lot_no" else T.StructField(c, T.IntegerType()) for c in LOT_FIELDS])
    numbers = [T.StructField(c, T.LongType()) for c in ("seq", "depth", "lots", "line_no")]
    kept = [*book, "day"]
    schema = T.StructType([*(fills.schema[c] for c in kept), *numbers, T.StructField("o", lot), T.StructField("c", lot)])
    # A day has one starting position, so the fills need no sorting to find theirs.
    placed = _by_group(fills.join(starts.hint("shuffle_hash"), [*book, "day"]), kept, ["file_name", "row_no"])
    by_day = persist(placed.mapInArrow(_matcher(_runs_of_day, to_arrow_schema(schema), kept), schema), "legs/by_day")

    run = F.coalesce("o", "c")
    left = by_day.filter(~_whole()).select(
        *kept, "seq", F.col("c").isNull().alias("opens"), "depth", "lots", *(run[c].alias(c) for c in LOT_FIELDS if c not in book),
        F.coalesce(F.col("line_no") - F.col("c.lot_no"), F.lit(0)).alias("closed"),
    )
    if carried is not None:
        first = {"day": F.lit(UNDATED).cast("date"), "seq": F.col("depth") - F.lit(2**40), "opens": F.lit(True), "closed": F.lit(0)}
        left = left.unionByName(carried.withColumns(first).select(*left.columns))
    ranged = _by_group(_split_by_slots(left, book), [*book, "range"], ["day", "seq"])
    over_days = persist(ranged.mapInArrow(_matcher(_leftover_runs, to_arrow_schema(schema), kept), schema), "legs/over_days")
    return matched_runs(by_day, over_days, book)


def _whole() -> Column:
    return F.col("o").isNotNull() & F.col("c").isNotNull()


def matched_runs(by_day: DataFrame, over_days: DataFrame, book: Sequence[str] = ACCOUNT_BOOK) -> DataFrame:
    """The runs of ``match_fills`` from its tables: those closed on the day they were opened, and all others."""
    legs = F.when(F.col("c").isNull(), 1).otherwise(2).alias("legs")
    return by_day.filter(_whole()).unionByName(over_days).select(*book, "depth", "lots", legs, "line_no", "o", "c")


def single_lots(runs: DataFrame) -> DataFrame:
    """Runs of round trips or open lots as one row per lot."""
    step = {"depth": 1, "lot_no": 1, "open_lot_no": 1, "close_lot_no": -1, "line_no": -1}
    lots = runs.withColumn("nth", F.explode(F.sequence(F.lit(0), F.col("lots").cast("int") - 1)))
    return lots.withColumns({c: F.col(c) + F.col("nth") * by for c, by in step.items() if c in runs.columns}).drop("nth", "lots")


def _split_by_slots(left: DataFrame, book: Sequence[str]) -> DataFrame:
    """Leftover runs cut where a range of slots ends; most books have one range.

    Only books of over ``RANGE_RUNS`` runs have cuts. They are few however many
    runs there are, so every task gets their cuts and no run is exchanged for them.
    """
    cuts = F.percentile_approx("depth", [i / RANGES for i in range(1, RANGES)], 10_000)
    sized = left.groupBy(*book).agg(F.count(F.lit(1)).alias("runs"), F.array_sort(F.array_distinct(cuts)).alias("cuts"))
    ranges = F.broadcast(sized.filter(F.col("runs") > RANGE_RUNS).drop("runs"))
    low, high = F.col("depth") - 1, F.col("depth") + F.col("lots") - 1

    def below(slot: Column) -> Column:
        """Number of the range that a slot lies in: cuts below it."""
        return F.size(F.filter("cuts", lambda cut: cut < slot))

    none = F.array().cast("array<bigint>")
    cut = left.join(ranges, list(book), "left").withColumn("cuts", F.coalesce("cuts", none))
    cut = cut.withColumns({"whole_low": low, "whole_high": high}).withColumn("range", F.explode(F.sequence(below(low + 1), below(high))))
    start = F.greatest(F.col("whole_low"), F.get("cuts", F.col("range") - 1))  # greatest and least pass over NULL
    lot = F.col("lot_no") + F.when(F.col("opens"), 1).otherwise(-1) * (start - F.col("whole_low"))
    whole = cut.withColumns({"low": start, "high": F.least(F.col("whole_high"), F.get("cuts", "range")), "lot_no": lot})
    return whole.drop("depth", "lots", "cuts", "whole_low", "whole_high")
