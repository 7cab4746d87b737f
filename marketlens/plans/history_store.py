"""A stored turnover history that follows its sources.

Source files are completed, corrected and withdrawn after their day. The store
keeps, for every session, a fingerprint of the source rows it was computed
from. A refresh compares fingerprints, computes only the sessions whose rows
changed, and lists every figure that came out differently.

The history has a few rows a session, so each refresh that changes something
writes it whole, as a new version beside the earlier ones; a version is moved
into place in one step, with its fingerprints and its list of changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import sessions as S
from marketlens.operators.bars import universe_filter
from marketlens.plans.report import MarketTables, ReportSettings, period_dates, segment_history
from marketlens.storage import move_new, new_output_dir, partition_values, remove_own_dir

HISTORY = "trade_date date, segment string, amount_yi double"
STATES = "trade_date date, state string"
CHANGES = "trade_date date, segment string, old_yi double, new_yi double"
#: Relative difference up to which a figure counts as unchanged.
SAME = 1e-9


def source_states(t: MarketTables, cfg: ReportSettings, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST) -> DataFrame:
    """Per session a fingerprint of the rows that its history comes from: ``trade_date``, ``state``.

    Each source adds its number of rows and the sum of their hashes, so the
    order of rows doesn't matter, and sums start map-side.
    """
    sources = {
        "szse": t.szse,
        "sse": t.sse,
        "bars": universe_filter(t.daily_bars, cfg.prefixes),
        "boards": t.board_bars.filter(F.col("symbol").isin(cfg.micro_cap_board, cfg.hundred_yuan_board)),
        "index": t.index_bars.filter(F.col("symbol") == cfg.index_symbol),
    }

    def state(name: str, rows: DataFrame) -> DataFrame:
        cells = [F.col(c) for c in sorted(rows.columns)]
        filled = F.concat(*(c.isNull().cast("string") for c in cells))  # a hash passes over NULL
        hashes = F.sum(F.xxhash64(*cells, filled).cast("decimal(38,0)"))
        return rows.groupBy("trade_date").agg(F.concat_ws(":", F.lit(name), F.count(F.lit(1)), hashes).alias(name))

    sessions = S.session_range(t.calendar, first, last)
    joined = reduce(lambda a, b: a.join(b, "trade_date", "left"), [state(*s) for s in sources.items()], sessions)
    return joined.select("trade_date", F.sha2(F.concat_ws(",", *sources), 256).alias("state"))


def differs(old: Column, new: Column) -> Column:
    """Whether a figure changed: by more than a rounding difference, or between a value and none."""
    close = F.abs(old - new) <= SAME * F.greatest(F.abs(old), F.abs(new))
    return ~F.coalesce(close, old.isNull() & new.isNull())


def read_version(spark: SparkSession, store: str, name: str, schema: str, version: int | None = None) -> DataFrame:
    """A table of the store's newest (or given) version; empty before the first refresh."""
    version = max(map(int, partition_values(spark, store, "version")), default=0) if version is None else version
    return spark.read.schema(schema).parquet(f"{store}/version={version}/{name}") if version else spark.createDataFrame([], schema)


def refresh_history(
    spark: SparkSession, t: MarketTables, store: str, first: str = S.PERIOD_FIRST, last: str = S.PERIOD_LAST
) -> DataFrame:
    """Bring the stored history from ``first`` to ``last`` up to the tables; the figures that changed.

    Columns: ``trade_date``, ``segment``, ``old_yi`` and ``new_yi``, each NULL if
    there is no value. If no source row changed, nothing is written.
    """
    version = max(map(int, partition_values(spark, store, "version")), default=0)
    history, before = (read_version(spark, store, *table, version) for table in (("history", HISTORY), ("states", STATES)))
    work = new_output_dir(spark, "turnover-history")
    source_states(t, ReportSettings(), first, last).coalesce(1).write.parquet(f"{work}/states")
    now = spark.read.schema(STATES).parquet(f"{work}/states")
    both = before.withColumnRenamed("state", "was").join(now, "trade_date", "full_outer")
    # One date a session at most, as in every report window.
    dates = S.window_dates(both.filter(~F.col("was").eqNullSafe(F.col("state"))))
    if not dates:
        remove_own_dir(spark, work)
        return spark.createDataFrame([], CHANGES)
    current = [d for d in period_dates(t, first, last) if d in set(dates)]  # the others left the calendar
    segment_history(t, current).coalesce(1).write.parquet(f"{work}/computed")
    computed = spark.read.schema(HISTORY).parquet(f"{work}/computed")
    touched = S.in_dates("trade_date", dates)
    history.filter(~touched).unionByName(computed).coalesce(1).write.parquet(f"{work}/history")
    old, new = history.filter(touched).withColumnRenamed("amount_yi", "old_yi"), computed.withColumnRenamed("amount_yi", "new_yi")
    changes = old.join(new, ["trade_date", "segment"], "full_outer").filter(differs(F.col("old_yi"), F.col("new_yi")))
    changes.coalesce(1).write.parquet(f"{work}/changes")
    if not move_new(spark, work, f"{store}/version={version + 1}"):
        remove_own_dir(spark, work)
        raise RuntimeError(f"another run refreshed {store} at the same time; run again")
    return read_version(spark, store, "changes", CHANGES, version + 1)
