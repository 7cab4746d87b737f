"""Trading sessions: report windows, calendar lookups and alignment.

A report window is at most ``n`` sessions, so its dates are brought to the
driver as a short list. Putting them in the plan as literals lets Parquet
scans prune on ``trade_date`` and aligns every symbol to the window with an
``explode`` instead of a join against the calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXCHANGE_ZONE = "Asia/Shanghai"
DEFAULT_AS_OF = "2025-12-31 16:00"
DEFAULT_CLOSE_HOUR = 15
DEFAULT_FLOOR = "2025-10-13"
DEFAULT_SESSIONS = 28
DRAFT_SESSIONS = 10
PERIOD_FIRST = "2024-01-02"
PERIOD_LAST = "2025-12-31"


def to_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime(value: str | dt.datetime) -> dt.datetime:
    """A local time; ``"now"`` is the exchange's clock."""
    if value == "now":
        return dt.datetime.now(ZoneInfo(EXCHANGE_ZONE)).replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def last_counted_day(
    as_of: str | dt.datetime, close_hour: int | None = DEFAULT_CLOSE_HOUR, today_counts: bool = True
) -> dt.date:
    """The newest day whose session has closed as of ``as_of`` (local time).

    Today counts once the clock reaches ``close_hour``; with
    ``today_counts=False`` (the draft settings) only days before today count.
    """
    t = to_datetime(as_of)
    if today_counts and close_hour is not None and t.hour >= close_hour:
        return t.date()
    return t.date() - dt.timedelta(days=1)


def recent_sessions(
    calendar: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    close_hour: int | None = DEFAULT_CLOSE_HOUR,
    floor: str | dt.date | None = DEFAULT_FLOOR,
    n: int = DEFAULT_SESSIONS,
    today_counts: bool = True,
) -> DataFrame:
    """The last ``n`` completed sessions: ``trade_date``, ``rank`` (1 = latest)."""
    last = last_counted_day(as_of, close_hour, today_counts)
    cond = F.col("trade_date") <= F.lit(last)
    if floor is not None:
        cond = cond & (F.col("trade_date") >= F.lit(to_date(floor)))
    latest = (
        calendar.select("trade_date")
        .filter(cond)
        .distinct()
        .orderBy(F.col("trade_date").desc())
        .limit(n)
    )
    # At most n rows reach this window, so a global ordering is cheap.
    return latest.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("trade_date").desc())).cast("int")
    )


def draft_sessions(calendar: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF, n: int = DRAFT_SESSIONS) -> DataFrame:
    """Draft settings: ``n`` sessions strictly before ``as_of``'s date, no floor."""
    return recent_sessions(calendar, as_of, close_hour=None, floor=None, n=n, today_counts=False)


def session_range(calendar: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Distinct session dates from ``first`` to ``last`` inclusive."""
    return (
        calendar.select("trade_date")
        .filter(F.col("trade_date").between(F.lit(to_date(first)), F.lit(to_date(last))))
        .distinct()
    )


def window_dates(sessions: DataFrame) -> list[dt.date]:
    """A session window or period as a sorted list of dates.

    The list has a date a session, at most 366 a year, whatever the bars hold.
    """
    return sorted(r.trade_date for r in sessions.select("trade_date").distinct().collect())


def dates_frame(spark, dates: Sequence[dt.date]) -> DataFrame:
    """A one-column DataFrame of ``trade_date`` from a short list of dates."""
    return spark.createDataFrame([(d,) for d in dates], "trade_date date")


def in_dates(column: str | Column, dates: Sequence[dt.date]) -> Column:
    """``column IN (dates)``; an empty window matches nothing."""
    c = F.col(column) if isinstance(column, str) else column
    if not dates:
        return F.lit(False)
    # The range lets a scan skip row groups however long the list is.
    return c.between(F.lit(min(dates)), F.lit(max(dates))) & c.isin(list(dates))


def date_array(dates: Sequence[dt.date]) -> Column:
    """A short list of dates as one array value."""
    return F.split(F.lit(",".join(map(str, dates))), ",").cast("array<date>") if dates else F.array().cast("array<date>")


def explode_dates(entities: DataFrame, dates: Sequence[dt.date], name: str = "trade_date") -> DataFrame:
    """One row per entity row and window date (the window is a short literal list)."""
    return entities.withColumn(name, F.explode(date_array(dates)))


def align_to_sessions(
    values: DataFrame,
    entities: DataFrame,
    keys: Sequence[str],
    dates: Sequence[dt.date],
) -> DataFrame:
    """Exactly one row per entity and session: gaps are NULL, other dates drop.

    ``values`` must be unique on ``keys + [trade_date]``. Nothing is carried
    forward from another day.
    """
    grid = explode_dates(entities.select(*keys).distinct(), dates)
    windowed = values.filter(in_dates("trade_date", dates))
    return grid.join(windowed, [*keys, "trade_date"], "left")


class CalendarIndex:
    """Per calendar day across the sessions' span: sessions so far and the next one.

    ``table`` has ``day``, ``sessions_upto`` (sessions on or before ``day``)
    and ``next_session`` (first session strictly after ``day``; NULL past the
    end). It grows with the calendar's span, a few thousand days, never with
    the data joined to it. ``lookup`` clamps dates outside the span to its
    edges, where both values are already right.
    """

    def __init__(self, calendar: DataFrame):
        sessions = calendar.select(F.col("trade_date").alias("day")).distinct()
        bounds = sessions.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
        if bounds is None or bounds.lo is None:
            raise ValueError("the session calendar is empty")
        self.lo = bounds.lo - dt.timedelta(days=1)
        self.hi = bounds.hi + dt.timedelta(days=1)
        days = sessions.sparkSession.range(1).select(
            F.explode(F.sequence(F.lit(self.lo), F.lit(self.hi))).alias("day")
        )
        flagged = days.join(sessions.withColumn("is_session", F.lit(1)), "day", "left")
        # One ordered pass over the calendar span; bounded by the span's length.
        w_upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        w_after = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
        self.table = flagged.select(
            "day",
            F.coalesce(F.sum("is_session").over(w_upto), F.lit(0)).cast("long").alias("sessions_upto"),
            F.min(F.when(F.col("is_session") == 1, F.col("day"))).over(w_after).alias("next_session"),
        )

    def clamp(self, c: str | Column) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        # greatest/least skip NULLs, so keep a missing date missing.
        return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(self.lo)), F.lit(self.hi)))

    def lookup(self, df: DataFrame, date_col: str, prefix: str) -> DataFrame:
        """Add ``<prefix>_upto`` and ``<prefix>_next`` for ``df[date_col]``."""
        key = f"__{prefix}_day"
        side = self.table.select(
            F.col("day").alias(key),
            F.col("sessions_upto").alias(f"{prefix}_upto"),
            F.col("next_session").alias(f"{prefix}_next"),
        )
        joined = df.withColumn(key, self.clamp(date_col)).join(side, key, "left")
        return joined.drop(key)
