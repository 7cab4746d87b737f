"""Exchange daily summaries: A-share turnover per exchange and readiness.

The Shenzhen summary has one row per security category; subtotal rows sit
beside their parts, so only the two A-share categories are summed. The
Shanghai summary is transposed: one row per metric, boards as columns, and
its turnover is already in yi. A day is ready once Shenzhen has published
at least ``min_rows`` rows and Shanghai has a turnover row; until then its
total is NULL, never a partial sum.

Both tables hold one small table per day, so they are clustered by
``trade_date`` once and de-duplicated and aggregated inside that clustering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import YI

# Shenzhen categories that make up A-share turnover: main-board A and ChiNext A.
SZSE_A_CATEGORIES = ("主板A股", "创业板A股")
# The Shanghai metric row holding turnover (成交金额), in yi.
SSE_TURNOVER_METRIC = "成交金额"
# A complete Shenzhen day has this many category rows.
SZSE_MIN_ROWS = 14


def _distinct_rows(df: DataFrame) -> DataFrame:
    # Repeated copies collapse map-side before any exchange, so a day that
    # arrives many times never sends all its copies to one task; the per-day
    # aggregate that follows shuffles only distinct rows.
    return df.dropDuplicates()


def szse_daily_stats(szse: DataFrame, categories: Sequence[str] = SZSE_A_CATEGORIES) -> DataFrame:
    """Per day with rows: ``szse_rows`` (distinct rows) and ``sz_yi``.

    ``sz_yi`` sums the amounts of the named categories (exact text) / 1e8,
    0 when the day has none of them.
    """
    rows = _distinct_rows(szse)
    return rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("szse_rows"),
        (
            F.coalesce(F.sum(F.when(F.col("category").isin(list(categories)), F.col("amount"))), F.lit(0.0))
            / F.lit(YI)
        ).alias("sz_yi"),
    )


def szse_turnover(szse: DataFrame, categories: Sequence[str] = SZSE_A_CATEGORIES) -> DataFrame:
    """Per day in the Shenzhen summary: A-share turnover ``amount_yi``."""
    return szse_daily_stats(szse, categories).select("trade_date", F.col("sz_yi").alias("amount_yi"))


def _sse_value() -> F.Column:
    return F.coalesce(F.col("main_a"), F.lit(0.0)) + F.coalesce(F.col("star"), F.lit(0.0))


def sse_daily_stats(sse: DataFrame, metric: str = SSE_TURNOVER_METRIC) -> DataFrame:
    """Per day with rows: ``sse_rows``, ``sse_ok`` and ``sh_yi``.

    ``sh_yi`` is main board A + STAR (NULL as 0) of the lowest-``row_no``
    turnover row; NULL when the day has no such row.
    """
    rows = _distinct_rows(sse)
    is_metric = F.col("metric") == F.lit(metric)
    return rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("sse_rows"),
        F.coalesce(F.max(is_metric), F.lit(False)).alias("sse_ok"),
        F.min_by(F.when(is_metric, _sse_value()), F.when(is_metric, F.col("row_no"))).alias("sh_yi"),
    )


def sse_turnover(sse: DataFrame, metric: str = SSE_TURNOVER_METRIC) -> DataFrame:
    """Per day with a turnover row: main board A + STAR from the first such row."""
    first = (
        sse.filter(F.col("metric") == F.lit(metric))
        .groupBy("trade_date")
        .agg(F.min_by(_sse_value(), F.col("row_no")).alias("amount_yi"))
    )
    return first


def sse_metric_conflicts(sse: DataFrame, metric: str = SSE_TURNOVER_METRIC) -> DataFrame:
    """Days holding the turnover row more than once: value used and spread of the rest."""
    rows = sse.filter(F.col("metric") == F.lit(metric)).dropDuplicates().withColumn("v", _sse_value())
    per_day = rows.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("v", "row_no").alias("used_yi"),
        F.min_by("row_no", "row_no").alias("__first_row"),
    )
    conflicted = per_day.filter(F.col("copies") > 1)
    spread = (
        rows.join(conflicted, "trade_date")
        .filter(F.col("row_no") != F.col("__first_row"))
        .groupBy("trade_date")
        .agg(F.max(F.abs(F.col("used_yi") - F.col("v"))).alias("max_other_diff"))
    )
    return conflicted.join(spread, "trade_date", "left").select(
        "trade_date", F.col("copies").cast("long"), "used_yi", "max_other_diff"
    )


def exchange_totals(
    sessions: DataFrame,
    szse: DataFrame,
    sse: DataFrame,
    min_rows: int = SZSE_MIN_ROWS,
    categories: Sequence[str] = SZSE_A_CATEGORIES,
    metric: str = SSE_TURNOVER_METRIC,
) -> DataFrame:
    """Per session: row counts, readiness and both exchanges' turnover.

    Columns: ``trade_date``, ``szse_rows``, ``sse_rows``, ``sse_ok``,
    ``sz_yi`` (NULL when under ``min_rows``), ``sh_yi`` (NULL without a
    turnover row), ``total_yi`` (NULL unless both are there) and ``ready``.
    """
    sz = szse_daily_stats(szse, categories)
    sh = sse_daily_stats(sse, metric)
    joined = sessions.select("trade_date").join(sz, "trade_date", "left").join(sh, "trade_date", "left")
    szse_rows = F.coalesce(F.col("szse_rows"), F.lit(0)).cast("long")
    sse_ok = F.coalesce(F.col("sse_ok"), F.lit(False))
    sz_yi = F.when(szse_rows >= min_rows, F.col("sz_yi"))
    sh_yi = F.when(sse_ok, F.col("sh_yi"))
    out = joined.select(
        "trade_date",
        szse_rows.alias("szse_rows"),
        F.coalesce(F.col("sse_rows"), F.lit(0)).cast("long").alias("sse_rows"),
        sse_ok.alias("sse_ok"),
        sz_yi.alias("sz_yi"),
        sh_yi.alias("sh_yi"),
    )
    out = out.withColumn("total_yi", F.col("sz_yi") + F.col("sh_yi"))
    return out.withColumn("ready", (F.col("szse_rows") >= min_rows) & F.col("sse_ok"))


def market_total(sessions: DataFrame, szse: DataFrame, sse: DataFrame, min_rows: int = SZSE_MIN_ROWS) -> DataFrame:
    """Per session: ``sz_yi``, ``sh_yi``, ``total_yi`` and ``ready``."""
    t = exchange_totals(sessions, szse, sse, min_rows)
    return t.select("trade_date", "sz_yi", "sh_yi", "total_yi", F.col("total_yi").isNotNull().alias("ready"))


def snapshot_readiness(sessions: DataFrame, szse: DataFrame, sse: DataFrame, min_rows: int = SZSE_MIN_ROWS) -> DataFrame:
    """Per session: ``szse_rows``, ``sse_ok`` and ``ready``."""
    t = exchange_totals(sessions, szse, sse, min_rows)
    return t.select("trade_date", "szse_rows", "sse_ok", "ready")
