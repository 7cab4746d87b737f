"""Daily bars: cleaning, the security universe and per-day top-N.

Bars arrive with exact repeats, NaN amounts and, rarely, a key holding two
different rows. ``unique_bars`` collapses repeats with one hash aggregate and
fails the job, naming the key, if any key disagrees. ``top_n_members`` ranks
per day with ``row_number`` and a ``<= n`` filter, which Spark plans as a
partial ``WindowGroupLimit`` before the shuffle, so each map task ships at
most ``n`` rows per day however skewed the dates are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import YI, fail_unless, nan_to_null, starts_with_any

# Market + code prefixes of the top-20 universe: Shanghai main board (60),
# STAR (688), Shenzhen main board (000) and ChiNext (300).
UNIVERSE_PREFIXES = ("sh60", "sh688", "sz000", "sz300")
# All A shares of both exchanges.
A_SHARE_PREFIXES = ("sh60", "sh68", "sz00", "sz30")
TOP_N = 20
BAR_VALUES = ("open", "high", "low", "close", "volume", "amount")


def unique_rows(df: DataFrame, keys: Sequence[str], values: Sequence[str], what: str) -> DataFrame:
    """One row per key; exact repeats collapse, differing rows fail the job.

    Per value column the aggregate keeps ``min`` and ``max`` and the count of
    non-NULL cells; a key whose minimum differs from its maximum, or that mixes
    NULL and non-NULL cells, holds differing rows. Spark orders NaN above
    every number and treats NaN as equal to NaN, so NaN is compared like any
    value. Everything is a partial (map-side) hash aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in values:
        aggs += [
            F.min(c).alias(c),
            F.max(c).alias(f"__max_{c}"),
            F.count(c).alias(f"__cnt_{c}"),
        ]
    grouped = df.groupBy(*keys).agg(*aggs)
    same = F.lit(True)
    for c in values:
        cnt = F.col(f"__cnt_{c}")
        same = same & F.col(c).eqNullSafe(F.col(f"__max_{c}")) & ((cnt == 0) | (cnt == F.col("__n")))
    key_text = F.concat_ws(", ", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keys])
    message = F.concat(F.lit(f"{what}: one key holds differing rows: "), key_text)
    return grouped.filter(fail_unless(same, message)).select(*keys, *values)


def unique_bars(bars: DataFrame, what: str = "daily_bars") -> DataFrame:
    """Bars keyed by (market, symbol, trade_date); NaN amounts become NULL."""
    keyed = unique_rows(bars, ["market", "symbol", "trade_date"], BAR_VALUES, what)
    return keyed.withColumn("amount", nan_to_null("amount"))


def universe_filter(bars: DataFrame, prefixes: Sequence[str] = UNIVERSE_PREFIXES) -> DataFrame:
    """Rows whose market + symbol starts with one of ``prefixes`` (exact text)."""
    return bars.filter(starts_with_any(F.concat(F.col("market"), F.col("symbol")), prefixes))


def top_n_members(amounts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per day, the ``n`` largest non-NULL, non-NaN amounts with rank 1..n.

    ``amounts`` has ``trade_date``, ``market``, ``symbol``, ``amount``. Ties
    at the cut never add a member; among equal amounts the code breaks ties
    so reruns agree.
    """
    w = Window.partitionBy("trade_date").orderBy(
        F.col("amount").desc(), F.col("market"), F.col("symbol")
    )
    valid = amounts.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))
    return (
        valid.select("trade_date", "market", "symbol", "amount")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("trade_date", F.col("rank").cast("int").alias("rank"), "market", "symbol", "amount")
    )


def top_n_sums(members: DataFrame) -> DataFrame:
    """Per day: ``amount_yi`` = sum of member amounts / 1e8, ``members``."""
    return members.groupBy("trade_date").agg(
        (F.sum("amount") / F.lit(YI)).alias("amount_yi"),
        F.count(F.lit(1)).cast("int").alias("members"),
    )


def fill_sessions(per_day: DataFrame, sessions: DataFrame, zero_cols: dict[str, str]) -> DataFrame:
    """One row per session; days without data get zeros in ``zero_cols``."""
    joined = sessions.select("trade_date").join(per_day, "trade_date", "left")
    return joined.select(
        "trade_date",
        *[F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c) for c, t in zero_cols.items()],
    )
