"""An account's result day by day, with open positions valued at the market.

Fills are added up per account, contract and day first, so later steps see a row
for each day on which a position changed, not one for each fill. A position is
then valued on the sessions on which it was held; flat contracts add only what
they brought or cost.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.journal import BUY, SELL
from marketlens.operators.sessions import date_array


def _held_sessions(rows: DataFrame, keys: Sequence[str], dates: Sequence[dt.date]) -> DataFrame:
    """Each row on every session from its ``trade_date`` up to the day before the next row of its keys."""
    later = F.lead("trade_date").over(Window.partitionBy(*keys).orderBy("trade_date"))
    spans = rows.withColumn("__until", later)

    def holds(day: Column) -> Column:
        return (day >= F.col("trade_date")) & (F.col("__until").isNull() | (day < F.col("__until")))

    return spans.withColumn("session", F.explode(F.filter(date_array(dates), holds))).drop("__until", "trade_date")


def equity_daily(fills: DataFrame, dates: Sequence[dt.date], yuan_per_point: float) -> DataFrame:
    """Per account and session: gross result, fees and net result to date, in yuan.

    A contract's mark on a session is the lot-weighted average price of all
    accounts' fills on its latest fill date up to then. Fills without a date, a
    price or a known side take no part. An account's rows run from its first
    fill to the last fill of any account.
    """
    price = F.col("price")
    used = fills.filter(F.col("trade_date").isNotNull() & price.isNotNull() & ~F.isnan(price) & F.col("side").isin(BUY, SELL))
    signed = F.when(F.col("side") == BUY, F.col("lots")).otherwise(-F.col("lots"))
    daily = used.groupBy("account", "contract", "trade_date").agg(
        F.sum(signed).alias("net"),
        F.sum(signed * price).alias("paid"),
        F.sum(F.coalesce("fee", F.lit(0.0))).alias("fees"),
        F.sum(F.col("lots") * price).alias("traded"),
        F.sum("lots").alias("lots"),
    )
    last = used.agg(F.max("trade_date")).first()[0]
    dates = [d for d in dates if last and d <= last]

    averages = daily.groupBy("contract", "trade_date").agg((F.sum("traded") / F.sum("lots")).alias("mark"))
    marks = _held_sessions(averages, ["contract"], dates)
    to_date = Window.partitionBy("account", "contract").orderBy("trade_date")
    positions = daily.select("account", "contract", "trade_date", F.sum("net").over(to_date).alias("net"))
    held = _held_sessions(positions, ["account", "contract"], dates).filter(F.col("net") != 0)
    values = held.join(marks, ["contract", "session"]).groupBy("account", "session").agg(F.sum(F.col("net") * F.col("mark")).alias("value"))

    days = daily.groupBy("account", "trade_date").agg(F.sum("paid").alias("paid"), F.sum("fees").alias("fees"))
    to_date = Window.partitionBy("account").orderBy("trade_date")
    totals = days.select("account", "trade_date", F.sum("paid").over(to_date).alias("paid"), F.sum("fees").over(to_date).alias("fees"))
    gross = (F.coalesce("value", F.lit(0.0)) - F.col("paid")) * F.lit(float(yuan_per_point))
    return (
        _held_sessions(totals, ["account"], dates)
        .join(values, ["account", "session"], "left")
        .select("account", F.col("session").alias("trade_date"), gross.alias("gross_yuan"), F.col("fees").alias("fees_yuan"))
        .withColumn("net_yuan", F.col("gross_yuan") - F.col("fees_yuan"))
    )
