"""Results that streaming jobs keep per day.

A micro-batch writes only the days that it brings rows for, and reads only their
months. Each touched day gets a new version under
``<path>/month=<yyyy-MM>/batch_id=<n>``; readers take a day's newest one. (A
folder a month, as a batch of late rows may touch every day there is.) A batch replayed after a failure starts from the versions before it
and replaces its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.storage import partition_values

#: Folder value of rows whose date is NULL.
_NO_MONTH = "none"


def merge_days(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    batch: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> list:
    """Store ``combine(stored, batch)`` as the newest version of the batch's days; returns those days."""
    days = [r.trade_date for r in batch.select("trade_date").distinct().collect()]
    rows = combine(read_days(spark, path, schema, days, batch_id), batch)
    (
        rows.withColumn("month", F.coalesce(F.date_format("trade_date", "yyyy-MM"), F.lit(_NO_MONTH)))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch_id")
        .parquet(path)
    )
    return days


def read_days(
    spark: SparkSession, path: str, schema: T.StructType, days: Sequence | None = None, before: int | None = None
) -> DataFrame:
    """The newest version of the given days (default: all), or the newest written before a batch."""
    columns = [f.name for f in schema.fields]
    stored = partition_values(spark, path, "month")
    if days is not None:
        stored &= {_NO_MONTH if d is None else f"{d:%Y-%m}" for d in days}
    if not stored:
        return spark.createDataFrame([], schema)
    folders = [path] if days is None else [f"{path}/month={m}" for m in sorted(stored)]
    typed = T.StructType([*schema.fields, T.StructField("month", T.StringType()), T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(typed).option("basePath", path).parquet(*folders)
    if days is not None:
        rows = rows.filter(F.col("trade_date").isin([d for d in days if d]) | F.lit(None in days) & F.col("trade_date").isNull())
    if before is not None:
        rows = rows.filter(F.col("batch_id") < F.lit(before))
    newest = rows.groupBy(F.col("trade_date").alias("__day")).agg(F.max("batch_id").alias("__newest"))
    current = F.col("trade_date").eqNullSafe(F.col("__day")) & (F.col("batch_id") == F.col("__newest"))
    return rows.join(newest, current, "left_semi").select(*columns)
