"""Text sources: the session calendar and per-day exchange summary folders.

Both are small files read with Spark's own readers. A daily summary lives at
``<root>/<yyyyMMdd>/<name>.csv`` and carries its date only in the folder
name, and its rows' order matters (row_no), so each file is read whole
(``wholetext``), split into records with ``posexplode`` and parsed with
``from_csv``, all on the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import fail_unless
from marketlens.storage import existing_files

# Column headers of the Shenzhen daily summary file and our names for them:
# security category, count, turnover, total market value, float market value.
SZSE_SUMMARY_COLUMNS = [
    ("证券类别", "category", "string"),
    ("数量", "quantity", "bigint"),
    ("成交金额", "amount", "double"),
    ("总市值", "total_value", "double"),
    ("流通市值", "float_value", "double"),
]

# Column headers of the Shanghai daily summary file (transposed: one row per
# metric) and our names: metric, all shares, main board A, main board B, STAR,
# share repurchase.
SSE_SUMMARY_COLUMNS = [
    ("单日情况", "metric", "string"),
    ("股票", "stock", "double"),
    ("主板A", "main_a", "double"),
    ("主板B", "main_b", "double"),
    ("科创板", "star", "double"),
    ("股票回购", "repurchase", "double"),
]


# One CSV record: runs of other characters and quoted cells, which may hold line breaks.
CSV_RECORD = r'((?:[^"\n]++|"[^"]*+"?+)*+)(?:\n|\z)'


def csv_records(text: str) -> Column:
    """The records of a whole CSV file, an array; blank lines are empty records, but not the end of the file."""
    records = F.regexp_extract_all(text, F.lit(CSV_RECORD), 1)
    # Behind the last record the pattern matches once more, at the very end.
    return F.transform(F.slice(records, 1, F.size(records) - 1), lambda r: F.regexp_replace(r, r"\r\z", ""))


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Session dates from a CSV with header ``trade_date`` and yyyy-MM-dd values.

    An empty or unparseable value, a blank line included, fails the job.
    """
    files = spark.read.text(path, wholetext=True).select(csv_records("value").alias("lines"))
    lines = files.select(F.posexplode("lines").alias("pos", "line"))
    cell = F.from_csv("line", "trade_date string")["trade_date"]
    header = F.col("pos") == 0
    date = F.try_to_date(cell, "yyyy-MM-dd")
    message = F.concat(F.lit("calendar value is not a yyyy-MM-dd date: "), F.when(F.col("line") == "", "<empty>").otherwise(F.col("line")))
    good = fail_unless(F.when(header, F.trim(cell) == "trade_date").otherwise(date.isNotNull()), message)
    return lines.filter(good).filter(~header).select(date.alias("trade_date")).distinct()


def _ddl(columns: Sequence[tuple[str, str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for _, name, kind in columns)


def read_daily_tables(
    spark: SparkSession,
    root: str,
    file_name: str,
    columns: Sequence[tuple[str, str, str]],
    days: Sequence[dt.date] | None = None,
) -> DataFrame:
    """Per-day CSV tables under ``<root>/<yyyyMMdd>/<file_name>`` as one table.

    With ``days``, only the folders of those days are looked at.

    Output: ``trade_date`` (from the folder name), ``row_no`` (0-based
    position under the header) and the columns as written, empty cells NULL.
    Folders whose name is not eight digits forming a valid date are skipped.
    Quoted text keeps its line breaks. A file whose header differs from
    ``columns``, or a number that can't be read, fails the job.
    """
    if days is None:
        paths = [f"{root.rstrip('/')}/*/{file_name}"]
    else:  # the wanted files are looked up one by one, so the other folders are not even listed
        paths = existing_files(spark, [f"{root.rstrip('/')}/{d:%Y%m%d}/{file_name}" for d in days])
        if not paths:
            return spark.createDataFrame([], f"trade_date date, row_no int, {_ddl(columns)}")
    files = spark.read.text(paths, wholetext=True).select("value", F.col("_metadata.file_path").alias("path"))
    folder = F.regexp_extract("path", r"/([^/]*)/[^/]*$", 1)
    dated = files.select(
        F.when(folder.rlike(r"^\d{8}$"), F.try_to_date(folder, "yyyyMMdd")).alias("trade_date"),
        csv_records("value").alias("lines"),
    ).filter(F.col("trade_date").isNotNull())
    header = ",".join(h for h, _, _ in columns)
    rows = dated.select(
        "trade_date",
        F.col("lines")[0].alias("header"),
        F.posexplode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0)))).alias("pos", "line"),
    ).filter(F.col("line") != "")
    # The header check feeds every parsed row, so no optimisation can drop it.
    parsed_row = F.when(
        fail_unless(F.col("header") == F.lit(header), F.concat(F.lit("unexpected header: "), F.col("header"))),
        F.from_csv("line", _ddl(columns), {"nullValue": "", "escape": "\"", "mode": "FAILFAST", "multiLine": "true"}),
    )
    parsed = rows.select("trade_date", F.col("pos").cast("int").alias("row_no"), parsed_row.alias("r"))
    return parsed.select("trade_date", "row_no", *[F.col(f"r.{name}") for _, name, _ in columns])
