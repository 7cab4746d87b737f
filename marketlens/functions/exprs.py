"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage codegen; nothing evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's UNICODE_CHARACTER_CLASS makes \s match every Unicode white-space
# character (tab, ideographic space U+3000, no-break space, ...), which
# ``trim`` does not.
UNICODE_SPACE = r"(?U)\s"

# Statement workbook dates: a daily file carries yyyy-mm-dd in its name; a
# monthly file's date cell is yyyy-mm-dd, yyyymmdd or a spreadsheet day serial.
ISO_DATE_PATTERN = r"(\d{4}-\d{2}-\d{2})"
SPREADSHEET_EPOCH = "1899-12-30"
# 9999-12-31 as a spreadsheet serial: the last day a DateType can hold.
MAX_DAY_SERIAL = 2958465

YI = 1e8  # one yi (亿) is 10^8 yuan


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c: str | Column) -> Column:
    """Remove every Unicode white-space character, inside the text too."""
    return F.regexp_replace(col(c), UNICODE_SPACE, "")


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL so that comparisons and sums skip it."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c: str | Column, places: int = 2) -> Column:
    """Round like NumPy and pandas: ``rint(x * 10^places) / 10^places``.

    Spark's ``round`` rounds halves up and ``bround`` works on the decimal
    text of the double; neither gives the same digits as ``numpy.round`` on
    the binary value. Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**places)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio_pct(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100``; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(col(num), col(den)) * F.lit(100.0)


def relative_change_pct(cur: str | Column, prev: str | Column) -> Column:
    """``(cur / prev - 1) * 100``; NULL when either is NULL or ``prev`` is 0."""
    return (F.try_divide(col(cur), col(prev)) - F.lit(1.0)) * F.lit(100.0)


def sign_label(c: str | Column) -> Column:
    """'red' above 0, 'green' below 0, 'black' for 0, NULL, NaN or non-numbers."""
    v = col(c).try_cast("double")
    return (
        F.when(F.isnan(v), F.lit("black"))
        .when(v > 0, F.lit("red"))
        .when(v < 0, F.lit("green"))
        .otherwise(F.lit("black"))
    )


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """Exact, case-sensitive prefix test against any of ``prefixes``."""
    c = col(c)
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def first_valid_iso_date(text: str | Column) -> Column:
    """The first yyyy-mm-dd in ``text`` that is a real calendar date, else NULL."""
    candidates = F.regexp_extract_all(col(text), F.lit(ISO_DATE_PATTERN), 1)
    parsed = F.transform(candidates, lambda s: F.try_to_date(s, "yyyy-MM-dd"))
    return F.get(F.filter(parsed, lambda d: d.isNotNull()), 0)


def cell_date(text: str | Column) -> Column:
    """A statement date cell: yyyy-mm-dd, yyyymmdd or a day count from 1899-12-30."""
    s = col(text)
    return (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(r"^\d{8}$"), F.try_to_date(s, "yyyyMMdd"))
        .when(
            s.rlike(r"^\d{1,7}$") & (s.cast("int") <= F.lit(MAX_DAY_SERIAL)),
            F.date_add(F.lit(SPREADSHEET_EPOCH).cast("date"), s.cast("int")),
        )
    )


def statement_date(file_name: str | Column, date_cell: str | Column) -> Column:
    """Fill date: from the file name of a daily statement, else the date cell."""
    return F.coalesce(first_valid_iso_date(file_name), cell_date(date_cell))


def fail_unless(cond: Column, message: Column) -> Column:
    """TRUE where ``cond`` holds; raises with ``message`` on any other row.

    Use inside ``filter`` so the check is evaluated on every row and cannot
    be pruned away with an unused column.
    """
    return F.when(cond, F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
