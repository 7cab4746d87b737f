"""Scalar column expressions: rounding, white-space stripping, dates, labels."""

from marketlens.functions.exprs import (
    YI,
    cell_date,
    fail_unless,
    first_valid_iso_date,
    nan_to_null,
    ratio_pct,
    relative_change_pct,
    round_half_even,
    sign_label,
    starts_with_any,
    statement_date,
    strip_unicode_space,
)

__all__ = [
    "YI",
    "cell_date",
    "fail_unless",
    "first_valid_iso_date",
    "nan_to_null",
    "ratio_pct",
    "relative_change_pct",
    "round_half_even",
    "sign_label",
    "starts_with_any",
    "statement_date",
    "strip_unicode_space",
]
