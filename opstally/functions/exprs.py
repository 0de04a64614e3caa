"""Column expressions: safe ratios, flags, blanks, rounding and formatting.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they stay inside whole-stage code generation.  ANSI mode is assumed:
division goes through ``try_divide`` and text parsing through checked casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "col_or", "ratio", "ratio_or_null", "pct", "is_yes", "is_exactly_yes", "yn",
    "is_blank_text", "strip_ws", "to_double", "money_double", "round2",
    "parse_decimal_text", "format_count", "format_pct", "format_money",
    "safe_term", "first_match",
]

# A decimal number written in plain or exponent form, optionally signed.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number written without a point.
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c) -> Column:
    return col_or(c).cast("double")


def money_double(c) -> Column:
    """Exact decimal money shown as a double (after all sums are done)."""
    return col_or(c).cast("double")


def ratio(n, d) -> Column:
    """n / d as a double, 0 when d is 0 or either side is null."""
    return F.coalesce(F.try_divide(to_double(n), to_double(d)), F.lit(0.0))


def ratio_or_null(n, d) -> Column:
    """n / d as a double, null when d is 0 (SQL ``NULLIF`` style)."""
    return F.try_divide(to_double(n), to_double(d))


def pct(n, d) -> Column:
    """100 * n / d, 0 when d is 0."""
    return F.lit(100.0) * ratio(n, d)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space of every kind (tabs too)."""
    return F.regexp_replace(col_or(c), r"^\s+|\s+$", "")


def is_yes(c) -> Column:
    """A Y/N flag read leniently: trimmed value equals 'Y' ignoring case."""
    return F.coalesce(F.upper(strip_ws(c)) == F.lit("Y"), F.lit(False))


def is_exactly_yes(c) -> Column:
    """A Y/N flag read strictly: the value is exactly 'Y'."""
    return F.coalesce(col_or(c) == F.lit("Y"), F.lit(False))


def yn(b) -> Column:
    return F.when(col_or(b), F.lit("Y")).otherwise(F.lit("N"))


def is_blank_text(c) -> Column:
    """Null, or text that is empty once white space is removed."""
    return col_or(c).isNull() | (F.regexp_replace(col_or(c), r"\s", "") == F.lit(""))


def round2(c) -> Column:
    return F.round(col_or(c), 2)


def parse_decimal_text(c) -> Column:
    """Text to double when it is a finite decimal number, else null."""
    text = strip_ws(col_or(c).cast("string"))
    number = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def safe_term(weight: float, num, den) -> Column:
    """weight * num / den, 0 when den is 0 (a score term over a maximum)."""
    return F.coalesce(
        F.try_divide(F.lit(float(weight)) * to_double(num), to_double(den)),
        F.lit(0.0))


def first_match(rules, default) -> Column:
    """Ordered rules ``[(predicate, value), ...]``; the first true one wins."""
    expr = None
    for pred, value in rules:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(pred, value_col) if expr is None else expr.when(pred, value_col)
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def format_count(c) -> Column:
    """Whole number with thousands separators: 1,234."""
    return F.format_number(F.round(to_double(c), 0), 0)


def format_pct(c) -> Column:
    """Two places and a percent sign: 3.50%."""
    return F.concat(F.format_number(to_double(c), 2), F.lit("%"))


def format_money(c) -> Column:
    """Dollar sign, separators and two places: $12,345.60."""
    v = to_double(c)
    body = F.concat(F.lit("$"), F.format_number(F.abs(v), 2))
    return F.when(v < 0, F.concat(F.lit("-"), body)).otherwise(body)
