"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unknown(c: str | Column) -> Column:
    """Missing dimension values read as ``'Unknown'``."""
    return F.coalesce(col_(c), F.lit(UNKNOWN))


def day(c: str | Column = "event_date") -> Column:
    """Calendar day of a timestamp (without zone) or date column."""
    return F.to_date(col_(c))


def money(c: str | Column) -> Column:
    """A money value rounded half up to two decimals, as DECIMAL(18,2)."""
    return F.round(col_(c).cast("double"), 2).cast(MONEY)


def ratio(num: str | Column, den: str | Column, when_zero=0.0) -> Column:
    """``num / den`` as double; ``when_zero`` (0 or None) when the denominator is 0 or null."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    fallback = F.lit(when_zero).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(n / d)


def pct(num: str | Column, den: str | Column, when_zero=None) -> Column:
    """``100 * num / den`` as double, ``when_zero`` when the denominator is 0."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(when_zero).cast("double")).otherwise(F.lit(100.0) * n / d)


def round_half_up(c: Column, digits: int) -> Column:
    """Round a double half up on its decimal value (avoids binary ties such as 1.005)."""
    return F.round(c.cast("decimal(38,10)"), digits).cast("double")


def flag(c: str | Column) -> Column:
    """Boolean or 0/1 purchase flag as 1 when true, else 0 (null is not true)."""
    c = col_(c)
    return F.when(c.cast("boolean"), F.lit(1)).otherwise(F.lit(0))


def is_true(c: str | Column) -> Column:
    """Predicate that is true only for a true flag (null is not true)."""
    return F.coalesce(col_(c).cast("boolean"), F.lit(False))


def zero_if_null(c: str | Column, cast: str = "bigint") -> Column:
    return F.coalesce(col_(c), F.lit(0)).cast(cast)
