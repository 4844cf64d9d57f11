"""Global reporting windows.

Every window ends at one global anchor: the last ``event_date`` of the whole,
unfiltered session mart.  Scope filters and the product mart never move it.
The bounds are resolved once per job with a one-row aggregate and then used as
date literals, so the window predicate reaches the Parquet scan (row-group and
partition pruning) instead of being a join against a one-row relation.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PERIODS = ("7", "30", "all")
MONTH_COL = "event_month"


@dataclass(frozen=True)
class Bounds:
    lo: dt.date | None
    hi: dt.date | None


@dataclass(frozen=True)
class Window:
    """Inclusive current and previous date ranges of one period."""

    period: str
    current_start: dt.date | None
    current_end: dt.date | None
    previous_start: dt.date | None
    previous_end: dt.date | None
    comparison_available: bool

    def dates(self, which: str) -> tuple[dt.date | None, dt.date | None]:
        if which == "current":
            return self.current_start, self.current_end
        if which == "previous":
            return self.previous_start, self.previous_end
        raise ValueError(f"unknown window {which!r}")


def resolve_bounds(sessions: DataFrame, date_col: str = "event_date") -> Bounds:
    """Min and max day of a mart: one tiny aggregate, collected as one row.

    A mart partitioned by month is first narrowed to its first and last month
    partitions (their names), so only those two months are scanned for days.
    """
    if MONTH_COL in sessions.columns:
        months = sessions.agg(F.min(MONTH_COL).alias("a"), F.max(MONTH_COL).alias("b")).first()
        if months["a"] is None:
            return Bounds(None, None)
        sessions = sessions.where(F.col(MONTH_COL).isin(months["a"], months["b"]))
    row = sessions.agg(F.min(F.to_date(date_col)).alias("lo"), F.max(F.to_date(date_col)).alias("hi")).first()
    return Bounds(row["lo"], row["hi"])


def window_for(bounds: Bounds, period: str | int) -> Window:
    period = str(period)
    lo, hi = bounds.lo, bounds.hi
    if lo is None or hi is None:
        return Window(period, None, None, None, None, False)
    if period == "all":
        return Window(period, lo, hi, None, None, False)
    n = int(period)
    if n < 1:
        raise ValueError("period must be a positive number of days or 'all'")
    day = dt.timedelta(days=1)
    current_start = max(lo, hi - (n - 1) * day)
    previous_start = hi - (2 * n - 1) * day
    previous_end = hi - n * day
    return Window(period, current_start, hi, previous_start, previous_end, lo <= previous_start)


def in_range(start: dt.date | None, end: dt.date | None, date_col: str = "event_date",
             month_col: str | None = None) -> Column:
    """Inclusive date predicate on literals; an undefined range matches nothing.

    With ``month_col`` (the 'yyyy-MM' partition column of a mart written by
    this library) the same range is also stated on the months, so whole month
    folders outside the window are skipped (partition pruning).
    """
    if start is None or end is None:
        return F.lit(False)
    c = F.to_date(F.col(date_col))
    pred = (c >= F.lit(start)) & (c <= F.lit(end))
    if month_col:
        m = F.col(month_col)
        pred = pred & (m >= F.lit(start.strftime("%Y-%m"))) & (m <= F.lit(end.strftime("%Y-%m")))
    return pred


def window_filter(df: DataFrame, start: dt.date | None, end: dt.date | None, date_col: str = "event_date") -> DataFrame:
    """Rows of ``df`` within [start, end], pruning month partitions when the table has them."""
    month = MONTH_COL if MONTH_COL in df.columns else None
    return df.where(in_range(start, end, date_col, month))


def tag_windows(df: DataFrame, window: Window, which=("current", "previous"), date_col: str = "event_date") -> DataFrame:
    """Keep rows of the requested windows and tag each with a ``window`` column.

    Current and previous never overlap, so one scan over both ranges serves both
    and every row carries exactly one tag.
    """
    tag = F.lit(None).cast("string")
    keep = F.lit(False)
    month = MONTH_COL if MONTH_COL in df.columns else None
    for name in reversed(list(which)):
        start, end = window.dates(name)
        pred = in_range(start, end, date_col, month)
        tag = F.when(pred, F.lit(name)).otherwise(tag)
        keep = keep | pred
    return df.where(keep).withColumn("window", tag)


def window_ranges(sessions: DataFrame) -> DataFrame:
    """The three global windows as a DataFrame, computed on the cluster from the bounds.

    One row per period '7', '30', 'all' with inclusive current and previous
    dates and whether a full previous window exists.
    """
    b = sessions.agg(F.min(F.to_date("event_date")).alias("lo"), F.max(F.to_date("event_date")).alias("hi"))
    b = b.withColumn("period", F.explode(F.array(*[F.lit(p) for p in PERIODS])))
    is_all = F.col("period") == "all"
    n = F.when(is_all, F.lit(None)).otherwise(F.col("period").cast("int"))
    lo, hi = F.col("lo"), F.col("hi")
    return b.select(
        "period",
        F.when(is_all, lo).otherwise(F.greatest(lo, F.date_sub(hi, n - 1))).alias("current_start"),
        hi.alias("current_end"),
        F.when(is_all, None).otherwise(F.date_sub(hi, 2 * n - 1)).alias("previous_start"),
        F.when(is_all, None).otherwise(F.date_sub(hi, n)).alias("previous_end"),
        F.coalesce(F.when(is_all, F.lit(False)).otherwise(lo <= F.date_sub(hi, 2 * n - 1)), F.lit(False))
        .alias("comparison_available"),
    )


def calendar(spark: SparkSession, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (no rows when undefined)."""
    if start is None or end is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("event_date"))
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("event_date"))
