"""Forecast of item revenue per product type, judged on the latest days before it is used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.columns import is_true, money, unknown

DAYS = 28
# Days that a type's level is taken from, and days that the pattern of the week is taken from.
LEVEL_DAYS, WEEK_DAYS = 28, 56


def daily_sales(items: DataFrame) -> DataFrame:
    """Item revenue of each product type on each day with sales."""
    return items.where(is_true("is_purchase")).groupBy(unknown("product_type").alias("product_type"), F.to_date("event_date").alias("event_date")).agg(
        F.coalesce(F.sum(money("item_revenue")), F.lit(0)).cast("double").alias("revenue"))


def fitted(sales: DataFrame, start: dt.date) -> DataFrame:
    """The model as known before ``start``: each type's daily level and how much of it each day of the week has.

    The pattern of the week is shared by all types, as most of them sell too little to show
    one of their own.  Days without sales count as zero; days before the first sale don't count.
    """
    before = sales.where(F.col("event_date") < F.lit(start))
    first = before.agg(F.min("event_date")).first()[0] or start
    known = max(1, min(LEVEL_DAYS, (start - first).days))
    recent = F.col("event_date") >= F.lit(start - dt.timedelta(days=LEVEL_DAYS))
    levels = sales.select("product_type").distinct().join(
        before.where(recent).groupBy("product_type").agg((F.sum("revenue") / known).alias("level")), "product_type", "left").fillna(0.0, ["level"])
    weekday = F.dayofweek("event_date")
    pattern_days = [start - dt.timedelta(days=i) for i in range(1, WEEK_DAYS + 1) if start - dt.timedelta(days=i) >= first]
    totals = {r[0]: r[1] for r in before.where(F.col("event_date") >= F.lit(start - dt.timedelta(days=WEEK_DAYS))).groupBy(weekday).agg(F.sum("revenue")).collect()}
    mean = sum(totals.values()) / max(1, len(pattern_days))
    counts = {day: sum(d.isoweekday() % 7 + 1 == day for d in pattern_days) for day in range(1, 8)}
    shares = [(day, totals.get(day, 0.0) / counts[day] / mean if mean and counts[day] else 1.0) for day in range(1, 8)]
    week = F.array(*[F.struct(F.lit(day).alias("weekday"), F.lit(share).alias("share")) for day, share in shares])
    return levels.select("product_type", "level", F.inline(week))


def forecast_rows(sales: DataFrame, last: dt.date) -> tuple[DataFrame, DataFrame]:
    """Actual, baseline and model revenue of each type for the last ``DAYS`` days and the next, and the models behind both.

    The baseline repeats the last week before each phase.
    """
    phases, models = [], []
    for phase, start in (("holdout", last - dt.timedelta(days=DAYS - 1)), ("future", last + dt.timedelta(days=1))):
        model = fitted(sales, start)
        day = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=DAYS - 1)))).alias("event_date")
        rows = sales.select("product_type").distinct().select("product_type", day, F.lit(phase).alias("phase"))
        week_before = F.date_add(F.lit(start - dt.timedelta(days=7)), F.datediff("event_date", F.lit(start)) % 7)
        phases.append(rows.withColumns({"weekday": F.dayofweek("event_date"), "like": week_before}).join(model, ["product_type", "weekday"]))
        models.append(model.withColumn("phase", F.lit(phase)))
    rows = phases[0].unionByName(phases[1])
    past = sales.select("product_type", F.col("event_date").alias("like"), F.col("revenue").alias("baseline"))
    zero = F.lit(0.0)
    scored = rows.join(sales, ["product_type", "event_date"], "left").join(past, ["product_type", "like"], "left").select(
        "product_type", "event_date", "phase", F.when(F.col("phase") == "holdout", F.coalesce("revenue", zero)).alias("actual"),
        F.coalesce("baseline", zero).alias("baseline"), (F.col("level") * F.col("share")).alias("model"))
    return scored, models[0].unionByName(models[1])


def holdout_errors(scored: DataFrame) -> DataFrame:
    """Mean absolute error of model and baseline over all holdout rows."""
    return scored.where("phase = 'holdout'").agg(*[F.avg(F.abs(F.col(name) - F.col("actual"))).alias(name) for name in ("model", "baseline")])
